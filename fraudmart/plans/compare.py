"""Row-set comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as _dt
import decimal as _dec
from collections import Counter

from pyspark.sql import DataFrame


def _norm(v):
    if isinstance(v, _dec.Decimal):
        return str(v.quantize(_dec.Decimal("0.01")))
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, _dt.date):
        return v.isoformat()
    return v


def duckdb_rows(sql: str, source_dir: str, tables: tuple[str, ...]) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with each table of ``source_dir`` as a view."""
    import duckdb

    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, rel.fetchall()


def diff_rows(df: DataFrame, sql: str, source_dir: str, tables: tuple[str, ...]) -> dict:
    """Compare ``df`` with ``sql`` as multisets of rows over the SQL's column
    order. Returns counts and a few rows found on one side only."""
    cols, ref = duckdb_rows(sql, source_dir, tables)
    got = [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]
    ref = [tuple(_norm(v) for v in r) for r in ref]
    a, b = Counter(got), Counter(ref)
    only_spark = list((a - b).elements())[:5]
    only_ref = list((b - a).elements())[:5]
    return {"spark": len(got), "reference": len(ref), "only_spark": only_spark, "only_reference": only_ref}
