"""Loading the offices' feed files themselves as they arrive.

The stream carries whole files as bytes (see :mod:`fraudmart.sources.files`), in the order
in which they were sent. Each batch is decoded once and added to three tables; then every
file is recorded with what became of it. Rows that are stored already are skipped, by
transaction or by file and key, and a file is recorded after its rows. A batch that stops
anywhere can therefore run again, and the tables do not depend on how files are batched."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fraudmart.operators.transactions import violations
from fraudmart.plans.warehouse import Warehouse
from fraudmart.schemas import TERMINAL_ATTRS, TRANSACTIONS
from fraudmart.sources import files as FO

_TEXT, _DATE = T.StringType(), T.DateType()


def _schema(**fields: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in fields.items()])


#: The tables that the stream fills, and the key by which a row counts as stored.
TABLES = {
    "office_transactions": (T.StructType([T.StructField("file_path", _TEXT), *TRANSACTIONS.fields]), ["trans_id"]),
    "office_terminals": (
        _schema(file_path=_TEXT, file_date=_DATE, terminal_id=_TEXT, **dict.fromkeys(TERMINAL_ATTRS, _TEXT)),
        ["file_path", "terminal_id"],
    ),
    "office_blacklist": (_schema(file_path=_TEXT, file_date=_DATE, passport_num=_TEXT, received_dt=_DATE), ["file_path", "passport_num"]),
    "office_rejected_rows": (_schema(file_path=_TEXT, row_no=T.LongType(), violations=T.ArrayType(_TEXT)), ["file_path", "row_no"]),
}
FILES = _schema(file_path=_TEXT, category=_TEXT, file_date=_DATE, reason=_TEXT, rows_loaded=T.LongType())


def stored(wh: Warehouse, name: str) -> DataFrame:
    return wh.read(name, TABLES[name][0])


def load_office_files(wh: Warehouse, objects: DataFrame) -> None:
    """Load one batch of files; those recorded before are left out."""
    recorded = wh.read("office_files", FILES).select("file_path")
    files = FO.stored_files(objects.join(recorded, "file_path", "left_anti"), wh.scratch)
    rejected = FO.feed_rows(files, "transactions").select("file_path", "row_no", violations().alias("violations"))
    new = {
        "office_transactions": FO.kept_transactions(files),
        "office_terminals": FO.terminals(files),
        "office_blacklist": FO.blacklist(files),
        "office_rejected_rows": rejected.filter(F.size("violations") > 0),
    }
    for name, rows in new.items():
        schema, key = TABLES[name]
        wh.append(name, rows.select(*schema.fieldNames()).join(stored(wh, name).select(*key), key, "left_anti"))
    loaded = None
    for name in ("office_transactions", "office_terminals", "office_blacklist"):
        paths = stored(wh, name).select("file_path")
        loaded = paths if loaded is None else loaded.unionByName(paths)
    counts = loaded.join(files.select("file_path"), "file_path", "left_semi").groupBy("file_path").agg(F.count(F.lit(1)).alias("rows_loaded"))
    record = files.join(counts, "file_path", "left").withColumn("rows_loaded", F.coalesce("rows_loaded", F.lit(0)))
    wh.append("office_files", record.select(*FILES.fieldNames()))


def start_office_ingest(arrivals: DataFrame, wh: Warehouse, checkpoint: str) -> StreamingQuery:
    """Load all files that a stream of ``file_path, file_name, modified_at, content`` has by
    now. The checkpoint keeps its progress."""
    writer = arrivals.writeStream.foreachBatch(lambda batch, _: load_office_files(wh, batch))
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
