"""Build the landing listing from a folder of delivered objects.

One row per object: ``file_path`` (relative to the folder), ``file_name``,
``size_bytes``, ``modified_at`` and ``header`` - the column names of the first
line of a text file or the first row of a workbook's first sheet (NULL when
empty or unreadable). File metadata comes from Spark's ``binaryFile`` listing
without reading contents; headers are probed on the executors, each task
opening only its own files.
"""

from __future__ import annotations

import datetime as _dt
import re
import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudmart.schemas import LANDING_FILES
from fraudmart.sources.readers import ship_decoder


def _open(path: str):
    from pyarrow import fs

    filesystem, inner = fs.FileSystem.from_uri(path)
    return filesystem, inner


def _probe_header(path: str, size: int) -> list[str] | None:
    if not size:
        return None
    filesystem, inner = _open(path)
    try:
        if path.endswith(".xlsx"):
            from fraudmart.sources.xlsx import read_first_sheet

            with filesystem.open_input_file(inner) as fh:
                rows = read_first_sheet(fh.read())
            return [None if v is None else str(v) for v in rows[0][1]] if rows else None
        head = b""
        with filesystem.open_input_stream(inner) as fh:
            while chunk := fh.read(1 << 16):
                head += chunk
                if b"\n" in chunk or b"\r" in chunk:
                    break
        line = re.split(rb"[\r\n]", head, maxsplit=1)[0].decode("utf-8", errors="replace")
        return line.split(";") if line else None
    except Exception:
        return None


def _headers(batches):
    for pdf in batches:
        pdf = pdf.copy()
        pdf["header"] = [
            _probe_header(p, s) if p.endswith((".txt", ".xlsx")) else None
            for p, s in zip(pdf["path"], pdf["size_bytes"])
        ]
        yield pdf[["path", "header"]]


def _plain(path: str) -> str:
    from urllib.parse import urlparse

    return urlparse(path).path


def _empty_objects(spark: SparkSession, listed: list[str], seen: set[str]) -> list[tuple]:
    """Zero-byte objects, which the ``binaryFile`` scan skips but its file
    index still lists."""
    out = []
    known = {_plain(p) for p in seen}
    for path in listed:
        if _plain(path) in known:
            continue
        filesystem, inner = _open(path)
        info = filesystem.get_file_info(inner)
        mtime = info.mtime.astimezone(_dt.timezone.utc).replace(tzinfo=None) if info.mtime else None
        out.append((path, int(info.size or 0), mtime))
    return out


def landing_listing(spark: SparkSession, folder: str) -> DataFrame:
    """The listing of every object under ``folder`` (recursively)."""
    ship_decoder()
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    scan = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    meta = scan.select(
        "path",
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
    )
    seen = {r["path"] for r in meta.select("path").collect()}
    empty = _empty_objects(spark, scan.inputFiles(), seen)
    if empty:
        extra = spark.createDataFrame(empty, "path string, size_bytes long, modified_at timestamp_ntz")
        meta = meta.unionByName(extra)
    headers = meta.select("path", "size_bytes").mapInPandas(_headers, "path string, header array<string>")
    base = folder.rstrip("/")
    rel = F.regexp_replace(F.col("path"), r"^.*?" + re.escape(base.split(":", 1)[-1].lstrip("/")) + "/", "")
    listing = meta.join(headers, "path").select(
        rel.alias("file_path"),
        F.element_at(F.split(F.col("path"), "/"), -1).alias("file_name"),
        "size_bytes",
        "modified_at",
        "header",
    )
    return listing.select(*[F.col(f.name).cast(f.dataType) for f in LANDING_FILES.fields])
