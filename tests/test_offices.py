"""Office files loaded in batches give the tables of one import."""

import pytest
from pyspark.sql import functions as F

from fraudmart.plans import catalog as C
from fraudmart.streaming import offices as O


def _rows(df):
    return sorted(str(tuple(r)) for r in df.collect())


def test_any_batching_gives_the_imported_tables(spark, small_dir, monkeypatch):
    objects = spark.read.parquet(f"{small_dir}/feed_objects.parquet")
    wh = C.fresh_warehouse(spark, "test_offices")
    times = sorted(r.modified_at for r in objects.select("modified_at").collect())
    cut = F.lit(times[len(times) // 2])
    O.load_office_files(wh, objects.filter(F.col("modified_at") < cut))

    # A batch that stops after its rows were stored, before its files are recorded.
    append = type(wh).append

    def stop(self, name, *rest, **options):
        if name == "office_files":
            raise InterruptedError
        append(self, name, *rest, **options)

    monkeypatch.setattr(type(wh), "append", stop)
    with pytest.raises(InterruptedError):
        O.load_office_files(wh, objects.filter(F.col("modified_at") >= cut))
    monkeypatch.undo()
    O.load_office_files(wh, objects)

    imported = C.import_transaction_files(spark, small_dir)
    assert _rows(O.stored(wh, "office_transactions").select(imported.columns)) == _rows(imported)
    assert _rows(O.stored(wh, "office_terminals")) == _rows(C.import_terminal_workbooks(spark, small_dir))
    assert _rows(O.stored(wh, "office_blacklist")) == _rows(C.import_blacklist_workbooks(spark, small_dir))
    files = wh.read("office_files", O.FILES)
    assert _rows(files.select("file_path")) == _rows(objects.select("file_path"))
    assert files.filter("reason IS NOT NULL AND rows_loaded > 0").count() == 0
    total = sum(O.stored(wh, name).count() for name in ("office_transactions", "office_terminals", "office_blacklist"))
    assert files.agg(F.sum("rows_loaded")).first()[0] == total
