"""Shape of the physical plans: no product joins, no Python on the hot path,
day filters reach the scan of the stored transactions."""

import datetime as dt

from pyspark.sql import functions as F

from fraudmart.operators.common import materialize
from fraudmart.plans import catalog as C
from fraudmart.plans import daily as D
from fraudmart.plans.sources import Sources
from fraudmart.plans.warehouse import Warehouse


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plan_has_no_cartesian_or_nested_loop_join(spark, small_dir):
    plan = _plan(C.fraud_report(spark, small_dir))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_stored_report_prunes_day_partitions(spark, small_dir):
    s = Sources(spark, small_dir)
    wh = C.fresh_warehouse(spark, "test_plan")
    D.load_transactions(wh, C.feeds_of(s), dt.datetime(2024, 4, 11, 6, 30))
    tx = D.stored_transactions(wh).filter("trans_day = date'2024-03-28'")
    plan = _plan(tx.select("trans_id"))
    assert "PartitionFilters: [isnotnull(trans_day" in plan
    assert "ReadSchema: struct<trans_id:string>" in plan


def test_append_shuffles_the_new_rows_only(spark, small_dir):
    s = Sources(spark, small_dir)
    wh = C.fresh_warehouse(spark, "test_buckets")
    D.load_transactions(wh, C.feeds_of(s), dt.datetime(2024, 4, 11, 6, 30))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        again = D.new_transactions(wh, s.feed.withColumns({"modified_at": F.lit(dt.datetime(2024, 5, 1)), "file_date": F.lit(dt.date(2024, 5, 1))}))
        stored_side = _plan(again).split("SortMergeJoin")[1].split("\n      +- ")[-1]
        unseen = again.join(D.stored_transactions(wh), "trans_id", "left_semi").count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "Bucketed: true" in stored_side and "Exchange" not in stored_side
    assert unseen == 0


def test_scratch_tables_of_a_run_go_with_it(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    kept = materialize(spark.range(3), wh.scratch)
    with wh.own_scratch():
        assert materialize(spark.range(5), wh.scratch).count() == 5
    assert kept.count() == 3
    assert len(list((tmp_path / "_materialized").iterdir())) == 1
