import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fraudmart.operators import history as H
from fraudmart.schemas import OPEN_END

D0 = dt.date(2024, 3, 1)
ROWS = "snapshot_date date, k string, a string"


def _snapshots(spark, snaps):
    """``snaps``: list of dicts key -> attr, one per consecutive snapshot date."""
    rows = [(D0 + dt.timedelta(days=i), k, v) for i, s in enumerate(snaps) for k, v in s.items()]
    dates = spark.createDataFrame([(D0 + dt.timedelta(days=i),) for i in range(len(snaps))], "snapshot_date date")
    return spark.createDataFrame(rows, ROWS), dates


def _versions(df):
    rows = [(r["k"], r["a"], r["effective_from"], r["effective_to"], r["deleted_flg"]) for r in df.collect()]
    return sorted(rows, key=lambda t: tuple((v is not None, str(v)) for v in t))


def _ts(i):
    return dt.datetime.combine(D0 + dt.timedelta(days=i), dt.time())


def test_present_absent_present_gives_two_versions_with_gap(spark):
    rows, dates = _snapshots(spark, [{"t": "x"}, {}, {"t": "x"}])
    got = _versions(H.versions(rows, dates, "k", ["a"]))
    assert got == [("t", "x", _ts(0), _ts(1), True), ("t", "x", _ts(2), OPEN_END, False)]


def test_null_to_value_is_an_update_and_same_snapshot_twice_is_no_change(spark):
    rows, dates = _snapshots(spark, [{"t": None}, {"t": "x"}, {"t": "x"}])
    diff = sorted((r["snapshot_date"], r["op"]) for r in H.snapshot_diff(rows, dates, "k", ["a"]).collect())
    assert [op for _, op in diff] == ["INS", "UP", "SAME"]
    got = _versions(H.versions(rows, dates, "k", ["a"]))
    assert got == [("t", None, _ts(0), _ts(1), False), ("t", "x", _ts(1), OPEN_END, False)]


def test_empty_last_snapshot_deletes_every_key(spark):
    rows, dates = _snapshots(spark, [{"t": "x", "u": "y"}, {}])
    diff = sorted((r["k"], r["op"], r["a"]) for r in H.snapshot_diff(rows, dates, "k", ["a"]).collect() if r["op"] == "DEL")
    assert diff == [("t", "DEL", "x"), ("u", "DEL", "y")]
    assert all(v[4] for v in _versions(H.versions(rows, dates, "k", ["a"])))


def test_dates_without_a_file_change_nothing(spark):
    rows = spark.createDataFrame([(dt.date(2024, 3, 1), "t", "x"), (dt.date(2024, 3, 3), "t", "x")], ROWS)
    dates = spark.createDataFrame([(dt.date(2024, 3, 1),), (dt.date(2024, 3, 3),)], "snapshot_date date")
    got = _versions(H.versions(rows, dates, "k", ["a"]))
    assert got == [("t", "x", dt.datetime(2024, 3, 1), OPEN_END, False)]


snapshot = st.dictionaries(st.sampled_from(["a", "b", "c"]), st.sampled_from(["x", "y", None]), max_size=3)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(snapshot, min_size=1, max_size=5))
def test_folding_one_snapshot_at_a_time_equals_the_one_pass_rebuild(spark, snaps):
    rows, dates = _snapshots(spark, snaps)
    rebuilt = _versions(H.versions(rows, dates, "k", ["a"]))
    state = spark.createDataFrame([], "k string, a string, create_dt date, update_dt date")
    ended = []
    for i, s in enumerate(snaps):
        day = D0 + dt.timedelta(days=i)
        snap = spark.createDataFrame([(k, v) for k, v in s.items()], "k string, a string")
        compared = H.compare_with_current(state, snap, "k", ["a"])
        ended += H.closed_versions(compared, day, "k", ["a"]).collect()
        state = spark.createDataFrame(H.state_after(compared, day, "k", ["a"]).collect(), state.schema)
        again = H.compare_with_current(state, snap, "k", ["a"]).filter("op <> 'SAME'")
        assert again.count() == 0
    hist = H.open_versions(state, "k", ["a"])
    hist = spark.createDataFrame(ended, hist.schema).unionByName(hist)
    assert _versions(hist) == rebuilt
    # intervals of one key never overlap
    by_key = {}
    for k, _, f, t, _ in rebuilt:
        by_key.setdefault(k, []).append((f, t))
    for spans in by_key.values():
        spans.sort()
        assert all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))
    # every snapshot is recovered as of its date
    for i, s in enumerate(snaps):
        at = _ts(i)
        state = {k: a for k, a, f, t, _ in rebuilt if f <= at < t}
        assert state == s


def test_history_ids_are_stable_and_distinct(spark, small_dir):
    from fraudmart.plans import catalog as C

    first = {(r["terminal_id"], r["effective_from"]): r["history_id"] for r in C.history_ids(spark, small_dir).collect()}
    again = {(r["terminal_id"], r["effective_from"]): r["history_id"] for r in C.history_ids(spark, small_dir).collect()}
    assert first == again
    assert len(set(first.values())) == len(first)
