import datetime as dt

from fraudmart.operators import blacklist as BL
from fraudmart.schemas import OPEN_END

ROWS = "entry_date string, passport string, file_path string, row_no long"
FILES = "file_path string, file_name string, category string, file_date date, modified_at timestamp_ntz, size_bytes long"


def _accepted(spark, dates):
    return spark.createDataFrame(
        [(f"f{d:%d%m}", f"passport_blacklist_{d:%d%m%Y}.xlsx", "passport_blacklist", d, dt.datetime.combine(d, dt.time(6)), 10) for d in dates],
        FILES,
    )


def test_month_boundary_expiry_relisting_and_lingering_rows(spark):
    mar30, mar31, apr1 = dt.date(2024, 3, 30), dt.date(2024, 3, 31), dt.date(2024, 4, 1)
    # made-up passports for the test
    rows = spark.createDataFrame(
        [
            ("15.03.2024", "1000 000001", "f3003", 1),
            ("20.3.2024", "1000000002", "f3003", 2),
            ("15.03.2024", "1000 000001", "f3103", 1),
            ("20.03.2024", "1000 000002", "f3103", 2),
            ("20.03.2024", "1000 000002", "f3103", 3),
            ("20.03.2024", "1000000002", "f0104", 1),
            ("01.04.2024", "1000 000001", "f0104", 2),
        ],
        ROWS,
    )
    accepted = _accepted(spark, [mar30, mar31, apr1])
    cut = {r["snapshot_date"]: r["cutoff"] for r in BL.latest_entry_month(rows, accepted).collect()}
    assert cut == {mar30: dt.date(2024, 3, 1), mar31: dt.date(2024, 3, 1), apr1: dt.date(2024, 4, 1)}
    hist = sorted(tuple(r) for r in BL.blacklist_history(rows, accepted).select(
        "passport_num", "received_dt", "effective_from", "effective_to", "deleted_flg").collect())
    assert hist == [
        ("1000000001", dt.date(2024, 3, 15), dt.datetime(2024, 3, 30), dt.datetime(2024, 4, 1), False),
        ("1000000001", dt.date(2024, 4, 1), dt.datetime(2024, 4, 1), OPEN_END, False),
        ("1000000002", dt.date(2024, 3, 20), dt.datetime(2024, 3, 30), dt.datetime(2024, 4, 1), True),
    ]
    expired = sorted((r["passport_num"], r["snapshot_date"]) for r in BL.expire_blacklist(rows, accepted).collect())
    assert expired == [("1000000001", apr1), ("1000000002", apr1)]
    blocked = sorted(r["passport_num"] for r in BL.blocked_on(BL.blacklist_history(rows, accepted), apr1).collect())
    assert blocked == ["1000000001"]
