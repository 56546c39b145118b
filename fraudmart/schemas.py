"""Feed layouts, table schemas and the fixed values of the warehouse."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import types as T

# Expected header names of each feed category, in the order the files list them.
FEED_COLUMNS: dict[str, tuple[str, ...]] = {
    "transactions": (
        "transaction_id",
        "transaction_date",
        "amount",
        "card_num",
        "oper_type",
        "oper_result",
        "terminal",
    ),
    "terminals": ("terminal_id", "terminal_type", "terminal_city", "terminal_address"),
    "passport_blacklist": ("date", "passport"),
}

# Extensions a feed load may consume (case-sensitive).
LOADABLE_EXTENSIONS: tuple[str, ...] = (".txt", ".xlsx")

# Open end of a validity interval.
OPEN_END = _dt.datetime(9999, 12, 31, 23, 59, 59)

# Operation tags of the change logs and snapshot diffs.
OP_INSERT, OP_UPDATE, OP_DELETE, OP_SAME = "INS", "UP", "DEL", "SAME"

# Operation results the fraud rules look at.
RESULT_SUCCESS, RESULT_REJECT = "SUCCESS", "REJECT"

# Report labels (event_type) and the original Russian report text for each.
EVENT_PASSPORT_INVALID = "passport_invalid"
EVENT_CONTRACT_INVALID = "contract_invalid"
EVENT_CITY_HOP = "city_hop"
EVENT_AMOUNT_PROBING = "amount_probing"
EVENT_LABELS_RU: dict[str, str] = {
    EVENT_PASSPORT_INVALID: "Просроченный/заблокированный паспорт",
    EVENT_CONTRACT_INVALID: "Недействующий договор",
    EVENT_CITY_HOP: "Операции в разных городах",
    EVENT_AMOUNT_PROBING: "Подбор суммы",
}

LANDING_FILES = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("modified_at", T.TimestampNTZType()),
        T.StructField("header", T.ArrayType(T.StringType())),
    ]
)

TRANSACTIONS = T.StructType(
    [
        T.StructField("trans_id", T.StringType()),
        T.StructField("trans_date", T.TimestampNTZType()),
        T.StructField("trans_day", T.DateType()),
        T.StructField("card_num", T.StringType()),
        T.StructField("oper_type", T.StringType()),
        T.StructField("oper_result", T.StringType()),
        T.StructField("terminal", T.StringType()),
        T.StructField("amt", T.DecimalType(18, 2)),
    ]
)

TRANSACTION_COLUMNS = tuple(f.name for f in TRANSACTIONS.fields)

REPORT = T.StructType(
    [
        T.StructField("event_dt", T.TimestampNTZType()),
        T.StructField("passport", T.StringType()),
        T.StructField("fio", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("report_dt", T.TimestampNTZType()),
        T.StructField("report_period", T.DateType()),
    ]
)

REPORT_COLUMNS = tuple(f.name for f in REPORT.fields)

TERMINAL_ATTRS = ("terminal_type", "terminal_city", "terminal_address")
