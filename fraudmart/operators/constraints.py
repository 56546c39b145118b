"""What the warehouse tables demand of each feed column, as one table of rules.

The loads and the list of offending cells read the same rules. A cell breaks one at most:
``missing`` (NULL or blank where a value is needed), ``invalid`` (not a real time or date)
or ``too_long``. The first two keep a row or file out; text that is merely too long does
not."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudmart.functions.columns import is_blank, parse_entry_date, parse_timestamp, remove_spaces

MISSING, INVALID, TOO_LONG = "missing", "invalid", "too_long"


@dataclass(frozen=True)
class Rule:
    """Demands on one column; lengths count characters of the ``stored`` form."""

    required: bool = False
    parse: Callable[[Column], Column] | None = None
    longest: int | None = 256
    stored: Callable[[Column], Column] = lambda c: c


RULES: dict[str, dict[str, Rule]] = {
    "transactions": {
        "transaction_id": Rule(required=True),
        "transaction_date": Rule(required=True, parse=parse_timestamp, longest=None),
        "card_num": Rule(),
        "oper_type": Rule(),
        "oper_result": Rule(),
        "terminal": Rule(),
    },
    "terminals": {
        "terminal_id": Rule(required=True),
        "terminal_type": Rule(),
        "terminal_city": Rule(),
        "terminal_address": Rule(longest=500),
    },
    "passport_blacklist": {
        "entry_date": Rule(required=True, parse=parse_entry_date, longest=None),
        "passport": Rule(required=True, stored=remove_spaces),
    },
}


def broken_rule(feed: str, column: str) -> Column:
    """The rule that a cell breaks, or NULL."""
    rule, cell = RULES[feed][column], F.col(column)
    broken = F.lit(None).cast("string")
    if rule.longest is not None:
        broken = F.when(F.length(rule.stored(cell)) > rule.longest, F.lit(TOO_LONG)).otherwise(broken)
    if rule.parse is not None:
        broken = F.when(rule.parse(cell).isNull() & cell.isNotNull(), F.lit(INVALID)).otherwise(broken)
    return F.when(is_blank(cell), F.lit(MISSING)).otherwise(broken) if rule.required else broken


def rejected(feed: str, column: str) -> Column:
    """Whether a cell keeps its row, or its snapshot file, out of the load."""
    rule, cell = RULES[feed][column], F.col(column)
    if rule.parse is None:
        return is_blank(cell) if rule.required else F.lit(False)
    unreadable = rule.parse(cell).isNull()  # also where nothing is written
    return unreadable if rule.required else unreadable & cell.isNotNull()


def violations(rows: DataFrame, feed: str) -> DataFrame:
    """One row per offending cell: ``file_path, row_no, column_name, rule``."""
    cells = [
        F.when(broken_rule(feed, c).isNotNull(), F.struct(F.lit(c).alias("column_name"), broken_rule(feed, c).alias("rule")))
        for c in RULES[feed]
    ]
    return rows.select("file_path", "row_no", F.inline(F.array_compact(F.array(*cells))))


def only(column: str, allowed: Sequence[str]) -> Column:
    """The column, failing the job on any other value; for tables with a closed list."""
    value = F.col(column)
    wrong = F.raise_error(F.concat(F.lit(f"{column} may not be "), F.coalesce(value, F.lit("NULL"))))
    return F.when(value.isin(*allowed), value).otherwise(wrong.cast("string")).alias(column)
