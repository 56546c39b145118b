"""Built-in Spark column expressions for the feed formats.

Everything here stays inside the JVM (no Python UDFs), so the expressions fuse
into whole-stage code generation and are pushed as far down as Spark allows.
Each parser is strict about shape (a regular expression) and lenient about
failure (``try_cast``): bad text becomes NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shapes accepted by the parsers.
TIMESTAMP_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
ENTRY_DATE_SHAPE = r"^\d{1,2}\.\d{1,2}\.\d{4}$"
AMOUNT_SHAPE = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
FILE_NAME_SHAPE = r"^(.*)(\d{8})\.(txt|xlsx)$"
# Characters trimmed as surrounding white space.
WHITESPACE = " \t\n\r\f\v"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: str | Column) -> Column:
    """True for NULL, empty or whitespace-only text."""
    c = _col(c)
    return c.isNull() | (F.btrim(c, F.lit(WHITESPACE)) == F.lit(""))


def parse_amount(c: str | Column, precision: int = 18, scale: int = 2) -> Column:
    """Feed amount text with a decimal comma to ``decimal(precision, scale)``.

    Every comma becomes a point and surrounding white space is ignored; the rest
    must be one plain number, so ``1 250,00``, ``12,3,4``, ``-``, ``н/д`` and blank
    text give NULL, as does NULL.
    """
    text = F.btrim(F.replace(_col(c), F.lit(","), F.lit(".")), F.lit(WHITESPACE))
    return F.when(text.rlike(AMOUNT_SHAPE), text.try_cast(f"decimal({precision},{scale})"))


def parse_timestamp(c: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text to ``timestamp_ntz``; other shapes or impossible
    times (``2024-03-32 10:00:00``, ``25:61:00``) give NULL."""
    c = _col(c)
    return F.when(c.rlike(TIMESTAMP_SHAPE), c.try_cast("timestamp_ntz"))


def parse_entry_date(c: str | Column) -> Column:
    """Blacklist date ``d.M.yyyy`` (one or two digits for day and month) to a date;
    anything else, including ``31.04.2024``, gives NULL."""
    c = _col(c)
    return F.when(c.rlike(ENTRY_DATE_SHAPE), F.try_to_date(c, "d.M.yyyy"))


def parse_file_date(digits: str | Column) -> Column:
    """Eight ``DDMMYYYY`` digits of a file name to a date, NULL when no real date."""
    return F.try_to_date(_col(digits), "ddMMyyyy")


def remove_spaces(c: str | Column) -> Column:
    """Remove every U+0020 space; other characters and NULL stay as they are."""
    return F.replace(_col(c), F.lit(" "), F.lit(""))


def full_name(last: str | Column, first: str | Column, middle: str | Column) -> Column:
    """Last, first and middle name joined by single spaces, a NULL part counting as
    empty text - so a missing patronymic leaves a trailing space."""
    parts = [F.coalesce(_col(p), F.lit("")) for p in (last, first, middle)]
    return F.concat(parts[0], F.lit(" "), parts[1], F.lit(" "), parts[2])


def as_midnight(d: str | Column) -> Column:
    """A date as the ``timestamp_ntz`` of its midnight."""
    return _col(d).cast("timestamp_ntz")
