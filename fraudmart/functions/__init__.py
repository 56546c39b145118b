"""Column expressions used across the loaders, rules and report."""

from fraudmart.functions.columns import (
    as_midnight,
    full_name,
    is_blank,
    parse_amount,
    parse_entry_date,
    parse_file_date,
    parse_timestamp,
    remove_spaces,
)

__all__ = [
    "as_midnight",
    "full_name",
    "is_blank",
    "parse_amount",
    "parse_entry_date",
    "parse_file_date",
    "parse_timestamp",
    "remove_spaces",
]
