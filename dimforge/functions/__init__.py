"""Column-level building blocks: text cleansing, lenient numbers and guarded dates."""

from dimforge.functions.dates import guarded_date, leading_date, utc_day
from dimforge.functions.numbers import lenient_number_sql
from dimforge.functions.text import (
    UNKNOWN_TOKEN,
    blank_to_null,
    blank_to_null_sql,
    quote,
    fill_unknown,
    present,
    strip_control_edges,
    trim_spaces,
)

__all__ = [
    "UNKNOWN_TOKEN",
    "blank_to_null",
    "blank_to_null_sql",
    "quote",
    "fill_unknown",
    "guarded_date",
    "leading_date",
    "lenient_number_sql",
    "present",
    "strip_control_edges",
    "trim_spaces",
    "utc_day",
]
