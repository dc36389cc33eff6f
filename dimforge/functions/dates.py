"""Date parsing for the M/d/yyyy text dates of the export.

``guarded_date`` accepts only text that is exactly month/day/four-digit year and
a real calendar day. ``leading_date`` mirrors the lenient parser of the report
job: leading spaces are skipped and trailing text is ignored, but the year must
still have four digits. Neither raises on bad input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_FORMAT = "M/d/yyyy"
_WHOLE_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
_LEADING_DATE = r"^ *([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})(?![0-9])"


def guarded_date(c: Column | str) -> Column:
    """Parse text that is entirely M/d/yyyy and a real day; otherwise NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.rlike(_WHOLE_DATE), F.try_to_date(col, DATE_FORMAT))


def leading_date(c: Column | str) -> Column:
    """Parse the M/d/yyyy date at the start of the text, after leading spaces; otherwise NULL."""
    col = F.col(c) if isinstance(c, str) else c
    head = F.regexp_extract(col, _LEADING_DATE, 1)
    return F.when(head != F.lit(""), F.try_to_date(head, DATE_FORMAT))


def utc_day(c: str) -> Column:
    """The UTC day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))
