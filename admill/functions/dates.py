"""Date expressions for text dates, US formatting and date parts."""
from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A posting date: outer white space, then a four-digit year (year 0000 is not a
# calendar year), one- or two-digit month and day, optionally followed by a space
# or 'T' and anything else.
POSTING_DATE_PATTERN = r"(?s)^\s*((?!0000)\d{4}-\d{1,2}-\d{1,2})(?:[ T].*)?\s*$"
OUTER_SPACE = r"^\s+|\s+$"


def strip_outer_space(c: Column) -> Column:
    return F.regexp_replace(c, OUTER_SPACE, "")


def parse_posting_date(c: Column) -> Column:
    """The calendar date a text posting date names, or null when it is not a real date.

    Outer white space is ignored; '2021-3-5' and '2021-03-05 10:00:00' parse,
    while '2021-02-30', '20210305' and '03/05/2021' give null. Never raises.
    """
    return F.try_to_date(F.regexp_extract(c, POSTING_DATE_PATTERN, 1), "yyyy-M-d")


def date_shift(d: Column, days: int | Column) -> Column:
    """The date ``days`` later (earlier when negative)."""
    return F.date_add(d, days if isinstance(days, Column) else F.lit(days))


def us_date(d: Column) -> Column:
    """MM/dd/yyyy with two-digit month and day."""
    return F.date_format(d, "MM/dd/yyyy")


def iso_date(d: Column) -> Column:
    return F.date_format(d, "yyyy-MM-dd")


def date_to_epoch(d: Column) -> Column:
    """Seconds since the epoch at the start of the date in the session time zone."""
    return F.unix_timestamp(F.to_timestamp(d))


def epoch_to_us_date(seconds: Column) -> Column:
    return F.from_unixtime(seconds, "MM/dd/yyyy")


def date_parts(d: Column) -> dict[str, Column]:
    """Four-digit year, two-digit month and day, and the compact yyyyMMdd form."""
    return {
        "year": F.date_format(d, "yyyy"),
        "month": F.date_format(d, "MM"),
        "day": F.date_format(d, "dd"),
        "nodash": F.date_format(d, "yyyyMMdd"),
    }
