"""Numeric expressions: partner amounts and numeric-text validation."""
from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The partner's declared amount type.
PARTNER_AMOUNT_TYPE = "decimal(4,1)"

# Plain decimal text: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent. No thousands separators, NaN or Infinity.
NUMERIC_TEXT_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def round_half_away(c: Column, scale: int = 1) -> Column:
    """Decimal rounding half away from zero (12.25 -> 12.3, -12.25 -> -12.3)."""
    return F.round(c, scale)


def partner_amount(c: Column, type_name: str = PARTNER_AMOUNT_TYPE) -> Column:
    """Round to one decimal and cast to the partner type.

    A value that does not fit fails the job, whatever the session's ANSI
    setting, rather than being sent as null; a null amount stays null.
    """
    too_large = F.raise_error(F.concat(F.lit("amount does not fit the partner's type: "), c.cast("string")))
    return F.when(overflows(c), too_large.cast(type_name)).otherwise(round_half_away(c, 1).cast(type_name))


def overflows(c: Column, limit: int = 1000) -> Column:
    """True when the one-decimal rounded amount has absolute value >= limit."""
    return F.abs(round_half_away(c, 1)) >= F.lit(limit)


def is_numeric_text(c: Column) -> Column:
    """Whether text (outer white space ignored) is a plain decimal number; null stays null."""
    return F.regexp_replace(c, r"^\s+|\s+$", "").rlike(NUMERIC_TEXT_PATTERN)
