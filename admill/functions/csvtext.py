"""One-line CSV rendering of rows, in the partner's dialect.

Fields are joined with commas and no header. A null prints as nothing, an
empty value as "", outer white space is dropped, and a value holding a comma
or a double quote is enclosed in double quotes with each inner quote
preceded by a backslash. Everything else is copied unchanged.
"""
from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from admill.functions.dates import strip_outer_space


def csv_field(c: Column) -> Column:
    text = strip_outer_space(c.cast("string"))
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('\\"')), F.lit('"'))
    return (
        F.when(c.isNull(), F.lit(""))
        .when(text == "", F.lit('""'))
        .when(text.contains(",") | text.contains('"'), quoted)
        .otherwise(text)
    )


def csv_line(*cols: Column) -> Column:
    return F.concat_ws(",", *[csv_field(c) for c in cols])
