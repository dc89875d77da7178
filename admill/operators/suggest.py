"""Draft check suites from the data they are to check."""
from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType, StringType

from admill.operators.quality import Metric, compute_metrics

SUGGESTION_DDL = "channel string, column_name string, kind string, argument string, min double"
# String columns with at most this many distinct values are expected to keep to them.
LISTED_VALUES = 10
# With so few values the approximate count stays far below this, so no such column is missed.
SURELY_MORE = 2 * LISTED_VALUES
NUMERIC_SHARE = 0.9


def _name(column: str) -> str:
    return column if column.isidentifier() else "`" + column.replace("`", "``") + "`"


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _floor2(metric: float) -> float:
    """The metric rounded down to two decimals, from its shortest decimal form."""
    return math.floor(Decimal(repr(metric)) * 100) / 100


def suggest_constraints(data: DataFrame, key: str, channel_col: str = "channel") -> DataFrame:
    """One row per suggested constraint of each channel, with the least metric that today's data reaches.

    Suggests completeness of every column, no negative numbers, the listed
    values of string columns that have few, numeric text where most of it is,
    and uniqueness of ``key``. Two passes over the data suffice: all metrics,
    then the values of columns that turned out to have few. Only metrics and
    those short lists reach the driver.
    """
    fields = [f for f in data.schema.fields if f.name != channel_col]
    numbers = [f.name for f in fields if isinstance(f.dataType, (IntegralType, DecimalType))]
    texts = [f.name for f in fields if isinstance(f.dataType, StringType)]
    metrics = [
        *(Metric("completeness", (f.name,)) for f in fields),
        *(Metric("compliance", (c,), f"{_name(c)} >= 0") for c in numbers),
        *(Metric("type_consistency", (c,), "double") for c in texts),
        *(Metric("approx_distinct", (c,)) for c in texts),
        Metric("uniqueness", (key,)),
    ]
    data = data.where(F.col(channel_col).isNotNull())
    found = {(r[0], metrics[r.metric_id]): r.metric for r in compute_metrics(data, metrics, channel_col).collect()}
    filled = {(channel, m.columns[0]): value for (channel, m), value in found.items() if m.kind == "completeness"}
    few: dict[str, list[str]] = {}
    out = []
    for (channel, m), value in found.items():
        column = m.columns[0]
        if m.kind == "approx_distinct":
            if 0 < value <= SURELY_MORE:
                few.setdefault(column, []).append(channel)
        elif m.kind == "compliance" and not filled[channel, column]:
            continue
        elif m.kind != "type_consistency" or (value or 0) >= NUMERIC_SHARE:
            out.append((channel, column, m.kind, m.argument, _floor2(value)))
    if few:
        sets = [F.collect_set(F.when(F.col(channel_col).isin(channels), F.col(c))).alias(c) for c, channels in few.items()]
        for row in data.groupBy(channel_col).agg(*sets).collect():
            for column in few:
                if 0 < len(row[column]) <= LISTED_VALUES:
                    listed = f"{_name(column)} IN ({', '.join(map(_literal, sorted(row[column])))})"
                    out.append((row[0], column, "compliance", listed, _floor2(filled[row[0], column])))
    return data.sparkSession.createDataFrame(out, SUGGESTION_DDL)
