"""Counting facts per entity: zero-filled counts, exact means, membership."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_per(df: DataFrame, key: str, name: str) -> DataFrame:
    """Rows per key. Partial aggregation on the map side keeps hot keys cheap."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def zero_filled(entities: DataFrame, key: str, *counts: DataFrame) -> DataFrame:
    """Left-join per-key counts onto one row per entity, filling missing counts with 0.

    The counts are aggregated before the join, so a key with many facts is one
    row by the time it meets the entity table and the join cannot fan out.
    """
    result = entities
    for frame in counts:
        result = result.join(frame, key, "left")
    for frame in counts:
        for column in frame.columns:
            if column != key:
                result = result.withColumn(column, F.coalesce(F.col(column), F.lit(0)).cast("bigint"))
    return result


def rounded_mean(total: Column, n: Column, scale: int = 2) -> Column:
    """Exact mean total/n rounded once, half up, to ``scale`` places (non-negative totals).

    Integer arithmetic avoids the double rounding of dividing decimals at a
    fixed intermediate scale. NULL when ``n`` is 0 or NULL.
    """
    factor = 10 ** scale
    numerator = total.cast("decimal(38,0)") * (2 * factor) + n.cast("decimal(38,0)")
    denominator = n.cast("decimal(38,0)") * 2
    units = F.call_function("div", numerator, denominator)
    return F.when(n > 0, (units.cast("decimal(38,0)") / factor).cast(f"decimal(10,{scale})"))
