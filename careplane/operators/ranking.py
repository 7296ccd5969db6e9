"""Top-k reports: whole-table top-k and top-k inside groups.

Ties are always broken by a name in ascending code-point order with NULL
last, so results repeat from run to run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, count_col: str, name_col: str, rank_col: str = "rank") -> DataFrame:
    """The ``k`` rows with the greatest count, ties by name (NULL last), ranked 1..k.

    ``orderBy().limit()`` plans as a TakeOrderedAndProject: every partition keeps
    its own best ``k`` and only those reach the final merge.
    """
    ordered = df.orderBy(F.col(count_col).desc(), F.col(name_col).asc_nulls_last()).limit(k)
    window = Window.orderBy(F.col(count_col).desc(), F.col(name_col).asc_nulls_last())
    # The window runs over at most k rows left by the limit.
    return ordered.withColumn(rank_col, F.row_number().over(window).cast("int"))


def top_k_per_group(df: DataFrame, group_cols: list[str], k: int, count_col: str, name_col: str,
                    rank_col: str = "rank") -> DataFrame:
    """Per group, the ``k`` rows with the greatest count, ties by name (NULL last)."""
    window = Window.partitionBy(*group_cols).orderBy(
        F.col(count_col).desc(), F.col(name_col).asc_nulls_last())
    ranked = df.withColumn(rank_col, F.row_number().over(window).cast("int"))
    return ranked.where(F.col(rank_col) <= k)
