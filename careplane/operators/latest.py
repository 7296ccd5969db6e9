"""Pick one row per key by an ordering, as an aggregate rather than a window.

``max_by``/``min_by`` aggregate partially on the map side, so a key that holds
a large share of the rows is reduced before the shuffle instead of being sorted
whole inside one task, as a ``row_number`` window would be.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` (compared left to right)."""
    rest = [c for c in df.columns if c not in keys]
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    picked = F.max_by(F.struct(*rest), F.struct(*order_cols)).alias("_picked")
    return df.groupBy(*keys).agg(picked).select(*keys, "_picked.*")


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per ``keys``: the row with the least ``order`` (compared left to right)."""
    rest = [c for c in df.columns if c not in keys]
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    picked = F.min_by(F.struct(*rest), F.struct(*order_cols)).alias("_picked")
    return df.groupBy(*keys).agg(picked).select(*keys, "_picked.*")
