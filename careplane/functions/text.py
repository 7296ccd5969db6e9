"""Text normalisation for matching people by name.

Unicode normalisation and full case folding have no built-in Spark SQL
function, so this one rule runs as an Arrow-batched pandas UDF: a small
per-value helper, vectorised per batch, with the grouping done by Spark.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def normalised_name(name: Column) -> Column:
    """NFC, case-folded, trimmed, inner white-space runs collapsed to one space."""

    # Built inside the call so the function ships to executors by value.
    def normalise(values):
        import unicodedata

        def one(value):
            if value is None:
                return None
            return " ".join(unicodedata.normalize("NFC", value).casefold().split())

        return values.map(one)

    return F.pandas_udf(normalise, StringType())(name)
