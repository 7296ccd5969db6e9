"""Tables in buckets of their key, of which an update rewrites only the buckets it touches.

Each update writes the new contents of its buckets to a folder of its own and then commits a small
manifest that says where every bucket lies now. Files of other buckets stay where they are, and a failed
update leaves the table as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from careplane.operators.latest import latest_per_key
from careplane.sources.sinks import current_version, new_version, publish, read_published

MANIFEST = "manifest"
#: Rows that a bucket of a new table gets on average at most.
BUCKET_ROWS = 100_000


def _manifest(spark: SparkSession, table_dir: str) -> dict[int, str]:
    folder = f"{table_dir.rstrip('/')}/{MANIFEST}"
    return {r.bucket: r.folder for r in read_published(spark, folder).collect()} if current_version(spark, folder) else {}


def bucket_folders(spark: SparkSession, table_dir: str) -> dict[int, str]:
    """Where each bucket that has rows lies; one entry per bucket, whatever the table's size."""
    return {bucket: folder for bucket, folder in _manifest(spark, table_dir).items() if folder}


def bucket_of(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def _bucket_count(rows: DataFrame, table_dir: str) -> int:
    """Buckets of the table, or those that it gets if ``rows`` are its first.

    A new table gets as many buckets as the session has shuffle partitions, and more if it starts with many rows: one
    task fills a bucket. An update of n rows rewrites n buckets at most, so a table that will grow large should be
    made with many.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return len(_manifest(rows.sparkSession, table_dir)) or max(partitions, -(-rows.count() // BUCKET_ROWS))


def _touched(rows: DataFrame, key: str, buckets: int) -> set[int]:
    return {r[0] for r in rows.select(bucket_of(key, buckets)).distinct().collect()}


def touched_buckets(rows: DataFrame, table_dir: str, key: str) -> set[int]:
    """Buckets of the table in which the keys of ``rows`` belong."""
    return _touched(rows, key, _bucket_count(rows, table_dir))


def read_buckets(spark: SparkSession, table_dir: str, schema: StructType | str, only: set[int] | None = None) -> DataFrame:
    """All rows of the table, or those of some buckets. A table that was never written is empty."""
    folders = [folder for bucket, folder in bucket_folders(spark, table_dir).items() if only is None or bucket in only]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def upsert(rows: DataFrame, table_dir: str, key: str, order: list[str]) -> None:
    """Add rows by ``key``; of rows with the same key, the one with the greatest ``order`` stays.

    The outcome is the same whatever the order or grouping of updates, and repeating one changes nothing.
    ``rows`` is read several times, so it should be a table or cheap to compute.
    """
    spark, target = rows.sparkSession, f"{table_dir.rstrip('/')}/{new_version()}"
    buckets = _bucket_count(rows, table_dir)
    touched = _touched(rows, key, buckets)
    if not touched:
        return
    # Whole rows move once, to the task of their bucket. There one sort serves both the choice of the latest and the write.
    placed = (read_buckets(spark, table_dir, rows.schema, touched).unionByName(rows)
              .withColumn("bucket", bucket_of(key, buckets)).repartition(len(touched), "bucket"))
    latest_per_key(placed, ["bucket", key], order).write.partitionBy("bucket").parquet(target)
    folders = _manifest(spark, table_dir) or dict.fromkeys(range(buckets), "")
    folders |= {b: f"{target}/bucket={b}" for b in touched}
    publish(spark.createDataFrame(sorted(folders.items()), "bucket int, folder string").coalesce(1),
            f"{table_dir.rstrip('/')}/{MANIFEST}")
