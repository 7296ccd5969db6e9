"""Publishing tables so that a failed refresh never leaves a reader empty-handed.

A Parquet overwrite deletes the old files before the new ones exist; if the
job dies in between, readers find nothing. Instead every refresh writes a new
version folder, and only after that write succeeds records the version in a
small commit log next to it. Readers take the newest committed version, so a
failed run leaves the previous table readable and a rerun simply publishes a
fresh copy.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

COMMITS = "_commits"


def new_version() -> str:
    """A version name that sorts by creation time and never repeats."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"v{stamp}-{uuid.uuid4().hex[:8]}"


def publish(df: DataFrame, table_dir: str, fmt: str = "parquet",
            partition_by: list[str] | None = None, prefix: str | None = None) -> str:
    """Write ``df`` as a new version of the table at ``table_dir``; return the version folder.

    Every call writes a folder that did not exist before, so nothing is ever
    overwritten or deleted. ``prefix`` starts the version name (for example a
    stream's batch id) so that versions sort by it; a unique suffix follows.
    """
    spark = df.sparkSession
    version = f"{prefix}-{uuid.uuid4().hex[:8]}" if prefix else new_version()
    target = f"{table_dir.rstrip('/')}/{version}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.format(fmt).save(target)
    marker = spark.createDataFrame([(version,)], "version string")
    marker.coalesce(1).write.mode("errorifexists").text(f"{table_dir.rstrip('/')}/{COMMITS}/{version}")
    return target


def is_committed(spark: SparkSession, table_dir: str, prefix: str) -> bool:
    """Whether a version whose name starts with ``prefix`` has been committed."""
    return any(name.startswith(f"{prefix}-") for name in committed_versions(spark, table_dir))


def _commit_log(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The commit markers of a table, or None if nothing was ever committed.

    Any other failure to read them is raised: a table that cannot be read is not an empty one.
    """
    try:
        return spark.read.text(f"{table_dir.rstrip('/')}/{COMMITS}/*")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def committed_versions(spark: SparkSession, table_dir: str) -> set[str]:
    """Names of the committed versions of a table (one small marker file each)."""
    commits = _commit_log(spark, table_dir)
    return {row["value"] for row in commits.collect()} if commits is not None else set()


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    """Newest committed version of a published table, or None if none is committed."""
    commits = _commit_log(spark, table_dir)
    return commits.agg(F.max("value").alias("v")).first()["v"] if commits is not None else None


def read_published(spark: SparkSession, table_dir: str, fmt: str = "parquet") -> DataFrame:
    """The newest committed version of a published table."""
    version = current_version(spark, table_dir)
    if version is None:
        raise FileNotFoundError(f"no committed version under {table_dir}")
    return spark.read.format(fmt).load(f"{table_dir.rstrip('/')}/{version}")


def read_all_versions(spark: SparkSession, table_dir: str, schema: StructType | str) -> DataFrame:
    """The rows of all committed versions: a table to which every run adds its own rows."""
    folders = [f"{table_dir.rstrip('/')}/{version}" for version in sorted(committed_versions(spark, table_dir))]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def write_ndjson(df: DataFrame, folder: str, line_column: str = "line",
                 partition_by: str | None = None) -> None:
    """Write one text line per row (UTF-8 NDJSON), optionally one folder per value of a column."""
    columns = [line_column] + ([partition_by] if partition_by else [])
    writer = df.select(*columns).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.text(folder)


def read_ndjson(spark: SparkSession, folder: str) -> DataFrame:
    """The lines that :func:`write_ndjson` wrote, with the column it partitioned by."""
    return spark.read.option("lineSep", "\n").text(folder).withColumnRenamed("value", "line")
