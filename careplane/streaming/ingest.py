"""Stream landed lines into the raw tables, surviving restarts.

Each resource type is a stream of its own. Its micro-batches go through the same merge as a batch load (see
:mod:`careplane.plans.merge`), so the raw tables equal a full load whatever the batch sizes. A batch that is replayed
after a failure changes nothing, and no state is kept outside the tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from careplane.plans.merge import kept_places, merge_lines
from careplane.session import job_dir, prepare
from careplane.sources.landing import LANDING_SCHEMA, LANDING_TABLES, RESOURCE_TYPES


def landing_stream(spark: SparkSession, base_dir: str, resource_type: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing table of one resource type as a stream of lines."""
    # One landing table may be one file, a folder, or several (<table>*.parquet) landed over time.
    prepare(spark)
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{base_dir.rstrip('/')}/{LANDING_TABLES[resource_type]}*.parquet").select(F.lit(resource_type).alias("resource_type"), "*")


def start_batches(lines: DataFrame, checkpoint_dir: str, each: Callable[[DataFrame], None]) -> StreamingQuery:
    """Start a stream that hands every micro-batch of the landed lines to ``each`` and then ends."""
    def run(batch: DataFrame, _: int) -> None:
        prepare(batch.sparkSession)
        each(batch)

    return lines.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()


def streaming_raw_ingest(spark: SparkSession, base_dir: str, state_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest the landed lines as streams; return (resource_type, id, line_id, exported_at)."""
    folder = state_dir or job_dir(spark, "stream_raw", base_dir)
    running = [start_batches(landing_stream(spark, base_dir, rtype, max_files_per_trigger), f"{folder}/checkpoints/{rtype}",
                             lambda batch, rtype=rtype: merge_lines(batch, rtype, folder)) for rtype in RESOURCE_TYPES]
    for query in running:
        query.awaitTermination()
    return kept_places(spark, folder)
