"""Aggregates kept current as observation and immunization lines stream in.

Each job streams lines into a log of narrow contributions: the few values of a line that the aggregate needs,
with the line's place. The log is a plain file sink, so it holds every line exactly once across restarts and the
stream keeps no state. An aggregate reads the latest contribution per resource, so superseded versions never
count, and a line that is months late simply updates its day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careplane.functions import json as J
from careplane.functions.codes import INFLUENZA_CODES, INFLUENZA_TERM, VITAL_SIGNS_CATEGORY, is_influenza
from careplane.functions.references import warehouse_patient_id
from careplane.functions.times import iso_instant, utc_date
from careplane.operators.latest import latest_per_key
from careplane.plans.lines import classify
from careplane.plans.load import FIRST_CATEGORY, kept_lines
from careplane.session import job_dir
from careplane.sources.sinks import publish, read_published
from careplane.streaming.ingest import landing_stream


def current_contributions(lines: DataFrame, resource_type: str, state_dir: str, **values: Column) -> DataFrame:
    """Stream landed lines into the log in ``state_dir``; return id, patient_id and ``values`` of every current resource.

    ``values`` are read from the parsed ``doc`` of each line that a load would keep.
    """
    kept = kept_lines(classify(lines), resource_type).select(
        F.col("doc_id").alias("id"), warehouse_patient_id(F.col("patient_reference")).alias("patient_id"),
        *[value.alias(name) for name, value in values.items()], "exported_at", "line_id")
    log = f"{state_dir}/contributions"
    kept.writeStream.format("parquet").option("path", log).option("checkpointLocation", f"{state_dir}/checkpoint") \
        .trigger(availableNow=True).start().awaitTermination()
    return latest_per_key(lines.sparkSession.read.schema(kept.schema).parquet(log), ["id"], ["exported_at", "line_id"])


def streaming_vital_sign_counts(spark: SparkSession, base_dir: str, state_dir: str | None = None,
                                max_files_per_trigger: int | None = None,
                                category: str = VITAL_SIGNS_CATEGORY) -> DataFrame:
    """Per patient id (known or not), vital-sign observations among current versions."""
    folder = state_dir or job_dir(spark, "stream_vital_counts", base_dir)
    lines = landing_stream(spark, base_dir, "Observation", max_files_per_trigger)
    current = current_contributions(lines, "Observation", folder, category=J.vstr("doc", FIRST_CATEGORY))
    publish(current.where(F.col("category") == category).groupBy("patient_id").agg(F.count("*").alias("vital_signs")), f"{folder}/counts")
    return read_published(spark, f"{folder}/counts")


def streaming_daily_observation_counts(spark: SparkSession, base_dir: str, state_dir: str | None = None,
                                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Per UTC day and first category, current observations with a time; late lines included."""
    lines = landing_stream(spark, base_dir, "Observation", max_files_per_trigger)
    current = current_contributions(lines, "Observation", state_dir or job_dir(spark, "stream_daily_counts", base_dir),
                                    category=J.vstr("doc", FIRST_CATEGORY), time=J.vstr("doc", "$.effectiveDateTime"))
    return (current.where("time is not null").groupBy(utc_date(iso_instant("time", "effectiveDateTime")).alias("day"), "category")
            .agg(F.count("*").alias("observations")))


def streaming_influenza_cohort(spark: SparkSession, base_dir: str, state_dir: str | None = None,
                               max_files_per_trigger: int | None = None,
                               codes: Sequence[str] = INFLUENZA_CODES, term: str = INFLUENZA_TERM) -> DataFrame:
    """Influenza-vaccinated patient ids among current versions, with their first dated dose."""
    lines = landing_stream(spark, base_dir, "Immunization", max_files_per_trigger)
    influenza = is_influenza(J.vstr("doc", "$.vaccineCode.coding[0].display"), J.vstr("doc", "$.vaccineCode.coding[0].code"), codes, term)
    current = current_contributions(lines, "Immunization", state_dir or job_dir(spark, "stream_flu_cohort", base_dir),
                                    influenza=influenza, time=J.vstr("doc", "$.occurrenceDateTime"))
    return (current.where("influenza").groupBy("patient_id")
            .agg(F.min(iso_instant("time", "occurrenceDateTime")).alias("first_flu_at")))
