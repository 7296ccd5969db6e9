"""Incremental loads: merge new lines into raw tables that hold the current documents.

There is one raw table per resource type, in buckets of its resource ids (see
:mod:`careplane.sources.buckets`), so a merge rewrites only the buckets of the ids it brings. A line replaces the
stored document only when its (exported_at, line_id) is greater. That makes the merge order-free: any batching of
the exports, and applying one twice, ends in the same tables as a full load. Batch merges and streams share the
tables. Invalid lines of all runs stay in a quarantine table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careplane.plans.lines import classify
from careplane.plans.load import KEY_COLUMN, RAW_TABLE, kept_lines, quarantine, raw_table
from careplane.session import job_dir, work_dir
from careplane.sources.buckets import read_buckets, upsert
from careplane.sources.landing import RESOURCE_TYPES, landed_lines
from careplane.sources.sinks import publish, read_all_versions

APPLIED = "applied_exports"
APPLIED_SCHEMA = "resource_type string, export_id string, last_line_id bigint"
QUARANTINE = "quarantine"
QUARANTINE_SCHEMA = ("resource_type string, export_id string, file_name string, line_no int, line_id bigint, "
                     "reason string, line string")
ORDER = ["exported_at", "line_id"]


def raw_schema(resource_type: str) -> str:
    """Columns of a merged raw table: those of the loaded one, and the place of the kept line."""
    fact = {"Patient": "", "Immunization": "patient_reference string, ", "DiagnosticReport": "patient_reference string, code string, ",
            "Observation": "patient_reference string, category string, code string, "}
    return f"{KEY_COLUMN[resource_type]} string, {fact[resource_type]}resource string, line_id bigint, exported_at timestamp"


def merge_lines(lines: DataFrame, resource_type: str, state_dir: str) -> None:
    """Merge landed lines of one resource type into its raw table, and quarantine the invalid ones."""
    spark, key = lines.sparkSession, KEY_COLUMN[resource_type]
    work_dir(spark)
    classified = classify(lines)
    kept = kept_lines(classified, resource_type).withColumnsRenamed({"doc_id": "id", "text": "resource"})
    # The new documents are written once: the merge reads them to find their buckets and again to fill them.
    new = raw_table(kept, resource_type, keep=("line_id", "exported_at")).checkpoint()
    upsert(new, f"{state_dir}/{RAW_TABLE[resource_type]}", key, ORDER)
    invalid = quarantine(classified).checkpoint()
    if not invalid.isEmpty():
        publish(invalid, f"{state_dir}/{QUARANTINE}")


def merged_raw_table(spark: SparkSession, state_dir: str, resource_type: str) -> DataFrame:
    """The merged raw table of one resource type."""
    return read_buckets(spark, f"{state_dir}/{RAW_TABLE[resource_type]}", raw_schema(resource_type))


def quarantined_lines(spark: SparkSession, state_dir: str) -> DataFrame:
    """Invalid lines of all merges. A merge that was repeated after a failure may have written some twice."""
    return read_all_versions(spark, f"{state_dir}/{QUARANTINE}", QUARANTINE_SCHEMA).distinct()


def kept_places(spark: SparkSession, state_dir: str) -> DataFrame:
    """resource_type, id, line_id and exported_at of every document in the merged raw tables."""
    return reduce(DataFrame.unionByName, (
        merged_raw_table(spark, state_dir, rtype).select(F.lit(rtype).alias("resource_type"), F.col(KEY_COLUMN[rtype]).alias("id"),
                                                         "line_id", "exported_at") for rtype in RESOURCE_TYPES))


def apply_exports(spark: SparkSession, base_dir: str, state_dir: str, export_ids: Sequence[str] | None = None) -> DataFrame:
    """Merge the given exports (default: all landed ones) into the raw tables in ``state_dir``.

    Lines up to the last one applied of their export and type are skipped, so re-applying an export reads no
    documents, and lines of it that land later are merged. Returns the place of every kept document.
    """
    applied = read_all_versions(spark, f"{state_dir}/{APPLIED}", APPLIED_SCHEMA)
    last = applied.groupBy("resource_type", "export_id").agg(F.max("last_line_id").alias("last_line_id"))
    for rtype in RESOURCE_TYPES:
        lines = landed_lines(spark, base_dir, rtype)
        if export_ids is not None:
            lines = lines.where(F.col("export_id").isin(list(export_ids)))
        # One row per export is small enough for every task, so no export's lines have to meet in one.
        new = (lines.join(F.broadcast(last), ["resource_type", "export_id"], "left")
               .where("last_line_id is null or line_id > last_line_id").drop("last_line_id"))
        reached = new.groupBy("resource_type", "export_id").agg(F.max("line_id").alias("last_line_id")).collect()
        if reached:  # one row per export
            merge_lines(new, rtype, state_dir)
            publish(spark.createDataFrame(reached, APPLIED_SCHEMA).coalesce(1), f"{state_dir}/{APPLIED}")
    return kept_places(spark, state_dir)


def incremental_export_merge(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Merge every landed export that is not yet in the raw tables; return the place of every kept document."""
    return apply_exports(spark, base_dir, state_dir or job_dir(spark, "incremental", base_dir))
