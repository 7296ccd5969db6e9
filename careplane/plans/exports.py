"""Export-level bookkeeping: repeated ids, missing references, file reconciliation,
run summaries, late arrivals and version history.

Most of these read only landing metadata (export, file, line number, time),
so Parquet column pruning keeps the document text out of the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careplane.functions import json as J
from careplane.functions.times import iso_instant
from careplane.plans.lines import classify, with_reference
from careplane.session import job_dir, work_dir
from careplane.sources.buckets import read_buckets, upsert
from careplane.sources.landing import RESOURCE_TYPES, all_landed_lines, export_log, landed_lines
from careplane.sources.sinks import publish, read_all_versions

FACT_TIME_FIELD = {"Immunization": "occurrenceDateTime", "Observation": "effectiveDateTime",
                   "DiagnosticReport": "effectiveDateTime"}


def ok_lines(spark: SparkSession, base_dir: str, resource_types=RESOURCE_TYPES) -> DataFrame:
    """Classified 'ok' lines of several types, one relation."""
    return classify(all_landed_lines(spark, base_dir, resource_types)).where(F.col("status") == J.STATUS_OK)


def repeated_ids(ok: DataFrame) -> DataFrame:
    """(type, id) on two or more ok lines: lines, distinct texts, exports, time range, kept line.

    Texts are compared through a SHA-256 digest so the distinct count never
    moves whole documents through the shuffle.
    """
    keyed = ok.select("resource_type", F.col("doc_id").alias("id"), "export_id", "exported_at", "line_id",
                      F.sha2(F.col("text"), 256).alias("_digest"))
    grouped = keyed.groupBy("resource_type", "id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("_digest").alias("distinct_texts"),
        F.count_distinct("export_id").alias("exports"),
        F.min("exported_at").alias("first_exported_at"), F.max("exported_at").alias("last_exported_at"),
        F.max_by("line_id", F.struct("exported_at", "line_id")).alias("kept_line_id"))
    return grouped.where(F.col("lines") >= 2)


def duplicate_resource_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resource ids landed more than once: exact re-sends versus new versions."""
    return repeated_ids(ok_lines(spark, base_dir))


def lines_without_reference(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ok fact lines whose patient reference is not a string: no_field or no_reference."""
    frames = []
    for rtype in ("Immunization", "Observation", "DiagnosticReport"):
        classified = classify(landed_lines(spark, base_dir, rtype)).where(F.col("status") == J.STATUS_OK)
        frames.append(with_reference(classified, rtype).where(F.col("reference_kind") != "string").select(
            "resource_type", "line_id", F.col("doc_id").alias("id"), F.col("reference_kind").alias("reason")))
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def missing_patient_reference(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ok fact lines the loads drop because the patient reference is not a string."""
    return lines_without_reference(spark, base_dir)


def _file_claims(log: DataFrame) -> DataFrame:
    detail = F.try_parse_json(F.col("detail"))
    claims = log.where(F.col("event_id") == "file_complete").select(
        "export_id", F.try_variant_get(detail, "$.file", "string").alias("file_name"),
        F.try_variant_get(detail, "$.count", "bigint").alias("count"))
    return claims.groupBy("export_id", "file_name").agg(F.max("count").alias("claimed_count"))


def reconcile_files(landed: DataFrame, log: DataFrame) -> DataFrame:
    """Claimed line counts of each file against the distinct line numbers that landed."""
    arrived = landed.groupBy("export_id", "file_name").agg(
        F.count_distinct("line_no").alias("landed_lines"), F.count(F.lit(1)).alias("landed_rows"))
    joined = _file_claims(log).join(arrived, ["export_id", "file_name"], "full_outer")
    status = (F.when(F.col("landed_lines").isNull(), F.lit("missing_file"))
              .when(F.col("claimed_count").isNull(), F.lit("unlisted"))
              .when(F.col("claimed_count") == F.col("landed_lines"), F.lit("match"))
              .otherwise(F.lit("mismatch")))
    return joined.select("export_id", "file_name", "claimed_count", "landed_lines", "landed_rows",
                         status.alias("status"))


def export_file_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exporter-claimed line counts per file against the lines that landed."""
    return reconcile_files(all_landed_lines(spark, base_dir), export_log(spark, base_dir))


def run_summary(landed: DataFrame, log: DataFrame) -> DataFrame:
    """Per export run: kickoff and completion times, delta flag, files, lines, errors."""
    detail = F.try_parse_json(F.col("detail"))
    url = F.try_variant_get(detail, "$.exportUrl", "string")
    events = log.groupBy("export_id").agg(
        F.min(F.when(F.col("event_id") == "kickoff", F.col("logged_at"))).alias("kickoff_at"),
        F.max(F.when(F.col("event_id") == "export_complete", F.col("logged_at"))).alias("completed_at"),
        F.min_by(F.when(F.col("event_id") == "kickoff", F.coalesce(url, F.lit(""))),
                 F.when(F.col("event_id") == "kickoff", F.struct("logged_at", "log_id"))).alias("_kickoff_url"),
        F.count_if(F.col("event_id") == "error").alias("errors"))
    arrived = landed.groupBy("export_id").agg(
        F.count_distinct("file_name").alias("files"), F.count(F.lit(1)).alias("lines"),
        F.max("exported_at").alias("exported_at"))
    joined = events.join(arrived, "export_id", "full_outer")
    return joined.select(
        "export_id", "kickoff_at", "completed_at",
        F.when(F.col("kickoff_at").isNotNull(), F.col("_kickoff_url").contains("_since=")).alias("is_delta"),
        F.coalesce(F.col("files"), F.lit(0)).cast("bigint").alias("files"),
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.col("errors"), F.lit(0)).cast("bigint").alias("errors"),
        "exported_at")


def export_run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per export run: timing, delta flag, files, landed lines and error events."""
    return run_summary(all_landed_lines(spark, base_dir), export_log(spark, base_dir))


def export_order(landed: DataFrame) -> DataFrame:
    """One row per export with its time and the previous export's time.

    The window runs over the distinct exports only (one row each), not lines.
    """
    exports = landed.groupBy("export_id").agg(F.max("exported_at").alias("exported_at"))
    previous = F.lag("exported_at").over(Window.orderBy("exported_at", "export_id"))
    return exports.select("export_id", "exported_at", previous.alias("previous_exported_at"))


def late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per fact type and export: ok lines, dated lines, late lines and the largest lag in days."""
    fact_types = ("Immunization", "Observation", "DiagnosticReport")
    frames = []
    for rtype in fact_types:
        classified = classify(landed_lines(spark, base_dir, rtype)).where(F.col("status") == J.STATUS_OK)
        texts = classified.select("resource_type", "export_id", "exported_at",
                                  J.vstr("doc", f"$.{FACT_TIME_FIELD[rtype]}").alias("_time_text"))
        frames.append(texts.select("resource_type", "export_id", "exported_at",
                                   iso_instant("_time_text").alias("clinical_at")))
    facts = frames[0].unionByName(frames[1]).unionByName(frames[2])
    # One row per export run: bounded by the export schedule, not by the data.
    order = F.broadcast(export_order(all_landed_lines(spark, base_dir, fact_types))
                        .select("export_id", "previous_exported_at"))
    joined = facts.join(order, "export_id", "left")
    lag_days = F.floor((F.unix_micros("exported_at") - F.unix_micros("clinical_at")) / F.lit(86_400_000_000))
    return joined.groupBy("resource_type", "export_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("clinical_at").isNotNull()).alias("dated"),
        F.count_if(F.col("clinical_at") < F.col("previous_exported_at")).alias("late"),
        F.max(lag_days).cast("bigint").alias("max_lag_days"))


def late_arrival_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per fact type and export, lines dated before the previous export was taken."""
    return late_arrivals(spark, base_dir)


VERSION_SCHEMA = ("key string, resource_type string, id string, version_no int, line_id bigint, valid_from timestamp, "
                  "valid_to timestamp, version_id string, last_updated timestamp, digest string")


def ordered_versions(ok: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Versions of every resource: runs of equal text in (exported_at, line_id) order, in VERSION_SCHEMA.

    Each version keeps its first line, a validity period that ends where the next version starts, and the
    meta.versionId / meta.lastUpdated it carries. ``current`` gives versions known so far, which the lines continue.
    """
    # Texts compare by digest, so the windows sort short rows.
    rows = ok.select(
        F.concat_ws("/", "resource_type", "doc_id").alias("key"), "resource_type", F.col("doc_id").alias("id"), F.lit(None).cast("int").alias("version_no"),
        "line_id", F.col("exported_at").alias("valid_from"), J.vtext("doc", "$.meta.versionId").alias("version_id"),
        iso_instant(J.vstr("doc", "$.meta.lastUpdated"), "meta.lastUpdated").alias("last_updated"), F.sha2("text", 256).alias("digest"))
    if current is not None:
        place = F.struct("valid_from", "line_id")
        known = current.select("key", place.alias("reached"))
        # Lines that a version holds already, after a run that failed half-way, do not count again.
        rows = rows.join(known, "key", "left").where(F.col("reached").isNull() | (place > F.col("reached"))).drop("reached")
        rows = rows.unionByName(current.join(rows, "key", "left_semi").drop("valid_to"))
    in_order = Window.partitionBy("key").orderBy("valid_from", "line_id")
    begun = rows.withColumn("before", F.lag("digest").over(in_order)).where("before is null or before <> digest").drop("before")
    number = F.coalesce(F.first("version_no").over(in_order), F.lit(1)) + F.row_number().over(in_order) - 1
    return begun.withColumn("number", number).withColumn("valid_to", F.lead("valid_from").over(in_order)).drop("version_no").select(
        "key", "resource_type", "id", F.col("number").cast("int").alias("version_no"), "line_id", "valid_from", "valid_to", "version_id",
        "last_updated", "digest")


def version_history(ok: DataFrame) -> DataFrame:
    """The versions of all resources in ok lines, with their validity periods."""
    return _published_versions(ordered_versions(ok))


def _published_versions(versions: DataFrame) -> DataFrame:
    return versions.select("resource_type", "id", "version_no", "line_id", "valid_from", "valid_to",
                           F.col("valid_to").isNull().alias("is_current"), "version_id", "last_updated")


def resource_version_history(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Merge exports later than the last one applied into the written history; return every version.

    Current versions lie in buckets of their resources. A version that a new export replaces is added to the closed
    ones, which are never read or written again. Running again without new exports changes nothing.
    """
    folder = state_dir or job_dir(spark, "version_history", base_dir)
    work_dir(spark)
    last = read_all_versions(spark, f"{folder}/applied", "at timestamp").agg(F.max("at")).first()[0]
    landed = all_landed_lines(spark, base_dir)
    landed = landed if last is None else landed.where(F.col("exported_at") > F.lit(last))
    reached = landed.agg(F.max("exported_at").alias("at")).checkpoint()
    if reached.first()[0] is not None:
        ok = classify(landed).where(F.col("status") == J.STATUS_OK)
        current = None if last is None else read_buckets(spark, f"{folder}/current", VERSION_SCHEMA)
        versions = ordered_versions(ok, current).checkpoint()
        publish(versions.where("valid_to is not null"), f"{folder}/closed")
        upsert(versions.where("valid_to is null"), f"{folder}/current", "key", ["version_no"])
        publish(reached, f"{folder}/applied")
    # A run that was repeated after a failure may have written its closed versions twice.
    closed = read_all_versions(spark, f"{folder}/closed", VERSION_SCHEMA).distinct()
    return _published_versions(closed.unionByName(read_buckets(spark, f"{folder}/current", VERSION_SCHEMA)))


def error_events(landed: DataFrame, log: DataFrame) -> DataFrame:
    """Each exporter error event with its message and what its export run still landed.

    Error events appear in runs that complete anyway; this shows, per error,
    whether the run completed and how many files and lines landed from it.
    """
    detail = F.try_parse_json(F.col("detail"))
    errors = log.where(F.col("event_id") == "error").select(
        "export_id", "log_id", "logged_at",
        F.try_variant_get(detail, "$.severity", "string").alias("severity"),
        F.try_variant_get(detail, "$.message", "string").alias("message"))
    completed = log.groupBy("export_id").agg(
        F.bool_or(F.col("event_id") == "export_complete").alias("completed"))
    arrived = landed.groupBy("export_id").agg(
        F.count_distinct("file_name").alias("files"), F.count(F.lit(1)).alias("lines"))
    joined = errors.join(completed, "export_id", "left").join(arrived, "export_id", "left")
    return joined.select(
        "export_id", "log_id", "logged_at", "severity", "message",
        F.coalesce(F.col("completed"), F.lit(False)).alias("completed"),
        F.coalesce(F.col("files"), F.lit(0)).cast("bigint").alias("files"),
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"))


def export_error_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exporter error events with the outcome of their export run."""
    return error_events(all_landed_lines(spark, base_dir), export_log(spark, base_dir))
