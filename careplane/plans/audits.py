"""Audits of loaded data: statuses, time texts, reference shapes and key tests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careplane.functions import json as J
from careplane.functions.references import reference_form, warehouse_patient_id
from careplane.plans.load import KEY_COLUMN, current_fields
from careplane.plans.staging import staged
from careplane.sources.landing import RESOURCE_TYPES

# The time field each audit reads per resource type.
TIME_FIELD = {"Patient": "birthDate", "Immunization": "occurrenceDateTime",
              "Observation": "effectiveDateTime", "DiagnosticReport": "effectiveDateTime"}

# Name of the staging relation of each resource type.
STAGING_NAME = {"Patient": "stg_patient", "Immunization": "stg_immunization",
                "Observation": "stg_observation", "DiagnosticReport": "stg_diagnostic_report"}


def _union(frames: list[DataFrame]) -> DataFrame:
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result


def statuses(current: DataFrame, resource_type: str) -> DataFrame:
    """Loaded resources of one type per status text (NULL when absent)."""
    return current.groupBy(F.lit(resource_type).alias("resource_type"),
                           "status") \
        .agg(F.count(F.lit(1)).alias("rows"))


def status_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loaded resources per type and status, exposing entered-in-error and not-done records."""
    return _union([statuses(current_fields(spark, base_dir, rtype, J.vstr("doc", "$.status").alias("status")), rtype)
                   for rtype in RESOURCE_TYPES])


def time_text_form(text: Column, missing: Column) -> Column:
    """Shape of a time text: missing, year, year_month, date, leap_second, utc, offset or other."""
    return (F.when(missing, F.lit("missing"))
            .when(text.rlike(r"^\d{4}$"), F.lit("year"))
            .when(text.rlike(r"^\d{4}-\d{2}$"), F.lit("year_month"))
            .when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.lit("date"))
            .when(text.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:60(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"),
                  F.lit("leap_second"))
            .when(text.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|\+00:00)$"), F.lit("utc"))
            .when(text.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?[+-]\d{2}:\d{2}$"), F.lit("offset"))
            .otherwise(F.lit("other")))


def time_text_profile(current: DataFrame, resource_type: str) -> DataFrame:
    """Per form of the time texts (``_text``, ``_missing``): rows and rows with fractional seconds."""
    fraction = F.coalesce(F.col("_text").rlike(r"T\d{2}:\d{2}:\d{2}\.\d+"), F.lit(False))
    return current.groupBy(F.lit(resource_type).alias("resource_type"),
                         time_text_form(F.col("_text"), F.col("_missing")).alias("form")) \
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(fraction).alias("with_fraction"))


def timestamp_text_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shapes of the time texts of all loaded resources (missing, partial, leap second, offsets)."""
    def texts(rtype: str) -> DataFrame:
        path = f"$.{TIME_FIELD[rtype]}"
        return current_fields(spark, base_dir, rtype, J.vstr("doc", path).alias("_text"),
                              J.is_missing_or_null("doc", path).alias("_missing"))

    return _union([time_text_profile(texts(rtype), rtype) for rtype in RESOURCE_TYPES])


def reference_forms(current_facts: DataFrame, patient_ids: DataFrame) -> DataFrame:
    """Per (type, reference form): rows, blank split ids, references without '/', unknown patients.

    Rows are first counted per (type, form, split id) so that a heavy patient
    is one row when it meets the patient table.
    """
    keyed = current_facts.select(
        "resource_type", reference_form(F.col("patient_reference")).alias("form"),
        warehouse_patient_id(F.col("patient_reference")).alias("patient_id"),
        (F.instr(F.col("patient_reference"), "/") == 0).alias("_no_slash"))
    grouped = keyed.groupBy("resource_type", "form", "patient_id", "_no_slash").agg(
        F.count(F.lit(1)).alias("_n"))
    known = patient_ids.select("patient_id", F.lit(True).alias("_known"))
    joined = grouped.join(known, "patient_id", "left")
    return joined.groupBy("resource_type", "form").agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.sum(F.when(F.col("patient_id") == "", F.col("_n")).otherwise(0)).cast("bigint").alias("blank_split_id"),
        F.sum(F.when(F.col("_no_slash"), F.col("_n")).otherwise(0)).cast("bigint").alias("no_slash"),
        F.sum(F.when(F.col("_known").isNull(), F.col("_n")).otherwise(0)).cast("bigint").alias("unknown_patient"))


def reference_form_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Patient-reference shapes per fact type and how both id rules treat them."""
    facts = _union([current_fields(spark, base_dir, rtype).select(F.lit(rtype).alias("resource_type"), "patient_reference")
                    for rtype in ("Immunization", "Observation", "DiagnosticReport")])
    patients = current_fields(spark, base_dir, "Patient").select(F.col("id").alias("patient_id"))
    return reference_forms(facts, patients)


def key_tests(stg: DataFrame, model: str, key: str) -> DataFrame:
    """not_null and unique tests of one key column: failures and passed, two rows."""
    per_key = stg.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    measured = per_key.agg(
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("not_null"),
        F.count_if(F.col(key).isNotNull() & (F.col("_n") > 1)).cast("bigint").alias("unique"))
    rows = measured.select(F.explode(F.array(
        F.struct(F.lit("not_null").alias("test"), F.col("not_null").alias("failures")),
        F.struct(F.lit("unique").alias("test"), F.col("unique").alias("failures")))).alias("t"))
    return rows.select(F.lit(model).alias("model"), F.lit(key).alias("column_name"), "t.test", "t.failures",
                       (F.col("t.failures") == 0).alias("passed"))


def model_key_tests(spark: SparkSession, base_dir: str) -> DataFrame:
    """The eight key tests of the staging relations (not_null and unique on each key)."""
    frames = []
    for rtype in RESOURCE_TYPES:
        key = KEY_COLUMN[rtype]
        frames.append(key_tests(staged(spark, base_dir, rtype).select(key), STAGING_NAME[rtype], key))
    return _union(frames)
