"""Load landed export lines into raw tables keyed by resource id.

A raw table keeps one row per resource id: the version landed last (greatest
``exported_at``, then ``line_id``), with its whole document text and a few
promoted columns so later filters need not open the document. Lines that are
blank or not exactly one JSON object are quarantined, objects without a
usable id are dropped, and facts (not patients) whose patient reference is
not a string are dropped and reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careplane.functions import json as J
from careplane.operators.latest import latest_per_key
from careplane.plans.lines import SUBJECT_MEMBER, classify, evaluated_once, with_reference
from careplane.sources.landing import landed_lines

# Key column of each raw table.
KEY_COLUMN: dict[str, str] = {
    "Patient": "patient_id",
    "Immunization": "immunization_id",
    "Observation": "observation_id",
    "DiagnosticReport": "diagnostic_report_id",
}

# Name of the raw table of each resource type.
RAW_TABLE: dict[str, str] = {
    "Patient": "raw_patient",
    "Immunization": "raw_immunization",
    "Observation": "raw_observation",
    "DiagnosticReport": "raw_diagnostic_report",
}

FIRST_CODE = "$.code.coding[0].code"
FIRST_CATEGORY = "$.category[0].coding[0].code"


def kept_lines(classified: DataFrame, resource_type: str) -> DataFrame:
    """Ok lines that the load keeps before de-duplication (facts need a string reference)."""
    ok = with_reference(classified.where(F.col("status") == J.STATUS_OK), resource_type)
    if resource_type in SUBJECT_MEMBER:
        ok = ok.where(F.col("reference_kind") == "string")
    return ok


def current_versions(classified: DataFrame, resource_type: str) -> DataFrame:
    """One row per id: id, patient_reference, resource text, line_id, exported_at, export_id.

    The document is not carried through the shuffle; consumers re-parse the
    winning text, which is cheaper than moving both text and parsed form.
    """
    kept = kept_lines(classified, resource_type).select(
        F.col("doc_id").alias("id"), "patient_reference", F.col("text").alias("resource"),
        "line_id", "exported_at", "export_id")
    return latest_per_key(kept, ["id"], ["exported_at", "line_id"])


def loaded(spark: SparkSession, base_dir: str, resource_type: str) -> DataFrame:
    """Current version of every loaded resource of one type, with its parsed ``doc``."""
    current = current_versions(classify(landed_lines(spark, base_dir, resource_type)), resource_type)
    return evaluated_once(current.withColumn("doc", J.parsed("resource")))


def kept_fields(lines: DataFrame, resource_type: str, *fields: Column | str) -> DataFrame:
    """id, patient_reference, ``fields``, exported_at and line_id of every landed line that a load keeps.

    Fields are read from the one parse (``doc``) of each line, or are ``resource``, the document's text.
    """
    kept = kept_lines(classify(lines), resource_type)
    return kept.withColumnsRenamed({"doc_id": "id", "text": "resource"}).select(
        "id", "patient_reference", *fields, "exported_at", "line_id")


def current_fields(spark: SparkSession, base_dir: str, resource_type: str, *fields: Column | str) -> DataFrame:
    """id, patient_reference and ``fields`` of the current version of every loaded resource.

    Only the fields are shuffled to find the current version, so analyses of a few short fields
    never move or sort whole documents.
    """
    rows = kept_fields(landed_lines(spark, base_dir, resource_type), resource_type, *fields)
    return latest_per_key(rows, ["id"], ["exported_at", "line_id"]).drop("exported_at", "line_id")


def raw_table(current: DataFrame, resource_type: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Shape a frame of current versions (with ``doc``) as the raw table of its type.

    ``keep`` names extra columns to carry, such as ``line_id`` and ``exported_at``.
    """
    key = F.col("id").alias(KEY_COLUMN[resource_type])
    doc = "doc"
    if resource_type == "Patient":
        columns = [key, "resource"]
    elif resource_type == "Observation":
        columns = [key, "patient_reference", J.vstr(doc, FIRST_CATEGORY).alias("category"),
                   J.vstr(doc, FIRST_CODE).alias("code"), "resource"]
    elif resource_type == "DiagnosticReport":
        columns = [key, "patient_reference", J.vstr(doc, FIRST_CODE).alias("code"), "resource"]
    else:
        columns = [key, "patient_reference", "resource"]
    return current.select(*columns, *keep)


def quarantine(classified: DataFrame) -> DataFrame:
    """Lines a load refuses, with file, line number and reason."""
    return classified.where(F.col("status").isin(J.STATUS_INVALID, J.STATUS_NOT_OBJECT)).select(
        "resource_type", "export_id", "file_name", "line_no", "line_id",
        F.col("status").alias("reason"), F.col("text").alias("line"))


def rejected_lines(classified: DataFrame, resource_type: str) -> DataFrame:
    """Every line a load does not keep, with its reason: blank, invalid, not_object, no_id,
    no_field or no_reference. Invalid and non-object lines carry their text for quarantine."""
    with_ref = with_reference(classified, resource_type)
    reason = (F.when(F.col("status") != J.STATUS_OK, F.col("status"))
              .when(F.col("reference_kind") != "string", F.col("reference_kind")))
    quarantined = F.col("status").isin(J.STATUS_INVALID, J.STATUS_NOT_OBJECT)
    return with_ref.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "resource_type", "export_id", "file_name", "line_no", "line_id", "reason",
        F.when(F.col("status") == J.STATUS_NO_ID, F.lit(None).cast("string")).otherwise(F.col("doc_id"))
        .alias("doc_id"),
        F.when(quarantined, F.col("text")).alias("line"))
