"""Classify landed lines: blank, invalid, not an object, id-less, or ok.

Every later job starts here. The status is the first that applies:

* ``blank``      empty after removing white space (tabs included);
* ``invalid``    not exactly one JSON value (truncated, two objects on a line);
* ``not_object`` one JSON value that is not an object (``null``, ``[1]``, ``3``);
* ``no_id``      an object whose ``id`` is missing, null, not a string or ``''``;
* ``ok``         everything else, whatever its ``resourceType``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careplane.functions import json as J
from careplane.sources.landing import RESOURCE_TYPES, all_landed_lines, landed_lines

# Member of each resource type that holds the patient reference object.
SUBJECT_MEMBER: dict[str, str] = {
    "Immunization": "patient",
    "Observation": "subject",
    "DiagnosticReport": "subject",
}


def classify(lines: DataFrame) -> DataFrame:
    """Add ``text`` (trimmed line), ``doc`` (parsed object), ``status`` and ``doc_id``.

    ``doc`` is parsed once, only for lines that hold one JSON object.
    """
    staged = lines.withColumn("text", J.trimmed("line")).drop("line")
    staged = staged.withColumn("_blank", F.col("text") == "")
    staged = staged.withColumn(
        "_single", F.when(~F.col("_blank"), J.is_single_json_value("text")))
    staged = staged.withColumn("_object", F.col("_single") & F.col("text").startswith("{"))
    staged = staged.withColumn("doc", F.when(F.col("_object"), J.parsed("text")))
    id_type = J.variant_type("doc", "$.id")
    id_text = F.try_variant_get(F.col("doc"), "$.id", "string")
    good_id = (id_type == "STRING") & (id_text != "")
    status = (
        F.when(F.col("_blank"), F.lit(J.STATUS_BLANK))
        .when(~F.col("_single"), F.lit(J.STATUS_INVALID))
        .when(~F.col("_object"), F.lit(J.STATUS_NOT_OBJECT))
        .when(F.col("doc").isNull(), F.lit(J.STATUS_INVALID))
        .when(F.coalesce(good_id, F.lit(False)), F.lit(J.STATUS_OK))
        .otherwise(F.lit(J.STATUS_NO_ID))
    )
    staged = staged.withColumn("status", status)
    staged = staged.withColumn(
        "doc_id", F.when(F.col("status") == J.STATUS_OK, id_text))
    return evaluated_once(staged.drop("_blank", "_single", "_object"))


def evaluated_once(df: DataFrame) -> DataFrame:
    """The same rows, with their computed columns fixed as outputs of a one-row generator.

    The optimizer pushes filters below projections by copying the filtered
    column's expression into the filter. For the JSON parse behind ``status``
    and ``doc`` that would parse every line again for each copy. A filter on
    a generator's outputs cannot move below the generator, so the parse runs
    once per line.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def with_reference(classified: DataFrame, resource_type: str) -> DataFrame:
    """Add ``patient_reference`` (string reference text or NULL) and ``reference_kind``.

    ``reference_kind`` is ``string`` when the reference is a JSON string,
    ``no_field`` when the patient/subject member is absent or null, and
    ``no_reference`` otherwise (e.g. an object with only a display).
    Patients have no reference: their kind is always ``string``.
    """
    if "reference_kind" in classified.columns:
        return classified
    member = SUBJECT_MEMBER.get(resource_type)
    if member is None:
        return classified.withColumn("patient_reference", F.lit(None).cast("string")) \
            .withColumn("reference_kind", F.lit("string"))
    doc = "doc"
    reference = J.vstr(doc, f"$.{member}.reference")
    kind = (F.when(reference.isNotNull(), F.lit("string"))
            .when(J.is_missing_or_null(doc, f"$.{member}"), F.lit("no_field"))
            .otherwise(F.lit("no_reference")))
    return classified.withColumn("patient_reference", reference).withColumn("reference_kind", kind)


def classified_lines(spark: SparkSession, base_dir: str, resource_type: str) -> DataFrame:
    """Classified landed lines of one resource type."""
    return classify(landed_lines(spark, base_dir, resource_type))


def ndjson_line_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per landed line of the four exports with its status and id.

    Used to find and quarantine bad lines; repeated lines are each listed.
    """
    lines = classify(all_landed_lines(spark, base_dir, RESOURCE_TYPES))
    return lines.select("resource_type", "line_id", "export_id", "file_name", "line_no",
                        "status", "doc_id")
