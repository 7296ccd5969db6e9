"""Flatten loaded resources into one typed row each (the staging relations).

Only the first coding and the first category are read. Texts are taken from the
documents first; the times among them become UTC instants afterwards, on current
versions alone. A bad time text there fails the job; in a replaced version it does no harm.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careplane.functions import json as J
from careplane.functions.references import warehouse_patient_id
from careplane.functions.times import iso_date, iso_instant
from careplane.plans.lines import evaluated_once
from careplane.plans.load import FIRST_CATEGORY, FIRST_CODE, KEY_COLUMN, current_fields

# Fields of each staging relation: column name and place in the document.
FIELDS: dict[str, dict[str, str]] = {
    "Patient": {
        "gender": "$.gender",
        "birth_date": "$.birthDate",
        "deceased_at": "$.deceasedDateTime",
        "family_name": "$.name[0].family",
        "given_name": "$.name[0].given[0]",
    },
    "Immunization": {
        "status": "$.status",
        "occurrence_at": "$.occurrenceDateTime",
        "cvx_system": "$.vaccineCode.coding[0].system",
        "cvx_code": "$.vaccineCode.coding[0].code",
        "vaccine_display": "$.vaccineCode.coding[0].display",
    },
    "Observation": {
        "category": FIRST_CATEGORY,
        "code": FIRST_CODE,
        "status": "$.status",
        "effective_at": "$.effectiveDateTime",
    },
    "DiagnosticReport": {
        "code": FIRST_CODE,
        "status": "$.status",
        "effective_at": "$.effectiveDateTime",
    },
}

# How the text of a field becomes its value; all other fields stay text.
CONVERSIONS = {"birth_date": iso_date, "deceased_at": iso_instant, "occurrence_at": iso_instant,
               "effective_at": iso_instant}


def field_texts(resource_type: str) -> list[Column]:
    """The text of every field of a type, read from ``doc``."""
    return [J.vstr("doc", path).alias(name) for name, path in FIELDS[resource_type].items()]


def typed(rows: DataFrame, resource_type: str) -> DataFrame:
    """The staging relation from rows of id, patient_reference (facts), field texts and any more columns."""
    fields = FIELDS[resource_type]
    columns = [F.col("id").alias(KEY_COLUMN[resource_type])]
    for name in rows.columns:
        if name in CONVERSIONS and name in fields:
            columns.append(CONVERSIONS[name](name, fields[name].removeprefix("$.")).alias(name))
        elif name != "id" and not (name == "patient_reference" and resource_type == "Patient"):
            columns.append(F.col(name))
    return evaluated_once(rows.select(*columns))


def stage(current: DataFrame, resource_type: str) -> DataFrame:
    """The staging relation, with ``resource``, of current versions that hold their parsed ``doc``."""
    reference = [] if resource_type == "Patient" else ["patient_reference"]
    return typed(current.select("id", *reference, *field_texts(resource_type), "resource"), resource_type)


def stage_patient(current: DataFrame, quoted_names: bool = False) -> DataFrame:
    """patient_id, gender, birth_date, deceased_at, family_name, given_name, resource.

    Names are plain text. ``quoted_names=True`` returns them as JSON text
    instead (``"Stone"`` with its quotes), as a JSON path operator would.
    """
    texts = current.select("id", *field_texts("Patient"), "resource", "doc")
    if quoted_names:
        texts = texts.withColumns({name: F.to_json(F.try_variant_get("doc", FIELDS["Patient"][name], "variant"))
                                   for name in ("family_name", "given_name")})
    return typed(texts.drop("doc"), "Patient")


def staged(spark: SparkSession, base_dir: str, resource_type: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Staging relation of one resource type, read from a landing folder.

    ``keep`` adds the whole document: ``resource`` as text, ``doc`` parsed.
    """
    return typed(current_fields(spark, base_dir, resource_type, *field_texts(resource_type), *keep), resource_type)


def with_patient_id(df: DataFrame) -> DataFrame:
    """Add ``patient_id`` by the warehouse reference rule."""
    return df.withColumn("patient_id", warehouse_patient_id(F.col("patient_reference")))


def stg_patient(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staging relation of loaded patients."""
    return staged(spark, base_dir, "Patient", keep=("resource",))


def stg_immunization(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staging relation of loaded immunizations."""
    return staged(spark, base_dir, "Immunization", keep=("resource",))


def stg_observation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staging relation of loaded observations."""
    return staged(spark, base_dir, "Observation", keep=("resource",))


def stg_diagnostic_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staging relation of loaded diagnostic reports."""
    return staged(spark, base_dir, "DiagnosticReport", keep=("resource",))
