"""Loaded facts (immunizations, observations, reports) in one shape.

Many analyses look at all three fact types together: which patient a fact
refers to, when it happened and what kind it is. The union needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careplane.plans.staging import staged, with_patient_id

FACT_TYPES: tuple[str, ...] = ("Immunization", "Observation", "DiagnosticReport")

# Staging id column and time column of each fact type.
FACT_ID = {"Immunization": "immunization_id", "Observation": "observation_id",
           "DiagnosticReport": "diagnostic_report_id"}
FACT_TIME = {"Immunization": "occurrence_at", "Observation": "effective_at",
             "DiagnosticReport": "effective_at"}


def as_facts(stg: DataFrame, resource_type: str) -> DataFrame:
    """resource_type, id, patient_id, patient_reference, fact_at of one staging relation."""
    return with_patient_id(stg).select(
        F.lit(resource_type).alias("resource_type"), F.col(FACT_ID[resource_type]).alias("id"),
        "patient_id", "patient_reference", F.col(FACT_TIME[resource_type]).alias("fact_at"))


def all_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every loaded fact of the three fact types."""
    frames = [as_facts(staged(spark, base_dir, rtype), rtype) for rtype in FACT_TYPES]
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def known_patient_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """patient_id of every loaded patient (one row each)."""
    return staged(spark, base_dir, "Patient").select("patient_id")
