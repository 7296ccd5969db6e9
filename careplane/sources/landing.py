"""Landed bulk exports, the exporter's log and the stored code lists.

A landing folder holds one Parquet table per resource type. Each row is one
landed NDJSON line with its landing id, export run, file, line number and
export time. :mod:`careplane.sources.export_folder` writes these tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careplane.session import prepare

# Resource types of a bulk export, in the order jobs report them.
RESOURCE_TYPES: tuple[str, ...] = ("Patient", "Immunization", "Observation", "DiagnosticReport")

# Landing table of each resource type.
LANDING_TABLES: dict[str, str] = {
    "Patient": "patient_ndjson",
    "Immunization": "immunization_ndjson",
    "Observation": "observation_ndjson",
    "DiagnosticReport": "report_ndjson",
}

LANDING_SCHEMA = ("line_id bigint, export_id string, file_name string, line_no int, "
                  "exported_at timestamp, line string")
LANDING_COLUMNS = ("line_id", "export_id", "file_name", "line_no", "exported_at", "line")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One Parquet table of a landing folder."""
    prepare(spark)
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def landed_lines(spark: SparkSession, base_dir: str, resource_type: str) -> DataFrame:
    """Landed lines of one resource type, tagged with ``resource_type``."""
    table = read_table(spark, base_dir, LANDING_TABLES[resource_type])
    return table.select(F.lit(resource_type).alias("resource_type"), *LANDING_COLUMNS)


def all_landed_lines(spark: SparkSession, base_dir: str,
                     resource_types: tuple[str, ...] = RESOURCE_TYPES) -> DataFrame:
    """Landed lines of several resource types as one relation (a union, no shuffle)."""
    frames = [landed_lines(spark, base_dir, rtype) for rtype in resource_types]
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result


def export_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The exporter's event log: log_id, export_id, logged_at, event_id, detail (JSON text)."""
    return read_table(spark, base_dir, "export_log")


def code_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored code lists: entry_id, set_name, code_system, code, display."""
    return read_table(spark, base_dir, "code_sets")
