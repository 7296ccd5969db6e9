"""The five questions end to end, in warehouse and direct form, as one relation.

Each answer becomes rows of (question, item, key, value) text, so one result
holds numbers, ranked lists and per-patient rows alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careplane.plans import direct, marts
from careplane.plans.audits import STAGING_NAME, key_tests
from careplane.plans.load import KEY_COLUMN
from careplane.sources.landing import RESOURCE_TYPES
from careplane.plans.warehouse import build_models, load_export
from careplane.session import job_dir

ANSWER_SCHEMA = ("question", "item", "key", "value")


def _rows(df: DataFrame, question: str, item, key, value) -> DataFrame:
    return df.select(F.lit(question).alias("question"), item.cast("int").alias("item"),
                     key.cast("string").alias("key"), value.cast("string").alias("value"))


def answers_from_marts(models: dict[str, DataFrame]) -> DataFrame:
    """Questions 1-5 read from the marts (warehouse form)."""
    stats = models["mart_immunization_stats"]
    q1 = _rows(stats, "q1", F.lit(1), F.lit("patients_with_influenza_vaccine"),
               F.col("patients_with_influenza_vaccine"))
    q2 = _rows(marts.top_vaccines(stats), "q2", F.col("rank"), F.col("vaccine_name"), F.col("administrations"))
    q3 = _rows(models["mart_vital_signs_per_patient"], "q3", F.lit(1), F.lit("avg_vital_signs_per_patient"),
               F.col("avg_vital_signs_per_patient"))
    report = models["mart_recent_cholesterol_report_per_patient"]
    q4 = _rows(report, "q4", F.lit(0), F.col("patient_id"), F.col("diagnostic_report_id"))
    profile = marts.profile_of(models["mart_patient_profile"])
    q5 = _rows(profile, "q5", F.lit(1), F.col("patient_id"),
               F.to_json(F.struct(*[F.col(c) for c in marts.PROFILE_COLUMNS]), {"ignoreNullFields": "false"}))
    return q1.unionByName(q2).unionByName(q3).unionByName(q4).unionByName(q5)


def warehouse_answers(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    """Load the export, build and test the models, then answer the five questions from the marts.

    A failing key test stops the run before any answer is produced.
    """
    target = target_dir or job_dir(spark, "warehouse", base_dir)
    load_export(spark, base_dir, target)
    models = build_models(spark, target)
    tests = [key_tests(models[STAGING_NAME[rtype]].select(KEY_COLUMN[rtype]), STAGING_NAME[rtype],
                       KEY_COLUMN[rtype]) for rtype in RESOURCE_TYPES]
    combined = tests[0].unionByName(tests[1]).unionByName(tests[2]).unionByName(tests[3])
    failed = combined.where(~F.col("passed")).limit(1).collect()
    if failed:
        raise RuntimeError(f"model key test failed: {failed[0].asDict()}")
    return answers_from_marts(models)


def direct_answers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Questions 1-5 read straight from the landed documents (direct form)."""
    patients = direct.objects(spark, base_dir, "Patient")
    immunizations = direct.objects(spark, base_dir, "Immunization")
    observations = direct.objects(spark, base_dir, "Observation")
    reports = direct.objects(spark, base_dir, "DiagnosticReport")
    cohort = direct.influenza_cohort(immunizations)
    q1 = _rows(cohort.agg(F.count(F.lit(1)).alias("n")), "q1", F.lit(1), F.lit("patients"), F.col("n"))
    top = direct.top_vaccines_direct(immunizations)
    q2 = _rows(top, "q2", F.col("rank"), F.col("vaccine_name"), F.col("administrations"))
    avg = direct.average_vital_signs_direct(patients, observations)
    q3 = _rows(avg, "q3", F.lit(1), F.lit("avg_vital_signs"), F.col("avg_vital_signs"))
    latest = direct.latest_report_on_local_lab_day(observations, reports)
    q4 = _rows(latest, "q4", F.lit(0), F.col("patient_id"), F.col("diagnostic_report_id"))
    facts = direct.patient_facts_direct(patients, immunizations, observations)
    q5 = _rows(facts, "q5", F.lit(1), F.col("patient_id"), F.to_json(F.struct(*facts.columns)))
    return q1.unionByName(q2).unionByName(q3).unionByName(q4).unionByName(q5)
