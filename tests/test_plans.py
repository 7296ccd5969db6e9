"""Plan properties the jobs rely on at scale, checked on the optimized and physical plans."""

from __future__ import annotations

import pytest

from careplane.plans import audits, direct, exports, marts, patients, staging
from paths import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("job", [
    marts.mart_immunization_stats, marts.mart_vital_signs_per_patient, marts.mart_recent_cholesterol_report,
    marts.mart_patient_profile, direct.q1_influenza_cohort_direct, direct.q2_top_vaccines_direct,
    direct.q3_avg_vital_signs_direct, direct.q4_latest_cholesterol_report_local_day,
    direct.q5_patient_facts_direct])
def test_questions_run_without_python(spark, job):
    plan = _physical(job(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_each_line_is_parsed_once(spark):
    plan = _optimized(staging.stg_observation(spark, data_dir("sf0.001")))
    assert plan.count("from_json(") == 1
    plan = _optimized(marts.mart_recent_cholesterol_report(spark, data_dir("sf0.001")))
    assert plan.count("from_json(") == 2


@pytest.mark.parametrize("job", [marts.mart_vital_signs_per_patient, marts.mart_patient_profile,
                                 audits.status_breakdown])
def test_documents_are_not_shuffled(spark, job):
    plan = _optimized(job(spark, data_dir("sf0.001")))
    picked = [line for line in plan.split("\n") if "max_by(" in line]
    assert picked and all("resource" not in line.replace("resource_type", "") and "doc#" not in line for line in picked)


def test_lookup_selects_the_id_before_the_shuffle(spark):
    plan = _optimized(patients.patient_document_lookup(spark, data_dir("sf0.001"), "made-up-id"))
    assert plan.index("max_by(") < plan.index("= made-up-id")


def test_metadata_jobs_do_not_read_documents(spark):
    plan = _physical(exports.export_file_reconciliation(spark, data_dir("sf0.001")))
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line]
    assert scans and all("line#" not in scan.split("]")[0] for scan in scans)
    assert "PushedFilters: [IsNotNull(event_id), EqualTo(event_id,file_complete)]" in plan


def test_latest_report_per_patient_limits_before_the_shuffle(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _physical(direct.q4_latest_cholesterol_report_local_day(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in plan and "Partial" in plan
