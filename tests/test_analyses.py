"""Analyses against their plain-Python versions."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest

import bruteforce as bf
import bruteforce_analyses as ba
from careplane.plans import audits, exports, patients


def naive(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def keyed(df, key_columns, value_columns):
    out = {}
    for row in df.collect():
        key = tuple(naive(row[c]) for c in key_columns)
        out[key if len(key) > 1 else key[0]] = tuple(naive(row[c]) for c in value_columns)
    return out


def norm(expected):
    def fix(v):
        if isinstance(v, tuple):
            return tuple(fix(x) for x in v)
        return naive(v)
    return {fix(k): fix(v) for k, v in expected.items()}


def test_status_breakdown(spark, base):
    assert keyed(audits.status_breakdown(spark, base), ["resource_type", "status"], ["rows"]) == \
        {k: (v,) for k, v in ba.status_breakdown(base).items()}


def test_vital_sign_count_histogram(spark, base):
    got = keyed(patients.vital_sign_count_histogram(spark, base), ["bucket_low", "bucket_high"],
                ["patients", "observations"])
    assert got == ba.histogram(base)


def test_approx_vital_count_quantiles(spark, base):
    values = sorted(v[-1] for v in bf.mart_patient_profile(base).values())
    got = {r.quantile: r.value for r in patients.approx_vital_count_quantiles(spark, base).collect()}
    if not values:
        assert got == {}
        return
    assert set(got) == {0.5, 0.9, 0.99}
    for q, value in got.items():
        lo, hi = bf.percentile_rank_bounds(q, len(values))
        assert value in values[lo - 1:hi]


def test_patient_activity_span(spark, base):
    got = keyed(patients.patient_activity_span(spark, base), ["patient_id"],
                ["immunizations", "observations", "reports", "first_at", "last_at", "active_days", "known"])
    assert got == ba.activity_span(base)


def test_patient_demographics_summary(spark, base):
    got = keyed(patients.patient_demographics_summary(spark, base), ["gender", "birth_decade"],
                ["patients", "deceased"])
    assert got == ba.demographics(base)


def test_most_active_patients(spark, base):
    got = sorted(tuple(r) for r in patients.most_active_patients(spark, base).collect())
    assert got == ba.most_active(base)


def test_patient_document_lookup(spark, base):
    current = bf.loaded(base, "Patient")
    first = min(current)
    rows = patients.patient_document_lookup(spark, base).collect()
    assert [(r.patient_id, r.resource, r.line_id) for r in rows] == \
        [(first, current[first]["text"], current[first]["line_id"])]
    assert patients.patient_document_lookup(spark, base, first.upper() + "-x").count() == 0


def test_influenza_and_lipid_cohort(spark, base):
    got = keyed(patients.influenza_and_lipid_cohort(spark, base), ["patient_id"],
                ["flu_rows", "lipid_labs", "first_flu_at", "first_lipid_at"])
    assert got == ba.flu_and_lipid(base)


def test_patients_without_facts(spark, base):
    assert {r.patient_id for r in patients.patients_without_immunization(spark, base).collect()} == \
        ba.without_immunization(base)
    assert {r.patient_id for r in patients.patients_without_vital_signs(spark, base).collect()} == \
        ba.without_vitals(base)


def test_orphan_patient_references(spark, base):
    got = keyed(patients.orphan_patient_references(spark, base), ["resource_type", "patient_id"],
                ["rows", "example_reference"])
    assert got == ba.orphans(base)


def test_code_set_usage(spark, base):
    got = keyed(patients.code_set_usage(spark, base), ["entry_id"], ["set_name", "code", "rows", "patients"])
    assert got == ba.code_set_usage(base)


def test_lipid_lab_patient_days(spark, base):
    got = keyed(patients.lipid_lab_patient_days(spark, base), ["patient_id", "day"], ["codes", "labs", "has_report"])
    assert got == ba.lab_days(base)


def test_patient_record_index(spark, base):
    got = keyed(patients.patient_record_index(spark, base), ["patient_id"],
                ["immunization_ids", "observation_ids", "report_ids"])
    assert got == ba.record_index(base)


def test_facts_after_death_and_before_birth(spark, base):
    got = keyed(patients.facts_after_death(spark, base), ["resource_type", "id"],
                ["patient_id", "fact_at", "deceased_at", "minutes_after"])
    assert got == ba.after_death(base)
    got = keyed(patients.facts_before_birth(spark, base), ["resource_type", "id"],
                ["patient_id", "fact_at", "birth_date", "days_before"])
    assert got == ba.before_birth(base)


def test_duplicate_resource_ids(spark, base):
    got = keyed(exports.duplicate_resource_ids(spark, base), ["resource_type", "id"],
                ["lines", "distinct_texts", "exports", "first_exported_at", "last_exported_at", "kept_line_id"])
    assert got == norm(ba.duplicates(base))


def test_missing_patient_reference(spark, base):
    got = keyed(exports.missing_patient_reference(spark, base), ["resource_type", "line_id"], ["id", "reason"])
    assert got == ba.missing_reference(base)


def test_export_file_reconciliation(spark, base):
    got = keyed(exports.export_file_reconciliation(spark, base), ["export_id", "file_name"],
                ["claimed_count", "landed_lines", "landed_rows", "status"])
    assert got == ba.reconciliation(base)


def test_export_run_summary(spark, base):
    got = keyed(exports.export_run_summary(spark, base), ["export_id"],
                ["kickoff_at", "completed_at", "is_delta", "files", "lines", "errors", "exported_at"])
    assert got == ba.run_summary(base)


def test_timestamp_text_audit(spark, base):
    got = keyed(audits.timestamp_text_audit(spark, base), ["resource_type", "form"], ["rows", "with_fraction"])
    assert got == ba.time_audit(base)


def test_reference_form_audit(spark, base):
    got = keyed(audits.reference_form_audit(spark, base), ["resource_type", "form"],
                ["rows", "blank_split_id", "no_slash", "unknown_patient"])
    assert got == ba.reference_audit(base)


def test_resource_version_history(spark, base):
    got = keyed(exports.resource_version_history(spark, base), ["resource_type", "id", "version_no"],
                ["line_id", "valid_from", "valid_to", "is_current", "version_id", "last_updated"])
    assert got == ba.version_history(base)


def test_late_arrival_summary(spark, base):
    got = keyed(exports.late_arrival_summary(spark, base), ["resource_type", "export_id"],
                ["lines", "dated", "late", "max_lag_days"])
    assert got == ba.late_arrivals(base)


def test_model_key_tests_pass_on_loaded_data(spark, base):
    rows = audits.model_key_tests(spark, base).collect()
    assert len(rows) == 8 and all(r.passed and r.failures == 0 for r in rows)
    assert {(r.model, r.test) for r in rows} == {(m, t) for m in ("stg_patient", "stg_immunization",
                                                                  "stg_observation", "stg_diagnostic_report")
                                                 for t in ("not_null", "unique")}


def test_key_tests_count_failures(spark):
    # Made-up keys: two NULLs, one value twice, one value three times.
    df = spark.createDataFrame([(k,) for k in [None, None, "a", "a", "b", "c", "c", "c"]], "k string")
    got = {r.test: (r.failures, r.passed) for r in audits.key_tests(df, "m", "k").collect()}
    assert got == {"not_null": (2, False), "unique": (2, False)}


def test_possible_duplicate_patients_normalises_names(spark):
    from careplane.plans.patients import duplicate_candidates
    # Made-up patients: case, padding, inner spaces and composed/decomposed accents differ.
    rows = [("p1", " Ada ", "STONE", dt.date(1980, 1, 1)), ("p2", "ada", "stone", dt.date(1980, 1, 1)),
            ("p3", "Zé", "Lo  Pez", dt.date(1990, 2, 2)), ("p4", "Zé", "lo pez", dt.date(1990, 2, 2)),
            ("p5", "Ada", "Stone", dt.date(1981, 1, 1)), ("p6", None, "Stone", dt.date(1980, 1, 1))]
    df = spark.createDataFrame(rows, "patient_id string, given_name string, family_name string, birth_date date")
    got = {(r.family_norm, r.given_norm, r.birth_date): r.patient_ids
           for r in duplicate_candidates(df).collect()}
    assert got == {("stone", "ada", dt.date(1980, 1, 1)): ["p1", "p2"],
                   ("lo pez", "zé", dt.date(1990, 2, 2)): ["p3", "p4"]}


def test_export_error_events(spark, base):
    got = keyed(exports.export_error_events(spark, base), ["log_id"],
                ["export_id", "logged_at", "severity", "message", "completed", "files", "lines"])
    assert got == ba.error_events(base)
