"""Line classification, raw loads, load accounting and staging against plain Python."""

from __future__ import annotations

import json

import bruteforce as bf
from careplane.plans import answers, lines, load, staging


def test_line_statuses_match(spark, base):
    got = {(r.resource_type, r.line_id): (r.status, r.doc_id)
           for r in lines.ndjson_line_audit(spark, base).collect()}
    want = {}
    for rtype in bf.TYPES:
        for row in bf.lines(base, rtype):
            want[(rtype, row["line_id"])] = (row["status"], row["doc"]["id"] if row["status"] == "ok" else None)
    assert got == want


def _compare_staging(got_rows, want: dict, key: str, columns: list[str]):
    got = {r[key]: r.asDict() for r in got_rows}
    assert set(got) == set(want)
    for ident, row in want.items():
        for column in columns:
            assert got[ident][column] == row[column], (ident, column)


def test_stg_patient(spark, base):
    _compare_staging(staging.stg_patient(spark, base).collect(), bf.stg_patient(base), "patient_id",
                     ["gender", "birth_date", "deceased_at", "family_name", "given_name", "resource"])


def test_stg_immunization(spark, base):
    _compare_staging(staging.stg_immunization(spark, base).collect(), bf.stg_immunization(base), "immunization_id",
                     ["patient_reference", "status", "occurrence_at", "cvx_system", "cvx_code",
                      "vaccine_display", "resource"])


def test_stg_observation(spark, base):
    _compare_staging(staging.stg_observation(spark, base).collect(), bf.stg_observation(base), "observation_id",
                     ["patient_reference", "category", "code", "status", "effective_at", "resource"])


def test_stg_diagnostic_report(spark, base):
    _compare_staging(staging.stg_diagnostic_report(spark, base).collect(), bf.stg_report(base),
                     "diagnostic_report_id", ["patient_reference", "code", "status", "effective_at", "resource"])


def _answers(frame):
    found = {question: set() for question in ("q1", "q2", "q3", "q4", "q5")}
    for r in frame.collect():
        found[r.question].add((r.item, r.key, r.value))
    return found


def test_warehouse_answers(spark, base):
    found = _answers(answers.warehouse_answers(spark, base))
    influenza, top = bf.mart_immunization_stats(base)
    assert found["q1"] == {(1, "patients_with_influenza_vaccine", str(influenza))}
    assert found["q2"] == {(rank, name, str(n)) for rank, (name, n) in enumerate(top, 1)}
    assert found["q3"] == {(1, "avg_vital_signs_per_patient", f"{bf.mart_vital_signs_per_patient(base):.2f}")}
    assert found["q4"] == {(0, patient, row[0]) for patient, row in bf.mart_recent_cholesterol_report(base).items()}
    profiles = bf.mart_patient_profile(base)
    (_, patient, profile), = found["q5"]
    assert patient == min(profiles) and tuple(json.loads(profile).values())[-2:] == profiles[patient][-2:]


def test_direct_answers(spark, base):
    found = _answers(answers.direct_answers(spark, base))
    assert found["q1"] == {(1, "patients", str(len(bf.q1_direct(base))))}
    assert found["q2"] == {(rank, name, str(n)) for rank, name, n in bf.q2_direct(base)}
    assert found["q3"] == {(1, "avg_vital_signs", f"{bf.q3_direct(base)[0]:.2f}")}
    assert found["q4"] == {(0, patient, row[1]) for patient, row in bf.q4_direct(base).items()}
    (_, patient, facts), = found["q5"]
    assert (patient, *list(json.loads(facts).values())[1:]) == bf.q5_direct(base)
