"""Marts and both forms of the five questions against plain Python."""

from __future__ import annotations

import bruteforce as bf
from careplane.plans import direct, marts


def test_mart_immunization_stats(spark, base):
    rows = marts.mart_immunization_stats(spark, base).collect()
    assert len(rows) == 1
    patients, top = bf.mart_immunization_stats(base)
    assert rows[0].patients_with_influenza_vaccine == patients
    got_top = [(v.vaccine_name, v.administrations) for v in rows[0].top_5_vaccines] \
        if rows[0].top_5_vaccines is not None else None
    assert got_top == top


def test_q2_top_vaccines_unnests_summary(spark, base):
    _, top = bf.mart_immunization_stats(base)
    got = [tuple(r) for r in marts.q2_top_vaccines(spark, base).orderBy("rank").collect()]
    assert got == [(i + 1, name, n) for i, (name, n) in enumerate(top or [])]


def test_mart_vital_signs_per_patient(spark, base):
    rows = marts.mart_vital_signs_per_patient(spark, base).collect()
    assert [r.avg_vital_signs_per_patient for r in rows] == [bf.mart_vital_signs_per_patient(base)]


def test_mart_recent_cholesterol_report(spark, base):
    got = {r.patient_id: (r.diagnostic_report_id, r.effective_at, r.code, r.resource)
           for r in marts.mart_recent_cholesterol_report(spark, base).collect()}
    assert got == bf.mart_recent_cholesterol_report(base)


def test_mart_patient_profile_and_q5(spark, base):
    rows = marts.mart_patient_profile(spark, base).collect()
    got = {r.patient_id: tuple(r)[1:] for r in rows}
    want = bf.mart_patient_profile(base)
    assert got == want
    q5 = marts.q5_patient_facts(spark, base).collect()
    assert [r.patient_id for r in q5] == ([min(want)] if want else [])
    assert marts.q5_patient_facts(spark, base, patient_id="no-such-patient").count() == 0


def test_direct_q1(spark, base):
    got = {r.patient_id for r in direct.q1_influenza_cohort_direct(spark, base).collect()}
    assert got == bf.q1_direct(base)


def test_direct_q2(spark, base):
    got = [tuple(r) for r in direct.q2_top_vaccines_direct(spark, base).orderBy("rank").collect()]
    assert got == bf.q2_direct(base)


def test_direct_q3(spark, base):
    rows = direct.q3_avg_vital_signs_direct(spark, base).collect()
    assert [tuple(r) for r in rows] == [bf.q3_direct(base)]


def test_direct_q4(spark, base):
    got = {r.patient_id: (r.effective_text, r.diagnostic_report_id, r.code)
           for r in direct.q4_latest_cholesterol_report_local_day(spark, base).collect()}
    assert got == bf.q4_direct(base)


def test_direct_q5(spark, base):
    rows = direct.q5_patient_facts_direct(spark, base).collect()
    want = bf.q5_direct(base)
    assert [tuple(r) for r in rows] == ([want] if want else [])


def test_vital_mean_over_a_roster(spark, base):
    from careplane.plans import staging
    obs = staging.stg_observation(spark, base)
    roster = staging.stg_patient(spark, base).select("patient_id")
    got = marts.vital_signs_per_patient(obs, roster=roster).first()[0]
    profile = bf.mart_patient_profile(base)
    total = sum(v[-1] for v in profile.values())
    assert got == (bf.round_half_up(total, len(profile)) if profile else 0)


def test_fallback_label_names_uncoded_vaccines(spark, base):
    from collections import Counter

    from careplane.plans import staging
    stats = marts.immunization_stats(staging.stg_immunization(spark, base), fallback_label="Unknown").first()
    names = Counter()
    for r in bf.stg_immunization(base).values():
        display, code = r["vaccine_display"], r["cvx_code"]
        names[display if display is not None else code if code is not None else "Unknown"] += 1
    want = sorted(names.items(), key=lambda kv: (-kv[1], kv[0]))[:5]
    assert [(v.vaccine_name, v.administrations) for v in stats.top_5_vaccines] == want
