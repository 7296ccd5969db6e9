"""Code names, fact tables, reports with results, releases and erasure, against plain-Python versions."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

import bruteforce as bf
from careplane.plans import dimensions, load, privacy, staging
from careplane.sources.landing import LANDING_TABLES, read_table
from careplane.sources.sinks import read_published
from test_analyses import keyed, naive


def codings(concept):
    found = bf.get(concept, "coding") if isinstance(concept, dict) else None
    return [(bf.get_str(c, "system"), bf.get_str(c, "code"), (bf.get_str(c, "display") or "").strip() or None)
            for c in found or [] if bf.get_str(c, "code")] if isinstance(found, list) else []


def test_code_dictionary(spark, base):
    names, uses = defaultdict(Counter), Counter()
    for rtype in bf.SUBJECT:
        for row in bf.loaded(base, rtype).values():
            doc = row["doc"]
            concepts = [doc.get("vaccineCode" if rtype == "Immunization" else "code")]
            if rtype == "Observation":
                concepts += [bf.get(c, "code") for c in doc.get("component") or []]
            for system, code, name in (c for concept in concepts for c in codings(concept)):
                uses[system, code] += 1
                if name:
                    names[system, code][name] += 1
    expected = {key: (n, min(names[key], key=lambda x: (-names[key][x], x), default=None), len(names[key])) for key, n in uses.items()}
    assert keyed(dimensions.code_dictionary(spark, base), ["code_system", "code"], ["uses", "display", "display_variants"]) == expected


def number(value):
    return float(value) if isinstance(value, (int, float)) and not isinstance(value, bool) else None


def test_dimensional_model(spark, base, tmp_path):
    patients, expected = bf.stg_patient(base), {}
    for key, row in bf.stg_observation(base).items():
        parts = row["doc"].get("component")
        for place, holder in enumerate([row["doc"], *(parts if isinstance(parts, list) else [])]):
            value = number(bf.get(holder, "valueQuantity", "value"))
            if value is not None:
                patient = bf.split_id(row["patient_reference"])
                expected[key, place] = (patient if patient in patients else None, bf.get_str(holder, "code", "coding", 0, "system"),
                                        bf.get_str(holder, "code", "coding", 0, "code"), value, bf.get_str(holder, "valueQuantity", "unit"),
                                        row["effective_at"], row["status"])
    measured = dimensions.dimensional_model_build(spark, base, str(tmp_path))
    assert keyed(measured, ["observation_id", "component_no"], measured.columns[2:]) == expected
    events = read_published(spark, f"{tmp_path}/fact_event")
    assert events.count() == len(bf.stg_immunization(base)) + len(bf.stg_report(base))
    codes = Counter((r.code_system, r.code) for r in read_published(spark, f"{tmp_path}/dim_code").collect())
    assert set(codes.values()) == {1} and set(codes) == {(r.code_system, r.code) for t in (measured, events) for r in t.collect() if r.code is not None}


def test_a_missing_or_repeated_key_is_found(spark):
    facts = spark.createDataFrame([("a", 1), ("b", 1), (None, 1), ("c", None)], "system string, code int")
    dimension = spark.createDataFrame([("a", 1), ("b", 1), ("b", 1), ("x", 5)], "system string, code int")
    assert {tuple(r) for r in dimensions.unmatched_keys(facts, dimension, ["system", "code"]).collect()} == {("b", 1), (None, 1)}


def test_lab_reports_with_results(spark, base):
    observations, expected = bf.stg_observation(base), {}
    for key, row in bf.stg_report(base).items():
        listed = row["doc"].get("result")
        if isinstance(listed, list) and listed:
            ids = [(bf.get_str(r, "reference") or "").removeprefix("Observation/") for r in listed
                   if (bf.get_str(r, "reference") or "").startswith("Observation/")]
            results = [(i, o["code"], number(bf.get(o["doc"], "valueQuantity", "value")), bf.get_str(o["doc"], "valueQuantity", "unit"), o["status"])
                       for i in ids if (o := observations.get(i))]
            expected[key] = (bf.split_id(row["patient_reference"]), row["code"], row["effective_at"], results, len(listed) - len(results))
    found = {r.diagnostic_report_id: (r.patient_id, r.code, naive(r.effective_at), [tuple(x) for x in r.results], r.unresolved)
             for r in dimensions.lab_reports_with_results(spark, base).collect()}
    assert expected and found == expected


def test_report_vital_context(spark, base):
    patients, measured, expected = bf.stg_patient(base), defaultdict(list), {}
    for key, row in bf.stg_observation(base).items():
        parts = row["doc"].get("component")
        for place, holder in enumerate([row["doc"], *(parts if isinstance(parts, list) else [])]):
            value, code = number(bf.get(holder, "valueQuantity", "value")), bf.get_str(holder, "code", "coding", 0, "code")
            if None not in (value, code, row["effective_at"]) and row["category"] == "vital-signs":
                measured[bf.split_id(row["patient_reference"]), code].append(
                    (row["effective_at"], key, place, value, bf.get_str(holder, "valueQuantity", "unit")))
    for key, row in bf.stg_report(base).items():
        for (patient, code), values in measured.items():
            if patient == bf.split_id(row["patient_reference"]) and patient in patients and row["effective_at"]:
                until = [v for v in values if v[0] <= row["effective_at"]]
                if until:
                    latest = max(v[0] for v in until)
                    at, observation, _, value, unit = min((v for v in until if v[0] == latest), key=lambda v: v[1:3])
                    expected[key, code] = (patient, row["effective_at"], observation, at, value, unit)
    found = dimensions.report_vital_context(spark, base)
    assert expected and keyed(found, ["diagnostic_report_id", "vital_code"], found.columns[2:]) == expected


def test_deidentified_release(spark, base, tmp_path):
    patients, facts = bf.stg_patient(base), defaultdict(list)
    for kind, rows, code, time in (("Immunization", bf.stg_immunization(base), "cvx_code", "occurrence_at"),
                                   ("Observation", bf.stg_observation(base), "code", "effective_at"), ("DiagnosticReport", bf.stg_report(base), "code", "effective_at")):
        for r in rows.values():
            facts[bf.split_id(r["patient_reference"])].append((kind, r.get("category"), r[code], r["status"], r[time] and r[time].date()))
    expected = Counter()
    for patient, rows in facts.items():
        if patient in patients:
            first, p = min((r[4] for r in rows if r[4]), default=None), patients[patient]
            expected[frozenset(Counter((*r[:4], (r[4] - first).days if r[4] else None, p["gender"], p["birth_date"] and p["birth_date"].year) for r in rows).items())] += 1

    def by_key(frame):
        found = defaultdict(Counter)
        for r in frame.collect():
            found[r.patient_key][tuple(r)[1:]] += 1
        return found

    first = by_key(privacy.deidentified_release(spark, base, b"one", str(tmp_path / "one")))
    assert Counter(frozenset(rows.items()) for rows in first.values()) == expected
    assert by_key(privacy.deidentified_release(spark, base, b"one", str(tmp_path / "again"))) == first
    assert not set(by_key(privacy.deidentified_release(spark, base, b"two", str(tmp_path / "two")))) & set(first)
    assert not set(patients) & set(first)


def mentioned(text, patient):
    return re.search(rf"(?<![^\W_]|-){re.escape(patient.lower())}(?![^\W_]|-)", text.lower())


@pytest.mark.parametrize("count", [1, 4])
def test_patient_erasure(spark, base, tmp_path, count):
    ids = sorted(bf.stg_patient(base))[:count]
    expected, kept = {}, defaultdict(set)
    for rtype, table in bf.TABLES.items():
        for row in bf.read_rows(base, table):
            owner = min((i for i in ids if mentioned(row["line"], i)), default=None)
            if owner:
                expected[rtype, row["line_id"]] = (owner,)
            else:
                kept[rtype].add((row["line_id"], row["line"]))
    found = privacy.patient_erasure(spark, base, None if count == 1 else ids, str(tmp_path / "out"))
    assert expected and keyed(found, ["resource_type", "line_id"], ["patient_id"]) == expected
    for rtype, table in LANDING_TABLES.items():
        left = read_table(spark, str(tmp_path / "out"), table)
        assert {(r.line_id, r.line) for r in left.collect()} == kept[rtype]
    assert not privacy.patient_erasure(spark, str(tmp_path / "out"), ids, str(tmp_path / "twice")).count()
    assert load.loaded(spark, str(tmp_path / "out"), "Patient").count() == staging.stg_patient(spark, base).count() - len(ids)


@pytest.mark.parametrize("short", [0, 10])
def test_ids_are_found_between_breaks(spark, monkeypatch, short):
    monkeypatch.setattr(privacy, "SHORT_LIST", short)
    texts = ["x AB-1, y", "ab-1", "ab-12", "xab-1", "é ab-1é", "Patient/Ab-1/_history/2", "a.b.c", "za.b.c", "ab.c a.b", "(A.B.C)", "", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    ids = spark.createDataFrame([("ab-1",), ("a.b.c",)], "patient_id string")
    assert {tuple(r) for r in privacy.mentions(rows, ids, "text", ["n"]).collect()} == {
        (0, "ab-1"), (1, "ab-1"), (5, "ab-1"), (6, "a.b.c"), (9, "a.b.c")}
