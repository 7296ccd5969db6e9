"""Properties: partition-count independence and classification of generated lines."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import bruteforce as bf
from careplane.plans import direct, marts
from careplane.plans.lines import classify
from paths import data_dir


def _rows(df):
    return sorted(map(repr, (tuple(r) for r in df.collect())))


def test_results_do_not_depend_on_partition_count(spark):
    base = data_dir("odd")
    jobs = [marts.mart_patient_profile, marts.mart_recent_cholesterol_report,
            direct.q4_latest_cholesterol_report_local_day, marts.mart_immunization_stats]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = {}
    try:
        for partitions in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            results[partitions] = [_rows(job(spark, base)) for job in jobs]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results["1"] == results["13"]


json_scalars = st.one_of(st.none(), st.booleans(), st.integers(-10**6, 10**6), st.text(max_size=8))
json_values = st.recursive(json_scalars, lambda inner: st.one_of(
    st.lists(inner, max_size=3), st.dictionaries(st.text(max_size=5), inner, max_size=3)), max_leaves=8)
ids = st.one_of(st.none(), st.just(""), st.text(min_size=1, max_size=6), st.integers(0, 9))


@st.composite
def landed_line(draw):
    doc = draw(st.dictionaries(st.text(max_size=5), json_values, max_size=3))
    if draw(st.booleans()):
        doc["id"] = draw(ids)
    text = json.dumps(doc, ensure_ascii=draw(st.booleans()))
    kind = draw(st.sampled_from(["plain", "padded", "truncated", "doubled", "trailing", "scalar", "blank"]))
    if kind == "padded":
        return draw(st.sampled_from([" ", "\t", "  "])) + text + draw(st.sampled_from(["", " ", "\t"]))
    if kind == "truncated":
        return text[: draw(st.integers(0, max(0, len(text) - 1)))]
    if kind == "doubled":
        return text + text
    if kind == "trailing":
        return text + draw(st.sampled_from(["]", "}", ",1", " x", ",\"k\":1}"]))
    if kind == "scalar":
        return json.dumps(draw(json_values))
    if kind == "blank":
        return draw(st.sampled_from(["", " ", "\t", " \t "]))
    return text


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(landed_line(), min_size=1, max_size=40))
def test_classification_matches_strict_json(spark, lines):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_id bigint, line string")
    got = {r.line_id: (r.status, r.doc_id) for r in classify(df).collect()}
    for i, line in enumerate(lines):
        status, _, doc = bf.classify(line)
        assert got[i] == (status, doc["id"] if status == "ok" else None), line
