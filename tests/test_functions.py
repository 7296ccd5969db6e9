"""Column functions on small hand-made rows, including the odd cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from careplane.functions.references import direct_patient_id, reference_form, warehouse_patient_id
from careplane.functions.times import iso_date, iso_instant, source_local_day, utc_date
from careplane.plans.lines import classify


def _one_column(spark, values, expr, ddl="v string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_line_classification_edge_cases(spark):
    # Made-up lines covering each status.
    cases = [
        ("", "blank"), (" \t ", "blank"),
        ('{"resourceType":', "invalid"), ('{"a":1}{"b":2}', "invalid"), ('{"a":1} junk', "invalid"),
        ('{"a":1}]', "invalid"), ('{"a":1},"x"]', "invalid"), ("]", "invalid"),
        ("null", "not_object"), ("[1]", "not_object"), ("3", "not_object"), ('"text"', "not_object"),
        ('{"x":1}', "no_id"), ('{"id":null}', "no_id"), ('{"id":""}', "no_id"), ('{"id":5}', "no_id"),
        ('{"resourceType":"OperationOutcome","issue":[]}', "no_id"),
        ('  {"id":"a"}  ', "ok"), ('{"id":"a","id":"b"}', "ok"), ('{"id":" "}', "ok"),
        ('\u00a0{"id":"c"}\u3000', "ok"), ("\u2028\u00a0", "blank"),
    ]
    df = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(cases)], "line_id bigint, line string")
    got = {r.line_id: (r.status, r.doc_id) for r in classify(df).collect()}
    for i, (line, status) in enumerate(cases):
        assert got[i][0] == status, line
    assert got[17][1] == "a" and got[18][1] == "b" and got[19][1] == " " and got[20][1] == "c"


def test_iso_instants_read_offsets_partials_and_leap_seconds(spark):
    values = ["2020-01-01T10:00:00-05:00", "2020-01-01T10:00:00.123Z", "2020-01-01", "2020-01", "1975",
              "2016-12-31T23:59:60Z", "2020-01-01T10:00:00+01:00", None]
    got = _one_column(spark, values, iso_instant)
    assert got == [dt.datetime(2020, 1, 1, 15), dt.datetime(2020, 1, 1, 10, 0, 0, 123000),
                   dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 1), dt.datetime(1975, 1, 1),
                   dt.datetime(2017, 1, 1), dt.datetime(2020, 1, 1, 9), None]


def test_iso_instant_is_independent_of_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2020-03-01",), ("2020-03-01T23:30:00-05:00",)], "v string")
        days = [r[0] for r in df.select(utc_date(iso_instant(F.col("v")))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert days == [dt.date(2020, 3, 1), dt.date(2020, 3, 2)]


def test_bad_time_text_fails_the_job(spark):
    df = spark.createDataFrame([("not a time",)], "v string")
    with pytest.raises(Exception):
        df.select(iso_instant(F.col("v"))).collect()


def test_partial_birth_dates_pad(spark):
    assert _one_column(spark, ["1980-05", "1975", "2003-07-13", None], iso_date) == [
        dt.date(1980, 5, 1), dt.date(1975, 1, 1), dt.date(2003, 7, 13), None]


def test_reference_rules(spark):
    refs = ["Patient/a", "Patient/a/_history/2", "urn:uuid:x", "http://h/Patient/a", "Group/g1", "Patient/", None]
    assert _one_column(spark, refs, warehouse_patient_id) == ["a", "a", "", "", "g1", "", None]
    assert _one_column(spark, refs, direct_patient_id) == ["a", "a/_history/2", None, "/h/Patient/a", "g1",
                                                           None, None]
    assert _one_column(spark, refs, reference_form) == ["patient", "history", "urn", "url", "other_type",
                                                        "other", "other"]


def test_source_local_day(spark):
    assert _one_column(spark, ["2021-06-01T22:00:00-04:00", "2021-06-01"], source_local_day) == [
        "2021-06-01", "2021-06-01"]


def test_local_date_follows_the_zone(spark):
    from careplane.functions.times import local_date
    df = spark.createDataFrame([("2021-06-02T01:30:00Z",)], "v string")
    got = df.select(local_date(iso_instant(F.col("v")), "UTC"), local_date(iso_instant(F.col("v")), "America/New_York"),
                    local_date(iso_instant(F.col("v")), "Asia/Tokyo")).first()
    assert tuple(got) == (dt.date(2021, 6, 2), dt.date(2021, 6, 1), dt.date(2021, 6, 2))


def test_quoted_names_keep_json_quotes(spark):
    from careplane.plans.staging import stage_patient
    # A made-up patient document.
    df = spark.createDataFrame([("p1", '{"id":"p1","name":[{"family":"Stone","given":["Ada"]}]}')],
                               "id string, resource string").select(
        "id", F.lit(None).cast("string").alias("patient_reference"), "resource",
        F.try_parse_json("resource").alias("doc"))
    plain = stage_patient(df).first()
    quoted = stage_patient(df, quoted_names=True).first()
    assert (plain.family_name, plain.given_name) == ("Stone", "Ada")
    assert (quoted.family_name, quoted.given_name) == ('"Stone"', '"Ada"')
