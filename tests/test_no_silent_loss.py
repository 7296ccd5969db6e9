"""Landed lines reach the tables whatever their size, session, delivery or layout."""

import json

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from careplane.functions.times import iso_date, iso_instant
from careplane.plans.lines import classified_lines
from careplane.plans.merge import apply_exports, quarantined_lines
from careplane.sources import sinks
from careplane.sources.landing import LANDING_TABLES
from careplane.streaming import ingest


def land(spark, folder, lines, first=1):
    """Write made-up Patient lines of one export as a landing table, and leave the other types empty."""
    rows = spark.createDataFrame([(first + i, "bx-1", "Patient.000.ndjson", first + i, line) for i, line in enumerate(lines)],
                                 "line_id long, export_id string, file_name string, line_no int, line string")
    for resource_type, table in LANDING_TABLES.items():
        chosen = rows if resource_type == "Patient" else rows.limit(0)
        (chosen.withColumn("exported_at", F.lit("2024-01-01").cast("timestamp"))
         .select("line_id", "export_id", "file_name", "line_no", "exported_at", "line")
         .coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet"))


def test_long_strings_and_repeated_keys_in_any_session(spark, tmp_path):
    land(spark, tmp_path, [json.dumps({"id": "long", "note": "x" * 21_000_000}), '{"id":"a","x":1,"x":2}'])
    spark.conf.unset("spark.sql.variant.allowDuplicateKeys")
    found = {r.doc_id: r.status for r in classified_lines(spark, str(tmp_path), "Patient").select("doc_id", "status").collect()}
    assert found == {"long": "ok", "a": "ok"}


def test_an_unreadable_state_is_an_error(spark, tmp_path, monkeypatch):
    assert sinks.current_version(spark, f"{tmp_path}/none") is None

    def denied(*_):
        raise AnalysisException("permission denied")

    monkeypatch.setattr("pyspark.sql.readwriter.DataFrameReader.text", denied)
    with pytest.raises(AnalysisException):
        sinks.current_version(spark, f"{tmp_path}/none")


def test_later_lines_of_an_applied_export_and_a_lasting_quarantine(spark, tmp_path):
    base, state = str(tmp_path / "landing"), str(tmp_path / "state")
    land(spark, base, ['{"id":"a"}', "{broken"])
    assert {r.id for r in apply_exports(spark, base, state).collect()} == {"a"}
    land(spark, base, ['{"id":"b"}', '{"id":"a"}'], first=3)
    for _ in range(2):
        assert {(r.id, r.line_id) for r in apply_exports(spark, base, state).collect()} == {("a", 4), ("b", 3)}
        assert quarantined_lines(spark, state).count() == 1


def test_streams_read_tables_stored_as_folders(spark, tmp_path):
    land(spark, tmp_path / "landing", ['{"id":"a"}', '{"id":"b"}'])
    rows = ingest.streaming_raw_ingest(spark, str(tmp_path / "landing"), str(tmp_path / "state")).collect()
    assert len(rows) == 2


@pytest.mark.parametrize(("read", "text"), [
    (iso_instant, "12:30:00"), (iso_instant, "2020-01-01Tgarbage"), (iso_date, "2020-01-01Tgarbage"), (iso_date, "2020-1"), (iso_date, " 2020-01-01")])
def test_texts_that_are_no_times_fail(spark, read, text):
    row = spark.createDataFrame([(text,)], "t string")
    for column in ("t", F.col("t")):
        with pytest.raises(Exception, match="not a valid ISO-8601"):
            row.select(read(column)).collect()
