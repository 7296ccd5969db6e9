"""NDJSON export folders and the versioned publishing of tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from careplane.functions.times import iso_instant
from careplane.plans import load
from careplane.sources.export_folder import land_export_folder
from careplane.sources.sinks import publish, read_published


# Made-up lines: other line ends inside a line, blank and broken ones, and white space that must stay.
LINES = ['{"id": "a"}\r', "", "  ", '{"id": "b",\r"x": 1}', "{broken", "\u2028 é \u0085", '{"id": "c"}  ']


def _landed(rows):
    return {(r.resource_type, r.export_id, r.file_name, r.line_no): (r.exported_at.isoformat(), r.line) for r in rows}


def test_export_folders_land_line_by_line(spark, tmp_path):
    exports = {"bx 1+%41": "2024-01-01T00:00:00", "bx-2": "2024-01-15T00:00:00"}
    expected = {}

    def add(export, file_name, lines, end="\n"):
        (tmp_path / "in" / export).mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / export / file_name).write_bytes(("\n".join(lines) + end).encode())
        kind = file_name.split(".")[0]
        if kind in ("Patient", "Observation"):
            expected.update({(kind, export, file_name, i): (exports[export], line) for i, line in enumerate(lines, 1)})

    def land():
        times = spark.createDataFrame(list(exports.items()), "export_id string, at string").selectExpr(
            "export_id", "cast(at as timestamp) exported_at")
        return land_export_folder(spark, str(tmp_path / "in"), times, str(tmp_path / "out")).collect()

    add("bx 1+%41", "Patient.000.ndjson", LINES * 30)
    add("bx 1+%41", "Patient.001.ndjson", LINES, end="")
    add("bx 1+%41", "log.ndjson", ["{}"])
    add("bx 1+%41", "AllergyIntolerance.000.ndjson", LINES)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100")
    spark.conf.set("spark.sql.files.openCostInBytes", "10")
    try:
        first = land()
        assert _landed(first) == expected and len(first) == len(expected)
        assert sorted(land()) == sorted(first)
        add("bx-2", "Patient.000.ndjson", LINES)
        add("bx-2", "Observation.000.ndjson", LINES * 5)
        both = land()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert _landed(both) == expected and len(both) == len(expected) and set(first) < set(both)
    for kind in ("Patient", "Observation"):
        ids = [r.line_id for r in sorted(both, key=lambda r: (r.exported_at, r.file_name, r.line_no)) if r.resource_type == kind]
        assert ids == sorted(set(ids))
    assert load.loaded(spark, str(tmp_path / "out"), "Patient").count() == 3
    (tmp_path / "in" / "bx-3").mkdir()
    (tmp_path / "in" / "bx-3" / "Patient.000.ndjson").write_text("{}\n")
    with pytest.raises(ValueError, match="bx-3"):
        land()


def test_failed_refresh_leaves_previous_version_readable(spark, tmp_path):
    table = str(tmp_path / "table")
    publish(spark.createDataFrame([("a", 1)], "k string, v int"), table)
    # A refresh whose data fails while being written (made-up bad time text).
    bad = spark.createDataFrame([("b", "not a time")], "k string, t string").select(
        "k", iso_instant(F.col("t")).alias("v"))
    with pytest.raises(Exception):
        publish(bad, table)
    assert [tuple(r) for r in read_published(spark, table).collect()] == [("a", 1)]
    publish(spark.createDataFrame([("c", 3)], "k string, v int"), table)
    assert [tuple(r) for r in read_published(spark, table).collect()] == [("c", 3)]
