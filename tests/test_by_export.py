"""Answers and profiles after each export, against a plain-Python load of the lines landed so far."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

import bruteforce as bf
import bruteforce_analyses as ba
from careplane.plans import by_export, exports, marts
from test_analyses import keyed, naive, norm


@pytest.fixture
def until(base, monkeypatch):
    """Makes the plain-Python versions see only lines exported up to a time."""
    tables = {table: pq.read_table(f"{base}/{table}.parquet").to_pylist() for table in bf.TABLES.values()}

    def limit(time):
        monkeypatch.setattr(bf, "read_rows", lambda _, table: [r for r in tables[table] if r["exported_at"] <= time])

    times = sorted({r["exported_at"] for rows in tables.values() for r in rows})
    return times, limit


def landed_in_parts(base, times, tmp_path):
    """Folders with the lines landed after a third, two thirds (twice) and all of the exports."""
    for last in (times[len(times) // 3], times[2 * len(times) // 3], times[2 * len(times) // 3], times[-1]):
        folder = tmp_path / f"until-{last:%Y%m%d%H%M%S%f}"
        folder.mkdir(exist_ok=True)
        for table in bf.TABLES.values():
            rows = pq.read_table(f"{base}/{table}.parquet")
            pq.write_table(rows.filter([t <= last for t in rows["exported_at"].to_pylist()]), folder / f"{table}.parquet")
        yield last, str(folder)


def test_answers_by_export(spark, base, until):
    times, limit = until
    found = {naive(r.exported_at): (r.patients, r.patients_with_influenza_vaccine, r.top_5_vaccines and [tuple(v) for v in r.top_5_vaccines],
                                    r.avg_vital_signs_per_patient, r.patients_with_cholesterol_report)
             for r in by_export.answers_by_export(spark, base).collect()}
    expected = {}
    for time in times:
        limit(time)
        influenza, top = bf.mart_immunization_stats(base)
        expected[naive(time)] = (len(bf.stg_patient(base)), influenza, top, bf.mart_vital_signs_per_patient(base),
                                 len(bf.mart_recent_cholesterol_report(base)))
    assert found == expected


def _tuples(frame):
    return {tuple(map(naive, row)) for row in frame.collect()}


def test_profile_changes_in_one_run_and_in_several(spark, base, until, tmp_path):
    times, limit = until
    expected, before = set(), {}
    for time in times:
        limit(time)
        now = bf.mart_patient_profile(base)
        expected |= {(naive(time), key, "changed" if key in before else "added", *map(naive, profile))
                     for key, profile in now.items() if before.get(key) != profile}
        before = now
    assert any(row[2] == "changed" for row in expected)
    at_once = by_export.profile_changes_by_export(spark, base, str(tmp_path / "once"))
    assert _tuples(at_once) == expected and at_once.count() == len(expected)

    # The same exports landed and applied in three parts, the second part twice.
    for last, folder in landed_in_parts(base, times, tmp_path):
        found = by_export.profile_changes_by_export(spark, folder, str(tmp_path / "state"))
        assert _tuples(found) == {row for row in expected if row[0] <= naive(last)}
    assert _tuples(by_export.current_profiles(spark, str(tmp_path / "state"))) == _tuples(marts.mart_patient_profile(spark, base))


def test_version_history_in_several_runs(spark, base, until, tmp_path):
    state = str(tmp_path / "state")
    for _, folder in landed_in_parts(base, until[0], tmp_path):
        closed = {path: path.stat().st_mtime_ns for path in (tmp_path / "state" / "closed").rglob("*.parquet")}
        found = exports.resource_version_history(spark, folder, state)
        assert keyed(found, ["resource_type", "id", "version_no"], found.columns[3:]) == norm(ba.version_history(folder))
        assert all(path.stat().st_mtime_ns == time for path, time in closed.items())


def test_profiles_survive_a_run_that_failed_half_way(spark, base, tmp_path, monkeypatch):
    state = str(tmp_path / "state")
    write, calls = by_export.upsert, []

    def failing(*args):
        calls.append(args)
        if len(calls) == 2:
            raise OSError("disk gone")
        write(*args)

    monkeypatch.setattr(by_export, "upsert", failing)
    with pytest.raises(OSError):
        by_export.profile_changes_by_export(spark, base, state)
    found = by_export.profile_changes_by_export(spark, base, state)
    assert _tuples(found) == _tuples(by_export.profile_changes_by_export(spark, base, str(tmp_path / "fresh")))
    assert _tuples(by_export.current_profiles(spark, state)) == _tuples(marts.mart_patient_profile(spark, base))
