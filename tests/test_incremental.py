"""Streams and incremental merges end where a full batch load ends, however they are batched."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from careplane.plans import load, marts, merge, staging
from careplane.plans.merge import apply_exports
from careplane.sources import buckets
from careplane.sources.landing import LANDING_SCHEMA, LANDING_TABLES, RESOURCE_TYPES
from careplane.streaming import aggregates, ingest
from paths import data_dir

TABLES = ("patient_ndjson", "immunization_ndjson", "observation_ndjson", "report_ndjson")


@pytest.fixture(scope="module")
def split_landing(tmp_path_factory):
    """The sf0.001 landing tables re-landed as three files each, in line_id order."""
    source = data_dir("sf0.001")
    target = tmp_path_factory.mktemp("landing")
    for table in TABLES:
        rows = pq.read_table(os.path.join(source, f"{table}.parquet")).sort_by("line_id")
        step = (rows.num_rows + 2) // 3
        for part in range(3):
            pq.write_table(rows.slice(part * step, step), str(target / f"{table}-{part}.parquet"))
    return str(target)


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()),
                  key=lambda row: tuple((value is None, value if value is not None else 0) for value in row))


def test_stream_vital_counts_equal_batch_and_survive_restart(spark, split_landing, tmp_path):
    state = str(tmp_path / "vitals")
    streamed = _rows(aggregates.streaming_vital_sign_counts(spark, split_landing, state, 1),
                     "patient_id", "vital_signs")
    batch = _rows(marts.vital_sign_counts(staging.stg_observation(spark, data_dir("sf0.001"))),
                  "patient_id", "vital_signs")
    assert streamed == batch
    again = _rows(aggregates.streaming_vital_sign_counts(spark, split_landing, state, 1),
                  "patient_id", "vital_signs")
    assert again == batch


def test_stream_daily_counts_equal_batch(spark, split_landing, tmp_path):
    streamed = _rows(aggregates.streaming_daily_observation_counts(spark, split_landing, str(tmp_path / "d"), 1),
                     "day", "category", "observations")
    obs = staging.stg_observation(spark, data_dir("sf0.001")).where(F.col("effective_at").isNotNull())
    from careplane.functions.times import utc_date
    batch = obs.groupBy(utc_date(F.col("effective_at")).alias("day"), "category").agg(
        F.count(F.lit(1)).alias("observations"))
    assert streamed == _rows(batch, "day", "category", "observations")


def test_stream_influenza_cohort_equals_batch(spark, split_landing, tmp_path):
    streamed = _rows(aggregates.streaming_influenza_cohort(spark, split_landing, str(tmp_path / "f"), 1),
                     "patient_id", "first_flu_at")
    imm = staging.with_patient_id(staging.stg_immunization(spark, data_dir("sf0.001")))
    from careplane.functions.codes import is_influenza
    flu = imm.where(is_influenza(F.col("vaccine_display"), F.col("cvx_code"))).groupBy("patient_id") \
        .agg(F.min("occurrence_at").alias("first_flu_at"))
    assert streamed == _rows(flu, "patient_id", "first_flu_at")
    stats = marts.mart_immunization_stats(spark, data_dir("sf0.001")).first()
    assert len(streamed) == stats.patients_with_influenza_vaccine


def _full_load(spark, base):
    frames = []
    for rtype in ("Patient", "Immunization", "Observation", "DiagnosticReport"):
        frames.append(load.loaded(spark, base, rtype).select(
            F.lit(rtype).alias("resource_type"), "id", "line_id", "exported_at"))
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return _rows(result, "resource_type", "id", "line_id", "exported_at")


def test_stream_raw_ingest_equals_full_load_and_survives_restart(spark, split_landing, tmp_path):
    state = str(tmp_path / "raw")
    full = _full_load(spark, data_dir("sf0.001"))
    for _ in range(2):
        streamed = _rows(ingest.streaming_raw_ingest(spark, split_landing, state, 1),
                         "resource_type", "id", "line_id", "exported_at")
        assert streamed == full


def test_merge_in_batches_with_a_repeat_equals_full_load(spark, tmp_path):
    base = data_dir("sf0.001")
    exports = sorted({r.export_id for r in spark.read.parquet(f"{base}/observation_ndjson.parquet")
                      .select("export_id").distinct().collect()})
    state = str(tmp_path / "merge")
    apply_exports(spark, base, state, exports[len(exports) // 2:])
    apply_exports(spark, base, state, exports[: len(exports) // 3])
    apply_exports(spark, base, state, exports[: len(exports) // 3])
    final = apply_exports(spark, base, state)
    assert _rows(final, "resource_type", "id", "line_id", "exported_at") == _full_load(spark, base)


def test_default_state_is_kept_per_landing_folder(spark):
    from careplane.plans.merge import incremental_export_merge
    for name in ("sf0.001", "odd", "sf0.001"):
        base = data_dir(name)
        merged = _rows(incremental_export_merge(spark, base), "resource_type", "id", "line_id", "exported_at")
        assert merged == _full_load(spark, base), name


def _documents(spark, folder, read):
    return {rtype: sorted(map(tuple, read(spark, folder, rtype).collect())) for rtype in RESOURCE_TYPES}


def test_an_update_rewrites_only_its_buckets(spark, tmp_path):
    table = str(tmp_path / "table")
    spark.conf.set("spark.sql.shuffle.partitions", "16")

    def put(*rows):
        buckets.upsert(spark.createDataFrame(rows, "id string, at int, value string"), table, "id", ["at"])
        return {tuple(r) for r in buckets.read_buckets(spark, table, "id string, at int, value string").collect()}

    assert put(*[(f"r{i}", 1, "old") for i in range(200)]) == {(f"r{i}", 1, "old") for i in range(200)}
    before = buckets.bucket_folders(spark, table)
    after_one = put(("r5", 2, "new"), ("r6", 0, "late"))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert after_one == {(f"r{i}", 1, "old") for i in range(200) if i != 5} | {("r5", 2, "new")}
    changed = {b for b, folder in buckets.bucket_folders(spark, table).items() if folder != before[b]}
    assert 1 <= len(changed) <= 2 < len(before)
    assert put(("r5", 2, "new")) == after_one


def test_lines_of_one_export_stay_in_many_tasks(spark, tmp_path, monkeypatch):
    at = dt.datetime(2024, 1, 1)
    lines = [(i, "only", "made-up.ndjson", i, at, f'{{"id": "r{i}"}}') for i in range(40)]
    fields = ("line_id", "export_id", "file_name", "line_no", "exported_at", "line")
    for table in LANDING_TABLES.values():
        rows = spark.createDataFrame([dict(zip(fields, line, strict=True)) for line in lines], LANDING_SCHEMA)
        rows.repartition(4).write.parquet(str(tmp_path / "landing" / f"{table}.parquet"))
    tasks = []
    monkeypatch.setattr(merge, "merge_lines", lambda new, *_: tasks.append(new.select(F.spark_partition_id()).distinct().count()))
    apply_exports(spark, str(tmp_path / "landing"), str(tmp_path / "state"))
    assert len(tasks) == len(RESOURCE_TYPES)
    assert min(tasks) > 1


def test_a_table_that_starts_with_many_rows_gets_more_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(buckets, "BUCKET_ROWS", 10)
    table, schema = str(tmp_path / "table"), "id string, at int"
    rows = [(f"r{i}", at) for i in range(100) for at in (1, 2)]
    buckets.upsert(spark.createDataFrame(rows, schema), table, "id", ["at"])
    assert len(buckets.bucket_folders(spark, table)) > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sorted(map(tuple, buckets.read_buckets(spark, table, schema).collect())) == sorted((f"r{i}", 2) for i in range(100))
