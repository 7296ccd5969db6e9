"""Session settings the jobs rely on, and where jobs may write."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

# Settings every careplane job expects. The time zone pins the rendering of
# instants; all date arithmetic in the package is zone-independent anyway.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    # JSON objects with a repeated key keep the last value, as JSON readers do.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the settings the jobs expect."""
    builder = SparkSession.builder.appName("careplane").config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> None:
    """Apply the runtime SQL settings that change results, on an existing session."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def work_dir(spark: SparkSession) -> str:
    """The shared folder jobs write intermediate and published tables under.

    It is the cluster's ``spark.checkpoint.dir``. Only a single-machine session
    without one gets a fresh local folder; on a cluster that is an error.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared storage; a fresh folder of
        # this run stands in for it.
        path = tempfile.mkdtemp(prefix="careplane-")
        spark.sparkContext.setCheckpointDir(path)
    if not path:
        raise ValueError("spark.checkpoint.dir is not set; writing jobs need a shared folder")
    return path.rstrip("/")


def job_dir(spark: SparkSession, job: str, base_dir: str) -> str:
    """Default folder of a writing job for one input folder, under :func:`work_dir`.

    Incremental and streaming jobs keep state there, so it is keyed by the input:
    the same job over another landing folder never resumes the wrong state.
    """
    digest = hashlib.sha1(base_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{work_dir(spark)}/{job}/{digest}"
