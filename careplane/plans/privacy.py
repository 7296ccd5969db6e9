"""Releases without identities, and the removal of every trace of a patient."""

from __future__ import annotations

import hmac
import secrets
from collections.abc import Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careplane.functions.times import utc_date
from careplane.plans.staging import staged, with_patient_id
from careplane.plans.warehouse import REJECTS, load_export, loaded_raw_table
from careplane.session import job_dir, work_dir
from careplane.sources.landing import LANDING_COLUMNS, LANDING_TABLES, RESOURCE_TYPES, all_landed_lines, landed_lines
from careplane.sources.sinks import new_version, publish, read_published

#: Setting that holds the secret of a release.
SECRET_SETTING = "spark.careplane.release.secret"


# ---------------------------------------------------------------- release

def pseudonym(patient_id: Column, secret: bytes) -> Column:
    """A keyed digest of an id. The secret travels inside the function, so no plan or log shows it."""
    @F.pandas_udf("string")
    def keyed(ids: pd.Series) -> pd.Series:
        return ids.map(lambda i: hmac.new(secret, i.encode(), "sha256").hexdigest())

    return keyed(patient_id)


def deidentified_release(spark: SparkSession, base_dir: str, secret: bytes | None = None, target_dir: str | None = None) -> DataFrame:
    """Write and return the facts of all loaded patients without identities or dates.

    A patient's facts share a key that only the secret can reproduce; the same secret gives the same keys. Without
    one, the session's SECRET_SETTING is used, or else a random secret that is forgotten, so that this release
    cannot be linked to another. Days count from the patient's first dated fact.
    """
    setting = spark.conf.get(SECRET_SETTING, None)
    secret = secret or (setting.encode() if setting else secrets.token_bytes(32))
    work_dir(spark)
    nothing = F.lit(None).cast("string")
    frames = []
    for rtype, category, code, at in (("Immunization", nothing, "cvx_code", "occurrence_at"), ("Observation", F.col("category"), "code", "effective_at"),
                                      ("DiagnosticReport", nothing, "code", "effective_at")):
        frames.append(with_patient_id(staged(spark, base_dir, rtype)).select(
            "patient_id", F.lit(rtype).alias("resource_type"), category.alias("category"), F.col(code).alias("code"), "status", utc_date(F.col(at)).alias("date")))
    facts = reduce(DataFrame.unionByName, frames).checkpoint()
    # The first day is a minimum that is combined before the shuffle; no patient's facts are sorted.
    first = facts.groupBy("patient_id").agg(F.min("date").alias("first"))
    patients = staged(spark, base_dir, "Patient").select("patient_id", "gender", F.year("birth_date").alias("birth_year")).join(first, "patient_id")
    patients = patients.withColumn("patient_key", pseudonym(F.col("patient_id"), secret))
    released = facts.join(patients, "patient_id").select(
        "patient_key", "resource_type", "category", "code", "status", F.date_diff("date", "first").alias("day"), "gender", "birth_year")
    target = target_dir or job_dir(spark, "release", base_dir)
    publish(released, target)
    return read_published(spark, target)


# ---------------------------------------------------------------- erasure

#: Ids that are sent to every task, some 100 bytes each.
SHORT_LIST = 100_000
#: What an id can stand next to: anything but a letter, a digit or a hyphen.
_BREAK = r"[^\p{L}\p{N}-]+"


def mentions(texts: DataFrame, ids: DataFrame, text: str, keep: list[str]) -> DataFrame:
    """Columns ``keep`` and patient_id of every text that contains one of the ids, in any case, between breaks.

    Texts are cut at breaks, and the pieces are joined with the first piece of each id. So the cost does not
    grow with the number of ids, as it would with one search for each. An id with several pieces is then looked
    up in the whole text; it must hold a letter or digit.
    """
    pieces = F.array_compact(F.transform(F.split(F.lower("patient_id"), _BREAK), lambda p: F.nullif(p, F.lit(""))))
    wanted = ids.select("patient_id", F.element_at(pieces, 1).alias("piece"), (F.lower("patient_id") != F.element_at(pieces, 1)).alias("longer"))
    cut = texts.select(*keep, F.col(text).alias("text"), F.explode(F.array_distinct(F.split(F.lower(text), _BREAK))).alias("piece"))
    exact = F.expr(r"concat('(?<![\\p{L}\\p{N}-])\\Q', lower(patient_id), '\\E(?![\\p{L}\\p{N}-])')")
    # A short list of ids goes to every task; a long one is shuffled with the pieces.
    wanted = F.broadcast(wanted) if ids.count() <= SHORT_LIST else wanted.hint("merge")
    found = cut.join(wanted, "piece").where(~F.col("longer") | F.rlike(F.lower("text"), exact))
    return found.groupBy(*keep).agg(F.min("patient_id").alias("patient_id"))


def patient_erasure(spark: SparkSession, base_dir: str, patient_ids: Sequence[str] | None = None, target_dir: str | None = None) -> DataFrame:
    """Write landing and raw tables without any trace of the given patients; return the removed lines.

    By default the smallest patient id is erased. The tables in ``base_dir`` stay as they are: the new ones lie in
    ``target_dir``, for the owner to put in their place. The raw tables, reject reports and so every model are
    loaded afresh from the lines that are left. The job fails if it still finds one of the ids in what it wrote.
    """
    target = target_dir or f"{job_dir(spark, 'erasure', base_dir)}/{new_version()}"
    if patient_ids is None:
        smallest = staged(spark, base_dir, "Patient").agg(F.min("patient_id")).first()[0]
        patient_ids = [] if smallest is None else [smallest]
    ids = spark.createDataFrame([(i,) for i in patient_ids], "patient_id string")
    work_dir(spark)
    removed = mentions(all_landed_lines(spark, base_dir), ids, "line", ["resource_type", "line_id"]).checkpoint()
    for rtype in RESOURCE_TYPES:
        gone = removed.where(F.col("resource_type") == rtype).select("line_id")
        landed_lines(spark, base_dir, rtype).select(*LANDING_COLUMNS).join(gone, "line_id", "left_anti").select(*LANDING_COLUMNS) \
            .write.parquet(f"{target}/{LANDING_TABLES[rtype]}.parquet")
    load_export(spark, target, target)
    written = [all_landed_lines(spark, target).select("line")]
    for rtype in RESOURCE_TYPES:
        written += [loaded_raw_table(spark, target, rtype).select(F.col("resource").alias("line")),
                    spark.read.schema("line string").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
                    .parquet(f"{target}/{REJECTS}/{rtype}")]
    left = mentions(reduce(DataFrame.unionByName, written), ids, "line", []).first()
    if left and left["patient_id"]:
        raise RuntimeError("an erased patient is still in the written tables")
    return removed
