"""Answers and profiles as they stood after each export, in one pass over all exports.

A resource counts with the version that was landed last so far. Each version therefore holds from its own export
until the next one that brings another, and it adds to an answer when it begins and takes that back when it ends.
Sums of these changes in the order of the exports give every answer at every time, without building any state
more than once. A key has at most one row per export, so even the busiest patient is a short list.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careplane.functions.codes import LIPID_LAB_CODES, VITAL_SIGNS_CATEGORY, is_influenza, vaccine_name
from careplane.functions.times import utc_date
from careplane.operators.counting import rounded_mean
from careplane.operators.latest import latest_per_key
from careplane.plans.load import kept_fields
from careplane.plans.staging import field_texts, typed, with_patient_id
from careplane.session import job_dir, work_dir
from careplane.sources.buckets import read_buckets, touched_buckets, upsert
from careplane.sources.landing import all_landed_lines, landed_lines
from careplane.sources.sinks import publish, read_all_versions

TOP = 5


# ---------------------------------------------------------------- versions and their changes

def versions_by_export(lines: DataFrame, resource_type: str) -> DataFrame:
    """Staging rows of each resource, one for every export that brought it, with ``since`` and ``line_id``."""
    rows = kept_fields(lines, resource_type, *field_texts(resource_type))
    return typed(latest_per_key(rows, ["id", "exported_at"], ["line_id"]).withColumnRenamed("exported_at", "since"), resource_type)


def changes(versions: DataFrame, key: str) -> DataFrame:
    """Each version twice: ``at`` its beginning with ``sign`` 1, and at its end, if it has one, with -1."""
    until = F.lead("since").over(Window.partitionBy(key).orderBy("since"))
    ends = F.array(F.struct(F.col("since").alias("at"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("sign")))
    return versions.withColumn("until", until).select("*", F.inline(ends)).where("at is not null").drop("since", "until")


def running(events: DataFrame, keys: list[str], *amounts: str) -> DataFrame:
    """The sums so far of each amount, per key and export that changed one of them."""
    summed = events.groupBy(*keys, "at").agg(*[F.sum(a).alias(a) for a in amounts])
    so_far = Window.partitionBy(*keys).orderBy("at")
    return summed.select(*keys, "at", *[F.sum(a).over(so_far).alias(a) for a in amounts])


def turns(sums: DataFrame, keys: list[str], holds: Column) -> DataFrame:
    """keys, at and ``turn``: 1 where the condition begins to hold for a key, -1 where it ends."""
    now = holds.cast("int")
    before = F.coalesce(F.lag(now).over(Window.partitionBy(*keys).orderBy("at")), F.lit(0))
    return sums.select(*keys, "at", (now - before).alias("turn")).where("turn <> 0")


# ---------------------------------------------------------------- answers

def _patients_with_cholesterol_report(observations: DataFrame, reports: DataFrame) -> DataFrame:
    """Turns of patients who have a report on a day with one of their lipid labs."""
    labs = with_patient_id(observations).where(F.col("code").isin(list(LIPID_LAB_CODES)))
    rows = [frame.where("effective_at is not null").select("patient_id", utc_date(F.col("effective_at")).alias("day"), "at",
                                                           labs_.alias("labs"), reports_.alias("reports"))
            for frame, labs_, reports_ in ((labs, F.col("sign"), F.lit(0)), (with_patient_id(reports), F.lit(0), F.col("sign")))]
    days = running(rows[0].unionByName(rows[1]), ["patient_id", "day"], "labs", "reports")
    shared = turns(days, ["patient_id", "day"], (F.col("labs") > 0) & (F.col("reports") > 0))
    return turns(running(shared, ["patient_id"], "turn"), ["patient_id"], F.col("turn") > 0)


def _top_vaccines(immunizations: DataFrame, exports: DataFrame) -> DataFrame:
    """exported_at and top_5_vaccines of every export after which there are immunizations."""
    name = vaccine_name(F.col("vaccine_display"), F.col("cvx_code")).alias("vaccine_name")
    counts = running(immunizations.select(name, "at", "sign"), ["vaccine_name"], "sign").join(exports, F.col("at") == F.col("exported_at"))
    next_number = F.lead("number").over(Window.partitionBy("vaccine_name").orderBy("number"))
    held = counts.withColumn("last", F.coalesce(next_number - 1, F.col("exports"))).select(
        "vaccine_name", F.col("sign").alias("administrations"), F.explode(F.sequence("number", "last")).alias("number"))
    order = [F.col("administrations").desc(), F.col("vaccine_name").asc_nulls_last()]
    best = (held.where("administrations > 0").withColumn("rank", F.row_number().over(Window.partitionBy("number").orderBy(*order)))
            .where(F.col("rank") <= TOP))
    ranked = F.array_sort(F.collect_list(F.struct("rank", "vaccine_name", "administrations")))
    return best.groupBy("number").agg(F.transform(ranked, lambda x: F.struct(
        x["vaccine_name"].alias("vaccine_name"), x["administrations"].alias("administrations"))).alias("top_5_vaccines"))


def answers_by_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """The marts' answers after each export time: how new data and corrections moved them.

    An export without usable lines repeats the answers before it. The last row equals the marts.
    """
    patients, immunizations, observations, reports = (
        changes(versions_by_export(landed_lines(spark, base_dir, rtype), rtype), key) for rtype, key in (
            ("Patient", "patient_id"), ("Immunization", "immunization_id"), ("Observation", "observation_id"),
            ("DiagnosticReport", "diagnostic_report_id")))
    influenza = with_patient_id(immunizations).where(is_influenza(F.col("vaccine_display"), F.col("cvx_code")))
    vitals = running(with_patient_id(observations).where(F.col("category") == VITAL_SIGNS_CATEGORY), ["patient_id"], "sign")
    measures = {
        "patients": patients.select("at", F.col("sign").alias("turn")),
        "influenza": turns(running(influenza, ["patient_id"], "sign"), ["patient_id"], F.col("sign") > 0),
        "with_vitals": turns(vitals, ["patient_id"], F.col("sign") > 0),
        "vitals": observations.where(F.col("category") == VITAL_SIGNS_CATEGORY).select("at", F.col("sign").alias("turn")),
        "cholesterol": _patients_with_cholesterol_report(observations, reports),
    }
    moved = reduce(DataFrame.unionByName, (frame.select("at", F.lit(name).alias("measure"), "turn") for name, frame in measures.items()))
    moved = moved.groupBy("at").agg(*[F.sum(F.when(F.col("measure") == name, F.col("turn"))).alias(name) for name in measures])
    # From here on there is one row per export.
    in_order = Window.orderBy("exported_at")
    exports = all_landed_lines(spark, base_dir).select("exported_at").distinct().select(
        "exported_at", F.row_number().over(in_order).alias("number"), F.count("*").over(Window.partitionBy()).cast("int").alias("exports"))
    totals = exports.join(moved, F.col("at") == F.col("exported_at"), "left").select(
        "exported_at", "number", *[F.coalesce(F.sum(name).over(in_order), F.lit(0)).alias(name) for name in measures])
    return totals.join(_top_vaccines(immunizations, exports), "number", "left").select(
        "exported_at", "patients", F.col("influenza").alias("patients_with_influenza_vaccine"), "top_5_vaccines",
        rounded_mean(F.col("vitals"), F.col("with_vitals")).alias("avg_vital_signs_per_patient"),
        F.col("cholesterol").alias("patients_with_cholesterol_report"))


# ---------------------------------------------------------------- profiles

ATTRIBUTES = "gender string, birth_date date, deceased_at timestamp, family_name string, given_name string"
COUNTS = ["immunization_count", "vital_sign_observation_count"]
PROFILE_SCHEMA = f"patient_id string, at timestamp, person struct<{ATTRIBUTES.replace(' ', ':').replace(',:', ',')}>, {COUNTS[0]} bigint, {COUNTS[1]} bigint"
FACT_SCHEMA = f"fact string, since timestamp, line_id bigint, patient_id string, {COUNTS[0]} int, {COUNTS[1]} int"
CHANGE_SCHEMA = f"exported_at timestamp, patient_id string, change string, {ATTRIBUTES}, {COUNTS[0]} bigint, {COUNTS[1]} bigint"


def _new_facts(spark: SparkSession, base_dir: str, after: Column) -> DataFrame:
    """Which patient's counts each newly exported version of a fact adds to."""
    frames = []
    for rtype, key, immunization, vital in (("Immunization", "immunization_id", F.lit(1), F.lit(0)),
                                            ("Observation", "observation_id", F.lit(0), F.coalesce(F.col("category") == VITAL_SIGNS_CATEGORY, F.lit(False)))):
        rows = with_patient_id(versions_by_export(landed_lines(spark, base_dir, rtype).where(after), rtype))
        frames.append(rows.select(F.concat(F.lit(f"{rtype}/"), key).alias("fact"), "since", "line_id", "patient_id",
                                  immunization.alias(COUNTS[0]), vital.cast("int").alias(COUNTS[1])))
    return frames[0].unionByName(frames[1])


def _events(facts: DataFrame, known_facts: DataFrame, people: DataFrame) -> DataFrame:
    """patient_id, at, person and the change of both counts: what each export did to each patient it touched."""
    both = known_facts.join(facts, "fact", "left_semi").withColumn("known", F.lit(True)).unionByName(facts.withColumn("known", F.lit(False)))
    # The beginning of a known version is in the profile already.
    moved = changes(both, "fact").where("not known or sign < 0")
    events = moved.select("patient_id", "at", F.lit(None).cast(people.schema["person"].dataType).alias("person"),
                          *[(F.col(c) * F.col("sign")).cast("bigint").alias(c) for c in COUNTS])
    events = events.unionByName(people.select("*", *[F.lit(0).cast("bigint").alias(c) for c in COUNTS]))
    return events.groupBy("patient_id", "at").agg(F.max("person").alias("person"), *[F.sum(c).alias(c) for c in COUNTS])


def _timeline(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each touched patient's profile after every export that touched it, with the profile before."""
    stored = profiles.withColumnRenamed("at", "reached")
    # Changes that a profile already holds, after a run that failed half-way, do not count again.
    steps = events.join(stored.select("patient_id", "reached"), "patient_id", "left").where("reached is null or at > reached").drop("reached")
    start = stored.join(steps, "patient_id", "left_semi").select("patient_id", F.lit(None).cast("timestamp").alias("at"), "person", *COUNTS)
    order = Window.partitionBy("patient_id").orderBy(F.col("at").asc_nulls_first())
    reached = start.unionByName(steps).select("patient_id", "at", F.last("person", ignorenulls=True).over(order).alias("person"),
                                              *[F.sum(c).over(order).alias(c) for c in COUNTS])
    profile = F.when(F.col("person").isNotNull(), F.struct("person", *COUNTS))
    return reached.withColumn("before", F.lag(profile).over(order)).where("at is not null")


def profile_changes_by_export(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Bring the written profile table up to date, and return which profiles each export added or changed.

    A run reads only exports later than the last one applied, and of the stored tables only the buckets they
    touch. A new version takes back what the one before it counted, so a fact that moves to another patient changes
    both profiles. Facts may arrive before their patient. Running again without new exports changes nothing.
    """
    folder = state_dir or job_dir(spark, "profiles", base_dir)
    work_dir(spark)
    last = read_all_versions(spark, f"{folder}/applied", "at timestamp").agg(F.max("at")).first()[0]
    after = F.lit(True) if last is None else F.col("exported_at") > F.lit(last)
    facts = _new_facts(spark, base_dir, after).checkpoint()
    people = versions_by_export(landed_lines(spark, base_dir, "Patient").where(after), "Patient").select(
        "patient_id", F.col("since").alias("at"), F.struct("gender", "birth_date", "deceased_at", "family_name", "given_name").alias("person")).checkpoint()
    reached = facts.select(F.col("since").alias("at")).unionByName(people.select("at")).agg(F.max("at").alias("at")).checkpoint()
    if reached.first()[0] is not None:
        known = read_buckets(spark, f"{folder}/facts", FACT_SCHEMA, touched_buckets(facts, f"{folder}/facts", "fact"))
        events = _events(facts, known, people).checkpoint()
        profiles = read_buckets(spark, f"{folder}/profiles", PROFILE_SCHEMA, touched_buckets(events, f"{folder}/profiles", "patient_id"))
        steps = _timeline(events, profiles).checkpoint()
        now = F.struct("person", *COUNTS)
        changed = steps.where(F.col("person").isNotNull() & ~now.eqNullSafe(F.col("before"))).select(
            F.col("at").alias("exported_at"), "patient_id", F.when(F.col("before").isNull(), "added").otherwise("changed").alias("change"),
            "person.*", *COUNTS)
        publish(changed, f"{folder}/changes")
        upsert(latest_per_key(steps.drop("before"), ["patient_id"], ["at"]), f"{folder}/profiles", "patient_id", ["at"])
        upsert(latest_per_key(facts, ["fact"], ["since", "line_id"]), f"{folder}/facts", "fact", ["since", "line_id"])
        publish(reached, f"{folder}/applied")
    # A run that was repeated after a failure may have written its changes twice.
    return read_all_versions(spark, f"{folder}/changes", CHANGE_SCHEMA).distinct()


def current_profiles(spark: SparkSession, state_dir: str) -> DataFrame:
    """The profile table that :func:`profile_changes_by_export` keeps, in the shape of the profile mart."""
    rows = read_buckets(spark, f"{state_dir}/profiles", PROFILE_SCHEMA).where("person is not null")
    return rows.select("patient_id", "person.*", *COUNTS)
