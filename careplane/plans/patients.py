"""Patient-level analyses: activity, cohorts, gaps, indexes and data-quality flags.

Facts refer to patients by the warehouse rule (second '/' field of the
reference); ids compare exactly. Facts are aggregated per patient before they
meet the patient table, so a patient with a large share of the facts is one
row by the time a join happens.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careplane.functions.codes import (INFLUENZA_CODES, INFLUENZA_TERM, LIPID_LAB_CODES,
                                       VITAL_SIGNS_CATEGORY, is_influenza)
from careplane.functions.text import normalised_name
from careplane.functions.times import utc_date
from careplane.operators.counting import zero_filled
from careplane.plans.facts import FACT_TYPES, all_facts
from careplane.plans.lines import classified_lines
from careplane.plans.load import current_versions
from careplane.plans.marts import dated_reports, lipid_labs, mart_patient_profile
from careplane.plans.staging import staged, with_patient_id
from careplane.sources.landing import code_sets as read_code_sets


def activity_span(facts: DataFrame, stg_patient: DataFrame) -> DataFrame:
    """Per referenced patient id: fact counts by type, time span, active UTC days, known flag."""
    per_patient = facts.groupBy("patient_id").agg(
        F.count_if(F.col("resource_type") == "Immunization").alias("immunizations"),
        F.count_if(F.col("resource_type") == "Observation").alias("observations"),
        F.count_if(F.col("resource_type") == "DiagnosticReport").alias("reports"),
        F.min("fact_at").alias("first_at"), F.max("fact_at").alias("last_at"),
        F.count_distinct(utc_date(F.col("fact_at"))).alias("active_days"))
    known = stg_patient.select("patient_id", F.lit(True).alias("known"))
    joined = per_patient.join(known, "patient_id", "left")
    return joined.select(
        "patient_id", *[F.col(c).cast("bigint").alias(c) for c in ("immunizations", "observations", "reports")],
        "first_at", "last_at", F.col("active_days").cast("bigint").alias("active_days"),
        F.coalesce(F.col("known"), F.lit(False)).alias("known"))


def patient_activity_span(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per referenced patient id: fact counts by type, activity span and active days."""
    return activity_span(all_facts(spark, base_dir), staged(spark, base_dir, "Patient"))


def demographics(stg_patient: DataFrame) -> DataFrame:
    """Patients per gender (as written) and birth decade, with deceased counts."""
    decade = (F.floor(F.year("birth_date") / 10) * 10).cast("int")
    return stg_patient.groupBy("gender", decade.alias("birth_decade")).agg(
        F.count(F.lit(1)).alias("patients"),
        F.count_if(F.col("deceased_at").isNotNull()).alias("deceased"))


def patient_demographics_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loaded patients per gender and birth decade, with deceased counts."""
    return demographics(staged(spark, base_dir, "Patient"))


def most_active(facts: DataFrame, stg_patient: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` known patients with the most facts, ties by id; ranked 1..k."""
    counts = facts.groupBy("patient_id").agg(F.count(F.lit(1)).alias("facts"))
    patients = zero_filled(stg_patient.select("patient_id"), "patient_id", counts)
    top = patients.orderBy(F.col("facts").desc(), F.col("patient_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("facts").desc(), F.col("patient_id").asc()))
    # The ranking window sees at most k rows, left by the limit.
    return top.select(rank.cast("int").alias("rank"), "patient_id", "facts")


def most_active_patients(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 100 loaded patients with the most loaded facts."""
    return most_active(all_facts(spark, base_dir), staged(spark, base_dir, "Patient"))


def patient_document_lookup(spark: SparkSession, base_dir: str, patient_id: str | None = None) -> DataFrame:
    """Point lookup of one patient's current document (exact id match).

    The smallest id when none is given. Only lines of that id are shuffled.
    """
    lines = classified_lines(spark, base_dir, "Patient")
    if patient_id is None:
        patient_id = lines.agg(F.min("doc_id")).first()[0]
    current = current_versions(lines.where(F.col("doc_id") == F.lit(patient_id)), "Patient")
    return current.select(F.col("id").alias("patient_id"), "resource", "line_id", "exported_at")


def influenza_and_lipid(stg_patient: DataFrame, stg_immunization: DataFrame, stg_observation: DataFrame,
                        flu_codes: Sequence[str] = INFLUENZA_CODES, term: str = INFLUENZA_TERM,
                        lipid_codes: Sequence[str] = LIPID_LAB_CODES) -> DataFrame:
    """Known patients with at least one influenza immunization and one lipid lab."""
    imm = with_patient_id(stg_immunization)
    flu = imm.where(is_influenza(F.col("vaccine_display"), F.col("cvx_code"), flu_codes, term)) \
        .groupBy("patient_id").agg(F.count(F.lit(1)).alias("flu_rows"),
                                   F.min("occurrence_at").alias("first_flu_at"))
    labs = with_patient_id(stg_observation).where(F.col("code").isin(list(lipid_codes))) \
        .groupBy("patient_id").agg(F.count(F.lit(1)).alias("lipid_labs"),
                                   F.min("effective_at").alias("first_lipid_at"))
    both = stg_patient.select("patient_id").join(flu, "patient_id").join(labs, "patient_id")
    return both.select("patient_id", "flu_rows", "lipid_labs", "first_flu_at", "first_lipid_at")


def influenza_and_lipid_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loaded patients with both an influenza immunization and a lipid lab."""
    return influenza_and_lipid(staged(spark, base_dir, "Patient"), staged(spark, base_dir, "Immunization"),
                               staged(spark, base_dir, "Observation"))


def without_facts(stg_patient: DataFrame, facts: DataFrame) -> DataFrame:
    """Known patients no fact of ``facts`` refers to (an anti-join on distinct patient ids)."""
    referenced = facts.select("patient_id").distinct()
    return stg_patient.select("patient_id").join(referenced, "patient_id", "left_anti")


def patients_without_immunization(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loaded patients with no immunization record."""
    return without_facts(staged(spark, base_dir, "Patient"),
                         with_patient_id(staged(spark, base_dir, "Immunization")))


def patients_without_vital_signs(spark: SparkSession, base_dir: str,
                                 category: str = VITAL_SIGNS_CATEGORY) -> DataFrame:
    """Loaded patients with no vital-sign observation."""
    vitals = with_patient_id(staged(spark, base_dir, "Observation")).where(F.col("category") == category)
    return without_facts(staged(spark, base_dir, "Patient"), vitals)


def orphans(facts: DataFrame, stg_patient: DataFrame) -> DataFrame:
    """Per fact type and referenced id that matches no loaded patient: rows, smallest reference."""
    grouped = facts.groupBy("resource_type", "patient_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min("patient_reference").alias("example_reference"))
    return grouped.join(stg_patient.select("patient_id"), "patient_id", "left_anti") \
        .select("resource_type", "patient_id", "rows", "example_reference")


def orphan_patient_references(spark: SparkSession, base_dir: str) -> DataFrame:
    """Facts whose referenced id matches no loaded patient, per type and id."""
    return orphans(all_facts(spark, base_dir), staged(spark, base_dir, "Patient"))


def lab_days(stg_observation: DataFrame, stg_diagnostic_report: DataFrame,
             codes: Sequence[str] = LIPID_LAB_CODES) -> DataFrame:
    """Per patient and UTC day with a lipid lab: sorted codes, lab rows, whether a report exists."""
    days = lipid_labs(stg_observation, codes).groupBy("patient_id", "day").agg(
        F.sort_array(F.collect_set("code")).alias("codes"), F.count(F.lit(1)).alias("labs"))
    report_days = dated_reports(stg_diagnostic_report).select("patient_id", "day").distinct() \
        .withColumn("has_report", F.lit(True))
    joined = days.join(report_days, ["patient_id", "day"], "left")
    return joined.select("patient_id", "day", "codes", "labs",
                         F.coalesce(F.col("has_report"), F.lit(False)).alias("has_report"))


def lipid_lab_patient_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per patient and UTC day with lipid labs: codes, lab rows, report present."""
    return lab_days(staged(spark, base_dir, "Observation"), staged(spark, base_dir, "DiagnosticReport"))


def naming_a_patient(facts: DataFrame) -> DataFrame:
    """Facts whose reference gives a patient id.

    All other references give ``''``, which no patient has. Dropping them first keeps that one key,
    which may hold many facts, out of joins with patients.
    """
    return facts.where(F.col("patient_id") != "")


def record_index(stg_patient: DataFrame, facts: DataFrame) -> DataFrame:
    """Per known patient, sorted id arrays of their immunizations, observations and reports.

    The arrays are the output, so a heavy patient's arrays are built whole. They are collected before
    the join, in part before the shuffle, so no task receives such a patient's facts one by one.
    """
    known = stg_patient.select("patient_id")
    arrays = naming_a_patient(facts).groupBy("patient_id").agg(*[
        F.sort_array(F.collect_list(F.when(F.col("resource_type") == rtype, F.col("id")))).alias(name)
        for rtype, name in zip(FACT_TYPES, ("immunization_ids", "observation_ids", "report_ids"))])
    joined = known.join(arrays, "patient_id", "left")
    empty = F.array().cast("array<string>")
    return joined.select("patient_id", *[F.coalesce(F.col(c), empty).alias(c)
                                         for c in ("immunization_ids", "observation_ids", "report_ids")])


def patient_record_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per loaded patient, sorted ids of all their facts, for record retrieval."""
    return record_index(staged(spark, base_dir, "Patient"), all_facts(spark, base_dir))


def after_death(facts: DataFrame, stg_patient: DataFrame) -> DataFrame:
    """Facts dated strictly after their patient's recorded death, with whole minutes after."""
    dead = stg_patient.where(F.col("deceased_at").isNotNull()).select("patient_id", "deceased_at")
    late = naming_a_patient(facts).where(F.col("fact_at").isNotNull()).join(dead, "patient_id") \
        .where(F.col("fact_at") > F.col("deceased_at"))
    minutes = F.floor((F.unix_micros("fact_at") - F.unix_micros("deceased_at")) / F.lit(60_000_000))
    return late.select("resource_type", "id", "patient_id", "fact_at", "deceased_at",
                       minutes.cast("bigint").alias("minutes_after"))


def facts_after_death(spark: SparkSession, base_dir: str) -> DataFrame:
    """Facts dated after their patient's recorded death."""
    return after_death(all_facts(spark, base_dir), staged(spark, base_dir, "Patient"))


def before_birth(facts: DataFrame, stg_patient: DataFrame) -> DataFrame:
    """Facts whose UTC date is before their patient's birth date, with whole days before."""
    born = stg_patient.where(F.col("birth_date").isNotNull()).select("patient_id", "birth_date")
    dated = naming_a_patient(facts).where(F.col("fact_at").isNotNull()).withColumn("_day", utc_date(F.col("fact_at")))
    early = dated.join(born, "patient_id").where(F.col("_day") < F.col("birth_date"))
    return early.select("resource_type", "id", "patient_id", "fact_at", "birth_date",
                        F.datediff("birth_date", "_day").cast("int").alias("days_before"))


def facts_before_birth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Facts dated before their patient's birth date."""
    return before_birth(all_facts(spark, base_dir), staged(spark, base_dir, "Patient"))


def duplicate_candidates(stg_patient: DataFrame) -> DataFrame:
    """Groups of two or more patients sharing normalised family and given name and birth date."""
    named = stg_patient.where(F.col("family_name").isNotNull() & F.col("given_name").isNotNull()
                              & F.col("birth_date").isNotNull()) \
        .select("patient_id", normalised_name(F.col("family_name")).alias("family_norm"),
                normalised_name(F.col("given_name")).alias("given_norm"), "birth_date")
    groups = named.groupBy("family_norm", "given_norm", "birth_date").agg(
        F.count(F.lit(1)).alias("_n"), F.sort_array(F.collect_list("patient_id")).alias("patient_ids"))
    return groups.where(F.col("_n") >= 2).drop("_n")


def possible_duplicate_patients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loaded patients sharing normalised name and birth date."""
    return duplicate_candidates(staged(spark, base_dir, "Patient"))


def subset_counts(stg_patient: DataFrame, facts: DataFrame, modulus: int = 100) -> DataFrame:
    """Patients whose CRC-32 (UTF-8, unsigned) divides by ``modulus``, with their fact counts.

    The choice depends only on the id, never on scale or partitioning.
    """
    chosen = stg_patient.where(F.crc32(F.encode("patient_id", "UTF-8")) % modulus == 0).select("patient_id")
    counts = naming_a_patient(facts).join(chosen, "patient_id", "left_semi").groupBy("patient_id").agg(
        F.count_if(F.col("resource_type") == "Immunization").alias("immunizations"),
        F.count_if(F.col("resource_type") == "Observation").alias("observations"),
        F.count_if(F.col("resource_type") == "DiagnosticReport").alias("reports"))
    return zero_filled(chosen, "patient_id", counts)


def patient_subset_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per patient of the CRC-32 one-percent subset, their fact counts."""
    return subset_counts(staged(spark, base_dir, "Patient"), all_facts(spark, base_dir))



def vital_count_quantiles(profile: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99),
                          accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of per-patient vital-sign counts (zeros included).

    ``percentile_approx`` returns population values with a rank error of at
    most 1/``accuracy`` of the population; its summaries merge map-side.
    """
    values = profile.agg(F.percentile_approx("vital_sign_observation_count", list(quantiles), accuracy)
                         .alias("_values"), F.count(F.lit(1)).alias("_n"))
    pairs = values.where(F.col("_n") > 0).select(F.arrays_zip(
        F.array(*[F.lit(float(q)) for q in quantiles]).alias("quantile"),
        F.col("_values").alias("value")).alias("_pairs"))
    return pairs.select(F.inline("_pairs")).select(F.col("quantile").cast("double"),
                                                   F.col("value").cast("bigint"))


def approx_vital_count_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and upper quantiles of per-patient vital-sign counts."""
    return vital_count_quantiles(mart_patient_profile(spark, base_dir))


def power_of_two_buckets(profile: DataFrame) -> DataFrame:
    """Per-patient vital-sign counts in buckets [0,0], [1,1], [2,3], [4,7], ...

    The bucket comes from the bit length of the count (its binary text), which
    is exact where floating-point logarithms are not.
    """
    count = F.col("vital_sign_observation_count")
    bits = F.length(F.bin(count))
    low = F.when(count == 0, F.lit(0)).otherwise(F.pow(F.lit(2), bits - 1).cast("bigint"))
    high = F.when(count == 0, F.lit(0)).otherwise(F.pow(F.lit(2), bits).cast("bigint") - 1)
    return profile.groupBy(low.cast("bigint").alias("bucket_low"), high.cast("bigint").alias("bucket_high")) \
        .agg(F.count(F.lit(1)).alias("patients"), F.sum(count).cast("bigint").alias("observations"))


def vital_sign_count_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-patient vital-sign counts in power-of-two buckets."""
    return power_of_two_buckets(mart_patient_profile(spark, base_dir))


# Which staged column each stored code set is matched against.
CODE_SET_TARGET = {"influenza_vaccine": "cvx_code", "vital_signs_category": "category"}


def code_usage(code_sets: DataFrame, stg_immunization: DataFrame, stg_observation: DataFrame) -> DataFrame:
    """Per code-set entry: matching facts and distinct patients ('' counted); 0 and 0 if none.

    Facts are reduced to (target, code, patient) counts before they meet the
    code list, so the join sees one row per code and patient, not per fact.
    """
    imm = with_patient_id(stg_immunization).select(
        F.lit("cvx_code").alias("target"), F.col("cvx_code").alias("code"), "patient_id")
    obs = with_patient_id(stg_observation)
    by_category = obs.select(F.lit("category").alias("target"), F.col("category").alias("code"), "patient_id")
    by_code = obs.select(F.lit("code").alias("target"), "code", "patient_id")
    facts = imm.unionByName(by_category).unionByName(by_code).where(F.col("code").isNotNull())
    per_patient = facts.groupBy("target", "code", "patient_id").agg(F.count(F.lit(1)).alias("_n"))
    per_code = per_patient.groupBy("target", "code").agg(
        F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).cast("bigint").alias("patients"))
    target = F.coalesce(*[F.when(F.col("set_name") == name, F.lit(column))
                          for name, column in CODE_SET_TARGET.items()], F.lit("code"))
    entries = code_sets.select("entry_id", "set_name", "code", target.alias("target"))
    joined = entries.join(per_code, ["target", "code"], "left")
    return joined.select("entry_id", "set_name", "code",
                         F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
                         F.coalesce(F.col("patients"), F.lit(0)).cast("bigint").alias("patients"))


def code_set_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and patients matched by each stored code-set entry."""
    return code_usage(read_code_sets(spark, base_dir), staged(spark, base_dir, "Immunization"),
                      staged(spark, base_dir, "Observation"))
