"""The four marts and the warehouse answers built from them.

* immunization stats: distinct influenza patients and the five most given vaccines;
* vital signs per patient: mean vital-sign count among patients that have any;
* recent cholesterol report: per patient, the newest report on a lipid-lab day;
* patient profile: demographics with zero-filled immunization and vital-sign counts.

Patient ids come from references by the warehouse rule (second '/' field).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careplane.functions.codes import (INFLUENZA_CODES, INFLUENZA_TERM, LIPID_LAB_CODES,
                                       VITAL_SIGNS_CATEGORY, is_influenza, vaccine_name)
from careplane.functions.times import local_date
from careplane.operators.counting import count_per, rounded_mean, zero_filled
from careplane.operators.latest import first_per_key
from careplane.plans.staging import staged, with_patient_id


# ---------------------------------------------------------------- immunization stats

def immunization_stats(stg_immunization: DataFrame, k: int = 5,
                       codes: Sequence[str] = INFLUENZA_CODES, term: str = INFLUENZA_TERM,
                       fallback_label: str | None = None) -> DataFrame:
    """One row: patients_with_influenza_vaccine, top_5_vaccines (NULL when there are none).

    Both measures come out of one final aggregate over a union of the distinct
    influenza patients and the top-k vaccine groups, so the result is always
    exactly one row and no join is needed. Vaccines without display and code
    form a NULL-named group, or one named ``fallback_label`` when given.
    """
    imm = with_patient_id(stg_immunization)
    flu_patients = imm.where(is_influenza(F.col("vaccine_display"), F.col("cvx_code"), codes, term)) \
        .select("patient_id").distinct() \
        .select(F.lit(True).alias("is_patient"), F.lit(None).cast("string").alias("vaccine_name"),
                F.lit(None).cast("bigint").alias("administrations"))
    name = vaccine_name(F.col("vaccine_display"), F.col("cvx_code"))
    if fallback_label is not None:
        name = F.coalesce(name, F.lit(fallback_label))
    groups = imm.groupBy(name.alias("vaccine_name")) \
        .agg(F.count(F.lit(1)).alias("administrations"))
    top = groups.orderBy(F.col("administrations").desc(), F.col("vaccine_name").asc_nulls_last()) \
        .limit(k).select(F.lit(False).alias("is_patient"), "vaccine_name", "administrations")
    both = flu_patients.unionByName(top)
    summary = both.agg(
        F.count_if(F.col("is_patient")).alias("patients_with_influenza_vaccine"),
        F.array_sort(F.collect_list(F.when(~F.col("is_patient"), F.struct(
            (-F.col("administrations")).alias("k1"), F.col("vaccine_name").isNull().alias("k2"),
            F.col("vaccine_name").alias("k3"), F.col("administrations").alias("n"))))).alias("_top"),
    )
    top_array = F.transform(F.col("_top"), lambda e: F.struct(
        e["k3"].alias("vaccine_name"), e["n"].alias("administrations")))
    return summary.select(
        F.col("patients_with_influenza_vaccine").cast("bigint").alias("patients_with_influenza_vaccine"),
        F.when(F.size("_top") > 0, top_array).alias("top_5_vaccines"))


def mart_immunization_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Immunization summary mart from a landing folder."""
    return immunization_stats(staged(spark, base_dir, "Immunization"))


def top_vaccines(stats: DataFrame) -> DataFrame:
    """Unnest the summary's top vaccines into ranked rows (rank, vaccine_name, administrations)."""
    exploded = stats.select(F.posexplode("top_5_vaccines").alias("pos", "v"))
    return exploded.select((F.col("pos") + 1).cast("int").alias("rank"),
                           F.col("v.vaccine_name").alias("vaccine_name"),
                           F.col("v.administrations").alias("administrations"))


def q2_top_vaccines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Question 2, warehouse form: the five most common vaccines as ranked rows."""
    return top_vaccines(mart_immunization_stats(spark, base_dir))


# ---------------------------------------------------------------- vital signs

def vital_sign_counts(stg_observation: DataFrame, category: str = VITAL_SIGNS_CATEGORY) -> DataFrame:
    """Vital-sign rows per referenced patient id (known or not, '' included)."""
    vitals = with_patient_id(stg_observation).where(F.col("category") == category)
    return count_per(vitals, "patient_id", "vital_signs")


def vital_signs_per_patient(stg_observation: DataFrame, category: str = VITAL_SIGNS_CATEGORY,
                            roster: DataFrame | None = None) -> DataFrame:
    """One row: avg_vital_signs_per_patient, exact mean rounded half up; NULL without vital signs.

    By default the mean runs over the patient ids that have vital signs. With a
    ``roster`` (a frame of ``patient_id``), it runs over the roster instead:
    roster patients without vital signs count as zero, ids outside it are
    ignored, and an empty roster gives 0.
    """
    counts = vital_sign_counts(stg_observation, category)
    if roster is not None:
        per_patient = roster.select("patient_id").distinct().join(counts, "patient_id", "left")
        totals = per_patient.agg(F.coalesce(F.sum("vital_signs"), F.lit(0)).alias("s"),
                                 F.count(F.lit(1)).alias("n"))
        return totals.select(F.coalesce(rounded_mean(F.col("s"), F.col("n")), F.lit(0).cast("decimal(10,2)"))
                             .alias("avg_vital_signs_per_patient"))
    totals = counts.agg(F.sum("vital_signs").alias("s"), F.count(F.lit(1)).alias("n"))
    return totals.select(rounded_mean(F.col("s"), F.col("n")).alias("avg_vital_signs_per_patient"))


def mart_vital_signs_per_patient(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vital-signs mart from a landing folder."""
    return vital_signs_per_patient(staged(spark, base_dir, "Observation"))


# ---------------------------------------------------------------- cholesterol report

def lipid_labs(stg_observation: DataFrame, codes: Sequence[str] = LIPID_LAB_CODES, zone: str = "UTC") -> DataFrame:
    """Lipid lab observations with a time, with patient_id and ``day`` (the date in ``zone``)."""
    labs = with_patient_id(stg_observation).where(
        F.col("code").isin(list(codes)) & F.col("effective_at").isNotNull())
    return labs.withColumn("day", local_date(F.col("effective_at"), zone))


def dated_reports(stg_diagnostic_report: DataFrame, zone: str = "UTC") -> DataFrame:
    """Reports with a time, with patient_id and ``day`` (the date in ``zone``)."""
    reports = with_patient_id(stg_diagnostic_report).where(F.col("effective_at").isNotNull())
    return reports.withColumn("day", local_date(F.col("effective_at"), zone))


def reports_on_lab_days(stg_observation: DataFrame, stg_diagnostic_report: DataFrame,
                        codes: Sequence[str] = LIPID_LAB_CODES, zone: str = "UTC") -> DataFrame:
    """Reports dated the same UTC day as a lipid lab of the same patient (each report once).

    The lab side is reduced to distinct (patient, day) keys with map-side
    partial aggregation before the shuffle; the semi-join then reuses that
    partitioning. Keys spread a heavy patient's labs over their days.
    """
    lab_days = lipid_labs(stg_observation, codes, zone).select("patient_id", "day").distinct()
    return dated_reports(stg_diagnostic_report, zone).join(lab_days, ["patient_id", "day"], "left_semi")


def recent_cholesterol_report(stg_observation: DataFrame, stg_diagnostic_report: DataFrame,
                              codes: Sequence[str] = LIPID_LAB_CODES, zone: str = "UTC") -> DataFrame:
    """Per patient, the qualifying report with the greatest time, ties by smallest id.

    "Same day" is the calendar date in ``zone`` (UTC unless given).
    """
    qualifying = reports_on_lab_days(stg_observation, stg_diagnostic_report, codes, zone).select(
        "patient_id", "diagnostic_report_id", "effective_at", "code", "resource")
    newest = first_per_key(qualifying, ["patient_id"],
                           [-F.unix_micros("effective_at"), F.col("diagnostic_report_id")])
    return newest.select("patient_id", "diagnostic_report_id", "effective_at", "code", "resource")


def mart_recent_cholesterol_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recent cholesterol report mart from a landing folder."""
    return recent_cholesterol_report(staged(spark, base_dir, "Observation"),
                                     staged(spark, base_dir, "DiagnosticReport", keep=("resource",)))


# ---------------------------------------------------------------- patient profile

PROFILE_COLUMNS = ("patient_id", "gender", "birth_date", "deceased_at", "family_name", "given_name",
                   "immunization_count", "vital_sign_observation_count")


def patient_profile(stg_patient: DataFrame, stg_immunization: DataFrame, stg_observation: DataFrame,
                    category: str = VITAL_SIGNS_CATEGORY) -> DataFrame:
    """One row per patient with zero-filled immunization and vital-sign counts."""
    imm_counts = count_per(with_patient_id(stg_immunization), "patient_id", "immunization_count")
    vital_counts = vital_sign_counts(stg_observation, category) \
        .withColumnRenamed("vital_signs", "vital_sign_observation_count")
    patients = stg_patient.select("patient_id", "gender", "birth_date", "deceased_at",
                                  "family_name", "given_name")
    return zero_filled(patients, "patient_id", imm_counts, vital_counts).select(*PROFILE_COLUMNS)


def mart_patient_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Patient profile mart from a landing folder."""
    return patient_profile(staged(spark, base_dir, "Patient"), staged(spark, base_dir, "Immunization"),
                           staged(spark, base_dir, "Observation"))


def profile_of(profile: DataFrame, patient_id: str | None = None) -> DataFrame:
    """The profile row of one patient; by default the smallest patient id. No row if absent."""
    if patient_id is not None:
        return profile.where(F.col("patient_id") == F.lit(patient_id))
    return profile.orderBy(F.col("patient_id").asc()).limit(1)


def q5_patient_facts(spark: SparkSession, base_dir: str, patient_id: str | None = None) -> DataFrame:
    """Question 5, warehouse form: one patient's profile row; by default that of the smallest patient id.

    The id is looked up first, so only this patient's facts are counted and joined.
    """
    if patient_id is None:
        patient_id = staged(spark, base_dir, "Patient").agg(F.min("patient_id")).first()[0]
    profile = mart_patient_profile(spark, base_dir)
    return profile.limit(0) if patient_id is None else profile_of(profile, patient_id)
