"""The five questions answered straight from the landed documents ("direct" form).

The direct form reads every valid JSON object line, without the load's id
filter or de-duplication, so a repeated line counts again. Patient ids come
from references by the direct rule: the text after the first '/'. These
semantics differ from the warehouse form on purpose; both are kept so either
set of answers can be reproduced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careplane.functions import json as J
from careplane.functions.codes import (INFLUENZA_CODES, INFLUENZA_TERM, LIPID_LAB_CODES,
                                       VITAL_SIGNS_CATEGORY, is_influenza, vaccine_label_direct)
from careplane.functions.references import direct_patient_id
from careplane.functions.times import source_local_day
from careplane.operators.counting import rounded_mean
from careplane.operators.ranking import top_k
from careplane.plans.lines import SUBJECT_MEMBER, classify
from careplane.sources.landing import landed_lines

VALID_OBJECT = (J.STATUS_OK, J.STATUS_NO_ID)


def objects(spark: SparkSession, base_dir: str, resource_type: str) -> DataFrame:
    """Every valid JSON object line of one type: text, doc, id (string or NULL), patient_id."""
    lines = classify(landed_lines(spark, base_dir, resource_type)) \
        .where(F.col("status").isin(*VALID_OBJECT))
    doc = "doc"
    member = SUBJECT_MEMBER.get(resource_type)
    reference = J.vstr(doc, f"$.{member}.reference") if member else F.lit(None).cast("string")
    extracted = lines.select("line_id", "text", "doc", J.vstr(doc, "$.id").alias("id"),
                             reference.alias("_reference"))
    return extracted.withColumn("patient_id", direct_patient_id(F.col("_reference"))).drop("_reference")


def _first_coding(imm: DataFrame) -> DataFrame:
    doc = "doc"
    return imm.select(
        "patient_id",
        F.coalesce(J.array_length(doc, "$.vaccineCode.coding"), F.lit(0)).alias("codings"),
        J.vstr(doc, "$.vaccineCode.coding[0].display").alias("display"),
        J.vstr(doc, "$.vaccineCode.coding[0].code").alias("code"),
    )


def influenza_cohort(immunizations: DataFrame, codes: Sequence[str] = INFLUENZA_CODES,
                     term: str = INFLUENZA_TERM) -> DataFrame:
    """Distinct patient ids with an influenza vaccine line (needs a coding and a patient)."""
    coded = _first_coding(immunizations)
    flu = coded.where((F.col("codings") > 0) & F.col("patient_id").isNotNull()
                      & is_influenza(F.col("display"), F.col("code"), codes, term))
    return flu.select("patient_id").distinct()


def q1_influenza_cohort_direct(spark: SparkSession, base_dir: str) -> DataFrame:
    """Question 1, direct form: one row per distinct influenza-vaccinated patient id."""
    return influenza_cohort(objects(spark, base_dir, "Immunization"))


def top_vaccines_direct(immunizations: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most common vaccine labels; uncoded lines are labelled 'Unknown'."""
    coded = _first_coding(immunizations)
    counts = coded.groupBy(vaccine_label_direct(F.col("display"), F.col("code")).alias("vaccine_name")) \
        .agg(F.count(F.lit(1)).alias("administrations"))
    return top_k(counts, k, "administrations", "vaccine_name") \
        .select("rank", "vaccine_name", "administrations")


def q2_top_vaccines_direct(spark: SparkSession, base_dir: str) -> DataFrame:
    """Question 2, direct form: rank, vaccine_name, administrations."""
    return top_vaccines_direct(objects(spark, base_dir, "Immunization"))


def roster(patients: DataFrame) -> DataFrame:
    """Distinct non-empty string ids of Patient lines."""
    return patients.where(F.col("id") != "").select(F.col("id").alias("patient_id")).distinct()


def vital_sign_lines_per_patient(observations: DataFrame, category: str = VITAL_SIGNS_CATEGORY) -> DataFrame:
    """Vital-sign observation lines per direct patient id."""
    first_category = J.vstr("doc", "$.category[0].coding[0].code")
    vitals = observations.where((first_category == category) & F.col("patient_id").isNotNull())
    return vitals.groupBy("patient_id").agg(F.count(F.lit(1)).alias("vital_sign_count"))


def average_vital_signs_direct(patients: DataFrame, observations: DataFrame,
                               category: str = VITAL_SIGNS_CATEGORY) -> DataFrame:
    """One row: avg_vital_signs over the roster (zeros included, 0 when empty), patients."""
    counts = vital_sign_lines_per_patient(observations, category)
    per_patient = roster(patients).join(counts, "patient_id", "left")
    totals = per_patient.agg(F.coalesce(F.sum("vital_sign_count"), F.lit(0)).alias("s"),
                             F.count(F.lit(1)).alias("n"))
    return totals.select(
        F.coalesce(rounded_mean(F.col("s"), F.col("n")), F.lit(0).cast("decimal(10,2)"))
        .alias("avg_vital_signs"),
        F.col("n").cast("bigint").alias("patients"))


def q3_avg_vital_signs_direct(spark: SparkSession, base_dir: str) -> DataFrame:
    """Question 3, direct form: mean vital signs over every known patient."""
    return average_vital_signs_direct(objects(spark, base_dir, "Patient"),
                                      objects(spark, base_dir, "Observation"))


def latest_report_on_local_lab_day(observations: DataFrame, reports: DataFrame,
                                   codes: Sequence[str] = LIPID_LAB_CODES) -> DataFrame:
    """Per patient, the report with the greatest time text on a source-local lipid-lab day.

    Days are the time text before 'T'. Ties go to the smallest report id, NULL
    ids last. The per-patient pick is a ``row_number`` window filtered to 1,
    which Spark plans with a partial group limit before the shuffle.
    """
    doc = "doc"
    labs = observations.select(
        "patient_id", J.vstr(doc, "$.code.coding[0].code").alias("code"),
        J.vstr(doc, "$.effectiveDateTime").alias("effective_text"))
    lab_days = labs.where(F.col("code").isin(list(codes)) & F.col("effective_text").isNotNull()
                          & F.col("patient_id").isNotNull()) \
        .select("patient_id", source_local_day(F.col("effective_text")).alias("day")).distinct()
    dated = reports.select(
        "patient_id", F.col("id").alias("diagnostic_report_id"),
        J.vstr(doc, "$.effectiveDateTime").alias("effective_text"),
        J.vstr(doc, "$.code.coding[0].code").alias("code"))
    dated = dated.where(F.col("effective_text").isNotNull() & F.col("patient_id").isNotNull()) \
        .withColumn("day", source_local_day(F.col("effective_text")))
    qualifying = dated.join(lab_days, ["patient_id", "day"], "left_semi")
    order = Window.partitionBy("patient_id").orderBy(
        F.col("effective_text").desc(), F.col("diagnostic_report_id").asc_nulls_last())
    newest = qualifying.withColumn("_rn", F.row_number().over(order)).where(F.col("_rn") == 1)
    return newest.select("patient_id", "diagnostic_report_id", "effective_text", "code")


def q4_latest_cholesterol_report_local_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Question 4, direct form: latest report per patient on a source-local lipid-lab day."""
    return latest_report_on_local_lab_day(objects(spark, base_dir, "Observation"),
                                          objects(spark, base_dir, "DiagnosticReport"))


def patient_facts_direct(patients: DataFrame, immunizations: DataFrame, observations: DataFrame,
                         patient_id: str | None = None) -> DataFrame:
    """One patient's facts with 'N/A' defaults; by default the smallest roster id.

    The chosen id is a one-row frame, so every join against it is a broadcast
    of a single row.
    """
    ids = roster(patients)
    if patient_id is None:
        chosen = ids.agg(F.min("patient_id").alias("patient_id")).where(F.col("patient_id").isNotNull())
    else:
        chosen = ids.where(F.col("patient_id") == F.lit(patient_id))
    chosen = F.broadcast(chosen)
    docs = patients.join(chosen, (patients["id"] == chosen["patient_id"]), "left_semi") \
        .groupBy("id").agg(F.min("text").alias("text"))
    doc = J.parsed("text")
    na = F.lit("N/A")
    person = docs.select(
        F.col("id").alias("patient_id"),
        F.coalesce(J.vtext(doc, "$.name[0].given[0]"), na).alias("given_name"),
        F.coalesce(J.vtext(doc, "$.name[0].family"), na).alias("family_name"),
        F.coalesce(J.vtext(doc, "$.gender"), na).alias("gender"),
        F.coalesce(J.vtext(doc, "$.birthDate"), na).alias("birth_date"),
    )
    imm_count = immunizations.join(chosen, "patient_id", "left_semi") \
        .groupBy("patient_id").agg(F.count(F.lit(1)).alias("immunization_count"))
    flu = influenza_cohort(immunizations.join(chosen, "patient_id", "left_semi")) \
        .select("patient_id", F.lit(True).alias("had_flu"))
    vitals = vital_sign_lines_per_patient(observations.join(chosen, "patient_id", "left_semi"))
    result = person.join(imm_count, "patient_id", "left").join(flu, "patient_id", "left") \
        .join(vitals, "patient_id", "left")
    return result.select(
        "patient_id", "given_name", "family_name", "gender", "birth_date",
        F.coalesce(F.col("immunization_count"), F.lit(0)).cast("bigint").alias("immunization_count"),
        F.coalesce(F.col("had_flu"), F.lit(False)).alias("had_flu"),
        F.coalesce(F.col("vital_sign_count"), F.lit(0)).cast("bigint").alias("vital_sign_count"),
    )


def q5_patient_facts_direct(spark: SparkSession, base_dir: str, patient_id: str | None = None) -> DataFrame:
    """Question 5, direct form: one patient's name, demographics and counts."""
    return patient_facts_direct(objects(spark, base_dir, "Patient"), objects(spark, base_dir, "Immunization"),
                                objects(spark, base_dir, "Observation"), patient_id)
