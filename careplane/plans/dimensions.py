"""Shared dimensions and fact tables, so that measured values can be grouped by patient and test.

A document may hold several measured numbers: its own value and those of its components, such as the two
pressures of one blood pressure. Each becomes a row of its own. Codes are named by the display most of their uses
carry, because exporters write the same name in many ways.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careplane.functions import json as J
from careplane.functions.codes import VITAL_SIGNS_CATEGORY
from careplane.functions.times import utc_month
from careplane.plans.load import current_fields
from careplane.plans.staging import staged, stg_patient, with_patient_id
from careplane.session import job_dir, work_dir
from careplane.sources.sinks import publish, read_published

#: Where each fact type's concepts stand in its documents.
CONCEPTS = {"Immunization": "$.vaccineCode", "Observation": "$.code", "DiagnosticReport": "$.code"}
CODE = ["code_system", "code"]


# ---------------------------------------------------------------- names of codes

def _codings(concept: Column) -> Column:
    """system, code and name of every coding of a concept that has a code."""
    codings = F.transform(F.try_variant_get(concept, "$.coding", "array<variant>"), lambda c: F.struct(
        J.vstr(c, "$.system").alias("code_system"), J.vstr(c, "$.code").alias("code"),
        F.nullif(J.trimmed(J.vstr(c, "$.display")), F.lit("")).alias("name")))
    return F.coalesce(F.filter(codings, lambda c: F.coalesce(c["code"] != "", F.lit(False))), F.array().cast("array<struct<code_system:string,code:string,name:string>>"))


def code_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The preferred name of every code in use: the display that most of its codings carry.

    All codings of a concept count, not only the first, and those of an observation's components. Names are
    compared without the white space around them; the first in code-point order wins a tie.
    """
    frames = []
    for rtype, path in CONCEPTS.items():
        own = _codings(F.try_variant_get("doc", path, "variant"))
        parts = F.transform(F.try_variant_get("doc", "$.component", "array<variant>"), lambda c: _codings(F.try_variant_get(c, "$.code", "variant")))
        codings = F.concat(own, F.coalesce(F.flatten(parts), F.array().cast("array<struct<code_system:string,code:string,name:string>>"))) \
            if rtype == "Observation" else own
        frames.append(current_fields(spark, base_dir, rtype, codings.alias("codings")).select(F.inline("codings")))
    # Uses of a name are counted before the shuffle, so a code in a large share of all rows is a few rows here.
    names = reduce(DataFrame.unionByName, frames).groupBy(*CODE, "name").agg(F.count("*").alias("n"))
    best = F.min(F.when(F.col("name").isNotNull(), F.struct((-F.col("n")).alias("minus"), "name")))
    return names.groupBy(*CODE).agg(F.sum("n").alias("uses"), best.alias("best"), F.count("name").alias("display_variants")).select(
        *CODE, "uses", F.col("best.name").alias("display"), "display_variants")


# ---------------------------------------------------------------- facts and dimensions

def _measured(number: Column, holder: Column, quantity: Column) -> Column:
    """One measured number: its place in the document, first coding, value and unit."""
    return F.struct(number.cast("int").alias("component_no"), J.vstr(holder, "$.code.coding[0].system").alias("code_system"),
                    J.vstr(holder, "$.code.coding[0].code").alias("code"), J.vnumber(quantity, "$.value").alias("value"),
                    J.vstr(quantity, "$.unit").alias("unit"))


def measurements(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per measured number of every current observation; ``component_no`` 0 is the document's own."""
    doc = F.col("doc")
    own = F.array(_measured(F.lit(0), doc, F.try_variant_get(doc, "$.valueQuantity", "variant")))
    parts = F.transform(F.try_variant_get(doc, "$.component", "array<variant>"),
                        lambda c, i: _measured(i + 1, c, F.try_variant_get(c, "$.valueQuantity", "variant")))
    values = F.filter(F.concat(own, F.coalesce(parts, F.filter(own, lambda _: F.lit(False)))), lambda m: m["value"].isNotNull())
    rows = with_patient_id(staged(spark, base_dir, "Observation", keep=(values.alias("measured"),)))
    return rows.select("observation_id", "patient_id", "category", "effective_at", "status", F.inline("measured"))


def events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Immunizations and reports in one shape: what happened to whom, and when."""
    system = J.vstr("doc", "$.code.coding[0].system").alias("code_system")
    given = with_patient_id(staged(spark, base_dir, "Immunization")).select(
        F.lit("Immunization").alias("resource_type"), F.col("immunization_id").alias("id"), "patient_id",
        F.col("cvx_system").alias("code_system"), F.col("cvx_code").alias("code"), F.col("occurrence_at").alias("at"), "status")
    reported = with_patient_id(staged(spark, base_dir, "DiagnosticReport", keep=(system,))).select(
        F.lit("DiagnosticReport").alias("resource_type"), F.col("diagnostic_report_id").alias("id"), "patient_id",
        "code_system", "code", F.col("effective_at").alias("at"), "status")
    return given.unionByName(reported)


def with_known_patient(facts: DataFrame, patients: DataFrame) -> DataFrame:
    """``patient_id`` only where that patient is in the dimension, else NULL; no fact is lost."""
    known = patients.select(F.col("patient_id").alias("known_id"))
    return facts.join(known, facts["patient_id"] == known["known_id"], "left").withColumn("patient_id", F.col("known_id")).drop("known_id")


def unmatched_keys(facts: DataFrame, dimension: DataFrame, key: list[str]) -> DataFrame:
    """Keys of facts that are not in the dimension exactly once; a key without its last column is no key."""
    used = facts.where(F.col(key[-1]).isNotNull()).select(*key).distinct()
    rows = dimension.select(*key).groupBy(*[F.col(k).alias(f"{k}_") for k in key]).agg(F.count("*").alias("rows"))
    same = reduce(Column.__and__, (F.col(k).eqNullSafe(F.col(f"{k}_")) for k in key))
    return used.join(rows, same, "left").where("rows is null or rows <> 1").select(*key)


def dimensional_model_build(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    """Write dim_patient, dim_code, fact_event and fact_measurement; return the measurements.

    The dimensions are written first and the facts checked against them, so a model with a broken key is never
    returned.
    """
    target = target_dir or job_dir(spark, "dimensions", base_dir)

    def written(frame: DataFrame, name: str) -> DataFrame:
        publish(frame, f"{target}/{name}")
        return read_published(spark, f"{target}/{name}")

    patients = written(stg_patient(spark, base_dir).drop("resource"), "dim_patient")
    measured = written(with_known_patient(measurements(spark, base_dir), patients), "fact_measurement")
    happened = written(with_known_patient(events(spark, base_dir), patients), "fact_event")
    used = measured.select(*CODE).unionByName(happened.select(*CODE)).where("code is not null").distinct()
    names = code_dictionary(spark, base_dir).select(F.col("code_system").alias("named_system"), F.col("code").alias("named_code"), "display")
    same = (F.col("code") == F.col("named_code")) & F.col("code_system").eqNullSafe(F.col("named_system"))
    codes = written(used.join(names, same, "left").select(*CODE, "display"), "dim_code")
    for facts in (measured, happened):
        for dimension, key in ((patients, ["patient_id"]), (codes, CODE)):
            broken = unmatched_keys(facts, dimension, key).first()
            if broken:
                raise RuntimeError(f"a fact's key is not in its dimension exactly once: {broken.asDict()}")
    return measured.select("observation_id", "component_no", "patient_id", *CODE, "value", "unit", "effective_at", "status")


# ---------------------------------------------------------------- reports with their results

def lab_reports_with_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each report that lists results, with the loaded observations it refers to, in its own order.

    References that lead to no loaded observation are counted in ``unresolved``.
    """
    listed = F.transform(F.try_variant_get("doc", "$.result", "array<variant>"), lambda r: J.vstr(r, "$.reference"))
    reports = with_patient_id(staged(spark, base_dir, "DiagnosticReport", keep=(listed.alias("listed"),))).where(F.size("listed") > 0)
    value, unit = J.vnumber("doc", "$.valueQuantity.value").alias("value"), J.vstr("doc", "$.valueQuantity.unit").alias("unit")
    measured = staged(spark, base_dir, "Observation", keep=(value, unit)).select("observation_id", "code", "value", "unit", "status")
    # References of another form are left out here: as missing keys they would all meet in one task.
    wanted = reports.select("diagnostic_report_id", F.posexplode("listed").alias("place", "reference")).where(F.col("reference").startswith("Observation/"))
    found = wanted.withColumn("observation_id", F.substring_index("reference", "Observation/", -1)).where(
        F.col("reference") == F.concat(F.lit("Observation/"), "observation_id")).join(measured, "observation_id")
    in_order = F.array_sort(F.collect_list(F.struct("place", F.struct("observation_id", "code", "value", "unit", "status").alias("result"))))
    results = found.groupBy("diagnostic_report_id").agg(F.transform(in_order, lambda x: x["result"]).alias("results"))
    shape = "array<struct<observation_id:string,code:string,value:double,unit:string,status:string>>"
    return reports.join(results, "diagnostic_report_id", "left").withColumn("results", F.coalesce("results", F.array().cast(shape))).select(
        "diagnostic_report_id", "patient_id", "code", "effective_at", "results",
        (F.size("listed") - F.size("results")).cast("bigint").alias("unresolved"))


def report_vital_context(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each report, the patient's last value of every vital sign measured until then, however long before.

    The search runs within a month first, and goes back to the best of earlier months only where a month has none.
    So the measurements of a patient who has very many are spread over tasks by month.
    """
    work_dir(spark)
    patients = staged(spark, base_dir, "Patient").select("patient_id").checkpoint()
    series = ["patient_id", "vital_code"]
    # Compared field by field, the smallest is the latest measurement; then the smallest ids.
    measure = F.struct((-F.unix_micros("effective_at")).alias("minus"), "observation_id", "component_no", "effective_at", "value", "unit")
    vitals = (measurements(spark, base_dir).where((F.col("category") == VITAL_SIGNS_CATEGORY) & F.col("code").isNotNull() & F.col("effective_at").isNotNull())
              .join(patients, "patient_id", "left_semi")
              .select("patient_id", F.col("code").alias("vital_code"), F.col("effective_at").alias("at"), measure.alias("measure"))
              .withColumn("month", utc_month(F.col("at"))).checkpoint())
    reports = with_patient_id(staged(spark, base_dir, "DiagnosticReport")).where("effective_at is not null").select(
        "diagnostic_report_id", "patient_id", F.col("effective_at").alias("at"))
    # One row per report and code that its patient has.
    asked = reports.join(vitals.select(*series).distinct(), "patient_id").withColumn("month", utc_month(F.col("at")))
    until_then = Window.partitionBy(*series, "month").orderBy("at")
    within = asked.unionByName(vitals, allowMissingColumns=True).withColumn("found", F.min("measure").over(until_then)).where("diagnostic_report_id is not null")
    months = vitals.groupBy(*series, "month").agg(F.min("measure").alias("best"))
    months = asked.select(*series, "month").distinct().join(months, [*series, "month"], "full")
    before = Window.partitionBy(*series).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    found = within.join(months.select(*series, "month", F.min("best").over(before).alias("earlier")), [*series, "month"])
    return found.withColumn("found", F.coalesce("found", "earlier")).where("found is not null").select(
        "diagnostic_report_id", "vital_code", "patient_id", F.col("at").alias("report_at"), F.col("found.observation_id").alias("observation_id"),
        F.col("found.effective_at").alias("measured_at"), F.col("found.value").alias("value"), F.col("found.unit").alias("unit"))
