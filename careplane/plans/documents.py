"""What the documents themselves contain: their fields over time, and what each new version corrected.

Documents are walked level by level: each step turns the objects and arrays of one level into the values they
hold, until none is left. So nesting may be of any depth, and all of it runs as built-in expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careplane.plans.exports import ok_lines, version_history
from careplane.plans.lines import evaluated_once
from careplane.session import work_dir

#: Member whose changes are not corrections: it tells the version and its time.
VERSION_MEMBER = "meta"


def _held(value: str) -> Column:
    """The values in a JSON object (``key``, ``value``) or array (no ``key``); NULL for any other value."""
    members = F.map_entries(F.try_variant_get(F.col(value), "$", "map<string,variant>"))
    elements = F.transform(F.try_variant_get(F.col(value), "$", "array<variant>"), lambda x: F.struct(F.lit(None).cast("string").alias("key"), x.alias("value")))
    return F.coalesce(members.cast("array<struct<key:string,value:variant>>"), elements)


def _json_type(value: str) -> Column:
    kind = F.call_function("schema_of_variant", F.col(value))
    return (F.when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array").when(kind == "STRING", "string")
            .when(kind == "BOOLEAN", "boolean").when(kind == "VOID", "null").otherwise("number"))


def walked(documents: DataFrame, keep: list[str], indexes: bool = False) -> DataFrame:
    """Columns ``keep``, path, json_type and text of every JSON value below the top of ``doc``.

    A path joins member names with dots and marks an array's elements with ``[]``, or with their place in the array
    if ``indexes`` is set. ``text`` is the value of a string, number or boolean as text.
    """
    work_dir(documents.sparkSession)
    found, level = [], documents.select(*keep, F.lit("").alias("path"), F.col("doc").alias("value"))
    while True:
        place = F.concat(F.lit("["), F.col("place").cast("string") if indexes else F.lit(""), F.lit("]"))
        dot = F.when(F.col("path") == "", "").otherwise(".")
        step = F.when(F.col("held.key").isNull(), F.concat("path", place)).otherwise(F.concat("path", dot, "held.key"))
        # Written, because the next level and the result both start from it.
        level = (level.select(*keep, "path", F.posexplode(_held("value")).alias("place", "held"))
                 .select(*keep, step.alias("path"), F.col("held.value").alias("value"))
                 .withColumn("json_type", _json_type("value")).checkpoint())
        if level.isEmpty():
            break
        found.append(level.select(*keep, "path", "json_type", F.when(F.col("json_type").isin("string", "number", "boolean"),
                                                                     F.try_variant_get("value", "$", "string")).alias("text")))
        level = level.where(F.col("json_type").isin("object", "array"))
    return reduce(DataFrame.unionByName, found) if found else level.select(*keep, "path", "json_type", F.lit("").alias("text"))


def document_schema_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every field and type in the exported documents, with its documents and first and last export.

    Superseded versions count too, so a field that the exporter dropped keeps its last export.
    """
    rows = walked(ok_lines(spark, base_dir), ["resource_type", "doc_id", "exported_at"])
    field = ["resource_type", "path", "json_type"]
    per_document = rows.groupBy(*field, "doc_id").agg(F.min("exported_at").alias("first"), F.max("exported_at").alias("last"))
    return per_document.groupBy(*field).agg(F.count("*").alias("documents"), F.min("first").alias("first_exported_at"),
                                            F.max("last").alias("last_exported_at"))


def _number_text(text: str) -> Column:
    """The same text for equal numbers: without exponent, trailing zeros or a negative zero."""
    plain = F.when(F.col(text).contains("E"), F.coalesce(F.expr(f"cast(try_cast({text} as decimal(38, 18)) as string)"), F.col(text))).otherwise(F.col(text))
    short = F.when(plain.contains(".") & ~plain.contains("E"), F.regexp_replace(plain, r"\.?0*$", "")).otherwise(plain)
    return F.when(short == "-0", "0").otherwise(short)


def resource_field_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each top-level member that differs from the version before, with both values as JSON text.

    Values compare as JSON: spacing, the order of members and the notation of numbers do not matter.
    """
    ok = ok_lines(spark, base_dir)
    versions = version_history(ok).select("resource_type", "id", "version_no", "line_id", "valid_from").checkpoint()
    corrected = versions.where("version_no > 1").select("resource_type", "id").distinct()
    version = ["resource_type", "id", "version_no"]
    # Only documents with several versions are read again.
    documents = ok.join(versions.join(corrected, ["resource_type", "id"], "left_semi"), ["resource_type", "line_id"])
    members = evaluated_once(documents.select(*version, F.explode(F.try_variant_get("doc", "$", "map<string,variant>")).alias("member", "doc"))
                             .where(F.col("member") != VERSION_MEMBER).where(~F.call_function("is_variant_null", F.col("doc")))).checkpoint()
    text = F.when(F.col("json_type") == "number", _number_text("text")).otherwise(F.col("text"))
    # A member's own value counts as a leaf without a path; arrays and objects are compared by all they hold.
    wrapped = members.select(*version, "member", F.expr("to_variant_object(array(doc))").alias("doc"))
    leaves = walked(wrapped, [*version, "member"], indexes=True).groupBy(*version, "member").agg(
        F.sort_array(F.collect_list(F.struct("path", "json_type", text.alias("text")))).alias("leaves"))
    values = members.join(leaves, [*version, "member"]).select(*version, "member", F.to_json("doc").alias("value"), "leaves")
    new = values.where("version_no > 1").withColumnsRenamed({"value": "new_value", "leaves": "new_leaves"})
    last = versions.groupBy("resource_type", "id").agg(F.max("version_no").alias("last"))
    old = (values.join(last, ["resource_type", "id"]).where("version_no < last").drop("last")
           .withColumn("version_no", F.col("version_no") + 1).withColumnsRenamed({"value": "old_value", "leaves": "old_leaves"}))
    changed = new.join(old, [*version, "member"], "full").where(~F.col("new_leaves").eqNullSafe(F.col("old_leaves")))
    change = F.when(F.col("old_leaves").isNull(), "added").when(F.col("new_leaves").isNull(), "removed").otherwise("changed")
    return changed.join(versions, version).select(*version, "member", F.col("valid_from").alias("changed_at"), change.alias("change"), "old_value", "new_value")
