"""Exact duplicates by splitting texts on successive bytes, most significant first.

All texts start in groups of the same length. Each round splits every group by its texts' next bytes, and
texts left alone are done. Groups that reach their end hold equal texts. Bytes are compared as they are,
so no digest can confuse two texts. A round reads more bytes than the one before, so their number grows
with the logarithm of the longest copy, and only texts that still have a partner travel on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careplane.llm.texts import read_corpus_table, stored

#: Bytes that the first split looks at, in the next rounds this many times as many.
FIRST_BYTES, GROWTH = 64, 16
_END = 2 ** 31 - 1


def collapsed(text: Column) -> Column:
    """Text with each run of ASCII white space as one space; a missing text is empty."""
    return F.coalesce(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " "), F.lit(""))


def _equal_texts(rest: DataFrame) -> DataFrame:
    """Columns row, key and copies (one number per group of equal texts), from columns row, key, copies and
    rest, where texts with the same `copies` have the same length and equal bytes before `rest`."""
    ended, width = None, FIRST_BYTES * GROWTH
    while True:
        cut = rest.select("row", "key", "copies", F.substring("rest", 1, width).alias("digit"),
                          F.substring("rest", width + 1, _END).alias("rest"))
        # Counted before the shuffle, so a group with very many texts is a few rows here; the join can split it.
        groups = (cut.groupBy("copies", "digit").agg(F.min("row").alias("first"), F.count("*").alias("size"))
                  .filter("size > 1").drop("size"))
        split = stored(cut.join(groups, ["copies", "digit"]).select("row", "key", F.col("first").alias("copies"), "rest"), "copies")
        done = split.filter(F.octet_length("rest") == 0).drop("rest")
        ended = done if ended is None else ended.union(done)
        rest = split.filter(F.octet_length("rest") > 0)
        if rest.isEmpty():
            return ended
        width *= GROWTH


def exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", extra: dict[str, Column] | None = None) -> DataFrame:
    """Columns `key`, keep_id, group_size and kept of every row, by its whole text.

    Texts are equal when they are identical with every run of ASCII white space as one space. A missing
    text counts as empty, and empty texts are equal. keep_id is the smallest key among the rows with an
    equal text. Exactly one row of a group has `kept`: one with that key, also where rows repeat or
    different texts share a key. Missing keys come last, so keep_id is null only if no row of the group
    has a key. Other columns of `docs` have no influence.

    `extra` names further columns to return, as expressions over the column `_text`, the text compared.
    """
    extra = extra or {}
    texts = docs.select(F.col(key).alias("key"), collapsed(F.col(text)).alias("_text"))
    texts = texts.withColumn("length", F.octet_length("_text"))
    texts = texts.withColumn("head", F.substring(F.col("_text").cast("binary"), 1, FIRST_BYTES))
    shared = texts.groupBy("length", "head").count().filter("count > 1").select("length", "head", F.lit(True).alias("shared"))
    # Written once, so that row numbers stay what they are when an executor is lost.
    rows = stored(texts.join(shared, ["length", "head"], "left").select(
        "key", "length", F.monotonically_increasing_id().alias("row"),
        F.when(F.col("shared"), F.col("_text").cast("binary")).alias("rest"),
        *[column.alias(f"extra_{name}") for name, column in extra.items()]), "texts")
    groups = _equal_texts(rows.filter("rest is not null").select("row", "key", F.col("length").cast("long").alias("copies"), "rest"))
    first = groups.groupBy("copies").agg(
        F.min(F.struct(F.col("key").isNull().alias("unnamed"), "key", "row")).alias("first"), F.count("*").alias("group_size"))
    copies = groups.join(first, "copies").select("row", F.col("first.key").alias("keep_id"), "group_size",
                                                 (F.col("row") == F.col("first.row")).alias("kept"))
    alone = F.col("group_size").isNull()
    return rows.join(copies, "row", "left").select(
        F.col("key").alias(key), F.when(alone, F.col("key")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"), F.coalesce("kept", F.lit(True)).alias("kept"),
        *[F.col(f"extra_{name}").alias(name) for name in extra])


def document_copies(spark: SparkSession, base: str) -> DataFrame:
    """Which row stays of every group of equal documents, with the digest of each text compared."""
    return exact_copies(read_corpus_table(spark, base, "documents"), extra={"text_sha256": F.sha2(F.col("_text").cast("binary"), 256)})
