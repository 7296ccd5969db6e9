"""From raw documents to token ids: each stage works on what the stage before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careplane.llm import byte_pairs, decontamination, jaccard_join, quality, toxicity
from careplane.llm.texts import read_corpus_table, stored


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality reaches the threshold, with their columns as they are."""
    score = quality.quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return docs.filter(score >= quality.THRESHOLD)


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity stays below the threshold, with their columns as they are."""
    score = toxicity.toxicity_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return docs.filter(score < toxicity.THRESHOLD)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group of similar texts.

    Each row is judged by its own text, so different texts under one id stay. A row without an id stays
    if no row with an id is similar; repeated rows become one.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text_key"))
    keyed = docs.withColumn("_row", row)
    groups = stored(jaccard_join.similar_groups(keyed, "_row"), "groups")
    kept = keyed.join(groups.filter("_row <> component_id").select("_row").distinct(), "_row", "left_anti")
    repeated = groups.filter("_row = component_id").groupBy("_row").count().filter("count > 1")
    if not repeated.isEmpty():
        kept = kept.dropDuplicates(["_row"])
    return kept.select(docs.columns)


def without_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, with their columns as they are."""
    return docs.filter(decontamination.leaked_items(read_corpus_table(spark, sf_dir, "benchmark")) == 0)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Columns doc_id, n_tokens and ids: the byte-pair encoding of every document."""
    return byte_pairs.encode(docs).select("doc_id", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("quality", good_quality),
    ("toxicity", not_toxic),
    ("near duplicates", one_of_each_group),
    ("decontamination", without_leaks),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`; each result is written and read again by the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return docs
