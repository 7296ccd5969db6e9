"""Token counts of a corpus for every context limit, from an exact histogram of encoded lengths."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careplane.llm.subwords import library_encoder, shipped
from careplane.llm.texts import per_text, read_corpus_table, stored

#: Lengths whose running sums are formed in one window partition.
BLOCK = 1024


def encoded_lengths(docs: DataFrame, tokenizer: str | None = None, text: str = "text") -> DataFrame:
    """Column `n_tokens`: the encoded length of every whole text; missing and empty texts have 0."""
    definition = shipped(docs.sparkSession, tokenizer)

    def make():
        encoder = library_encoder(definition.value)
        return lambda texts: [pa.array(encoder.lengths(texts), pa.int64())]

    return per_text(docs, {}, make, "n_tokens long", text)


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row per length that occurs, with what a context limit of that length gives.

    documents: of exactly this length. documents_up_to, tokens_up_to: of all that fit whole.
    documents_longer, tokens_longer: of all that don't. truncated_tokens: what is left when every
    document is cut to the limit. share_up_to: the quantile of this length. For a limit L between
    two rows, take the row below it: tokens_up_to + L * documents_longer tokens are left.

    Running sums go block by block, so no task gets more than BLOCK lengths or one row per block. An
    empty table gives no rows.
    """
    # Written once, because three sums read it and the texts would be encoded again for each.
    counts = (stored(lengths.groupBy("n_tokens").agg(F.count("*").alias("documents")), "lengths")
              .withColumn("tokens", F.col("n_tokens") * F.col("documents"))
              .withColumn("block", F.floor(F.col("n_tokens") / BLOCK)))
    after = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = (counts.groupBy("block").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
              .select("block", F.coalesce(F.sum("d").over(after), F.lit(0)).alias("documents_after"),
                      F.coalesce(F.sum("t").over(after), F.lit(0)).alias("tokens_after")))
    totals = counts.agg(F.sum("documents").alias("all_documents"), F.sum("tokens").alias("all_tokens"))
    longer = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    suffix = (counts.join(blocks, "block")
              .withColumn("documents_longer", F.col("documents_after") + F.coalesce(F.sum("documents").over(longer), F.lit(0)))
              .withColumn("tokens_longer", F.col("tokens_after") + F.coalesce(F.sum("tokens").over(longer), F.lit(0))))
    return (suffix.join(F.broadcast(totals))
            .withColumn("documents_up_to", F.col("all_documents") - F.col("documents_longer"))
            .withColumn("tokens_up_to", F.col("all_tokens") - F.col("tokens_longer"))
            .select("n_tokens", "documents", "documents_up_to", "tokens_up_to", "documents_longer", "tokens_longer",
                    (F.col("tokens_up_to") + F.col("n_tokens") * F.col("documents_longer")).alias("truncated_tokens"),
                    (F.col("documents_up_to") / F.col("all_documents")).alias("share_up_to")))


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """The length histogram of `documents`."""
    return length_histogram(encoded_lengths(read_corpus_table(spark, base, "documents")))
