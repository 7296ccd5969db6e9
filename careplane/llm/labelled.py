"""Labelled documents, and classifiers as column expressions over text."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careplane.llm.texts import BATCH_CHARS, fold


def labelled(rows: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int) -> DataFrame:
    """All rows of labelled documents outside fold `held_out`, with their `label` (0 or 1) instead of `doc_id`.

    Ids with contradicting labels are left out. An id with several rows gives them all.
    """
    known = (labels.filter(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1) & (fold(F.col("doc_id"), folds) != held_out))
             .groupBy("doc_id").agg(F.min(label).cast("int").alias("label"), F.max(label).alias("other"))
             .filter("label = other").select("doc_id", "label"))
    # Labels grow with the documents, so neither side is sent to every task.
    return rows.join(known.hint("merge"), "doc_id").drop("doc_id")


def scored(text: Column, score: Callable[[list[str]], np.ndarray]) -> Column:
    """`score` of every whole text as a double; missing texts count as empty."""
    @F.pandas_udf("double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts = ["" if text is None else text for text in batch]
            found, start, size = [np.empty(0)], 0, 0
            for row, text in enumerate(texts):
                size += len(text)
                if size > BATCH_CHARS:
                    found.append(score(texts[start:row + 1]))
                    start, size = row + 1, 0
            if start < len(texts):
                found.append(score(texts[start:]))
            yield pd.Series(np.concatenate(found))

    return run(text)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))
