"""Toxicity of texts: a linear classifier on character n-grams scaled by naive Bayes ratios.

A text is cut into passages that together cover all of it. Each n-gram that a passage contains counts
once, multiplied by the logarithm of how much more frequent it is in toxic than in other training
passages. Logistic regression on these values and the passage's length gives the weights. The odds of a
text are a power mean of its passages' odds, so chance n-grams do not add up over a long text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careplane.llm.labelled import labelled, scored, sigmoid
from careplane.llm.texts import fold, per_text, read_corpus_table, stored

LENGTHS = (3, 4, 5, 6)
#: N-grams are hashed into so many features.
FEATURES = 1 << 20
#: Bytes of a passage. Scored passages overlap by half.
PASSAGE = 4000
#: Value of the length of a full passage, in the range of the n-grams' values.
FULL = 4.0
#: Training passages that must contain an n-gram, and the least size of its log-count ratio.
LEAST_PASSAGES, LEAST_RATIO = 5, 2.0
PENALTY, STEPS = 1.0, 200
#: Documents whose label is kept for testing: this fold of so many.
FOLDS, HELD_OUT = 4, 2
THRESHOLD = 0.3


def ngrams(text: str) -> list[np.ndarray]:
    """Feature numbers of all character n-grams, in lower case, for each length."""
    coded = np.frombuffer(b" " + b" ".join(text.encode().lower().split()) + b" ", np.uint8).astype(np.uint64)
    rolled, found = coded, []
    for length in range(2, max(LENGTHS) + 1):
        rolled = rolled[:-1] * np.uint64(0x9E3779B97F4A7C15) + coded[length - 1:]
        if length in LENGTHS:
            found.append(((rolled ^ rolled >> np.uint64(31)) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(44)).astype(np.int64))
    return found


def passages(text: str) -> list[tuple[np.ndarray, float]]:
    """Features, with repeats, and length value of each passage of a text, without overlap."""
    found = ngrams(text)
    size = max(map(len, found))
    return [(np.concatenate([f[start:start + PASSAGE] for f in found]), FULL * min(1, (size - start) / PASSAGE))
            for start in range(0, max(1, size), PASSAGE)]


def telling_features(texts: DataFrame) -> dict[int, float]:
    """The log-count ratio of every feature that tells the classes apart, from columns `label` and `text`.

    Each task counts the training passages that contain a feature, for both classes.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, FEATURES + 1), np.int64)  # The last place counts the passages themselves.
        for batch in batches:
            for label, text in zip(batch["label"].to_pylist(), batch["text"].to_pylist(), strict=True):
                for features, _ in passages(text or ""):
                    counts[label, features] += 1  # once, however often a feature is repeated
                    counts[label, FEATURES] += 1
        found = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (found, *counts[:, found])], ["feature", "clean", "toxic"])

    counted = (texts.select(F.col("label").cast("int").alias("label"), "text").mapInArrow(run, "feature long, clean long, toxic long")
               .groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    total = F.broadcast(counted.filter(F.col("feature") == FEATURES).select(F.col("clean").alias("all_clean"), F.col("toxic").alias("all_toxic")))
    ratio = F.log((F.col("toxic") + 1) / (F.col("all_toxic") + 2)) - F.log((F.col("clean") + 1) / (F.col("all_clean") + 2))
    rows = (counted.filter((F.col("feature") < FEATURES) & (F.col("clean") + F.col("toxic") >= LEAST_PASSAGES)).join(total)
            .select("feature", ratio.alias("ratio")).filter(F.abs("ratio") >= LEAST_RATIO))
    return {r.feature: r.ratio for r in rows.orderBy("feature").collect()}


def fit(passages: DataFrame, ratio: np.ndarray, share: float) -> tuple[np.ndarray, float, float]:
    """Weight of every telling feature, weight of the length and the bias.

    `passages` has the columns `label`, `length` and `features`, the places of its features in `ratio` as
    32-bit integers. `share` is that of toxic documents.
    """
    counts = {r.label: r["count"] for r in passages.groupBy("label").count().collect()}
    if len(counts) < 2:
        return np.zeros(len(ratio)), 0.0, float(np.log((share + 1e-3) / (1 - share + 1e-3)))

    @F.udf(VectorUDT())
    def vector(features: bytes, length: float) -> SparseVector:
        places = np.frombuffer(features, np.int32)
        return SparseVector(len(ratio) + 1, np.append(places, len(ratio)), np.append(ratio[places], length))

    regression = LogisticRegression(regParam=PENALTY / sum(counts.values()), maxIter=STEPS, standardization=False)
    model = regression.fit(passages.select(F.col("label").cast("double").alias("label"), vector("features", "length").alias("features")))
    fitted = model.coefficients.toArray()
    # Toxic documents have another share of the passages than of the documents.
    odds = share / (1 - share) * counts[0] / counts[1]
    return fitted[:-1] * ratio, float(fitted[-1]), float(model.intercept + np.log(odds))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> Column:
    """Toxicity of the column `text`, from 0 to 1, learned from labelled documents.

    Learns from all passages of all labelled documents that are not of fold HELD_OUT. A missing or empty text is
    scored like one without any telling n-gram. Repeated rows get the same score. Without labels of both classes
    every text gets the share of toxic documents.
    """
    outside = docs.filter(fold(F.col("doc_id"), FOLDS) != HELD_OUT).select("doc_id", "text")
    known = stored(labelled(outside, labels, "toxic", FOLDS, HELD_OUT), "labelled")
    share = known.agg(F.coalesce(F.avg("label"), F.lit(0.0))).first()[0]
    ratios = telling_features(known)
    used, ratio = np.array(list(ratios), np.int64), np.array(list(ratios.values()))

    def telling() -> Callable[[list[str]], list]:
        place = np.full(FEATURES, -1, np.int32)
        place[used] = np.arange(len(used))

        def run(texts: list[str]) -> list:
            return [[[{"features": np.unique(held[held >= 0]).tobytes(), "length": length}
                      for held, length in ((place[features], length) for features, length in passages(text))] for text in texts]]

        return run

    held = (per_text(known, {"label": F.col("label")}, telling, "passages array<struct<features:binary,length:double>>")
            .select("label", F.inline("passages")))
    fitted, by_length, bias = fit(stored(held, "passages"), ratio, share)
    weights = np.zeros(FEATURES, np.float32)
    weights[used] = fitted
    model = docs.sparkSession.sparkContext.broadcast(weights)
    half = PASSAGE // 2

    def log_odds(text: str) -> float:
        found = ngrams(text)
        size = max(map(len, found))
        places = [np.flatnonzero(model.value[f]) for f in found]
        place, telling = np.concatenate(places), np.concatenate([f[at] for f, at in zip(found, places, strict=True)])
        order = np.argsort(place, kind="stable")
        place, telling = place[order], telling[order]
        starts = np.arange(0, max(1, size - half), half)
        first, end = np.searchsorted(place, starts), np.searchsorted(place, starts + PASSAGE)
        sums = [model.value[np.unique(telling[i:j])].sum(dtype=np.float64) for i, j in zip(first, end, strict=True)]
        lengths = FULL * np.minimum(1, (size - starts) / PASSAGE)
        # The square of the mean root: one strong passage counts, one that is high by chance does not.
        return 2 * (np.logaddexp.reduce((sums + by_length * lengths) / 2) - np.log(len(starts))) + bias

    def score(texts: list[str]) -> np.ndarray:
        return sigmoid(np.array([log_odds(text) for text in texts]))

    return scored(F.col("text"), score)


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document, and whether it reaches the threshold."""
    docs = read_corpus_table(spark, base, "documents")
    score = toxicity_model(docs, read_corpus_table(spark, base, "labels"))
    return (docs.select("doc_id", (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
