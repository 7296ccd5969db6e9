"""Quality of texts by pairwise ranking.

The Bradley-Terry model gives each text a strength that is linear in its features, and the odds that
one text is preferred over another follow from the difference. It learns by logistic loss on feature
differences of all pairs with one good and one bad text. The loss of a pair depends on two strengths
alone, so it is summed over the numbers of good and bad texts at each strength, never pair by pair. The
cut between them is the quantile of the strengths that leaves the labelled share of bad texts below it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careplane.llm.labelled import labelled, scored, sigmoid
from careplane.llm.texts import fold, per_text, read_corpus_table, stored

PENALTY, STEPS = 1e-2, 30
#: Weights that move less than this have settled.
SETTLED = 1e-4
#: Strengths at which texts are counted; those beyond count at the ends.
LEVELS = np.linspace(-40, 40, 1601)
FOLDS, HELD_OUT = 5, 0
#: A text at the cut between bad and good has this score.
THRESHOLD = 0.3
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_LETTER = _UPPER.copy()
_LETTER[97:123] = _LETTER[128:] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
_MARKS = {"symbol": b"#*$%&<>@^~=+_{}[]\\/", "bar": b"|", "shout": b"!?", "stop": b".,;:"}


def features(text: str) -> list[float]:
    """Measures of the form of a text that hold in any language."""
    coded = text.encode()
    words = coded.split()
    bytes_ = np.bincount(np.frombuffer(coded, np.uint8), minlength=256)
    size, count = max(1, len(coded)), max(1, len(words))
    letters = max(1, int(bytes_[_LETTER].sum()))
    distinct = len(set(words))
    same = sum(a == b for a, b in zip(words, words[1:], strict=False))
    lines = [line for line in coded.split(b"\n") if line.strip()]
    shares = [bytes_[_UPPER].sum() / letters, bytes_[_DIGIT].sum() / size, letters / size, same / count,
              1 - len(set(lines)) / max(1, len(lines)), len(lines) / count,
              *(sum(int(bytes_[mark]) for mark in marks) / count for marks in _MARKS.values())]
    return [np.log1p(len(words)), np.log1p(size / count), np.log(max(1, distinct)) / np.log(count + 1), distinct / count,
            *shares, *(np.log1p(100 * share) for share in shares)]


def _summed(texts: DataFrame, measure: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of `measure` over all texts, given the features and labels of some; each task sends one array."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = measure(batch["features"].flatten().to_numpy().reshape(batch.num_rows, -1), batch["label"].to_numpy())
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    return sum(np.frombuffer(r.sums) for r in texts.select("label", "features").mapInArrow(run, "sums binary").collect())


def fit(texts: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Centre and scale of the features, their weights, and the strength at the cut.

    `texts` has the columns `label` and `features`. It is read several times, so it should be a table.
    """
    width = len(features(""))
    sums = _summed(texts, lambda x, good: np.concatenate([[len(x), good.sum()], x.sum(0)]))
    if np.ndim(sums) == 0 or not 0 < sums[1] < sums[0]:
        return np.zeros(width), np.ones(width), np.zeros(width), 0.0
    size, winners = sums[:2]
    centre = sums[2:] / size
    scale = np.sqrt(_summed(texts, lambda x, good: ((x - centre) ** 2).sum(0)) / size) + 1e-6
    weights, pairs = np.zeros(width), winners * (size - winners)
    wrong = sigmoid(LEVELS[None, :] - LEVELS[:, None])  # odds against a good text (row) beside a bad one (column)
    doubt = wrong * (1 - wrong)

    def scaled(x: np.ndarray) -> np.ndarray:
        return np.clip((x - centre) / scale, -5, 5)

    def level(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return np.rint((np.clip(x @ weights, LEVELS[0], LEVELS[-1]) - LEVELS[0]) / (LEVELS[1] - LEVELS[0])).astype(np.int64)

    for _ in range(STEPS):  # Newton's method
        def by_level(x: np.ndarray, good: np.ndarray, weights: np.ndarray = weights) -> np.ndarray:
            x = scaled(x)
            at = good * len(LEVELS) + level(x, weights)
            return np.stack([np.bincount(at, column, 2 * len(LEVELS)) for column in (np.ones(len(x)), *x.T)], axis=1).ravel()

        bad, good = _summed(texts, by_level).reshape(2, len(LEVELS), width + 1)
        against = np.stack([doubt.T @ good[:, 0], doubt @ bad[:, 0]])

        def squares(x: np.ndarray, good: np.ndarray, weights: np.ndarray = weights, against: np.ndarray = against) -> np.ndarray:
            x = scaled(x)
            return ((x * against[good, level(x, weights)][:, None]).T @ x).ravel()

        gradient = (good[:, 1:].T @ (wrong @ bad[:, 0]) - bad[:, 1:].T @ (wrong.T @ good[:, 0])) / pairs - PENALTY * weights
        both = good[:, 1:].T @ doubt @ bad[:, 1:]
        curvature = (_summed(texts, squares).reshape(width, width) - both - both.T) / pairs + PENALTY * np.eye(width)
        change = np.linalg.solve(curvature, gradient)
        weights = weights + change
        if np.abs(change).max() < SETTLED:
            break

    def strengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch["features"].flatten().to_numpy().reshape(-1, width)
            yield pa.RecordBatch.from_arrays([pa.array(scaled(x) @ weights)], ["strength"])

    # The strongest text of as many as are bad, and the next one.
    around = F.percentile_approx("strength", [float((size - winners + step) / size) for step in (-0.5, 0.5)], 1_000_000)
    return centre, scale, weights, float(np.mean(texts.mapInArrow(strengths, "strength double").agg(around).first()[0]))


def quality_model(docs: DataFrame, labels: DataFrame) -> Column:
    """Quality of the column `text`, from 0 to 1, learned from labelled documents; THRESHOLD is the cut.

    Learns from all labelled documents that are not of fold HELD_OUT. A missing text counts as empty and
    is scored by the same features. Without labels of both classes every text gets THRESHOLD.
    """
    # Texts are measured before they meet their labels, so only features are shuffled.
    measured = per_text(docs.filter(fold(F.col("doc_id"), FOLDS) != HELD_OUT), {"doc_id": F.col("doc_id")},
                        lambda: lambda texts: [[features(t) for t in texts]], "features array<double>")
    centre, scale, weights, cut = fit(stored(labelled(measured, labels, "quality", FOLDS, HELD_OUT), "labelled"))

    def score(texts: list[str]) -> np.ndarray:
        strengths = np.clip((np.array([features(t) for t in texts]) - centre) / scale, -5, 5) @ weights
        return sigmoid(strengths - cut + np.log(THRESHOLD / (1 - THRESHOLD)))

    return scored(F.col("text"), score)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document, and whether it reaches the threshold."""
    docs = read_corpus_table(spark, base, "documents")
    score = quality_model(docs, read_corpus_table(spark, base, "labels"))
    return (docs.select("doc_id", (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
