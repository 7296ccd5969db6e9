"""Hard negatives: for anchor vectors, rows of another label that score nearly as high as their positives.

Anchors meet all rows in blocks: a task scores its rows against a bounded number of anchors and passes on
only pairs that can still be among the first. Their keys (anchor, descending score, label differs, id) are
dealt out by anchor and sorted within partitions. One pass over the sorted keys then opens a window at each
positive and emits the negatives that fall into it, without holding an anchor's rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Vector components are multiplied by this and rounded down, so scores are whole numbers.
SCALE = 256
POSITIVES, NEGATIVES = 5, 5
#: A negative's score is at least this share of the positive's, in hundredths, and at most equal to it.
LEAST_SHARE = 80
#: Components of anchors that are sent to all tasks at once, and of rows that a task scores at once.
ANCHOR_VALUES = BLOCK_VALUES = 4_000_000
#: Scores that a task holds at once.
SCORES = 2_000_000

_FIELDS = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
_MOST = 2 ** 63 - 1


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    """Whole-number vectors as rows; shorter ones end in zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    matrix = np.zeros((len(sizes), int(sizes.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all rows of two matrices of whole numbers, exact; beyond the range of a long, its ends."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * width < 2 ** 53:
        return (a @ b.T).astype(np.int64)
    exact = np.frompyfunc(int, 1, 1)(a) @ np.frompyfunc(int, 1, 1)(b).T
    return np.clip(exact, -_MOST, _MOST).astype(np.int64)


def _leading(scores: np.ndarray, allowed: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the `count` highest allowed scores of every row; of equal ones, the first columns."""
    if scores.shape[1] > count:
        masked = np.where(allowed, scores, -_MOST - 1)
        last = np.partition(masked, -count, axis=1)[:, -count, None]
        above, tied = masked > last, masked == last
        allowed = allowed & (above | tied & (np.cumsum(tied, axis=1) <= count - above.sum(axis=1, keepdims=True)))
    return np.nonzero(allowed)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and matrix of consecutive rows, in the order of their ids."""
    def block(parts: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows = pa.Table.from_batches(parts).sort_by("id").combine_chunks().to_batches()[0]
        return (rows["id"].to_numpy(), rows["label"].to_numpy(zero_copy_only=False), _matrix(rows["vector"]))

    held, size = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            size += len(batch["vector"].flatten())
        if size > BLOCK_VALUES:
            yield block(held)
            held, size = [], 0
    if held:
        yield block(held)


def _pairs(rows: DataFrame, anchors, windows=None) -> RDD:
    """Keys (anchor, descending score, label differs, id) of the pairs that can be among the first.

    `anchors` is a broadcast (ids, labels, matrix). Without `windows` the pairs have equal labels, else
    different ones, with a score between the lowest and highest of one of the anchor's windows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, labels, vectors = anchors.value
        for ids, own, matrix in _blocks(batches):
            step = max(1, SCORES // len(ids))
            for start in range(0, len(names), step):
                part = slice(start, start + step)
                scores = _products(vectors[part], matrix)
                differs = labels[part, None] != own
                if windows is None:
                    found = _leading(scores, ~differs & (names[part, None] != ids), POSITIVES)
                else:
                    lowest, highest = windows.value
                    chosen = np.zeros(scores.shape, bool)
                    for low, high in zip(lowest[part].T, highest[part].T, strict=True):
                        chosen[_leading(scores, differs & (scores >= low[:, None]) & (scores <= high[:, None]), NEGATIVES)] = True
                    found = np.nonzero(chosen)
                yield pa.RecordBatch.from_arrays([pa.array(found[0] + start), pa.array(-scores[found]), pa.array(ids[found[1]])],
                                                 ["anchor", "descending", "id"])

    differs = windows is not None
    pairs = rows.mapInArrow(run, "anchor long, descending long, id long")
    return pairs.rdd.map(lambda row: ((row[0], row[1], differs, row[2]), None))


def _in_order(pairs: RDD, partitions: int) -> RDD:
    """The keys, each anchor's in one partition, in ascending order."""
    return pairs.repartitionAndSortWithinPartitions(partitions, itemgetter(0)).keys()


def first_positives(keys: Iterator[tuple]) -> Iterator[tuple]:
    """The first keys of every anchor."""
    for _, run in groupby(keys, itemgetter(0)):
        yield from (key for _, key in zip(range(POSITIVES), run, strict=False))


def negatives_in_windows(keys: Iterator[tuple]) -> Iterator[tuple]:
    """Rows (anchor, positive, rank, negative, scores of both) from sorted keys.

    A positive comes before the negatives with its score, so its window is open when they pass.
    """
    for anchor, run in groupby(keys, itemgetter(0)):
        windows = []
        for _, descending, differs, row in run:
            if not differs:
                windows.append([row, -descending, 0])
                continue
            for window in windows:
                positive, score, found = window
                if found < NEGATIVES and LEAST_SHARE * score <= -100 * descending <= 100 * score:
                    window[2] += 1
                    yield anchor, positive, found + 1, row, score, -descending


def _mined(rows: DataFrame, anchors: DataFrame) -> DataFrame:
    """Hard negatives of anchors that fit into every task."""
    spark = rows.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    names, labels, vectors = next(_blocks(iter(anchors.toArrow().combine_chunks().to_batches())))
    sent = spark.sparkContext.broadcast((names, labels, vectors))
    positives = _in_order(_pairs(rows, sent), partitions).mapPartitions(first_positives).collect()
    # Unused windows are empty: their lowest score is above their highest.
    lowest, highest = np.full((len(names), POSITIVES), 1), np.full((len(names), POSITIVES), 0)
    for anchor, run in groupby(positives, itemgetter(0)):
        for place, (_, descending, _, _) in enumerate(run):
            lowest[anchor, place], highest[anchor, place] = -(LEAST_SHARE * descending // 100), -descending
    negatives = _pairs(rows, sent, spark.sparkContext.broadcast((lowest, highest)))
    known = spark.sparkContext.parallelize([(key, None) for key in positives], max(1, min(partitions, len(positives))))
    ids = spark.sparkContext.broadcast(names)
    found = _in_order(known.union(negatives), partitions).mapPartitions(negatives_in_windows)
    return spark.createDataFrame(found.map(lambda row: (int(ids.value[row[0]]), *row[1:])), _FIELDS)


def hard_negatives(vectors: DataFrame, anchor: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """The first NEGATIVES hard negatives for each of the first POSITIVES positives of every anchor.

    `anchor` says which rows are anchors. A score is the inner product of two vectors, whose components are
    multiplied by SCALE and rounded down; a shorter vector counts as zeros beyond its end. Higher scores come
    first, then smaller ids. Positives have the anchor's label. Negatives have another one and a score from
    LEAST_SHARE hundredths of the positive's up to the same.

    Rows without an id, label or vector, or with a component that is null or not finite, take no part. Every
    repeated row counts for itself, but no row with the anchor's own id is its positive.
    """
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) * SCALE < float("inf"), F.lit(False)))
    rows = (vectors.select(F.col(key).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"), anchor.alias("anchor"))
            .filter(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite))
    chosen = rows.filter("anchor").drop("anchor")
    count, width = chosen.agg(F.count("*"), F.max(F.size("vector"))).first()
    rounds = math.ceil(count * max(1, width or 0) / ANCHOR_VALUES)
    parts = [_mined(rows.drop("anchor"), part) for i in range(rounds)
             if not (part := chosen.filter(F.pmod(F.xxhash64("id"), F.lit(rounds)) == i)).isEmpty()]
    return reduce(DataFrame.union, parts) if parts else vectors.sparkSession.createDataFrame([], _FIELDS)
