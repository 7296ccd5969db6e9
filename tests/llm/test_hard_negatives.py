"""Hard negatives against a loop over all pairs."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from careplane.llm import hard_negatives
from careplane.llm.texts import read_corpus_table


def by_all_pairs(rows, every):
    """Expected rows, from (id, label, vector)."""
    good = [(i, label, [math.floor(256 * x) for x in vector]) for i, label, vector in rows
            if None not in (i, label, vector) and all(x is not None and math.isfinite(x) for x in vector)]
    found = Counter()
    for anchor, own, vector in good:
        if anchor % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, other, strict=False)), i, label) for i, label, other in good)
        for minus, positive, _ in [s for s in scored if s[2] == own and s[1] != anchor][:5]:
            hard = [s for s in scored if s[2] != own and 80 * -minus <= 100 * -s[0] <= 100 * -minus][:5]
            found.update((anchor, positive, rank, i, -minus, -score) for rank, (score, i, _) in enumerate(hard, 1))
    return found


def check(frame, every):
    found = Counter(tuple(r) for r in hard_negatives.hard_negatives(frame, F.col("vec_id") % every == 0).collect())
    assert found == by_all_pairs([(r.vec_id, r.label, r.embedding) for r in frame.collect()], every)
    return found


def test_negatives_of_embeddings(spark, folder):
    assert check(read_corpus_table(spark, folder, "embeddings"), 20)


@pytest.mark.parametrize("values", [4_000_000, 60])
def test_negatives_of_odd_rows(spark, monkeypatch, values):
    """Ties, repeated rows, missing and endless values, short and empty vectors; one block and many."""
    for name in ("ANCHOR_VALUES", "BLOCK_VALUES", "SCORES"):
        monkeypatch.setattr(hard_negatives, name, values)
    draw = random.Random(2)
    rows = [(i, draw.choice([0, 0, 0, 1, 2]), [draw.choice([0.0, 0.5, 1.0, -0.25]) for _ in range(3)], "x") for i in range(150)]
    rows += [(150, 0, [1.0, None], "x"), (151, 0, [float("inf")] * 3, None), (152, 1, [float("nan")] * 3, None), (153, None, [1.0] * 3, None),
             (154, 1, None, None), (None, 1, [1.0] * 3, None), (155, 1, [], None), (156, 2, [1.0], None), (7, 0, [1.0] * 3, None), rows[20], rows[21]]
    frame = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>, rank string").repartition(3)
    assert check(frame, 10)
    assert hard_negatives.hard_negatives(frame.limit(0), F.lit(True)).count() == 0


def test_scores_too_large_for_floating_point(spark):
    rows = [(i, i % 2, [1e5 + i, 3e6 - i, float(i)]) for i in range(40)]
    assert check(spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>"), 10)
