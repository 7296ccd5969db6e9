"""Classifiers on held-out labels, and language-model scores against plain word counts."""

import math
import os
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from careplane.llm import context_mixing, quality, toxicity
from careplane.llm.labelled import labelled
from careplane.llm.texts import read_corpus_table, stored
from careplane.session import work_dir


@pytest.fixture(scope="module")
def larger():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.mark.parametrize(("query", "label", "folds", "held_out", "recall", "alarms"), [
    (toxicity.document_toxicity, "toxic", 4, 2, 0.7, 0.03), (quality.document_quality, "quality", 5, 0, 0.97, 0.05)])
def test_held_out_labels(spark, larger, query, label, folds, held_out, recall, alarms):
    labels = {r.doc_id: r[label] for r in read_corpus_table(spark, larger, "labels").collect()}
    rows = query(spark, larger).collect()
    assert len(rows) == read_corpus_table(spark, larger, "documents").count()
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == held_out)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    tested = [r for r in rows if r.held_out and r.doc_id in labels]
    of = {value: [r.predicted for r in tested if labels[r.doc_id] == value] for value in (0, 1)}
    assert sum(of[1]) / len(of[1]) >= recall
    assert sum(of[0]) / len(of[0]) <= alarms


def test_long_clean_texts_are_not_toxic(spark, larger):
    docs, labels = (read_corpus_table(spark, larger, name) for name in ("documents", "labels"))
    clean = {}
    for row in docs.join(labels.filter("toxic = 0"), "doc_id").orderBy("doc_id").collect():
        if zlib.crc32(str(row.doc_id).encode()) % 4 == 2:
            clean.setdefault(row.lang, []).extend(row.text.split())
    long = [(lang, " ".join(words[start:start + 20_000])) for lang, words in clean.items() for start in (0, 10_000, 20_000)]
    scores = spark.createDataFrame(long, "lang string, text string").select("lang", toxicity.toxicity_model(docs, labels).alias("score")).collect()
    assert {r.lang for r in scores} == {"en", "de", "fr", "es"}
    assert [r for r in scores if r.score >= toxicity.THRESHOLD] == []


@pytest.mark.parametrize("model", [toxicity.toxicity_model, quality.quality_model])
def test_classifiers_take_odd_rows(spark, odd_docs, no_docs, model):
    labels = spark.createDataFrame([(4, 0, 1), (5, 1, 0), (5, 1, 0), (6, 0, 1), (6, 1, 0), (None, 1, 1), (7, None, None), (8, 1, 0)],
                                   "doc_id long, toxic int, quality int")
    for docs in (odd_docs, no_docs):
        scores = docs.select(model(docs, labels).alias("s")).collect()
        assert len(scores) == docs.count() and all(0 <= r.s <= 1 for r in scores)
    assert all(0 <= r.s <= 1 for r in odd_docs.select(model(no_docs, labels.limit(0)).alias("s")).collect())


def test_every_labelled_text_is_learned_from(spark):
    docs = spark.range(9000).selectExpr("id as doc_id", "concat('text ', id) as text")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 2 as int) as quality")
    learned = {r.text: r.label for r in labelled(docs, labels, "quality", 5, 0).collect()}
    assert learned == {f"text {i}": i % 2 for i in range(9000) if zlib.crc32(str(i).encode()) % 5}


def test_quality_is_fitted_to_all_pairs(spark):
    draw = np.random.default_rng(1)
    good = np.arange(90) % 3 > 0
    x = draw.normal(size=(90, len(quality.features("")))) + good[:, None] * 0.3
    texts = spark.createDataFrame([(int(g), row.tolist()) for g, row in zip(good, x, strict=True)], "label int, features array<double>")
    centre, scale, weights, cut = quality.fit(texts)
    scaled = (x - x.mean(0)) / x.std(0)
    pairs = (scaled[good][:, None] - scaled[~good][None]).reshape(-1, x.shape[1])
    slope = pairs.T @ (1 / (1 + np.exp(pairs @ weights))) / len(pairs) - quality.PENALTY * weights
    assert np.abs(weights).max() > 0.1 and np.abs(slope).max() < 1e-3
    strengths = np.sort(np.clip((x - centre) / scale, -5, 5) @ weights)
    assert strengths[29] <= cut <= strengths[30]


def plain_scores(docs):
    tokens = [(d, [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None]) for d, t in docs]
    counts = Counter(x for d, words in tokens if zlib.crc32(str(d).encode()) % 7 != 2 or d is None for x in words)
    total = sum(counts.values())
    return total, Counter((d, len(w), sum(counts[x] > 0 for x in w), round(sum(math.log10((counts[x] + 1) / (total + len(counts) + 1)) for x in w), 4)) for d, w in tokens)


@pytest.mark.parametrize("frequent", [200_000, 50])
def test_word_counts_and_scores(spark, folder, monkeypatch, frequent):
    monkeypatch.setattr(context_mixing, "FREQUENT_WORDS", frequent)
    rows = context_mixing.document_language_scores(spark, folder).collect()
    total, expected = plain_scores([(r.doc_id, r.text) for r in read_corpus_table(spark, folder, "documents").collect()])
    assert {r.train_tokens for r in rows} == {total}
    assert Counter((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 4)) for r in rows) == expected
    held_out = [r for r in rows if r.held_out]
    assert sum(r.bits_per_byte for r in held_out) / len(held_out) < 4


def test_language_scores_of_odd_rows(odd_docs, no_docs):
    rows = context_mixing.language_scores(odd_docs, odd_docs).collect()
    _, expected = plain_scores([(None, r.text) for r in odd_docs.collect()])
    assert Counter((None, r.n_tokens, r.n_known, round(r.base_score, 4)) for r in rows) == expected
    assert context_mixing.language_scores(no_docs, odd_docs).count() == 0
    assert all(r.n_known == 0 for r in context_mixing.language_scores(odd_docs, no_docs).collect())


def test_seen_words_are_likelier(spark):
    words = spark.createDataFrame([(bytearray(w.encode()), n) for w, n in [("ab", 5), ("ac", 2), ("", 3)]], "word binary, count long")
    mixer = context_mixing.train(words)
    assert mixer.log10([b"ab"])[0] > mixer.log10([b"ac"])[0] > mixer.log10([b"zz"])[0]


def test_the_mixer_learns_from_every_word(spark):
    words = spark.range(110_000).selectExpr("cast(cast(id as string) as binary) as word", "id % 7 + 1 as count")
    start = context_mixing.Mixer(np.zeros(len(context_mixing.CONTEXTS) * 2 * context_mixing.SLOTS, np.float32)).refined.sum()
    bits = sum(8 * (len(str(i)) + 1) * (i % 7 + 1) for i in range(110_000))
    assert context_mixing.train(words).refined.sum() - start == pytest.approx(bits, abs=1)


def test_word_order_counts(spark):
    training = spark.createDataFrame([(i, "the cat sat on the mat and the dog lay by the door") for i in range(50)], "doc_id long, text string")
    docs = spark.createDataFrame([(1, "the cat sat on the mat"), (2, "mat the on sat cat the")], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in context_mixing.language_scores(docs, training).collect()}
    assert scores[1] > scores[2] + 3


def test_scores_keep_no_copy_of_the_texts(spark):
    # Texts of made-up words in random order, which hardly compress.
    draw = np.random.default_rng(3)
    rows = [(i, " ".join(f"{n:x}" for n in draw.integers(4096, 8192, 4000))) for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")

    def written():
        return sum(file.stat().st_size for file in Path(work_dir(spark).removeprefix("file:")).rglob("*") if file.is_file())

    before = written()
    assert context_mixing.language_scores(docs, docs).count() == len(rows)
    assert written() - before < sum(len(text) for _, text in rows) / 4


def test_finished_steps_leave_nothing_shuffled(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    words = spark.createDataFrame([(f"made up {i} words",) for i in range(500)], "text string")
    before = disk.getAllFiles().size()
    counts = stored(context_mixing.token_counts(words), "counts")
    context_mixing.train(counts)
    assert disk.getAllFiles().size() <= before + 2  # broadcast values may take a file
    assert counts.count() == 504


def test_packed_numbers_and_keys_come_back():
    draw = np.random.default_rng(4)
    for size in (0, 1, 2, 1001):
        numbers = draw.integers(0, 7, size) ** 11
        assert np.array_equal(context_mixing._unpacked(context_mixing._packed(numbers)), numbers)
        keys = draw.integers(0, 1 << 28, size)
        assert np.array_equal(context_mixing._unpacked_lower(context_mixing._packed_lower(keys), size), keys)
    near = (np.uint64(5) << np.uint64(45)) + draw.integers(0, 9, 300_000).astype(np.uint64)
    for found, expected in zip(context_mixing._numbered(near), np.unique(near, return_inverse=True), strict=True):
        assert np.array_equal(found, expected)
