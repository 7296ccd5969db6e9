"""Benchmark items that leaked into documents, found by ranked retrieval.

The test items are the collection and every passage of a document is a query. Terms are pairs of
neighbouring words, since single words of a language occur in every passage. An inverted index holds
BM25 weights, scaled so that an item scores 1 against its own terms. Block-max WAND finds all items
above the threshold: it skips items, and whole blocks of postings, whose largest possible score is
too low. Found items count as leaked if the passage holds both their question and their answer.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careplane.llm.labelled import scored
from careplane.llm.texts import per_text, plain_words, read_corpus_table

K1, B = 1.2, 0.75
#: Share of an item's own score that a passage must reach.
THRESHOLD = 0.6
#: Share of the word sequences of a question, and of its answer, that the passage must hold.
QUESTION_OVERLAP, ANSWER_OVERLAP = 0.6, 0.6
#: Postings under one largest weight.
BLOCK = 16
#: Items in one index, which every task holds; further items go into further indexes.
ITEMS_PER_INDEX = 20_000
#: Words of the sequences that are compared.
SEQUENCE = 3


def parts_of(text: str) -> tuple[list[bytes], list[bytes]]:
    """Words of the question and of the answer, which is the last sentence, of SEQUENCE words at least.

    The whole text is both if nothing is left for the question.
    """
    words = plain_words(text)
    sentences = [part for part in map(plain_words, re.split(r"(?<=[.!?])\s+|\n", text)) if part]
    cut = len(words) - max(SEQUENCE, len(sentences[-1]) if sentences else 0)
    return (words[:cut], words[cut:]) if cut >= SEQUENCE else (words, words)


def sequences(words: list[bytes]) -> set[tuple[bytes, ...]]:
    """All runs of SEQUENCE words, or the whole of fewer words."""
    return {tuple(words[i:i + SEQUENCE]) for i in range(max(1, len(words) - SEQUENCE + 1))} if words else set()


def overlap(part: set[tuple[bytes, ...]], passage: list[bytes]) -> float:
    """Share of the sequences of a part that the passage holds."""
    size = len(next(iter(part)))
    return len(part & {tuple(passage[i:i + size]) for i in range(len(passage) - size + 1)}) / len(part)


class _Words(dict):
    """Numbers of the words in the index; others are -1."""

    def __missing__(self, word: bytes) -> int:
        return -1


class ItemIndex:
    """Postings of test items with scaled BM25 weights and the largest weight of every block."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        split = [(item, plain_words(text), parts_of(text)) for item, text in items]
        split = [x for x in split if len(x[1]) > 1]
        self.items = [item for item, _, _ in split]
        self.parts = [tuple(map(sequences, parts)) for _, _, parts in split]
        self.longest = max((len(words) for _, words, _ in split), default=2)
        self.words = _Words({word: number for number, word in enumerate({word: 0 for _, words, _ in split for word in words})})
        terms = [self._pairs(words) for _, words, _ in split]
        self.terms = np.unique(np.concatenate([np.empty(0, np.int64), *terms]))
        frequency = Counter(term for own in terms for term in set(own.tolist()))
        mean = sum(map(len, terms)) / max(1, len(terms))
        postings: dict[int, list[tuple[int, float]]] = {term: [] for term in self.terms.tolist()}
        for number, own in enumerate(terms):
            weights = {term: np.log(1 + (len(terms) - frequency[term] + 0.5) / (frequency[term] + 0.5))
                       * n * (K1 + 1) / (n + K1 * (1 - B + B * len(own) / mean)) for term, n in Counter(own.tolist()).items()}
            whole = sum(weights.values())
            for term, weight in weights.items():
                postings[term].append((number, weight / whole))
        self.postings = [([n for n, _ in p], [w for _, w in p], [max(w for _, w in p[i:i + BLOCK]) for i in range(0, len(p), BLOCK)])
                         for p in postings.values()]
        # The last entry stands for terms outside the index.
        self.largest = np.array([max(blocks) for _, _, blocks in self.postings] + [0.0])

    def _pairs(self, words: list[bytes]) -> np.ndarray:
        """A number for each pair of neighbouring words; -1 if one is not in the index."""
        known = np.fromiter(map(self.words.__getitem__, words), np.int64, len(words))
        return np.where((known[:-1] >= 0) & (known[1:] >= 0), known[:-1] << 32 | known[1:], -1)

    def search(self, terms: list[int], threshold: float) -> list[tuple[int, float]]:
        """All items whose weights for the distinct terms add up to the threshold, by block-max WAND."""
        cursors = [[0, *self.postings[t], self.largest[t]] for t in terms]  # place, items, weights, blocks, largest
        found = []
        while True:
            cursors = [c for c in cursors if c[0] < len(c[1])]
            cursors.sort(key=lambda c: c[1][c[0]])
            bound, pivot = 0.0, None
            for at, cursor in enumerate(cursors):
                bound += cursor[4]
                if bound >= threshold:
                    pivot = at
                    break
            if pivot is None:
                return found
            item = cursors[pivot][1][cursors[pivot][0]]
            while pivot + 1 < len(cursors) and cursors[pivot + 1][1][cursors[pivot + 1][0]] == item:
                pivot += 1
            ahead = cursors[:pivot + 1]
            for cursor in ahead:
                while cursor[0] < len(cursor[1]) and cursor[1][cursor[0]] < item:
                    cursor[0] += 1
            here = [c for c in ahead if c[0] < len(c[1])]
            if sum(c[3][c[0] // BLOCK] for c in here) < threshold:
                # No item can do it before one of the blocks ends or the next cursor begins.
                ends = [c[1][min(len(c[1]), (c[0] // BLOCK + 1) * BLOCK) - 1] + 1 for c in here]
                after = min([*ends, *(c[1][c[0]] for c in cursors[pivot + 1:pivot + 2])])
                for cursor in here:
                    while cursor[0] < len(cursor[1]) and cursor[1][cursor[0]] < max(after, item + 1):
                        cursor[0] += 1
                continue
            score = sum(c[2][c[0]] for c in here if c[1][c[0]] == item)
            if score >= threshold:
                found.append((item, score))
            for cursor in here:
                if cursor[1][cursor[0]] == item:
                    cursor[0] += 1

    def leaks(self, text: str) -> list[tuple[int, int, float, float, float]]:
        """Leaked items: id, first word of the best passage, score, overlap of question and of answer."""
        words = plain_words(text)
        if len(words) < 2 or not self.items:
            return []
        pairs = self._pairs(words)
        terms = np.minimum(np.searchsorted(self.terms, pairs), len(self.terms) - 1)
        terms[self.terms[terms] != pairs] = -1
        # Passages overlap so far that every item lies whole in one of them.
        step = max(1, self.longest // 4)
        size = self.longest + step
        starts = np.arange(0, max(1, len(words) - size + step), step)
        sums = np.concatenate([[0.0], np.cumsum(self.largest[terms])])
        bounds = sums[np.minimum(starts + size - 1, len(terms))] - sums[np.minimum(starts, len(terms))]
        best: dict[int, tuple] = {}
        for start in starts[bounds >= THRESHOLD - 1e-9].tolist():
            passage = terms[start:start + size - 1]
            distinct = np.unique(passage[passage >= 0])
            if self.largest[distinct].sum() < THRESHOLD:
                continue
            for item, score in self.search(distinct.tolist(), THRESHOLD):
                question, answer = (overlap(part, words[start:start + size]) for part in self.parts[item])
                if question >= QUESTION_OVERLAP and answer >= ANSWER_OVERLAP and score > best.get(item, (0, 0, 0.0))[2]:
                    best[item] = (self.items[item], start, score, question, answer)
        return list(best.values())


@lru_cache(maxsize=2)
def _index(items: tuple[tuple[int, str], ...]) -> ItemIndex:
    return ItemIndex(list(items))


def _indexes(benchmark: DataFrame) -> list:
    """The items, distinct, in broadcast parts of about ITEMS_PER_INDEX; one part at least."""
    items = benchmark.filter("item_id is not null and text is not null").select("item_id", "text").distinct()
    number = max(1, -(-items.count() // ITEMS_PER_INDEX))
    parts = [items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(number)) == part).orderBy("item_id", "text").collect()
             for part in range(number)]
    return [benchmark.sparkSession.sparkContext.broadcast(tuple((r["item_id"], r["text"]) for r in part)) for part in parts]


def leaked_items(benchmark: DataFrame) -> Column:
    """How many test items the column `text` holds, as a double."""
    return sum((scored(F.col("text"), lambda texts, items=items: np.array([float(len(_index(items.value).leaks(t))) for t in texts]))
                for items in _indexes(benchmark)), F.lit(0.0))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row for every document and test item that leaked into it.

    start_word: where the passage that holds it best begins, by words of letters and digits. score:
    BM25 score as a share of the item's own. question_overlap, answer_overlap: shares of their word
    sequences in the passage. Items without an id or with under two words match nothing; missing and empty
    texts hold nothing. Repeated rows give repeated results, repeated items count once.
    """
    schema = "leaks array<struct<item_id: long, start_word: long, score: double, question_overlap: double, answer_overlap: double>>"
    found = None
    for shared in _indexes(benchmark):
        def make(shared=shared):
            index = _index(shared.value)
            return lambda texts: [[index.leaks(text) for text in texts]]

        part = per_text(docs, {key: F.col(key)}, make, schema).select(key, F.inline("leaks"))
        found = part if found is None else found.unionByName(part)
    return found


def document_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Items of `benchmark` in `documents`."""
    return benchmark_leaks(read_corpus_table(spark, base, "documents"), read_corpus_table(spark, base, "benchmark"))
