"""Exact duplicates against a dictionary of whole texts."""

import hashlib
import random
import re
from collections import Counter, defaultdict

from careplane.llm import exact_copies
from careplane.llm.texts import read_corpus_table


def collapsed(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def by_dictionary(rows):
    """Expected (key, keep_id, group_size) of every row."""
    groups = defaultdict(list)
    for key, text in rows:
        groups[collapsed(text)].append(key)
    least = {text: min((k for k in keys if k is not None), default=None) for text, keys in groups.items()}
    return Counter((key, least[collapsed(text)], len(groups[collapsed(text)])) for key, text in rows)


def check(frame):
    found, rows = exact_copies.exact_copies(frame).collect(), [(r.doc_id, r.text) for r in frame.collect()]
    assert Counter(tuple(r)[:3] for r in found) == by_dictionary(rows)
    assert all(r.doc_id == r.keep_id for r in found if r.kept)
    assert sum(r.kept for r in found) == len({collapsed(text) for _, text in rows})


def test_copies_of_documents(spark, folder):
    docs = read_corpus_table(spark, folder, "documents")
    check(docs)
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = exact_copies.document_copies(spark, folder).collect()
    assert rows and all(r.text_sha256 == hashlib.sha256(collapsed(texts[r.doc_id]).encode()).hexdigest() for r in rows)


def test_copies_of_odd_rows(odd_docs, no_docs):
    check(odd_docs)
    assert exact_copies.exact_copies(no_docs).count() == 0


def test_texts_that_differ_late(spark):
    """Texts of equal length that part after one byte, at the edges of a round, or in their last byte."""
    draw = random.Random(1)
    edges = [0, 1, 63, 64, 65, 1023, 1024, 1025, 1087, 1088, 20_000, 299_999]
    rows = []
    for _ in range(25):
        text = bytearray(b"ab " * 100_000)
        for at in draw.sample(edges, draw.randint(0, 2)):
            text[at] = ord("x")
        rows.append((len(rows), text.decode()))
    rows += [(len(rows) + i, text) for i, text in enumerate(["é" * 40, "é" * 39 + "è", "é" * 40, "e" * 80, "a\t\n b", "a b", " a b", "a b "])]
    check(spark.createDataFrame(rows, "doc_id long, text string").repartition(4))
