"""Repetition rules and licence scans against plain versions of their rules."""

import random
import re
from collections import Counter

import pytest

from careplane.llm import licences, repetition
from careplane.llm.texts import read_corpus_table


def plain_repetition(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    inside = {j for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 10 or 100 * len(inside) > 20 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside), failed)


def plain_licences(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    found = [(i, label) for phrase, label in licences.BASE_PHRASES.items() for i in range(len(words))
             if words[i:i + len(phrase.split())] == phrase.split()]
    places = [i for i, _ in found]
    return (len(words), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({label for _, label in found})))


def test_repetition_of_documents_and_odd_rows(spark, folder, odd_docs):
    for docs in (read_corpus_table(spark, folder, "documents"), odd_docs):
        rows = repetition.repetition_rules(docs).collect()
        assert Counter(tuple(r)[:7] for r in rows) == Counter((r.doc_id, *plain_repetition(r.text or "")) for r in docs.collect())
        assert not any(r.kept and r.base_failed for r in rows)


def test_clean_documents_are_kept(spark, folder):
    good = read_corpus_table(spark, folder, "labels").filter("quality = 1").select("doc_id")
    kept = [r.kept for r in repetition.document_repetition(spark, folder).join(good, "doc_id").filter("n_words >= 50").collect()]
    assert sum(kept) / len(kept) > 0.9


def test_licences_of_documents_and_odd_rows(spark, folder, odd_docs):
    extra = spark.createDataFrame([(100, "CC-BY cc by, CC BY all rights  reserved.\nGeneral Public\nLicense cc")], "doc_id long, text string")
    for docs in (read_corpus_table(spark, folder, "documents"), odd_docs, extra):
        rows = licences.licence_scan(docs).collect()
        assert Counter(tuple(r)[:6] for r in rows) == Counter((r.doc_id, *plain_licences(r.text or "")) for r in docs.collect())
        assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in rows)


@pytest.mark.parametrize(("expression", "labels", "score"), [
    ("MIT", {"mit"}, 0.9),
    ("MIT OR GPL-3.0-only AND CC-BY-NC-4.0", {"mit", "gpl", "cc-by-nc"}, 0.9),
    ("(MIT OR GPL-3.0-only) AND CC-BY-NC-4.0", {"mit", "gpl", "cc-by-nc"}, 0.2),
    ("GPL-2.0 WITH Classpath-exception-2.0 */", {"gpl"}, 0.7),
    ("Own-1.0 AND", {"own-1.0"}, 0.5),
    ("AND ) (", set(), None), ("", set(), None), ("((MIT)", {"mit"}, 0.9),
])
def test_licence_expressions(expression, labels, score):
    assert licences.evaluate(expression) == (labels, score)


def test_tags_add_labels():
    assert licences.scan("// SPDX-License-Identifier: Apache-2.0 OR MIT\ncode")[4:] == ("", "apache,mit", 0.9)


def test_empty_tables(no_docs):
    assert repetition.repetition_rules(no_docs).count() == licences.licence_scan(no_docs).count() == 0


def test_no_expression_stops_a_scan():
    """Made-up expressions, most of them malformed: each gives labels and a score within its range."""
    draw = random.Random(5)
    parts = ["MIT", "GPL-2.0", "or", "AND", "with", "(", ")", "Linux-syscall-note"]
    for _ in range(20_000):
        expression = " ".join(draw.choices(parts, k=draw.randint(0, 9)))
        labels, score = licences.evaluate(expression)
        assert labels <= {"mit", "gpl", "linux-syscall-note"} and (score is None or 0 <= score <= 1), expression
    assert licences.evaluate("MIT OR (") == ({"mit"}, 0.9)
    assert licences.evaluate("GPL-2.0 WITH Linux-syscall-note") == ({"gpl"}, 0.7)
    assert licences.evaluate("GPL-2.0-with-classpath-exception") == ({"gpl"}, 0.4)
