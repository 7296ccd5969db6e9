"""Groups of similar texts and leaked benchmark items against brute force."""

import itertools
import random
import re
from collections import Counter

import pytest

from careplane.llm import components, decontamination, jaccard_join
from careplane.llm.texts import plain_words, read_corpus_table


def plain_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain_groups(rows):
    """Expected (id, set size, smallest linked id) of every row."""
    sets = [plain_set(text) for _, text in rows]
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    where = {}
    for i, s in enumerate(sets):
        for shingle in s:
            where.setdefault(shingle, []).append(i)
    for i, s in enumerate(sets):
        for j, shared in Counter(j for shingle in s for j in where[shingle] if j < i).items():
            if 100 * shared >= 75 * len(s | sets[j]):
                parent[root(i)] = root(j)
    least = {}
    for i, (key, _) in enumerate(rows):
        if key is not None:
            least[root(i)] = min(key, least.get(root(i), key))
    return Counter((key, len(s), least.get(root(i))) for i, ((key, _), s) in enumerate(zip(rows, sets, strict=True)))


def made_up_copies():
    """Made-up families of edited copies around the limit, some sharing a long passage."""
    draw = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    passage = draw.choices(words, k=60)
    rows = []
    for size, copies, edits in [(3, 6, 1), (7, 8, 1), (12, 10, 1), (40, 40, 2), (120, 60, 5), (300, 25, 14)]:
        for shared in (False, True):
            text = draw.choices(words, k=size) + (passage if shared else [])
            for _ in range(copies):
                copy = list(text)
                for _ in range(draw.randint(0, edits)):
                    copy[draw.randrange(len(copy))] = draw.choice(words)
                rows.append((len(rows), " ".join(copy)))
    return rows


def groups(frame):
    return Counter(tuple(row) for row in jaccard_join.similar_groups(frame).collect())


def test_groups_of_documents(spark, folder):
    docs = read_corpus_table(spark, folder, "documents")
    assert groups(docs) == plain_groups([(r.doc_id, r.text) for r in docs.collect()])


@pytest.mark.parametrize("rare", [1, 8])
def test_groups_of_edited_copies(spark, monkeypatch, rare):
    monkeypatch.setattr(jaccard_join, "RARE", rare)
    rows = made_up_copies()
    assert groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)) == plain_groups(rows)


def test_groups_of_odd_rows(odd_docs, no_docs):
    assert groups(odd_docs) == plain_groups([(r.doc_id, r.text) for r in odd_docs.collect()])
    assert groups(no_docs) == Counter()


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(200, 200), (301, 300), (300, 301)]
    found = {r.node: r.root for r in components.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 150), 100), 300: 300, 301: 300}


def test_leaks_in_documents(spark, folder):
    held = {r.doc_id: decontamination.sequences(plain_words(r.text or "")) for r in read_corpus_table(spark, folder, "documents").collect()}
    items = {r.item_id: decontamination.sequences(plain_words(r.text)) for r in read_corpus_table(spark, folder, "benchmark").collect()}
    expected = {(d, i) for (d, s), (i, q) in itertools.product(held.items(), items.items()) if len(q & s) >= 0.9 * len(q)}
    rows = decontamination.document_leaks(spark, folder).collect()
    assert expected and {(r.doc_id, r.item_id) for r in rows} == expected


def test_search_finds_all_items_above_the_threshold():
    draw = random.Random(7)
    words = [f"w{i}" for i in range(30)]
    index = decontamination.ItemIndex([(i, " ".join(draw.choices(words, k=draw.randint(2, 25)))) for i in range(300)])
    for threshold in (0.1, 0.3, 0.6):
        for _ in range(40):
            terms = draw.sample(range(len(index.postings)), 60)
            scores = Counter()
            for term in terms:
                for item, weight in zip(*index.postings[term][:2], strict=True):
                    scores[item] += weight
            found = dict(index.search(terms, threshold))
            assert all(abs(scores[item] - score) < 1e-9 for item, score in found.items())
            assert {i for i, s in scores.items() if s >= threshold + 1e-9} <= set(found)


def test_leaks_of_odd_rows_and_several_indexes(spark, odd_docs, no_docs, monkeypatch):
    monkeypatch.setattr(decontamination, "ITEMS_PER_INDEX", 1)
    items = spark.createDataFrame([(1, "the cat sat on the mat."), (1, "the cat sat on the mat."), (2, None), (None, "no id here"), (3, ""),
                                   (4, "word"), (5, "Another text. Under the same id?"), (6, "no id")], "item_id long, text string")
    rows = decontamination.benchmark_leaks(odd_docs, items).collect()
    assert Counter((r.doc_id, r.item_id) for r in rows) == Counter([(5, 1), (5, 1), (5, 5), (None, 6)])
    assert decontamination.benchmark_leaks(no_docs, items).count() == 0
    assert decontamination.benchmark_leaks(odd_docs, items.limit(0)).count() == 0
