"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

import pytest

from careplane.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def by_all_pairs(texts):
    runs = (run for text in texts for run in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
    n = {word: count for word, count in Counter(runs).items() if len(word) >= 7 and count >= 2}
    near = {a: [b for b in n if one_edit(a, b)] for a in n}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda w: (-n[w], w), default=None)
        form[word] = best if best and n[best] >= 10 * n[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def check(frame):
    found = [tuple(r) for r in spelling.spelling_variants(frame).collect()]
    assert len(found) == len(set(found)) and set(found) == by_all_pairs([r.text for r in frame.collect()])
    return found


def made_up_words(draw):
    """Made-up words with typing errors, doubled letters and chains of ever rarer forms."""
    words = ["".join(draw.choices("abé", k=draw.randint(7, 12))) for _ in range(60)] + ["aaaaaaa", "aaaaaaaa", "aaaaaaaaa", "z" * 3000, "z" * 3001]
    counted = [(word, draw.choice([1, 2, 3, 40])) for word in words]
    for _ in range(250):
        word, at = draw.choice(words), draw.randrange(7)
        counted.append((word[:at] + draw.choice(["", "a", "ab", "é"]) + word[at + 1:], draw.choice([1, 2, 3, 30])))
    counted += [("beginning", 2000), ("beginnin", 200), ("beginni", 20), ("beginnig", 2), ("Xbeginni", 2)]
    return [word for word, count in counted for _ in range(count)]


@pytest.mark.parametrize("block", [512, 3])
def test_variants_of_made_up_words(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block)
    draw = random.Random(4)
    words = made_up_words(draw)
    draw.shuffle(words)
    frame = spark.createDataFrame([(" ".join(words[i::20]),) for i in range(20)], "text string").repartition(5)
    assert any(form and form != root for _, form, root, *_ in check(frame))


def test_variants_of_odd_rows(odd_docs, no_docs):
    check(odd_docs)
    assert spelling.spelling_variants(no_docs).count() == 0
