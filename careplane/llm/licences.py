"""Licence scans: identifier tags with their expressions, and notice phrases, found in one pass."""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careplane.llm.texts import per_text, plain_words, read_corpus_table

#: Phrases that any licence scan reports, and their labels.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Further notice phrases, and their labels.
NOTICE_PHRASES = {
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "apache license": "apache",
    "redistribution and use in source and binary forms": "bsd",
    "bsd license": "bsd",
    "mozilla public license": "mpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "creative commons attribution": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "released into the public domain": "public-domain",
}
#: The words of an identifier tag; a licence expression follows it on the same line.
TAG = "spdx license identifier"
#: How freely text under a label may be reused, from 0 (not at all) to 1.
FREEDOM = {"public-domain": 1.0, "mit": 0.9, "apache": 0.9, "bsd": 0.9, "cc-by": 0.8, "mpl": 0.6, "cc-by-sa": 0.5,
           "lgpl": 0.5, "gpl": 0.4, "agpl": 0.3, "cc-by-nc": 0.2, "cc-by-nd": 0.2, "reserved": 0.0}
#: Score of a text without any notice, and of a licence that has no entry above.
UNKNOWN = 0.5
#: Beginnings of identifiers in tags, longer ones first, and their labels.
FAMILIES = {"cc-by-nc": "cc-by-nc", "cc-by-nd": "cc-by-nd", "cc-by-sa": "cc-by-sa", "cc-by": "cc-by", "cc0": "public-domain",
            "unlicense": "public-domain", "apache": "apache", "agpl": "agpl", "lgpl": "lgpl", "gpl": "gpl", "mit": "mit",
            "bsd": "bsd", "mpl": "mpl"}
PRECEDENCE = {"or": 1, "and": 2, "with": 3}

_EXPRESSION = re.compile(r"spdx-license-identifier:[ \t]*([^\r\n]*)", re.IGNORECASE)
_PART = re.compile(r"[()]|[a-z0-9.+:-]+", re.IGNORECASE)


def label_of(identifier: str) -> str:
    """The label of a licence identifier; one of no known family is its own label."""
    low = identifier.lower()
    return next((label for start, label in FAMILIES.items() if low.startswith(start)), low)


def in_postfix(parts: list[str]) -> list[str]:
    """A licence expression in postfix order, by the shunting-yard algorithm.

    Ends at the first part that cannot continue the expression, such as a comment's end.
    """
    output, waiting, operand = [], [], True
    for part in parts:
        low = part.lower()
        if low in PRECEDENCE and not operand:
            while waiting and waiting[-1] != "(" and PRECEDENCE[waiting[-1]] >= PRECEDENCE[low]:
                output.append(waiting.pop())
            waiting.append(low)
            operand = True
        elif part == "(" and operand:
            waiting.append(part)
        elif part == ")" and not operand and "(" in waiting:
            while waiting[-1] != "(":
                output.append(waiting.pop())
            waiting.pop()
        elif low not in PRECEDENCE and part not in "()" and operand:
            output.append(part)
            operand = False
        else:
            break
    while operand and waiting:  # nothing follows the last operator or opening brackets
        operand = waiting.pop() not in PRECEDENCE
    return output + [part for part in reversed(waiting) if part != "("]


def evaluate(expression: str) -> tuple[set[str], float | None]:
    """Labels in a licence expression and its freedom: the best of `or`, the worst of `and`.

    What follows `with` is an exception, not a licence. It permits more, so it halves what is missing to
    full freedom.
    """
    stack: list[tuple[set[str], float]] = []
    for part in in_postfix(_PART.findall(expression)):
        if part in PRECEDENCE:
            (more, right), (labels, left) = stack.pop(), stack.pop()
            stack.append((labels, (1 + left) / 2) if part == "with" else
                         (labels | more, max(left, right) if part == "or" else min(left, right)))
        else:
            label = label_of(part)
            stack.append(({label}, FREEDOM.get(label, UNKNOWN)))
    return stack[-1] if stack else (set(), None)


@lru_cache(maxsize=1)
def _phrases() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase in {TAG, *BASE_PHRASES, *NOTICE_PHRASES}:
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    return automaton


def scan(text: str) -> tuple:
    """Number of words and of base phrases, first and last start word, base labels, labels, score."""
    words = plain_words(text)
    joined = f" {b' '.join(words).decode('utf-8', 'replace')} "
    labels, base, scores, tagged = set(), set(), [], False
    places, at, before = [], 0, 0
    for end, phrase in _phrases().iter(joined):
        if phrase == TAG:
            tagged = True
            continue
        label = BASE_PHRASES.get(phrase) or NOTICE_PHRASES[phrase]
        labels.add(label)
        if phrase in BASE_PHRASES:
            base.add(label)
            # Phrases are reported by their end, so count spaces from the last end onwards.
            before += joined.count(" ", at, end)
            at = end
            places.append(before - phrase.count(" ") - 1)
    scores = [FREEDOM[label] for label in labels]
    for match in _EXPRESSION.finditer(text) if tagged else ():
        found, score = evaluate(match[1])
        labels |= found
        scores += [] if score is None else [score]
    return (len(words), len(places), min(places, default=None), max(places, default=None),
            ",".join(sorted(base)), ",".join(sorted(labels)), min(scores, default=UNKNOWN))


def licence_scan(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Licence notices of every whole text.

    Words are runs of ASCII letters and digits and of other characters beyond ASCII, in lower case.
    n_base counts every place where the words of a base phrase stand one after another; first_word
    and last_word are the smallest and largest start of those, counted from 0, or null. Labels are
    distinct, sorted and joined by commas. score is the freedom of reuse under the strictest notice,
    0.5 where there is none. A missing or empty text has no words and no notices.
    """
    return per_text(docs, {key: F.col(key)}, lambda: lambda texts: list(map(list, zip(*map(scan, texts), strict=True))),
                    "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double", text)


def document_licences(spark: SparkSession, base: str) -> DataFrame:
    """Licence notices of every document."""
    return licence_scan(read_corpus_table(spark, base, "documents"))
