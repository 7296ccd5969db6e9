"""Quality rules on repetition: how much of a text lies inside repeated word sequences and lines."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careplane.llm.texts import per_text, read_corpus_table

SYMBOLS = "#*$%&|<>"
#: Window of the word-repetition rule.
REPEAT_WORDS = 5
#: Largest accepted share of characters inside repeated n-grams, by n.
REPEATED_SHARES = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Largest accepted share of characters that the most frequent n-gram covers, by n.
TOP_SHARES = {2: 0.20, 3: 0.18, 4: 0.16}
#: Largest accepted share of characters inside repeated lines.
REPEATED_LINES = 0.30
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _covered(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Which of `size` words lie in a window of `width` words at one of `starts`."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + width, -1)
    return np.cumsum(change[:-1]) > 0


def _rolled(hashes: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Hashes of all n-grams from those of the (n-1)-grams and of the words."""
    mixed = shorter[:-1] * _FACTOR
    return (mixed ^ (mixed >> np.uint64(29))) + hashes[len(hashes) - len(shorter) + 1:]


def measure(text: str) -> tuple[int, int, int, int, int, dict[str, float]]:
    """Words, their characters, symbols, repeated lines, repeated words, and the repetition shares."""
    coded = text.encode()
    words = coded.split()
    size = len(words)
    chars = np.fromiter((len(w) for w in words), np.int64, size)
    if len(coded) != len(text):
        chars = np.fromiter((len(w.decode("utf-8", "replace")) for w in words), np.int64, size)
    total = int(chars.sum())
    seen: set[bytes] = set()
    lines = line_chars = 0
    for line in coded.split(b"\n"):
        if line in seen:
            lines += 1
            line_chars += len(b"".join(line.split()).decode("utf-8", "replace"))
        elif line.strip():
            seen.add(line)
    shares = {"lines": line_chars / total if total else 0.0}
    hashes = np.fromiter(map(hash, words), np.int64, size).astype(np.uint64)
    repeated_words, grams = 0, hashes
    for n in range(2, max(REPEATED_SHARES) + 1):
        if size < n:
            break
        grams = _rolled(hashes, grams)
        _, first, inverse, counts = np.unique(grams, return_index=True, return_inverse=True, return_counts=True)
        most = int(counts.max())
        if most == 1:
            break  # no longer n-gram repeats either
        if n in TOP_SHARES:
            at = np.flatnonzero(counts == most)
            widths = np.convolve(chars, np.ones(n, np.int64), "valid")[first[at]]
            top = at[np.argmax(widths)]
            shares[f"top_{n}"] = chars[_covered(np.flatnonzero(inverse == top), n, size)].sum() / total
        if n in REPEATED_SHARES or n == REPEAT_WORDS:
            inside = _covered(np.flatnonzero(counts[inverse] > 1), n, size)
            if n == REPEAT_WORDS:
                repeated_words = int(inside.sum())
            if n in REPEATED_SHARES:
                shares[f"repeated_{n}"] = chars[inside].sum() / total
    return size, total, sum(map(text.count, SYMBOLS)), lines, repeated_words, shares


def acceptable(shares: dict[str, float]) -> bool:
    """Whether every repetition share is within its limit."""
    limits = {"lines": REPEATED_LINES, **{f"top_{n}": x for n, x in TOP_SHARES.items()},
              **{f"repeated_{n}": x for n, x in REPEATED_SHARES.items()}}
    return all(share <= limits[name] for name, share in shares.items())


def repetition_rules(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts and the verdict `kept` for every whole text.

    Words are separated by ASCII white space. word_chars: characters in words. n_symbols: characters
    of SYMBOLS. n_dup_lines: lines with a word that equal an earlier line. n_repeat_words: words in
    five-word windows that occur at least twice. base_failed: under ten words, or over a fifth of
    them repeated. kept: passes that and every limit on repeated n-grams and lines. A missing or
    empty text has zeros and fails; repeated rows are measured row by row.
    """
    def run(texts: list[str]) -> list:
        rows = [measure(text) for text in texts]
        failed = [r[0] < 10 or 100 * r[4] > 20 * r[0] for r in rows]
        return [*([r[i] for r in rows] for i in range(5)), failed,
                [not bad and acceptable(r[5]) for bad, r in zip(failed, rows, strict=True)]]

    return per_text(docs, {key: F.col(key)}, lambda: run,
                    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                    "base_failed boolean, kept boolean", text)


def document_repetition(spark: SparkSession, base: str) -> DataFrame:
    """Repetition rules on every document."""
    return repetition_rules(read_corpus_table(spark, base, "documents"))
