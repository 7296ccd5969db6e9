"""Byte-level subword encoding of whole texts, sharing the work on repeated pieces.

A byte-level tokenizer first splits a text into pieces (a word with its leading space, a run of
digits, punctuation or white space) and then encodes each piece alone. No piece crosses a single
space between two words, so a word with that space always gets the same ids. Most words of a corpus
repeat: each task encodes a word once and looks it up afterwards.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import SparkSession

#: The published split pattern of byte-level BPE vocabularies.
PIECE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
VOCABULARY_FILE = "byte_bpe_50k.json"
#: Words that a task remembers before it starts anew.
REMEMBERED_WORDS = 400_000
#: New words that the library encodes as one text.
WORDS_AT_ONCE = 10_000
#: Characters of text whose words are cut and looked up at once; one longer text goes alone.
CHARS_AT_ONCE = 1_000_000
#: A space that can share a piece with the white space after it, or that ends the text.
_WIDE_SPACE = re.compile(r" (?:\s|\Z)")
_WORD = re.compile(r" ?[^ ]+")


def tokenizer_json(path: str | None = None) -> str:
    """Contents of a tokenizer file; by default the 50k byte-level one in $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        return file.read()


def special_tokens(definition: dict) -> dict[str, int]:
    return {token["content"]: token["id"] for token in definition.get("added_tokens", [])}


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions starts[i], starts[i]+1, ... of every i, sizes[i] of them, one after another."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))


class _Slots(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = slot = len(self)
        return slot


class WordEncoder:
    """Encodes texts through `encode_words`, which maps a list of words to (ids, ids per word)."""

    def __init__(self, encode_words: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
                 specials: dict[str, int]) -> None:
        self._encode_words, self._specials = encode_words, specials
        self._special = re.compile("|".join(map(re.escape, sorted(specials, key=len, reverse=True))) or r"(?!)")
        self._split = regex.compile(PIECE_PATTERN)
        # Texts that are empty, hold a special token or have a space beside white space or at their end.
        self._uneven = "|".join([r"^$", r" [\s\x0B\x1C-\x1F\x{85}\p{Z}]", r" $", *map(re.escape, specials)])
        self._forget()

    def _forget(self) -> None:
        self._slots = _Slots()
        self._ids = np.empty(0, np.int32)
        self._starts = self._sizes = np.empty(0, np.int64)

    def _words(self, text: str) -> list[str]:
        """The parts of a text that can be encoded alone: words, or pieces where white space is wide."""
        if self._special.search(text):
            found, at = [], 0
            for match in self._special.finditer(text):
                found += [*self._words(text[at:match.start()]), match[0]]
                at = match.end()
            return found + self._words(text[at:])
        return (self._split if _WIDE_SPACE.search(text) else _WORD).findall(text)

    def _slots_of(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self._slots.__getitem__, words), np.int64, len(words))

    def _look_up(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The slot of every word, and the number of words of each text."""
        if len(self._slots) > REMEMBERED_WORDS:
            self._forget()
        column = pa.array(texts, pa.large_string())
        uneven = pc.match_substring_regex(column, self._uneven).to_numpy(zero_copy_only=False)
        # Texts with single spaces between their words: Arrow cuts and numbers the words, and only distinct ones
        # are looked up. All but the first word of a text carry their leading space.
        cut = pc.split_pattern(column.filter(pa.array(~uneven)), " ")
        distinct = cut.flatten().dictionary_encode()
        even = self._slots_of([f" {word}" for word in distinct.dictionary.to_pylist()])[distinct.indices.to_numpy()]
        starts = cut.offsets.to_numpy()
        first = distinct.take(pa.array(starts[:-1])).to_pylist() if len(cut) else []
        even[starts[:-1]] = self._slots_of(first)
        counts = np.empty(len(texts), np.int64)
        counts[~uneven] = np.diff(starts)
        slots = dict(zip(np.flatnonzero(~uneven).tolist(), np.split(even, starts[1:-1]), strict=True)) if len(cut) else {}
        for row in np.flatnonzero(uneven).tolist():
            words = self._words(texts[row])
            counts[row] = len(words)
            slots[row] = self._slots_of(words)
        new = list(self._slots)[len(self._sizes):]
        if new:
            ids, sizes = self._encode_new(new)
            self._starts = np.concatenate([self._starts, len(self._ids) + np.cumsum(sizes) - sizes])
            self._sizes = np.concatenate([self._sizes, sizes])
            self._ids = np.concatenate([self._ids, ids])
        return np.concatenate([np.empty(0, np.int64), *(slots[row] for row in range(len(texts)))]), counts

    def _encode_new(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        special = [row for row, word in enumerate(words) if word in self._specials]
        ids, sizes = self._encode_words(["" if word in self._specials else word for word in words])
        at = np.cumsum(sizes)[special]
        return (np.insert(ids, at, [self._specials[words[row]] for row in special]).astype(np.int32),
                sizes + np.bincount(special, minlength=len(words)))

    def _parts(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """What `_look_up` gives for one part of the texts after another, so few words are in memory as cut."""
        ends = np.cumsum([len(text) for text in texts], dtype=np.int64)
        cuts = np.flatnonzero(np.diff(ends // CHARS_AT_ONCE)) + 1
        for start, stop in pairwise([0, *cuts.tolist(), len(texts)]):
            yield self._look_up(texts[start:stop])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, and the number of ids of each text."""
        ids, lengths = [], []
        for slots, words in self._parts(texts):
            sizes = self._sizes[slots]
            ids.append(self._ids[ragged(self._starts[slots], sizes)])
            lengths.append(sums(sizes, words))
        return np.concatenate(ids), np.concatenate(lengths)

    def lengths(self, texts: list[str]) -> np.ndarray:
        """The number of ids of each text."""
        return np.concatenate([sums(self._sizes[slots], words) for slots, words in self._parts(texts)])


def sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum of each run of counts[i] values."""
    total = np.concatenate([[0], np.cumsum(values)])
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]


@lru_cache(maxsize=1)
def library_encoder(definition: str) -> WordEncoder:
    """Encoder whose words go through the tokenizers library; one for all tasks of a Python worker.

    The tokenizer needs at least one special token.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    specials = special_tokens(json.loads(definition))
    mark, end = next(iter(specials.items()))

    def encode_marked(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # The library's fast form returns ids alone, so a special token, which no word holds, ends each word.
        marked = [mark] * (2 * len(words))
        marked[::2] = words
        encoded = tokenizer.encode_batch_fast([marked], is_pretokenized=True, add_special_tokens=False)
        ids = np.array(encoded[0].ids, np.int32)
        ends = np.flatnonzero(ids == end)
        return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1

    # A byte-level vocabulary writes each byte of a token as one character.
    bytes_of = np.zeros(tokenizer.get_vocab_size(), np.int64)
    for token, number in tokenizer.get_vocab(with_added_tokens=False).items():
        bytes_of[number] = len(token)

    def encode_words(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Words with a leading space make one text, which is much faster; byte counts tell where each word ends."""
        spaced = np.fromiter((word[:1] == " " and not word[1:2].isspace() and len(word) > 1 for word in words), bool, len(words))
        text = [word for word, one in zip(words, spaced.tolist(), strict=True) if one]
        encoded = tokenizer.encode_batch_fast(["".join(text[i:i + WORDS_AT_ONCE]) for i in range(0, len(text), WORDS_AT_ONCE)], add_special_tokens=False)
        ids = np.concatenate([np.empty(0, np.int32), *(np.array(part.ids, np.int32) for part in encoded)])
        ends = np.searchsorted(np.cumsum(bytes_of[ids]), np.cumsum(pc.binary_length(pa.array(text, pa.string())).to_numpy()))
        other, other_sizes = encode_marked([word for word, one in zip(words, spaced.tolist(), strict=True) if not one])
        sizes, starts = np.empty(len(words), np.int64), np.empty(len(words), np.int64)
        sizes[spaced], sizes[~spaced] = np.diff(ends, prepend=-1), other_sizes
        starts[spaced], starts[~spaced] = ends + 1 - sizes[spaced], len(ids) + np.cumsum(other_sizes) - other_sizes
        return np.concatenate([ids, other])[ragged(starts, sizes)], sizes

    return WordEncoder(encode_words, specials)


def shipped(spark: SparkSession, path: str | None = None):
    """The tokenizer file's contents as a broadcast value; a vocabulary file has a few MB at most."""
    return spark.sparkContext.broadcast(tokenizer_json(path))
