"""Language-model scores by logistic context mixing.

A text is coded as its words in lower case, each followed by a space, and an end mark. Every bit of
every word is predicted in several contexts: the last one, two, three or four bytes and the whole
beginning of the word. How often a 0 or a 1 followed each context is counted over all training
documents, in tables of a fixed size that contexts are hashed into. A mixer adds the predictions in
the logistic domain; how often the two longest contexts were seen gates which weights it takes. It
learns online, bit by bit. A last table corrects the mixed probability by what really followed.

This spelling costs the same wherever a word stands, so each distinct word of the training documents
is counted once, with its frequency, and each task spells a word once. Each task lets a mixer of its own
learn from its share of the words; the mean of their weights is the mixer of all words.

Texts are scored in sequence: the probability of a word is that of its spelling, mixed with how often
it followed the word before and the two words before in all training documents. Texts are dealt into
parts. Each part sends the short hashes of its pairs and triples to the range of hashes that they
belong to, and gets back how often other parts hold them. It also asks there for the counts and
spelling of words that are not among the most frequent ones. No task holds all counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from careplane.llm.labelled import sigmoid
from careplane.llm.texts import BATCH_CHARS, fold, read_corpus_table, shuffles_freed, stored

FOLDS, HELD_OUT = 7, 2
#: Bytes before the predicted one that make up a context; 0 stands for the whole beginning of the word.
CONTEXTS = (1, 2, 3, 4, 0)
SLOTS = 1 << 20
#: Slots that are summed up and sent as one row.
BLOCK = 1 << 14
#: How often the whole beginning and the last four bytes were seen, in powers of 4, choose the weights.
SEEN = 8
#: Steps of the probability that is refined.
STEPS = 33
RATE = 0.005
#: The most frequent words, whose counts and spelling every task knows; those of others are asked for.
FREQUENT_WORDS = 200_000
WORDS_AT_ONCE = 4096
#: The token at the end of each document. No word is empty.
END = b""
#: Stands before the first word of each document. No word holds a space.
START = b" "
#: Bits of the hash of a pair or triple. The lower ones are sent; how many share the upper ones tells the rest.
KEY_BITS, LOWER_BITS = 48, 28
#: Occurrences that the shorter context counts for, after one and after two words.
SHORTER = (20.0, 2.0)


def words_of(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """The number of words of each text, the distinct words in lower case, and which of them each word is."""
    # Arrow cuts at the same white space: between two words, and around empty ones at the ends of a text.
    cut = pc.ascii_split_whitespace(pc.ascii_lower(texts.cast(pa.large_string()).fill_null("")))
    words = cut.flatten()
    held = pc.not_equal(pc.binary_length(words), 0)
    before = np.concatenate([[0], np.cumsum(held.to_numpy(zero_copy_only=False))])
    offsets = cut.offsets.to_numpy() - cut.offsets[0].as_py() if len(cut) else np.zeros(1, np.int64)
    coded = words.filter(held).dictionary_encode()
    return np.diff(before[offsets]), coded.dictionary.cast(pa.large_binary()), coded.indices.to_numpy().astype(np.int64)


def word_keys(words: list[bytes]) -> np.ndarray:
    """The same 64-bit keys that Spark's xxhash64 gives to the words."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words, repeat(42)), np.uint64, len(words))


def token_counts(docs: DataFrame) -> DataFrame:
    """Columns `word` (binary), `count`: the tokens of all documents, the end token as an empty word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, words, at = words_of(batch.column(0))
            counts = np.append(np.bincount(at, minlength=len(words)), batch.num_rows)
            yield pa.RecordBatch.from_arrays([pa.concat_arrays([words.cast(pa.binary()), pa.array([END], pa.binary())]), pa.array(counts, pa.int64())], ["word", "count"])

    return docs.select("text").mapInArrow(run, "word binary, count long").groupBy("word").agg(F.sum("count").alias("count"))


def bits_of(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each place and bit: the rows of words that reach it, the number of their beginning up to this place,
    and for every such beginning its slot in each context and the bit. Words that begin alike share that work."""
    coded = [word + b" " if word else b"\n" for word in words]
    rows = np.array(sorted(range(len(coded)), key=coded.__getitem__), np.int64)
    sizes = np.fromiter(map(len, coded), np.int64, len(coded))
    starts, sizes = (np.cumsum(sizes) - sizes)[rows], sizes[rows]
    flat = np.frombuffer(b"".join(coded), np.uint8)
    group, beginning, last = np.zeros(len(rows), np.int64), np.full(1, 7, np.uint64), np.zeros(1, np.uint64)
    for place in range(int(sizes.max(initial=0))):
        alive = np.flatnonzero(sizes > place)
        rows, starts, sizes, group = rows[alive], starts[alive], sizes[alive], group[alive]
        byte = flat[starts + place]
        new = np.diff(group << 8 | byte, prepend=-1) != 0
        first = np.flatnonzero(new)
        beginning, last, byte = beginning[group[first]], last[group[first]], byte[first].astype(np.uint64)
        group = np.cumsum(new) - 1
        contexts = np.stack([beginning if width == 0 else last & np.uint64((1 << 8 * width) - 1) for width in CONTEXTS])
        contexts = (contexts + np.arange(1, len(CONTEXTS) + 1, dtype=np.uint64)[:, None]) * np.uint64(0x9E3779B97F4A7C15)
        contexts ^= contexts >> np.uint64(32)
        node = np.ones(len(first), np.uint64)
        for shift in range(7, -1, -1):
            bit = byte >> np.uint64(shift) & np.uint64(1)
            slots = ((contexts + node) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(44)).astype(np.int64)
            yield rows, group, slots, bit.astype(np.int64)
            node = node << np.uint64(1) | bit
        beginning = (beginning ^ byte) * np.uint64(0x100000001B3) + np.uint64(11)
        last = last << np.uint64(8) | byte


def _summed_blocks(words: DataFrame) -> DataFrame:
    """How often each bit followed each slot: rows of BLOCK numbers, summed over all words."""
    tables = len(CONTEXTS) * 2 * SLOTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(tables, np.float32)
        offsets = (np.arange(len(CONTEXTS)) * 2 * SLOTS)[:, None]
        for batch in batches:
            known, counts = batch.column(0).to_pylist(), batch.column(1).to_numpy().astype(np.float32)
            for start in range(0, len(known), WORDS_AT_ONCE):
                own = counts[start:start + WORDS_AT_ONCE]
                for rows, group, slots, bit in bits_of(known[start:start + WORDS_AT_ONCE]):
                    at, times = slots * 2 + bit + offsets, np.bincount(group, own[rows]).astype(np.float32)
                    for context in at:  # contexts never share a slot
                        np.add.at(sums, context, times)
        yield from blocks(sums)

    def blocks(sums: np.ndarray) -> Iterator[pa.RecordBatch]:
        parts = sums.reshape(-1, BLOCK)
        used = np.flatnonzero(parts.any(axis=1))
        for some in (used[i:i + 64] for i in range(0, len(used), 64)):
            yield pa.RecordBatch.from_arrays([pa.array(some, pa.int64()), pa.array([parts[i].tobytes() for i in some], pa.binary())], ["block", "sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, part in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                sums[block] = sums.get(block, 0) + np.frombuffer(part, np.float32)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), pa.array([x.tobytes() for x in sums.values()], pa.binary())], ["block", "sums"])

    schema = "block long, sums binary"
    return words.sortWithinPartitions("word").mapInArrow(count, schema).repartition("block").mapInArrow(add, schema)


class Mixer:
    """Context counts, mixing weights and the table that refines the mixed probability."""

    def __init__(self, counts: np.ndarray) -> None:
        self.counts = counts.reshape(len(CONTEXTS), SLOTS, 2)
        self.weights = np.full((SEEN * SEEN, len(CONTEXTS)), 0.25, np.float32)
        self.refined = np.ones((SEEN * SEEN, STEPS, 2)) * sigmoid(np.linspace(8, -8, STEPS))[:, None]
        self.refined[:, :, 1] = 1 - self.refined[:, :, 0]

    @staticmethod
    def _inputs(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
        """Log-odds of a 1 by what was seen."""
        return np.log((ones + np.float32(0.05)) / (zeros + np.float32(0.05)))

    @staticmethod
    def _level(seen: np.ndarray) -> np.ndarray:
        return np.minimum(np.ceil(np.log2(1 + seen) / 2), SEEN - 1).astype(np.uint8)

    def freeze(self) -> None:
        """Keep the log-odds and levels of all slots and the refined log-probabilities instead of counts."""
        self.inputs = np.stack([self._inputs(x[:, 0], x[:, 1]) for x in self.counts])
        self.levels = np.stack([self._level(x.sum(1)) for x in self.counts[-2:]])
        del self.counts
        mixed = np.linspace(-8, 8, STEPS)
        one = np.clip((sigmoid(mixed) + self.refined[..., 1] / self.refined.sum(-1)) / 2, 1e-6, 1 - 1e-6)
        self.costs = np.log10(np.stack([1 - one, one], axis=-1)).astype(np.float32)

    def _step(self, mixed: np.ndarray) -> np.ndarray:
        return np.rint((np.clip(mixed, -8, 8) + 8) * (STEPS - 1) / 16).astype(np.int64)

    def learn(self, words: list[bytes], counts: np.ndarray) -> None:
        """Follow the bits of the words, as if one occurrence of each had not been counted."""
        gates, flat, followed = len(self.weights), self.counts.reshape(-1), self.refined.reshape(-1)
        offsets = (np.arange(len(CONTEXTS)) * 2 * SLOTS)[:, None]
        for rows, group, slots, bit in bits_of(words):
            weight = np.bincount(group, counts[rows])
            at = slots * 2 + bit + offsets
            own, other = np.maximum(flat[at] - 1, 0), flat[at ^ 1]
            inputs, level = self._inputs(other, own) * (2 * bit - 1).astype(np.float32), self._level(own[-2:] + other[-2:])
            gate = level[1].astype(np.int64) * SEEN + level[0]
            mixed = (self.weights[gate].T * inputs).sum(0)
            followed += np.bincount((gate * STEPS + self._step(mixed)) * 2 + bit, weight, len(followed))
            error = (bit - sigmoid(mixed)) * weight
            power = np.bincount(gate, weight * (inputs ** 2).sum(0), gates) + 1e-9
            change = np.stack([np.bincount(gate, error * x, gates) for x in inputs], axis=1)
            self.weights += (RATE * len(CONTEXTS) * change / power[:, None]).astype(np.float32)

    def log10(self, words: list[bytes]) -> np.ndarray:
        """Log10 probability of every word, with the space or end mark."""
        total = np.zeros(len(words))
        for rows, group, slots, bit in bits_of(words):
            gate = self.levels[1][slots[-1]].astype(np.int64) * SEEN + self.levels[0][slots[-2]]
            mixed = sum(self.weights[gate, i] * self.inputs[i][slots[i]] for i in range(len(CONTEXTS)))
            total[rows] += self.costs[gate, self._step(mixed), bit][group]
        return total


def train(words: DataFrame) -> Mixer:
    """A mixer from the columns `word` and `count` of all training tokens."""
    counts = np.zeros(len(CONTEXTS) * 2 * SLOTS, np.float32)
    with shuffles_freed(words.sparkSession):
        blocks = _summed_blocks(words).collect()  # a fixed number of blocks
    for row in blocks:
        counts[row["block"] * BLOCK:(row["block"] + 1) * BLOCK] = np.frombuffer(row["sums"], np.float32)
    del blocks
    shared = words.sparkSession.sparkContext.broadcast(counts)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer = Mixer(shared.value)
        before = mixer.refined.copy()
        for batch in batches:
            known, times = batch.column(0).to_pylist(), batch.column(1).to_numpy().astype(np.float64)
            for start in range(0, len(known), WORDS_AT_ONCE):
                mixer.learn(known[start:start + WORDS_AT_ONCE], times[start:start + WORDS_AT_ONCE])
        followed = mixer.refined - before
        if followed.any():
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in (mixer.weights, followed)], ["weights", "followed"])

    mixer = Mixer(counts)
    weights, bits = np.zeros(mixer.weights.shape), np.zeros((len(mixer.weights), 1))
    for row in words.select("word", "count").mapInArrow(learn, "weights binary, followed binary").collect():  # one small row per task
        followed = np.frombuffer(row["followed"]).reshape(mixer.refined.shape)
        own = followed.sum((1, 2))[:, None]
        weights += own * np.frombuffer(row["weights"], np.float32).reshape(weights.shape)
        bits += own
        mixer.refined += followed
    shared.destroy()
    mixer.weights = np.where(bits > 0, weights / np.maximum(bits, 1), mixer.weights).astype(np.float32)
    mixer.freeze()
    return mixer


def _spelled(mixer: Mixer, words: list[bytes]) -> np.ndarray:
    """Log10 probability of the spelling of every word."""
    return np.concatenate([np.empty(0), *(mixer.log10(words[i:i + WORDS_AT_ONCE]) for i in range(0, len(words), WORDS_AT_ONCE))])


class _Words:
    """Counts and spelling of training words, found by the hash of the word."""

    def __init__(self, table: pa.Table) -> None:
        keys = table["key"].to_numpy().view(np.uint64)
        order = np.argsort(keys)
        self.keys, self.counts, self.spelled = keys[order], table["count"].to_numpy()[order], table["spelled"].to_numpy()[order]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The count of every word and its spelling; 0 and not a number for words that are not here."""
        counts, spelled = np.zeros(len(keys), np.int64), np.full(len(keys), np.nan)
        at = np.searchsorted(self.keys, keys)
        own = np.flatnonzero(at < len(self.keys))
        own = own[self.keys[at[own]] == keys[own]]
        counts[own], spelled[own] = self.counts[at[own]], self.spelled[at[own]]
        return counts, spelled


def _packed(numbers: np.ndarray) -> bytes:
    """How many numbers there are, two bits for each, as most are below 3, and the bytes of the others, lowest bytes first."""
    small = np.minimum(numbers, 3).astype(np.uint8)
    large = numbers[small == 3].astype("<u4").view(np.uint8).reshape(-1, 4).T
    return b"".join([len(numbers).to_bytes(8, "little"), np.packbits(small & 1).tobytes(), np.packbits(small >> 1).tobytes(), large.tobytes()])


def _unpacked(data: bytes) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    width = -(-size // 8)
    low, high = (np.unpackbits(np.frombuffer(data, np.uint8, width, 8 + n * width), count=size) for n in (0, 1))
    numbers = (low + 2 * high).astype(np.int64)
    numbers[numbers == 3] = np.frombuffer(data, np.uint8, offset=8 + 2 * width).reshape(4, -1).T.copy().view("<u4").ravel()
    return numbers


def _packed_lower(keys: np.ndarray) -> bytes:
    """The lower bits of all keys: three bytes of each, then the four bits that are left, of two keys in one byte."""
    parts = keys.astype("<u4").view(np.uint8).reshape(-1, 4)
    rest = np.append(parts[:, 3] & 15, np.zeros(len(keys) % 2, np.uint8))
    return parts[:, :3].tobytes() + (rest[::2] | rest[1::2] << 4).tobytes()


def _unpacked_lower(data: bytes, size: int) -> np.ndarray:
    parts, rest = np.empty((size, 4), np.uint8), np.frombuffer(data, np.uint8, offset=3 * size)
    parts[:, :3] = np.frombuffer(data, np.uint8, 3 * size).reshape(-1, 3)
    parts[::2, 3], parts[1::2, 3] = rest & 15, rest[:size // 2] >> 4
    return parts.view("<u4").ravel()


def _numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and the number of each key among them."""
    # Sorting plain numbers is much faster than finding their order, so the place stands in the lowest bits.
    room = max(len(keys) - 1, 0).bit_length()
    placed = keys >> np.uint64(max(0, int(keys.max(initial=0)).bit_length() + room - 64)) << np.uint64(room) | np.arange(len(keys), dtype=np.uint64)
    placed.sort()
    order = (placed & np.uint64((1 << room) - 1)).astype(np.int64)
    found = keys[order]
    if (found[1:] < found[:-1]).any():  # keys that differ only in the bits that gave way
        order = np.argsort(keys)
        found = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = found[1:] != found[:-1]
    number = np.empty(len(keys), np.int64)
    number[order] = np.cumsum(new) - 1
    return found[new], number


class _Sequences:
    """The distinct words of some texts by their hashes, and the hashes of all pairs and triples, each once."""

    def __init__(self, texts: pa.ChunkedArray) -> None:
        sizes, distinct, at = words_of(texts.combine_chunks())
        self.sizes = sizes + 2
        self.starts = np.cumsum(self.sizes) - self.sizes
        #: The start and the end come after the words.
        distinct = pa.concat_arrays([distinct, pa.array([START, END], pa.large_binary())])
        keys = word_keys(distinct.to_pylist())
        order = np.argsort(keys)
        self.word_keys, self.words = keys[order], distinct.take(pa.array(order))
        number = np.empty(len(order), np.int64)
        number[order] = np.arange(len(order))
        self.start, self.end = number[-2:].tolist()
        self.place = np.arange(int(self.sizes.sum())) - np.repeat(self.starts, self.sizes)
        ends = np.arange(len(sizes)) * 2 + np.cumsum(sizes)
        edges = np.zeros(len(self.place), bool)
        edges[self.starts] = edges[ends + 1] = True
        words = np.empty(len(self.place), np.int64)
        words[self.starts], words[ends + 1], words[~edges] = self.start, self.end, number[at]
        word = self.word_keys[words]
        pair = self._joined(word, word)
        second, third = (np.flatnonzero(self.place >= n) for n in (1, 2))
        self.keys, joined_at = _numbered(np.concatenate([pair[second], self._joined(pair, word)[third]]) >> np.uint64(64 - KEY_BITS))
        joined_at += len(self.words)
        #: For each word, its number and those of the pair and triple that it ends, counted on from the words.
        self.at = np.zeros((3, len(word)), np.int64)
        self.at[0] = words
        self.at[1, second], self.at[2, third] = joined_at[:len(second)], joined_at[len(second):]

    @staticmethod
    def _joined(before: np.ndarray, word: np.ndarray) -> np.ndarray:
        mixed = (np.roll(before, 1) * np.uint64(0x9E3779B97F4A7C15) + word) * np.uint64(0xD6E8FEB86659FD93)
        return (mixed ^ mixed >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)

    def counts(self, trained: np.ndarray) -> np.ndarray:
        """How often each pair and triple occurs in the texts that are marked."""
        marked = np.repeat(trained, self.sizes)
        return sum(np.bincount(self.at[n, marked & (self.place >= n)] - len(self.words), minlength=len(self.keys)) for n in (1, 2))

    def total(self, values: np.ndarray) -> np.ndarray:
        """The sum over the words of every text, of which the first stands for its start."""
        return np.add.reduceat(np.where(self.place > 0, values, 0), self.starts)

    def _others(self, counts: np.ndarray, trained: np.ndarray) -> np.ndarray:
        """For each word, pair and triple: its count without the text that it stands in."""
        text = np.repeat(np.arange(len(self.sizes)), self.sizes)
        others = counts[self.at]
        for n in range(3):
            own = np.flatnonzero(trained[text] & (self.place >= n))
            others[n, own] -= 1
            # Only what occurs again in these texts can occur again in one of them.
            own = own[np.bincount(self.at[n, own], minlength=len(counts))[self.at[n, own]] > 1]
            _, at, times = np.unique(text[own] * len(counts) + self.at[n, own], return_inverse=True, return_counts=True)
            others[n, own] -= times[at] - 1
        return others

    def log10(self, counts: np.ndarray, spelled: np.ndarray, trained: np.ndarray) -> np.ndarray:
        """Log10 probability of every text by the counts of words, pairs and triples and the spelling of each word.

        Marked texts are in the counts; their own words, pairs and triples are taken out.
        """
        others = self._others(counts, trained)
        logs = spelled * np.log(10)
        for n, shorter in enumerate(SHORTER, 1):
            own = np.flatnonzero(self.place >= n)
            with np.errstate(divide="ignore"):
                seen = np.log(others[n, own])
            logs[own] = np.logaddexp(seen, np.log(shorter) + logs[own]) - np.log(others[n - 1, own - 1] + shorter)
        return self.total(logs) / np.log(10)


def _sequence_scores(texts: DataFrame, words: DataFrame, frequent: Broadcast, model: Broadcast, space: float) -> DataFrame:
    """Token counts and scores of the rows with `wanted`, by a model of those with `trained`.

    `texts` has the columns doc_id, trained, wanted and text, `words` the key, count and spelling of all training words.
    """
    parts = (texts.agg(F.sum(F.length("text"))).first()[0] or 0) // BATCH_CHARS + 1
    # Ranges grow with the parts, so that each holds the hashes of a few parts.
    bits = min(KEY_BITS - LOWER_BITS, max(6, parts.bit_length() - 1))
    edges = np.arange(1, 1 << bits, dtype=np.uint64)

    def send(table: pa.Table) -> pa.Table:
        found = _Sequences(table["text"])
        asked = found.word_keys[frequent.value.find(found.word_keys)[0] == 0]
        cuts = np.searchsorted(found.keys, edges << np.uint64(KEY_BITS - bits))
        keys, upper = np.split(found.keys, cuts), np.uint64((1 << KEY_BITS - bits) - 1)
        return pa.table({
            "part": pa.array([table["part"][0].as_py()] * len(keys), pa.int64()), "range": pa.array(range(len(keys)), pa.int64()),
            "words": pa.array([x.tobytes() for x in np.split(asked, np.searchsorted(asked, edges << np.uint64(64 - bits)))], pa.binary()),
            "upper": pa.array([_packed(np.bincount(((x & upper) >> np.uint64(LOWER_BITS)).astype(np.int64), minlength=1 << KEY_BITS - LOWER_BITS - bits)) for x in keys], pa.binary()),
            "lower": pa.array([_packed_lower(x) for x in keys], pa.binary()),
            "counts": pa.array([_packed(x) for x in np.split(found.counts(table["trained"].to_numpy()), cuts)], pa.binary())})

    def answer(sent: pa.Table, known: pa.Table) -> pa.Table:
        keys, counts = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for upper, lower, own in zip(*(sent[name].to_pylist() if sent.num_rows else () for name in ("upper", "lower", "counts")), strict=True):
            shared, times = _unpacked(upper), _unpacked(own)
            keys.append(np.repeat(np.arange(len(shared)) << LOWER_BITS, shared) | _unpacked_lower(lower, len(times)))
            counts.append(times)
        _, at = _numbered(np.concatenate(keys).view(np.uint64))
        own = np.concatenate(counts)
        others = np.bincount(at, own).astype(np.int64)[at] - own
        asked = [np.frombuffer(x, np.uint64) for x in sent["words"].to_pylist()] if sent.num_rows else []
        found = _Words(known) if known.num_rows else None
        answers = [found.find(x) if found else (np.zeros(len(x), np.int64), np.full(len(x), np.nan)) for x in asked]
        return pa.table({
            "part": sent["part"] if sent.num_rows else pa.array([], pa.int64()), "range": sent["range"] if sent.num_rows else pa.array([], pa.int64()),
            "words": pa.array([_packed(x) for x, _ in answers], pa.binary()),
            "spelled": pa.array([x.astype(np.float32).tobytes() for _, x in answers], pa.binary()),
            "others": pa.array([_packed(x) for x in np.split(others, np.cumsum([len(x) for x in keys[1:]])[:-1])] if asked else [], pa.binary())})

    def score(rows: pa.Table, answers: pa.Table) -> pa.Table:
        found, trained = _Sequences(rows["text"]), rows["trained"].to_numpy()
        answers = answers.sort_by("range")
        others = np.concatenate([_unpacked(x) for x in answers["others"].to_pylist()])
        rare = np.concatenate([_unpacked(x) for x in answers["words"].to_pylist()])
        counts, spelled = frequent.value.find(found.word_keys)
        asked = counts == 0
        counts[asked], spelled[asked] = rare, np.frombuffer(b"".join(answers["spelled"].to_pylist()), np.float32)
        new = np.flatnonzero(np.isnan(spelled))
        spelled[new] = _spelled(model.value, found.words.take(pa.array(new)).to_pylist())
        # Every text has one start and one end.
        counts[found.start] = counts[found.end]
        seen, sizes = counts[found.at[0]], pc.binary_length(found.words).to_numpy() + 1
        made = pa.table({
            "doc_id": rows["doc_id"], "n_tokens": found.sizes - 1, "n_known": found.total(seen > 0), "base_score": found.total(np.log10(seen + 1) - space),
            "score": found.log10(np.concatenate([counts, found.counts(trained) + others]), spelled[found.at[0]], trained),
            "n_bytes": found.total(sizes[found.at[0]])})
        return made.filter(rows["wanted"])

    # Both uses read one shuffle of the texts.
    dealt = texts.withColumn("part", F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)))
    known = words.withColumn("range", F.shiftrightunsigned("key", 64 - bits))
    answers = (dealt.groupBy("part").applyInArrow(send, "part long, range long, words binary, upper binary, lower binary, counts binary")
               .groupBy("range").cogroup(known.groupBy("range"))
               .applyInArrow(answer, "part long, range long, words binary, spelled binary, others binary"))
    columns = StructType.fromDDL("n_tokens long, n_known long, base_score double, score double, n_bytes long")
    return (dealt.groupBy("part").cogroup(answers.groupBy("part"))
            .applyInArrow(score, StructType([texts.schema["doc_id"], *columns])))


def language_scores(docs: DataFrame, training: DataFrame, trained: Column | None = None) -> DataFrame:
    """Score every whole text of `docs` by a model of all texts of `training`.

    n_tokens: words and one end token. n_known: tokens that occur in training. train_tokens: all
    training tokens. base_score: log10 probability under word counts with one added to each.
    score: log10 probability in sequence, under the context mixer and the words before. bits_per_byte: the same for each byte coded.
    A missing or empty text has the end token alone. Repeated rows are kept. If `training` is the part
    of `docs` that meets a condition, `trained` can name it; then a text's own words do not speak for it
    as the followers of others.
    """
    spark = docs.sparkSession
    words = stored(token_counts(training), "word-counts")
    total, distinct = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    model = spark.sparkContext.broadcast(train(words))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(_spelled(model.value, batch.column(2).to_pylist()), pa.float32())], ["key", "count", "spelled"])

    spelled = stored(words.sortWithinPartitions("word").select(F.xxhash64("word").alias("key"), "count", "word").mapInArrow(spell, "key long, count long, spelled float"), "spelled-words")
    frequent = spark.sparkContext.broadcast(_Words(spelled.orderBy(F.desc("count"), "key").limit(FREQUENT_WORDS).toArrow()))

    def marked(rows: DataFrame, trained: Column, wanted: bool) -> DataFrame:
        return rows.select("doc_id", trained.alias("trained"), F.lit(wanted).alias("wanted"), "text")

    texts = marked(docs, F.lit(False), True).unionByName(marked(training, F.lit(True), False)) if trained is None else marked(docs, trained, True)
    scores = _sequence_scores(texts, spelled, frequent, model, float(np.log10(total + distinct + 1)))
    return scores.select("doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score",
                         (-F.col("score") / F.col("n_bytes") * float(np.log2(10))).alias("bits_per_byte"))


def document_language_scores(spark: SparkSession, base: str) -> DataFrame:
    """Scores of all documents by a model of those outside the held-out fold."""
    docs = read_corpus_table(spark, base, "documents")
    held_out = fold(F.col("doc_id"), FOLDS) == HELD_OUT
    scores = language_scores(docs, docs.filter(~held_out), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")
