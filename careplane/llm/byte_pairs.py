"""Byte-pair encoding and decoding of whole texts.

The pieces of a batch are merged side by side in numpy. Each piece has a segment tree whose leaves
hold the merge rank of every adjacent pair of symbols, with the position as tie-break, so the root is
always the leftmost pair of the lowest rank. A merge changes three leaves, and each change walks up
the tree once. A piece is done when its root holds no mergeable pair.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careplane.llm.subwords import PIECE_PATTERN, WordEncoder, ragged, shipped, special_tokens, sums
from careplane.llm.texts import per_text, read_corpus_table

NO_PAIR = np.iinfo(np.int64).max
#: Leaves of the trees that are merged side by side.
LEAVES_AT_ONCE = 1 << 16


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    spare = iter(range(256, 512))
    return [chr(byte if byte in plain else next(spare)) for byte in range(256)]


class MergeTable:
    """Ranks of mergeable pairs and the bytes behind each id, read from a tokenizer definition."""

    def __init__(self, definition: str) -> None:
        parsed = json.loads(definition)
        ids, merges = parsed["model"]["vocab"], parsed["model"]["merges"]
        pairs = [tuple(merge.split(" ")) if isinstance(merge, str) else tuple(merge) for merge in merges]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)
        characters = byte_characters()
        self.of_byte = np.array([ids[c] for c in characters], np.int64)
        self.specials = special_tokens(parsed)
        self.pieces = regex.compile(PIECE_PATTERN).findall
        code = {c: byte for byte, c in enumerate(characters)}
        names = {**{i: t for t, i in ids.items()}, **{i: t for t, i in self.specials.items()}}
        written = [bytes(code[c] for c in names[i]) if i in names else b"" for i in range(max(names) + 1)]
        self.written = np.frombuffer(b"".join(written), np.uint8)
        self.written_sizes = np.fromiter(map(len, written), np.int64, len(written))
        self.written_starts = np.cumsum(self.written_sizes) - self.written_sizes

    def decode(self, ids: np.ndarray) -> str:
        """The text behind ids; bytes that are no valid UTF-8 become replacement characters."""
        places = ragged(self.written_starts[ids], self.written_sizes[ids])
        return self.written[places].tobytes().decode("utf-8", "replace")

    def leaves(self, left: np.ndarray, right: np.ndarray, position: np.ndarray, width: int) -> np.ndarray:
        """Leaf values of pairs: rank, then position; a negative id never merges."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        found = (self.keys[at] == key) & (left >= 0) & (right >= 0)
        return np.where(found, self.ranks[at] * width + position, NO_PAIR)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words one after another, and the number of ids of each."""
        split = [self.pieces(word) for word in words]
        ids, sizes = self.encode_pieces([piece for pieces in split for piece in pieces])
        return ids, sums(sizes, np.fromiter(map(len, split), np.int64, len(split)))

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces one after another, and the number of ids of each."""
        if not pieces:
            return np.empty(0, np.int32), np.empty(0, np.int64)
        coded = [piece.encode() for piece in pieces]
        sizes = np.fromiter(map(len, coded), np.int64, len(coded))
        symbols = self.of_byte[np.frombuffer(b"".join(coded), np.uint8)]
        starts = np.cumsum(sizes) - sizes
        widths = 1 << np.ceil(np.log2(np.maximum(sizes, 2))).astype(np.int64)
        parts, counts, order = [], np.zeros(len(coded), np.int64), []
        for width in np.unique(widths):
            rows = np.flatnonzero(widths == width)
            step = max(1, LEAVES_AT_ONCE // int(width))
            for chunk in (rows[i:i + step] for i in range(0, len(rows), step)):
                ids, counts[chunk] = self._merge(symbols, starts[chunk], sizes[chunk], int(width))
                parts.append(ids)
                order.append(chunk)
        order = np.concatenate(order)
        merged = np.concatenate(parts)
        begins = np.empty(len(coded), np.int64)
        begins[order] = np.cumsum(counts[order]) - counts[order]
        return merged[ragged(begins, counts)].astype(np.int32), counts

    def _merge(self, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        rows = len(starts)
        columns = np.arange(width)
        inside = columns < sizes[:, None]
        # Column `width` stands for "no neighbour"; its id never merges.
        ids = np.full((rows, width + 1), -1, np.int64)
        ids[:, :width][inside] = symbols[ragged(starts, sizes)]
        following = np.minimum(np.arange(1, width + 2), width) * np.ones((rows, 1), np.int64)
        following[np.arange(rows), sizes - 1] = width
        previous = np.arange(-1, width) * np.ones((rows, 1), np.int64)
        previous[:, 0] = width
        alive = inside.copy()
        tree = np.full((rows, 2 * width), NO_PAIR, np.int64)
        tree[:, width:] = self.leaves(ids[:, :width], ids[:, 1:], columns, width)
        span = width // 2
        while span:
            tree[:, span:2 * span] = np.minimum(tree[:, 2 * span:4 * span:2], tree[:, 2 * span + 1:4 * span:2])
            span //= 2
        row = np.arange(rows)
        while len(row := row[tree[row, 1] != NO_PAIR]):
            rank, left = np.divmod(tree[row, 1], width)
            right = following[row, left]
            after, before = following[row, right], previous[row, left]
            made = self.merged[rank]
            ids[row, left] = made
            following[row, left] = after
            previous[row, after] = left
            alive[row, right] = False
            self._update(tree, row, left, self.leaves(made, ids[row, after], left, width))
            self._update(tree, row, right, NO_PAIR)
            some = before < width
            row_, before = row[some], before[some]
            self._update(tree, row_, before, self.leaves(ids[row_, before], made[some], before, width))
        return ids[:, :width][alive], alive.sum(1)

    @staticmethod
    def _update(tree: np.ndarray, row: np.ndarray, leaf: np.ndarray, value: np.ndarray | int) -> None:
        node = leaf + tree.shape[1] // 2
        tree[row, node] = value
        while len(node) and node[0] > 1:
            node = node >> 1
            tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])


@lru_cache(maxsize=1)
def _merge_table(definition: str) -> MergeTable:
    """One table for all tasks of a Python worker."""
    return MergeTable(definition)


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker, so later tasks know the words of earlier ones."""
    table = _merge_table(definition)
    return WordEncoder(table.encode_words, table.specials)


def encode(docs: DataFrame, tokenizer: str | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns `key` and `ids` (array of int): the byte-pair encoding of every whole text.

    `tokenizer` is the path of a byte-level tokenizer file, by default the 50k one in $TOKENIZER_DIR.
    A special token written out in a text becomes its id. A missing or empty text has no ids;
    repeated rows and missing keys are kept row by row.
    """
    definition = shipped(docs.sparkSession, tokenizer)

    def make():
        encoder = _encoder(definition.value)

        def run(texts: list[str]) -> list:
            ids, sizes = encoder.encode(texts)
            offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            return [pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids))]

        return run

    return per_text(docs, {key: F.col(key)}, make, "ids array<int>", text)


def decode(encoded: DataFrame, tokenizer: str | None = None, ids: str = "ids") -> DataFrame:
    """`encoded` with a column `text`: the text behind `ids`, special tokens written out.

    Bytes that are no valid UTF-8 become replacement characters; missing ids give an empty text.
    """
    definition = shipped(encoded.sparkSession, tokenizer)
    schema = encoded.drop("text").schema.add("text", "string")

    def run(batches):
        table = _merge_table(definition.value)
        for batch in batches:
            texts = [table.decode(row.values.to_numpy()) if row.is_valid and len(row) else ""
                     for row in batch.column(batch.schema.names.index(ids))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    return encoded.drop("text").mapInArrow(run, schema)


def encoded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Length and digests of every document's ids and of the text decoded from them."""
    decoded = decode(encode(read_corpus_table(spark, base, "documents")))
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
