"""Token ids of a corpus in compressed files that answer access, count and lookup.

Each file holds the ids of consecutive documents as a wavelet matrix: one plane of bits for every bit
of an id, the highest first, where each plane orders the ids by the bits of the planes before. Running
counts of ones give rank and select on a plane, and through them the id at a place, the number of
times that an id occurs, and where. Files are Parquet with one row each, so Spark's commits leave no
half-written file, and a reader of document lengths skips the planes.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careplane.llm.subwords import CHARS_AT_ONCE, library_encoder, shipped
from careplane.llm.texts import read_corpus_table
from careplane.session import work_dir

#: Ids after which a file is closed; its last document is always whole.
FILE_TOKENS = 4_000_000
#: Bits between two running counts of ones.
STRIDE = 512
FILE_SCHEMA = ("shard long, n_tokens long, doc_ids array<long>, ends array<long>, "
               "zeros array<long>, ones array<binary>, planes array<binary>")


class WaveletMatrix:
    """A sequence of ids as bit planes with rank and select."""

    def __init__(self, size: int, zeros: list[int], ones: list[bytes], planes: list[bytes]) -> None:
        self.size, self.zeros = size, zeros
        self.ones = [np.frombuffer(x, np.uint32) for x in ones]
        self.planes = [np.frombuffer(x, np.uint8) for x in planes]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        zeros, ones, planes = [], [], []
        ids = ids.astype(np.min_scalar_type(int(ids.max(initial=1))))  # every plane copies them
        for level in reversed(range(int(ids.max(initial=1)).bit_length())):
            bits = (ids >> level & 1).astype(bool)
            packed = np.packbits(bits, bitorder="little")
            packed = np.concatenate([packed, np.zeros(-len(packed) % (STRIDE // 8), np.uint8)])
            counts = np.bitwise_count(packed).reshape(-1, STRIDE // 8).sum(1, dtype=np.int64)
            ones.append((np.cumsum(counts) - counts).astype(np.uint32).tobytes())
            planes.append(packed.tobytes())
            ids = np.concatenate([ids[~bits], ids[bits]])
            zeros.append(len(bits) - int(bits.sum()))
        return cls(len(ids), zeros, ones, planes)

    def _rank(self, plane: int, place: int) -> int:
        """Ones before a place of a plane."""
        block = place // STRIDE
        if block == len(self.ones[plane]):
            return self.size - self.zeros[plane]
        start, whole = block * STRIDE // 8, place // 8
        part = int(np.bitwise_count(self.planes[plane][start:whole]).sum())
        rest = int(self.planes[plane][whole]) & ((1 << place % 8) - 1) if place % 8 else 0
        return int(self.ones[plane][block]) + part + rest.bit_count()

    def _bits(self, plane: int) -> np.ndarray:
        return np.unpackbits(self.planes[plane], count=self.size, bitorder="little").astype(bool)

    def access(self, place: int) -> int:
        """The id at a place."""
        value = 0
        for plane in range(len(self.planes)):
            bit = int(self.planes[plane][place // 8]) >> place % 8 & 1
            before = self._rank(plane, place)
            place = self.zeros[plane] + before if bit else place - before
            value = value << 1 | bit
        return value

    def _range(self, value: int) -> tuple[int, int]:
        """Where the occurrences of an id lie after the last plane."""
        if value < 0 or value >> len(self.planes):
            return 0, 0
        first, last = 0, self.size
        for plane in range(len(self.planes)):
            before, until = self._rank(plane, first), self._rank(plane, last)
            if value >> len(self.planes) - 1 - plane & 1:
                first, last = self.zeros[plane] + before, self.zeros[plane] + until
            else:
                first, last = first - before, last - until
        return first, last

    def count(self, value: int) -> int:
        """How often an id occurs."""
        first, last = self._range(value)
        return last - first

    def locate(self, value: int) -> np.ndarray:
        """All places of an id, ascending."""
        places = np.arange(*self._range(value))
        for plane in reversed(range(len(self.planes)) if len(places) else ()):
            one = value >> len(self.planes) - 1 - plane & 1
            places = np.flatnonzero(self._bits(plane) == one)[places - self.zeros[plane] * one]
        return np.sort(places)

    def ids(self) -> np.ndarray:
        """The whole sequence, put back together from the last plane upwards."""
        values = np.zeros(self.size, np.uint32)
        for level, plane in enumerate(reversed(range(len(self.planes)))):
            bits, zeros = self._bits(plane), self.zeros[plane]
            above = np.empty_like(values)
            above[~bits] = values[:zeros]
            above[bits] = values[zeros:] | np.uint32(1 << level)
            values = above
        return values


def _file_row(shard: int, doc_ids: list, sizes: list[np.ndarray], ids: list[np.ndarray]) -> dict:
    matrix = WaveletMatrix.build(np.concatenate(ids))
    return {"shard": shard, "n_tokens": matrix.size, "doc_ids": doc_ids, "ends": np.cumsum(np.concatenate(sizes)).tolist(),
            "zeros": matrix.zeros, "ones": [x.tobytes() for x in matrix.ones], "planes": [x.tobytes() for x in matrix.planes]}


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None, end: int = 0,
                      file_tokens: int = FILE_TOKENS) -> None:
    """Encode every whole text, append the id `end`, and write the ids in ascending order of doc_id.

    `path` must not exist yet. Rows without a doc_id come first, and rows of one doc_id are ordered by
    their text. A missing or empty text has the end id alone. An empty table gives a folder without
    rows.
    """
    definition = shipped(docs.sparkSession, tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(definition.value)
        first = TaskContext.get().partitionId() << 32
        written, held = 0, ([], [], [])

        def close() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([_file_row(first + written, *held)], schema=arrow)

        for batch in batches:
            doc_ids, texts = batch.column(0).to_pylist(), batch.column(1)
            lengths = pc.utf8_length(texts).fill_null(0).to_pylist()
            start = 0
            while start < len(lengths):
                stop, chars = start + 1, lengths[start]
                while stop < len(lengths) and chars + lengths[stop] <= min(CHARS_AT_ONCE, file_tokens):
                    chars += lengths[stop]
                    stop += 1
                ids, sizes = encoder.encode([text or "" for text in texts[start:stop].to_pylist()])
                held[0].extend(doc_ids[start:stop])
                held[1].append(sizes + 1)
                held[2].append(np.insert(ids, np.cumsum(sizes), end).astype(np.uint32))
                start = stop
                if sum(map(len, held[2])) >= file_tokens:
                    yield close()
                    written, held = written + 1, ([], [], [])
        if held[0]:
            yield close()

    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(docs.sparkSession.createDataFrame([], FILE_SCHEMA).schema)
    (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(run, FILE_SCHEMA)
     .write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(path))


def _matrix(row: dict) -> WaveletMatrix:
    return WaveletMatrix(row["n_tokens"], row["zeros"], row["ones"], row["planes"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of token files: shard, doc_id, start within the shard, and `ids`.

    `ids` are the document's ids as little-endian unsigned 32-bit integers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids, ends = _matrix(row).ids().astype("<u4"), row["ends"]
                starts = [0, *ends[:-1]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["shard"]] * len(ends), pa.int64()), pa.array(row["doc_ids"], pa.int64()), pa.array(starts, pa.int64()),
                     pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary())],
                    ["shard", "doc_id", "start", "ids"])

    return spark.read.schema(FILE_SCHEMA).parquet(path).mapInArrow(run, "shard long, doc_id long, start long, ids binary")


def occurrences(spark: SparkSession, path: str, token: int) -> DataFrame:
    """Every place of one id in token files: shard and place within it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                places = _matrix(row).locate(token)
                yield pa.RecordBatch.from_arrays([pa.array([row["shard"]] * len(places), pa.int64()), pa.array(places, pa.int64())], ["shard", "place"])

    return spark.read.schema(FILE_SCHEMA).parquet(path).drop("doc_ids", "ends").mapInArrow(run, "shard long, place long")


def document_token_files(spark: SparkSession, base: str) -> DataFrame:
    """Write the ids of every document to new token files, and read their places and checksums back."""
    path = f"{work_dir(spark)}/token-files-{uuid.uuid4().hex}"
    write_token_files(read_corpus_table(spark, base, "documents"), path)
    # One row per file: small whatever the length of the documents.
    shards = (spark.read.schema(FILE_SCHEMA).parquet(path)
              .select("shard", F.coalesce(F.sum("n_tokens").over(
                  Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before")))
    documents = read_token_files(spark, path).select(
        "shard", "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
    return documents.join(shards, "shard").select(
        "doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")
