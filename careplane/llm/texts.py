"""Reading the corpus tables and running a Python function over whole texts in Arrow batches."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careplane.session import work_dir

#: Characters of text handed to a function at once; one longer text goes alone.
BATCH_CHARS = 4_000_000


def read_corpus_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One table of the corpus folder."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Queries that run within free the disk of what they shuffled when they end, not when Spark next collects garbage."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def stored(frame: DataFrame, name: str) -> DataFrame:
    """The rows of `frame`, written once to a new folder that all executors share.

    Later steps read them there, also after an executor is lost, so what was shuffled for them is freed at once.
    """
    path = f"{work_dir(frame.sparkSession)}/{name}-{uuid.uuid4().hex}"
    with shuffles_freed(frame.sparkSession):
        frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document, from the checksum of its id as text; a missing id is fold 0's."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds)), F.lit(0)).cast("int")


#: Maps A-Z to a-z and every other ASCII character except a-z and 0-9 to a space.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def plain_words(text: str) -> list[bytes]:
    """Words of letters, digits and characters beyond ASCII, in lower case."""
    return text.encode().translate(_PLAIN).split()


def _slices(batch: pa.RecordBatch, text_at: int) -> Iterator[pa.RecordBatch]:
    start = size = 0
    for row, length in enumerate(pc.binary_length(batch.column(text_at)).to_pylist()):
        if size and size + (length or 0) > BATCH_CHARS:
            yield batch.slice(start, row - start)
            start, size = row, 0
        size += length or 0
    yield batch.slice(start)


def per_text(docs: DataFrame, keep: dict[str, Column], make: Callable[[], Callable[[list[str]], list]],
             schema: str, text: str = "text") -> DataFrame:
    """Columns `keep` of every row, followed by the columns of `schema` computed from its whole text.

    `make` runs once in each task and returns the function, which gets a list of texts (missing ones
    as empty) and returns one Arrow array or list per column of `schema`. Other columns of `docs`
    are left out, so their names cannot clash.
    """
    source = docs.select(*[column.alias(name) for name, column in keep.items()], F.col(text).alias("_text"))
    kept = source.drop("_text").schema
    target = docs.sparkSession.createDataFrame([], schema).schema
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(type(kept)(kept.fields + target.fields))
    width = len(kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            for part in _slices(batch, width) if batch.num_rows else ():
                texts = [t or "" for t in part.column(width).to_pylist()]
                made = [x if isinstance(x, pa.Array) and x.type == f.type else pa.array(x, f.type)
                        for x, f in zip(function(texts), list(arrow)[width:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(i).cast(arrow.field(i).type) for i in range(width)] + made, schema=arrow)

    return source.mapInArrow(run, type(kept)(kept.fields + target.fields))
