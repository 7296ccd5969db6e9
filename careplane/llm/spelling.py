"""Spelling variants: words of a corpus that differ by one letter, and the common form of the rarer ones.

One edit touches one place of a word, so two near words are equal outside one of WINDOWS windows. Words that
share the rest form a group, and large groups are cut into blocks. Each pair of blocks is a tile: its words are
rows of a matrix of code points, padded from the right and from the left. Two rows are one edit apart when their
common prefix and suffix together reach the longer length minus one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careplane.llm.texts import stored

#: Words are runs of so many Latin letters at least, found so often at least.
LEAST_LETTERS, LEAST_USES = 7, 2
#: A near word is a word's common form if it occurs at least so many times as often.
FACTOR = 10
WINDOWS = 4
#: Words of a block, and code points of a block where words are very long.
BLOCK_WORDS, BLOCK_POINTS = 512, 1_000_000
#: Distinct words that a task counts before it passes them on.
COUNTED_WORDS = 100_000

_RUN = re.compile(f"[a-zÀ-ÿ]{{{LEAST_LETTERS},}}")
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_TILE = ["shorter", "window", "outside", "first", "second"]


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Columns word and n: how often each word occurs in all whole texts, A-Z in lower case."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for value in batch.column(0):
                counts.update(_RUN.findall((value.as_py() or "").encode().translate(_LOWER).decode()))
                if len(counts) > COUNTED_WORDS:
                    yield counted()
                    counts.clear()
        yield counted()

    return docs.select(text).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= LEAST_USES)


def _tiles(words: DataFrame) -> DataFrame:
    """Each word once for every tile it belongs to.

    `shorter` is the smaller length of the pairs in a tile, so a word also joins those of the words one letter
    shorter. `outside` is what the pairs have in common: all but one window.
    """
    place = F.explode(F.sequence(F.lit(0), F.lit(2 * WINDOWS - 1)))
    start, end = (F.expr(f"shorter * (window + {i}) div {WINDOWS}") for i in (0, 1))
    keyed = (words.select("word", "n", place.alias("place"))
             .select("word", "n", (F.char_length("word") - F.expr(f"place div {WINDOWS}")).cast("int").alias("shorter"),
                     (F.col("place") % WINDOWS).alias("window"))
             .filter(F.col("shorter") >= LEAST_LETTERS)
             .withColumn("outside", F.concat(F.left("word", start), F.right("word", F.col("shorter") - end))))
    group = _TILE[:3]
    room = F.greatest(F.lit(1), F.least(F.lit(BLOCK_WORDS), F.expr(f"{BLOCK_POINTS} div shorter")))
    sizes = (keyed.groupBy(group).count().filter("count > 1")
             .select(*group, F.ceil(F.col("count") / room).cast("int").alias("blocks")))
    block = F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int")
    return (keyed.join(sizes, group).withColumn("block", block)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select(*group, F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"), "block", "word", "n"))


def near_rows(words: list[str], tile: np.ndarray, block: np.ndarray, crossed: np.ndarray, shorter: np.ndarray,
              window: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of the same tile whose words are one edit apart.

    Where a tile crosses two blocks, only pairs between them count. An edit that fits into several windows, as
    in a doubled letter, is reported in the first of them.
    """
    sizes = np.array(list(map(len, words)))
    width = int(sizes.max()) + 1
    left = np.array(words, f"U{width}").view(np.uint32).reshape(len(words), width)
    right = np.take_along_axis(left, np.maximum(sizes[:, None] - 1 - np.arange(width), -1) % width, axis=1)
    found_a, found_b = [], []
    a, step = np.arange(len(words)), 0
    while len(a):
        step += 1
        a = a[a + step < len(words)]
        a = a[tile[a] == tile[a + step]]
        for start in range(0, len(a), max(1, BLOCK_POINTS // width)):
            x = a[start:start + max(1, BLOCK_POINTS // width)]
            y = x + step
            fit = (np.minimum(sizes[x], sizes[y]) == shorter[x]) & (~crossed[x] | (block[x] != block[y]))
            x, y = x[fit], y[fit]
            prefix, suffix = ((m[x] != m[y]).argmax(axis=1) for m in (left, right))
            length, at = shorter[x], window[x]
            reached = length - suffix
            here = (length * (at + 1) // WINDOWS >= reached) & ((at == 0) | (length * at // WINDOWS < reached))
            near = (prefix + suffix >= np.maximum(sizes[x], sizes[y]) - 1) & here
            found_a.append(x[near])
            found_b.append(y[near])
    return np.concatenate([*found_a, a]), np.concatenate([*found_b, a])


def _near_in_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Both directions of every near pair, from rows sorted by tile."""
    def compared(rows: pa.Table) -> pa.RecordBatch:
        first, second, block, shorter, window, tile = (rows[c].to_numpy() for c in ("first", "second", "block", "shorter", "window", "tile"))
        a, b = near_rows(rows["word"].to_pylist(), tile, block, first != second, shorter.astype(np.int64), window)
        one, two = np.concatenate([a, b]), np.concatenate([b, a])
        return pa.Table.from_arrays([rows["word"].take(one), rows["word"].take(two), rows["n"].take(two)],
                                    ["word", "near", "near_n"]).combine_chunks()

    def parts(rows: pa.Table, last: bool) -> Iterator[pa.Table]:
        """Rows cut between tiles so that each part's words fit into a matrix; then what may go on in the next batch."""
        same = [pc.equal(rows[c].slice(1), rows[c].slice(0, len(rows) - 1)).to_numpy() for c in _TILE]
        begins = np.concatenate([[True], ~np.logical_and.reduce(same)])
        rows = rows.append_column("tile", pa.array(np.cumsum(begins)))
        starts = np.flatnonzero(begins)
        points = np.cumsum(rows["shorter"].to_numpy().astype(np.int64))[starts] // BLOCK_POINTS
        cuts = [*starts[np.flatnonzero(np.diff(points, prepend=-1))], len(rows)] if last else \
            [*starts[:-1][np.flatnonzero(np.diff(points[:-1], prepend=-1))], starts[-1], len(rows)]
        yield from (rows.slice(i, j - i) for i, j in zip(cuts, cuts[1:], strict=False))

    held = None
    for batch in batches:
        if batch.num_rows:
            rows = pa.Table.from_batches([batch])
            *whole, held = parts(rows if held is None else pa.concat_tables([held.drop_columns("tile"), rows]).combine_chunks(), False)
            for part in whole:
                yield from compared(part).to_batches()
    if held is not None:
        for part in parts(held.drop_columns("tile"), True):
            yield from compared(part).to_batches()


def near_words(words: DataFrame) -> DataFrame:
    """Columns word, near and near_n of all pairs one inserted, deleted or replaced letter apart, in both directions."""
    return _tiles(words).repartition(*_TILE).sortWithinPartitions(*_TILE).mapInArrow(_near_in_tiles, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """Columns word and root: the last word reached from each word by following `form`.

    A form is more frequent than its word, so paths end; their length halves in every round.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                    F.col("next").isNotNull().alias("moved")), "roots")
        if longer.filter("moved").isEmpty():
            return roots
        roots = longer.drop("moved")


def spelling_variants(docs: DataFrame, text: str = "text") -> DataFrame:
    """Columns word, form, root, n, n_near and form_n of every word in the whole texts.

    Words are runs of at least LEAST_LETTERS letters (a-z and U+00C0 to U+00FF, A-Z in lower case) that occur at
    least LEAST_USES times; n says how often. n_near counts the words one inserted, deleted or replaced letter
    away. form is the most frequent of them, of equals the first in code-point order, if it occurs at least FACTOR
    times as often, and form_n its count; else both are null. root is the last word reached by following forms,
    the word itself if it has none. A missing or empty text has no words; repeated rows count again. Other
    columns have no influence.
    """
    words = stored(word_counts(docs, text), "words")
    best = (near_words(words).groupBy("word")
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus"), "near")).alias("best")))
    common = -F.col("best.minus") >= FACTOR * F.col("n")
    rows = stored(words.join(best, "word", "left").select(
        "word", F.when(common, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, -F.col("best.minus")).alias("form_n")), "variants")
    roots = _roots(rows.filter("form is not null"))
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
