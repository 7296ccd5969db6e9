"""Links between texts with similar sets of word sequences, found through token combinations.

A token is a hashed 5-word shingle. Texts with the same set form one class, and classes are compared.
Two sets that are similar enough share a token among the first few of each, in any common order, and
more of them among a few more.

1. Tokens in hash order. A class goes on only if enough tokens of its extended prefix occur in another
   class, which leaves few but the copies.
2. All tokens of those classes, rarest first. A rare token of the prefix is a signature on its own. If
   a pair shares frequent tokens alone, the prefix is extended to half of the set, and combinations of
   two neighbouring tokens are the signatures: similar sets differ in so few tokens that some
   neighbours stay neighbours.
3. Classes that share a signature are verified by their whole sets. First against one class of each
   signature, so a group of copies takes as many comparisons as it has members; then what is still
   apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careplane.llm.components import components
from careplane.llm.texts import per_text, read_corpus_table, stored

WORDS = 5
#: Classes with a token up to which it is rare.
RARE = 8
#: Comparisons with one class of each signature before all open pairs are compared.
STAR_ROUNDS = 2
#: Groups of tokens whose parities rule out most pairs that are not similar; a multiple of 64.
PARITY_BITS = 1024
#: Bits of the filter that spares most texts the way to the second step; a fixed size.
FILTER_BITS = 1 << 27
_BUCKET_BITS = 1 << 15
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str) -> np.ndarray:
    """The text's distinct tokens in ascending order."""
    words = text.encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(WORDS, len(words))
    rolled = np.zeros(len(words) - width + 1 if width else 0, np.uint64)
    for i in range(width):
        rolled = (rolled ^ rolled >> np.uint64(29)) * _MIX + hashes[i:i + len(rolled)]
    return np.unique(rolled ^ rolled >> np.uint64(32)).view(np.int64)


def class_of(tokens: np.ndarray) -> int:
    """A 64-bit name for a set of tokens."""
    return xxhash.xxh3_64_intdigest(tokens.tobytes()) - (1 << 63)


def _extra(size: Column | int) -> Column | int:
    """Tokens by which the first prefix of a set is extended."""
    return size // 16 if isinstance(size, int) else F.floor(size / 16)


def _prefix(tokens: np.ndarray) -> np.ndarray:
    return tokens[:len(tokens) // 4 + 1 + _extra(len(tokens))]


def _lists(rows: list[np.ndarray | None]) -> pa.Array:
    sizes = [0 if row is None else len(row) for row in rows]
    flat = np.concatenate([np.empty(0, np.int64), *[row for row in rows if row is not None]])
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(flat))


def _token_table(docs: DataFrame, pick, text: str) -> DataFrame:
    """Columns class, size, tokens: `pick(class, tokens)` for the first text of every class in a task."""
    def make():
        seen: set[int] = set()

        def run(texts: list[str]) -> list:
            classes, sizes, rows = [], [], []
            for tokens in map(shingles, texts):
                name = class_of(tokens)
                classes.append(name)
                sizes.append(len(tokens))
                rows.append(None if name in seen else pick(name, tokens))
                seen.add(name)
            return [classes, sizes, _lists(rows)]

        return run

    return per_text(docs, {}, make, "class long, size long, tokens array<long>", text).filter(F.size("tokens") > 0)


def _shared_tokens(tokens: DataFrame) -> DataFrame:
    """The tokens of each class that occur elsewhere, with the number of their occurrences."""
    return tokens.join(tokens.groupBy("token").agg(F.count("*").alias("classes")).filter("classes > 1"), "token")


def _candidates(docs: DataFrame, sizes: DataFrame, text: str) -> DataFrame:
    """Classes whose extended prefix shares enough tokens with others, given the size of each class."""
    tokens = _token_table(docs, lambda _, tokens: _prefix(tokens), text).select("class", F.explode("tokens").alias("token"))
    return (_shared_tokens(tokens).groupBy("class").agg(F.count("*").alias("shared")).join(sizes, "class")
            .filter(F.col("shared") > _extra(F.ceil(F.col("size") * 0.75))).select("class"))


def _whole_sets(docs: DataFrame, classes: DataFrame, text: str) -> DataFrame:
    """Columns class, size and all tokens of the given classes, once each."""
    bit = F.pmod(F.col("class"), F.lit(FILTER_BITS))
    rows = (classes.groupBy(F.floor(bit / _BUCKET_BITS).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.pmod(bit, F.lit(_BUCKET_BITS))).alias("bits")).collect())  # FILTER_BITS at most
    known = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in rows:
        at = row["bucket"] * _BUCKET_BITS // 8
        known[at:at + _BUCKET_BITS // 8] = np.frombuffer(row["bits"], np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def pick(name: int, tokens: np.ndarray) -> np.ndarray | None:
        place = name % FILTER_BITS
        return tokens if shared.value[place // 8] >> place % 8 & 1 else None

    return (_token_table(docs, pick, text).join(classes, "class", "left_semi")
            .groupBy("class").agg(F.first("size").alias("size"), F.first("tokens").alias("tokens")))


def _signatures(sets: DataFrame) -> DataFrame:
    """Columns signature, class, size, own (tokens that no other class has).

    Signatures are the rare tokens of the prefix and combinations of frequent tokens.
    """
    shared = (_shared_tokens(sets.select("class", "size", F.explode("tokens").alias("token")))
              .groupBy("class", "size").agg(F.sort_array(F.collect_list(F.struct("classes", "token"))).alias("shared")))
    # Tokens that no other class has come first in the order, but are not in the list.
    alone = F.col("size") - F.size("shared")
    # A similar set lacks a quarter of the tokens at most, so one with more tokens of its own has none.
    shared = shared.filter(alone <= F.floor(F.col("size") / 4))
    rare = F.filter(F.slice("shared", F.lit(1), F.greatest(F.lit(0), F.floor(F.col("size") / 4) + 1 - alone).cast("int")),
                    lambda t: t["classes"] <= RARE)
    frequent = F.filter("shared", lambda t: t["classes"] > RARE)
    first = alone + F.size("shared") - F.size("frequent")
    pairs = F.greatest(F.lit(0), F.least(F.size("frequent") - 1, F.floor(F.col("size") / 2) + 1 - first)).cast("int")
    combined = F.transform(F.arrays_zip(F.slice("frequent", F.lit(1), pairs).alias("a"), F.slice("frequent", F.lit(2), pairs).alias("b")),
                           lambda t: F.xxhash64(t["a"]["token"], t["b"]["token"]))
    return (shared.withColumn("frequent", frequent)
            .select("class", "size", alone.alias("own"), F.explode(F.concat(F.transform(rare, lambda t: t["token"]), combined)).alias("signature")))


def _parities(sets: DataFrame) -> DataFrame:
    """Columns class and parity: for each of PARITY_BITS groups of tokens, whether the set has an odd number of them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch["tokens"]
            row = np.repeat(np.arange(len(tokens)), np.diff(tokens.offsets.to_numpy()))
            place = row * PARITY_BITS + tokens.flatten().to_numpy() % PARITY_BITS
            odd = np.bincount(place, minlength=len(tokens) * PARITY_BITS).astype(np.uint8) & 1
            words = np.packbits(odd).view(np.int64)
            parity = pa.ListArray.from_arrays(pa.array(np.arange(0, len(words) + 1, PARITY_BITS // 64), pa.int32()), pa.array(words))
            yield pa.RecordBatch.from_arrays([batch["class"], parity], ["class", "parity"])

    return sets.select("class", "tokens").mapInArrow(run, "class long, parity array<long>")


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) of classes whose whole sets are similar: intersection at least 3/4 of the union."""
    sides = [sets.select(F.col("class").alias(x), F.col("size").alias(f"size_{x}"), F.col("tokens").alias(f"tokens_{x}")) for x in "ab"]
    return (pairs.join(sides[0], "a").join(sides[1], "b")
            .filter(7 * F.size(F.array_intersect("tokens_a", "tokens_b")) >= 3 * (F.col("size_a") + F.col("size_b")))
            .select("a", "b"))


def _links(sets: DataFrame) -> DataFrame:
    """Links (a, b) that connect all classes that any links connect."""
    signatures = stored(_signatures(sets), "signatures")
    # Own tokens are in the union only, so they bound what two sets can have in common.
    near = ("4 * least(size_a, size_b) >= 3 * greatest(size_a, size_b) and "
            "3 * (own_a + own_b) <= least(size_a - own_a, size_b - own_b)")
    links = None
    for turn in range(STAR_ROUNDS + 1):
        members = signatures.withColumn("root", F.col("class"))
        if links is not None:
            members = (signatures.join(components(links), F.col("class") == F.col("node"), "left")
                       .select(*signatures.columns, F.coalesce("root", "class").alias("root")))
            open_ones = members.groupBy("signature").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low < high")
            members = stored(members.join(open_ones.select("signature"), "signature", "left_semi"), "open")
        if turn == STAR_ROUNDS:
            members = members.join(_parities(sets), "class")
        a, b = (members.select("signature", *[F.col(c).alias(f"{c}_{x}") for c in members.columns if c not in ("signature", "class")],
                               F.col("class").alias(x)) for x in "ab")
        if turn < STAR_ROUNDS:
            # Another class of each signature in every turn.
            a = (a.groupBy("signature").agg(F.min_by(F.struct("a", "size_a", "own_a", "root_a"), F.xxhash64("a", F.lit(turn))).alias("s"))
                 .select("signature", "s.*"))
            pairs = a.join(b, "signature").filter("root_a <> root_b").filter(near)
        else:
            # Sets differ in at least as many tokens as their parities do, and similar ones in a seventh of both sizes.
            apart = " + ".join(f"bit_count(parity_a[{i}] ^ parity_b[{i}])" for i in range(PARITY_BITS // 64))
            pairs = a.join(b, "signature").filter("root_a < root_b").filter(near).filter(f"7 * ({apart}) <= size_a + size_b")
        found = stored(_similar(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), sets), "links")
        links = found if links is None else links.union(found)
    return links


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row: `key`, n_shingles (size of its set) and component_id.

    Texts link when the intersection of their sets is at least three quarters of the union. With
    fewer than five words the whole text is one shingle. component_id is the smallest key that links
    lead to, the row's own included. Missing and empty texts have no shingles and link with nothing.
    Repeated rows are copies of each other; a missing key never becomes a component_id.
    """
    def run(texts: list[str]) -> list:
        sets = [shingles(t) for t in texts]
        return [[len(s) for s in sets], [class_of(s) for s in sets]]

    rows = stored(per_text(docs, {key: F.col(key)}, lambda: run, "n_shingles long, class long", text), "classes")
    sizes = rows.groupBy("class").agg(F.min("n_shingles").alias("size"))
    sets = stored(_whole_sets(docs, stored(_candidates(docs, sizes, text), "candidates"), text), "sets")
    joined = components(_links(sets))
    smallest = (rows.filter("n_shingles > 0").groupBy("class").agg(F.min(key).alias("least"))
                .join(joined, F.col("class") == F.col("node"), "left").select("class", "least", F.coalesce("root", "class").alias("root")))
    smallest = stored(smallest, "roots")
    named = smallest.join(smallest.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("class", "component_id")
    empty = rows.filter("n_shingles = 0").select(key, "n_shingles", F.col(key).alias("component_id"))
    return rows.filter("n_shingles > 0").join(named, "class").select(key, "n_shingles", "component_id").unionByName(empty)


def document_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of similar documents."""
    return similar_groups(read_corpus_table(spark, base, "documents"))
