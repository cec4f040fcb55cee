"""Joining documents whose word shingles overlap, and the groups that they form.

Two documents are linked when the Jaccard similarity of their shingle sets is
``threshold`` percent or more.  All comparisons are exact on shingle hashes of
50 bits.  The join finds every link that matters to the groups, by these steps:

1. Shingles that are frequent somewhere are marked in a bitmap of fixed size.
2. In each document, rare shingles come first, then frequent ones.  A document
   can lack only so many shingles of a similar one, so a short prefix must
   meet.  Rare shingles of the prefix are index keys themselves.  Frequent ones
   are dealt into classes, and all pairs within a class are the keys: the prefix
   is extended until some class must share two.  So common passages don't bring
   together documents that have nothing else in common.
3. Long documents share many passages.  All their shingles are dealt into more
   classes than similar documents can differ in, and a key combines all shingles
   of a class, so that nearly only similar documents meet.
4. Documents with equal sets are one node.  Nodes that share a key are compared
   (``groups_by_keys``).  A bitmap of parities bounds the difference of two sets
   from below, which drops nearly all pairs that aren't similar before their
   sets are fetched.

Null texts and texts without words have an empty set and no links.  Texts
shorter than a shingle count as one.  A group is named by its smallest key.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from abundance.llm.groups import groups_by_keys, shared_keys
from abundance.llm.tables import read_table, ship, stored
from abundance.llm.words import mix, slices, windows, word_hashes

HASH_BITS = 50
MAX_TEXTS = 1 << (64 - HASH_BITS - 1)
BUCKETS = 1 << 22
PARITY_WORDS = 8
CHANCE = 1e-5
#: Sets from this size on have keys of whole classes, as their parities say little.
LONG_SET = 1000
#: Sets below this size have no classes: frequent shingles are keys themselves.
SMALLEST_CLASSED = 16


def shingle_sets(texts: pa.Array, size: int, frequent: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text, whether each is frequent, and offsets by text.

    Within a text, rare shingles come first; both kinds are in ascending order.
    """
    hashes, counts = word_hashes(texts, lower=True)
    runs, offsets = windows(hashes, counts, size)
    runs >>= np.uint64(64 - HASH_BITS)
    row = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(offsets))
    often = np.zeros(len(runs), np.uint64) if frequent is None else frequent[runs & np.uint64(BUCKETS - 1)].astype(np.uint64)
    order = np.sort(row << np.uint64(HASH_BITS + 1) | often << np.uint64(HASH_BITS) | runs)
    if len(order):
        order = order[np.r_[True, order[1:] != order[:-1]]]
    starts = np.searchsorted(order, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(HASH_BITS + 1))
    return (order & np.uint64((1 << HASH_BITS) - 1), (order >> np.uint64(HASH_BITS) & np.uint64(1)).astype(bool), starts)


def _text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    for part in slices(texts):
        for at in range(0, len(part), MAX_TEXTS):
            yield part.slice(at, MAX_TEXTS)


def unlikely_count(load: float) -> int:
    """The smallest count that a bucket hardly reaches by chance, at this mean load."""
    term, count = math.exp(-load), 0
    tail = 1 - term
    while tail > CHANCE:
        count += 1
        term *= load / count
        tail -= term
    return max(3, count + 1)


def frequent_buckets(docs: DataFrame, size: int) -> np.ndarray:
    """A bitmap of ``BUCKETS`` flags: whether shingles with such a hash are frequent somewhere.

    It only sets the order of shingles, so neither misses nor chance hits do harm.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, seen = np.zeros(BUCKETS, np.int32), 0

        def marked() -> pa.RecordBatch:
            found = np.flatnonzero(counts >= unlikely_count(seen / BUCKETS)).astype(np.int32)
            return pa.RecordBatch.from_arrays([pa.array(found)], ["bucket"])

        for batch in batches:
            for texts in _text_slices(batch.column("text")):
                shingles, _, _ = shingle_sets(texts, size)
                np.add.at(counts, (shingles & np.uint64(BUCKETS - 1)).astype(np.int64), 1)
                seen += len(shingles)
                if seen > BUCKETS:
                    yield marked()
                    counts[:], seen = 0, 0
        yield marked()

    found = docs.select("text").mapInArrow(run, "bucket int").distinct().toArrow()
    flags = np.zeros(BUCKETS, bool)
    flags[found.column("bucket").to_numpy()] = True
    return flags


def class_counts(n: int, threshold: int) -> set[int]:
    """Numbers of classes to use for a set of ``n`` shingles; 0: no classes.

    Similar sets differ in size, so a set near a boundary takes both sides' number.
    """
    return {0 if m < SMALLEST_CLASSED else 1 << (m // SMALLEST_CLASSED).bit_length() - 1
            for m in (n, n * 100 // threshold)}


def whole_class_counts(n: int, threshold: int) -> set[int]:
    """Numbers of classes to use for a long set of ``n`` shingles, none below ``LONG_SET``.

    The smaller of two similar sets decides, so a set near a boundary takes both
    sides' number.  It exceeds the shingles in which the sets can differ by a fifth
    at least, since some classes are empty.
    """
    ratio = max(1.4, 100 / threshold)
    bands = {math.floor(math.log(m / LONG_SET, ratio)) for m in (n, -(-threshold * n // 100)) if m >= LONG_SET}
    return {math.ceil(1.2 * LONG_SET * ratio ** (band + 1) * (100 - threshold) / threshold) + 1 for band in bands}


def class_keys(shingles: np.ndarray, classes: int, threshold: int) -> np.ndarray:
    """A key for each class that has shingles, made of all of them.

    Every shingle in which two similar sets differ spoils one class.  Should a set
    have too few classes left, it gets a key that all such sets share.
    """
    of = (shingles >> np.uint64(22)) % np.uint64(classes)
    order = np.argsort(of, kind="stable")
    of = of[order]
    first = np.flatnonzero(np.r_[True, of[1:] != of[:-1]])
    sums = np.add.reduceat(mix(shingles[order] + np.uint64(1)), first)
    if len(first) * threshold <= len(shingles) * (100 - threshold):
        sums, first = np.r_[sums, np.uint64(0)], np.r_[first, 0]
    return mix(sums + np.uint64(classes)) >> np.uint64(64 - HASH_BITS) | np.uint64(1 << HASH_BITS)


def index_keys(shingles: np.ndarray, n_rare: int, threshold: int) -> np.ndarray:
    """Index keys of one set; two sets that are similar enough have one in common."""
    n = len(shingles)
    keys = [class_keys(shingles, classes, threshold) for classes in whole_class_counts(n, threshold)]
    if threshold * n <= 100 * (LONG_SET - 1):
        keys.append(prefix_keys(shingles, n_rare, threshold))
    return np.concatenate(keys)


def prefix_keys(shingles: np.ndarray, n_rare: int, threshold: int) -> np.ndarray:
    """Keys of a set's rare shingles and of pairs of its frequent ones."""
    n = len(shingles)
    needed = n + (-threshold * n) // 100 + 1  # one more than may be missing from a similar set
    if n_rare >= needed:
        return shingles[:needed]
    keys = [shingles[:n_rare]]
    often = shingles[n_rare:]
    for classes in class_counts(n, threshold):
        if not classes:
            keys.append(often[:needed - n_rare])
            continue
        of = (often >> np.uint64(22)) % np.uint64(classes)
        order = np.argsort(of, kind="stable")
        same = np.r_[False, of[order][1:] == of[order][:-1]]
        counts = np.zeros(len(often), np.int64)
        counts[order] = same  # all but the first of a class count
        enough = int(np.searchsorted(np.cumsum(counts), needed - n_rare)) + 1
        order = order[order < enough]
        part, of = often[order], of[order]
        for distance in range(1, len(part)):
            met = of[distance:] == of[:-distance]
            if not met.any():
                break
            keys.append(mix(part[:-distance][met] * np.uint64(0x9E3779B97F4A7C15) + part[distance:][met]
                            + np.uint64(classes)) >> np.uint64(64 - HASH_BITS) | np.uint64(1 << HASH_BITS))
    return np.concatenate(keys)


def _signed(values: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(values).view(np.int64)


def index_documents(docs: DataFrame, size: int, threshold: int, frequent: np.ndarray) -> DataFrame:
    """``n``, ``same`` (equal for equal sets), ``n_rare``, ``parity`` and ``keys`` beside all columns of ``docs`` but ``text``."""
    others = docs.drop("text").schema
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(frequent))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flags = np.unpackbits(shared.value).astype(bool)
        for batch in batches:
            at = 0
            for texts in _text_slices(batch.column("text")):
                shingles, often, starts = shingle_sets(texts, size, flags)
                n = np.diff(starts)
                row = np.repeat(np.arange(len(texts)), n)
                sums = np.r_[np.uint64(0), np.cumsum(mix(shingles + np.uint64(1)), dtype=np.uint64)]
                same = mix(sums[starts[1:]] - sums[starts[:-1]] + n.astype(np.uint64))
                rare = n - np.diff(np.r_[0, np.cumsum(often)][starts])
                bits = PARITY_WORDS * 64
                parity = np.bincount(row * bits + (shingles & np.uint64(bits - 1)).astype(np.int64),
                                     minlength=len(texts) * bits).astype(np.uint8) & 1
                parity = np.packbits(parity).view(np.int64).reshape(len(texts), PARITY_WORDS)
                keys = [index_keys(shingles[a:b], r, threshold) for a, b, r in zip(starts, starts[1:], rare)]
                yield pa.RecordBatch.from_arrays([
                    *(batch.column(c).slice(at, len(texts)) for c in others.names),
                    pa.array(n, pa.int64()), pa.array(_signed(same)),
                    pa.array(rare, pa.int64()), *(pa.array(parity[:, i]) for i in range(PARITY_WORDS)),
                    pa.ListArray.from_arrays(np.r_[0, np.cumsum([len(k) for k in keys])].astype(np.int32),
                                             _signed(np.concatenate(keys))),
                ], [*others.names, "n", "same", "n_rare", *PARITY, "keys"])
                at += len(texts)

    made = ", ".join(["n long", "same long", "n_rare long", *(f"{p} long" for p in PARITY), "keys array<long>"])
    return docs.mapInArrow(run, StructType([*others, *StructType.fromDDL(made)]))


PARITY = [f"parity{i}" for i in range(PARITY_WORDS)]


def full_sets(docs: DataFrame, nodes: DataFrame, size: int) -> DataFrame:
    """``node`` and ``shingles`` of the documents (key, text) whose key is a ``node`` of ``nodes``.

    A bitmap of fixed size drops most other documents before any text is moved.
    """
    bucket = F.pmod(F.xxhash64("key"), F.lit(BUCKETS)).cast("int").alias("bucket")
    wanted = np.zeros(BUCKETS, bool)
    wanted[nodes.select(F.col("node").alias("key")).select(bucket).distinct().toArrow().column(0).to_numpy()] = True
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(wanted))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flags = np.unpackbits(shared.value).astype(bool)
        for batch in batches:
            batch = batch.filter(pa.array(flags[batch.column("bucket").to_numpy()]))
            at = 0
            for texts in _text_slices(batch.column("text")):
                shingles, _, starts = shingle_sets(texts, size)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").slice(at, len(texts)),
                     pa.ListArray.from_arrays(starts.astype(np.int32), _signed(shingles))], ["node", "shingles"])
                at += len(texts)

    kind = docs.schema["key"].dataType.simpleString()
    found = docs.where("key IS NOT NULL").select("key", "text", bucket).mapInArrow(
        run, f"node {kind}, shingles array<long>")
    return found.join(nodes.select("node"), "node", "left_semi")


def _may_be_similar(threshold: int) -> Column:
    """Whether sizes and parities of ``a`` and ``b`` allow the similarity."""
    sizes = 100 * F.least("a.n", "b.n") >= threshold * F.greatest("a.n", "b.n")
    differ = sum((F.bit_count(F.col(f"a.{p}").bitwiseXOR(F.col(f"b.{p}"))) for p in PARITY), F.lit(0))
    # With overlap o and sizes of sum s: o >= t (s - o), so at most s (1 - t) / (1 + t) shingles differ.
    return sizes & (differ * (100 + threshold) <= (F.col("a.n") + F.col("b.n")) * (100 - threshold))


def _verified(pairs: DataFrame, docs: DataFrame, size: int, threshold: int) -> DataFrame:
    """The pairs (a, b) of keys of ``docs`` that are similar."""
    pairs = stored(pairs, "pairs")
    sets = full_sets(docs, pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct(), size)
    both = (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b"))
    common = F.size(F.array_intersect("x", "y"))
    return both.where(100 * common >= threshold * (F.size("x") + F.size("y") - common)).select("a", "b")


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 4,
                   threshold: int = 85, carried: Column | None = None) -> DataFrame:
    """``key``, ``n`` (set size) and ``group`` (smallest key reachable by links) for each row.

    Rows without a key take part under the key of an equal text, if there is one.
    Rows with the same key are in the same group.  ``carried`` is kept beside the key.
    """
    ship(docs.sparkSession)
    texts = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    facts = ("n_rare", "n", *PARITY)
    named = texts if carried is None else docs.select(
        F.col(key).alias("key"), carried.alias("carried"), F.col(text).cast("string").alias("text"))
    index = stored(index_documents(named, size, threshold, frequent_buckets(texts, size)), "shingles")
    nodes = stored(index.where("n > 0").groupBy("same").agg(F.min("key").alias("node")), "nodes")

    keys = index.where("n > 0").select(F.col("same").alias("node"), F.explode("keys").alias("at"))
    shared = stored(shared_keys(keys).withColumnRenamed("node", "same"), "keys")
    described = index.join(shared.select("same").distinct(), "same", "left_semi").groupBy("same").agg(
        *[F.first(c).alias(c) for c in facts]).join(nodes, "same")
    groups = groups_by_keys(
        stored(shared.join(described, "same").drop("same"), "members"), ["n_rare", "n", "node"],
        _may_be_similar(threshold), lambda pairs: _verified(pairs, texts, size, threshold))

    grouped = nodes.join(groups, "node", "left").select("same", F.coalesce("group", "node").alias("group"))
    return index.drop(*facts[:1], *PARITY, "keys").join(grouped, "same", "left").withColumn(
        "group", F.when(F.col("n") > 0, F.col("group")).otherwise(F.col("key"))).drop("same")


def one_of_each_group(docs: DataFrame, size: int = 5, threshold: int = 80) -> DataFrame:
    """The first document of each group, by ``doc_id``; those without words are alone.

    Of exactly repeated rows one stays.  Different texts under one ``doc_id`` are different documents.
    """
    row = F.xxhash64("doc_id", "text")
    grouped = similar_groups(docs.select("doc_id", "text", row.alias("row")), "row", "text", size, threshold, F.col("doc_id"))
    kept = stored(grouped.groupBy("group").agg(
        F.min(F.struct(F.col("carried").isNull().alias("last"), "carried", "key")).alias("first"),
        F.count("*").alias("rows")).select(F.col("first.key").alias("_row"), "rows"), "representatives")
    alone, others = (docs.join(kept.where(c), row == F.col("_row"), "left_semi") for c in ("rows = 1", "rows > 1"))
    return alone.union(others.dropDuplicates(["doc_id", "text"]))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near-duplicates that each document belongs to."""
    return similar_groups(read_table(spark, folder, "documents")).select(
        F.col("key").alias("doc_id"), F.col("n").alias("n_shingles"), F.col("group").alias("component_id"))
