"""Ranked search: the documents that match each item best, by weighted terms.

A term is a run of ASCII letters and digits and of signs outside ASCII; only A-Z lose
their case.  All numbers but the logarithm are whole, so results don't depend on the
order of additions:

    N  documents with a term        L  their terms, with repeats      n  terms of one document
    w  weight of a term held by df documents: floor(1000 ln((2N + 2) / (2df + 1)))
    m  75 + 25nN div L, which favours short documents
    score: the sum of w (1000000000tf div (1000tf + 12m)) over an item's terms, repeats included

The inverted index is split by terms among owners, rare terms first.  Bundles of items
pass the owners one after the other and carry sparse accumulators, the scores so far by
item and document.  At each stage they are grouped with the owner's postings, which add
their part.  Between stages an accumulator is dropped if all terms to come couldn't lift
it to the last place of the item's results so far.  As the commonest terms come last
and weigh least, few accumulators reach them.  Nothing is lost by this.

Documents are indexed in blocks of a few megabytes.  A bundle meets each block by itself,
so no task gathers the documents of a frequent term.

Null and empty texts have no terms.  Documents without an id are left out.  Items with
equal ids but other texts are ranked by themselves; repeated items are one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from abundance.llm.tables import read_table, ship, stored
from abundance.llm.words import slices, text_bytes, word_hashes

RESULTS = 20
#: An owner has the terms of at least this weight that no owner before it has.
LEAST_WEIGHTS = (3000, 1000, 0)
ITEMS_IN_BUNDLE = 256
#: Items are searched for together up to so many characters, which bounds their terms.
ITEM_CHARS = 1 << 26

_bytes = np.arange(256)
_is_term = (_bytes >= 128) | np.isin(_bytes, np.frombuffer(
    b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8))
#: What each byte counts as: itself, the lower-case letter, or a blank.
_FOLDED = np.where(_is_term, _bytes + 32 * ((_bytes >= 65) & (_bytes <= 90)), 32).astype(np.uint8)

INDEX = "block long, term long, n_docs long, top long, docs binary, counts binary"
STATE = ("bundle long, block long, docs binary, counts binary, item binary, place binary, score binary, "
         "best array<struct<item: bigint, doc: bigint, score: bigint>>")
BEST = pa.list_(pa.struct({"item": pa.int64(), "doc": pa.int64(), "score": pa.int64()}))


def term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms, and the number of terms before each text (n + 1 numbers)."""
    body, starts = text_bytes(texts)
    folded = pa.Array.from_buffers(pa.large_string(), len(texts),
                                   [None, pa.py_buffer(starts), pa.py_buffer(_FOLDED[body])])
    hashes, counts = word_hashes(folded)
    return hashes.view(np.int64), counts


def item_terms(items: DataFrame) -> DataFrame:
    """``item``, ``term`` and how often it stands in the item."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in slices(batch.column("text")):
                terms, counts = term_hashes(texts)
                item = np.repeat(batch.column("item").slice(at, len(texts)).to_numpy(), np.diff(counts))
                yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(terms)], ["item", "term"])
                at += len(texts)

    return items.mapInArrow(run, "item long, term long").groupBy("item", "term").agg(F.count("*").alias("repeats"))


def index_terms(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """Postings of the sorted ``terms``: a row for each term and block of documents.

    ``docs`` and ``counts`` are the term's documents, numbered within the block, and how
    often they have it; ``top`` is the highest count.  One more row for each block, without
    a term, has the documents' ids and numbers of terms; ``top`` is the sum of these.
    """
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, block = shared.value, TaskContext.get().partitionId() << 32
        for batch in batches:
            at = 0
            for texts in slices(batch.column("text")):
                found, starts = term_hashes(texts)
                n = np.diff(starts)
                place = np.minimum(np.searchsorted(wanted, found), len(wanted) - 1)
                known = wanted[place] == found
                doc = np.repeat(np.arange(len(n)), n)[known]
                pairs, counts = np.unique(place[known] * len(n) + doc, return_counts=True)
                term, doc = np.divmod(pairs, len(n))
                first = np.flatnonzero(np.diff(term, prepend=-1))
                ends = np.r_[first, len(term)].astype(np.int32) * 4
                ids = batch.column("doc").slice(at, len(texts)).to_numpy()

                def lists(values: np.ndarray) -> pa.Array:
                    return pa.Array.from_buffers(pa.binary(), len(first), [
                        None, pa.py_buffer(ends), pa.py_buffer(values.astype(np.uint32))])

                tops = np.maximum.reduceat(counts, first) if len(first) else first
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(first) + 1, block)),
                    pa.array([None, *wanted[term[first]].tolist()], pa.int64()),
                    pa.array(np.r_[np.count_nonzero(n), np.diff(ends) // 4].astype(np.int64)),
                    pa.array(np.r_[n.sum(), tops].astype(np.int64)),
                    pa.concat_arrays([pa.array([ids.astype(np.int64).tobytes()]), lists(doc)]),
                    pa.concat_arrays([pa.array([n.astype(np.int64).tobytes()]), lists(counts)]),
                ], [f.split()[0] for f in INDEX.split(", ")])
                at, block = at + len(texts), block + 1

    return docs.mapInArrow(run, INDEX)


def _best(items: np.ndarray, docs: np.ndarray, sums: np.ndarray) -> list[dict]:
    """The ``RESULTS`` highest sums of each item (row), of equal ones the smallest documents."""
    out = []
    for item, row in zip(items.tolist(), sums):
        some = np.flatnonzero(row)
        if len(some) > RESULTS:
            some = some[row[some] >= np.partition(row[some], -RESULTS)[-RESULTS]]
        some = some[np.lexsort((docs[some], -row[some]))][:RESULTS]
        out += [{"item": item, "doc": d, "score": s} for d, s in zip(docs[some].tolist(), row[some].tolist())]
    return out


def pass_owner(state: DataFrame, postings: DataFrame, n_docs: int, n_terms: int,
               needed: dict[int, int]) -> DataFrame:
    """One stage: bundles with the owner's contributions added.

    ``needed`` is the score that an accumulator of an item must have after this stage to matter.
    """

    def add(key: tuple, bundle: pa.Table, found: pa.Table) -> pa.Table:
        row = bundle.to_pylist()[0]
        docs, n = np.frombuffer(row["docs"], np.int64), np.frombuffer(row["counts"], np.int64)
        item, place, score = (np.frombuffer(row[c], np.int64) for c in ("item", "place", "score"))
        uses = found.column("uses").combine_chunks()
        users, weights = (uses.flatten().field(c).to_numpy() for c in ("item", "weight"))
        items = np.unique(np.r_[item, users])
        sums = np.zeros((len(items), len(docs)), np.int64)
        sums[np.searchsorted(items, item), place] = score
        m = 75 + 25 * n * n_docs // max(1, n_terms)
        users, at = np.searchsorted(items, users), 0
        for where, counts, size in zip(found.column("docs"), found.column("counts"), uses.value_lengths().to_pylist()):
            where, tf = (np.frombuffer(b.as_py(), np.uint32).astype(np.int64) for b in (where, counts))
            part = 1_000_000_000 * tf // (1000 * tf + 12 * m[where])
            sums[users[at:at + size, None], where] += weights[at:at + size, None] * part
            at += size
        sums[sums < np.array([needed.get(i, 1) for i in items.tolist()], np.int64)[:, None]] = 0
        who, place = np.nonzero(sums)
        return pa.table([
            *(pa.array([k.as_py()]) for k in key), pa.array([row["docs"]]), pa.array([row["counts"]]),
            *(pa.array([a.astype(np.int64).tobytes()]) for a in (items[who], place, sums[who, place])),
            pa.array([_best(items, docs, sums)], BEST)], [f.split()[0] for f in STATE.split(", ")[:8]])

    keys = ["bundle", "block"]
    return state.groupBy(*keys).cogroup(postings.groupBy(*keys)).applyInArrow(add, STATE)


def _ranked(state: DataFrame) -> DataFrame:
    """The best documents of each item over all blocks."""
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc")
    return state.select(F.inline("best")).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= RESULTS)


def _search(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``item``, ``doc``, ``score`` and ``rank``, for items with bounded texts in all."""
    terms = stored(item_terms(items), "item-terms")
    wanted = terms.select("term").distinct().toPandas()["term"].to_numpy(np.int64)
    if not len(wanted):
        return docs.sparkSession.createDataFrame([], "item long, doc long, score long, rank int")
    index = stored(index_terms(docs, np.sort(wanted)), "postings")
    documents, postings = index.where("term IS NULL"), index.where("term IS NOT NULL")
    n_docs, n_terms = (int(x or 0) for x in documents.agg(F.sum("n_docs"), F.sum("top")).first())

    held = postings.groupBy("term").agg(F.sum("n_docs").alias("df"), F.max("top").alias("top"))
    weight = F.floor(1000 * F.log((2.0 * n_docs + 2) / (2.0 * F.col("df") + 1)))
    owner = sum(F.when(weight < least, 1).otherwise(0) for least in LEAST_WEIGHTS)
    n_bundles = max(1, -(-items.count() // ITEMS_IN_BUNDLE))
    weighted = stored(terms.join(held, "term").select(
        "item", "term", (weight * F.col("repeats")).alias("weight"), owner.alias("owner"),
        # No document gets more from this term: m is at least 75.
        (weight * F.col("repeats") * F.expr("1000000000 * top div (1000 * top + 900)")).alias("most"),
        F.pmod("item", F.lit(n_bundles)).alias("bundle")), "weights")

    state = documents.select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_bundles - 1).cast("long"))).alias("bundle"),
        *(F.col(c).alias(c) for c in ("block", "docs", "counts")), *(F.lit(b"").alias(c) for c in ("item", "place", "score")))
    last_places: dict[int, int] = {}
    for stage in range(len(LEAST_WEIGHTS)):
        to_come = dict(weighted.where(F.col("owner") > stage).groupBy("item").agg(F.sum("most")).toPandas().to_numpy().tolist())
        needed = {i: max(1, least - to_come.get(i, 0)) for i, least in last_places.items()}
        uses = weighted.where(F.col("owner") == stage).groupBy("term", "bundle").agg(
            F.collect_list(F.struct("item", "weight")).alias("uses"))
        owned = postings.join(uses, "term").select("bundle", "block", "docs", "counts", "uses")
        state = stored(pass_owner(state, owned, n_docs, n_terms, needed), "accumulators")
        full = _ranked(state).where(F.col("rank") == RESULTS).select("item", "score")
        last_places |= dict(full.toPandas().to_numpy().tolist()) if stage + 1 < len(LEAST_WEIGHTS) else {}
    return _ranked(state)


def ranked_search(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``RESULTS`` best documents of each item.

    ``items`` has ``item_id`` and ``text``.
    """
    ship(docs.sparkSession)
    rows = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("doc"), F.col(text).cast("string").alias("text"))
    known = items.select("item_id", "text").distinct().withColumn("item", F.xxhash64("item_id", "text"))
    n_searches = max(1, -(-(known.agg(F.sum(F.length("text"))).first()[0] or 0) // ITEM_CHARS))
    found = None
    for i in range(n_searches):
        here = _search(rows, known.where(F.pmod(F.xxhash64("item"), F.lit(n_searches)) == i))
        found = here if found is None else found.union(here)
    return found.join(known.select("item", "item_id"), "item").select(
        "item_id", "rank", F.col("doc").alias("doc_id"), "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The documents most like each benchmark item."""
    return ranked_search(*(read_table(spark, folder, t) for t in ("documents", "benchmark")))
