"""Finding benchmark items inside training documents.

The items are the indexed side: an inverted index with BM25 impacts, divided by
each item's best possible score, so a score is the weighted share of the item's
words that a passage has.  Every document is cut into overlapping passages, long
enough that any item lies whole in one of them, and every passage is a query that
retrieves all items above ``MIN_SCORE``.

Block-max WAND skips what cannot reach that score.  Each posting list is split
into blocks of items with their highest impact.  For all passages of a batch at
once, these are summed by block; most passages have no block above the
threshold and are done.  The others walk their posting lists from pivot to pivot.

Retrieved items are verified: four fifths of the item's five-word shingles must
stand in the passage, and half of those of its question and of its answer.  The
last sentence of an item is its answer.

Items are indexed in blocks of bounded size, each of which is compared with all
documents.  Of items with fewer than ``LONG_ITEM`` words the whole word sequence must
stand in the passage.  Null and empty texts are never found.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from abundance.llm.tables import keep_rows, read_table, row_identity, ship, stored
from abundance.llm.words import slices, windows, word_hashes

ITEMS_PER_INDEX = 20_000
BLOCKS = 32
LONG_ITEM = 8
MIN_SCORE = 0.6
MIN_OVERLAP = 0.8
MIN_PART_OVERLAP = 0.5
SHINGLE = 5
K1, B = 1.2, 0.75
ROWS_AT_ONCE = 1 << 16
LAST_SENTENCE = re.compile(r"(?<=[.!?])\s+(?=\S[^.!?]*[.!?]?\s*$)")


class ItemIndex:
    """Inverted index of items given as (id, text)."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        hashes, counts = word_hashes(pa.array([t for _, t in items], pa.string()), lower=True)
        items = [item for item, n_words in zip(items, np.diff(counts)) if n_words]
        hashes, counts = word_hashes(pa.array([t for _, t in items], pa.string()), lower=True)
        self.ids = [i for i, _ in items]
        n, lengths = len(items), np.diff(counts)
        self.longest = int(lengths.max(initial=LONG_ITEM))
        self.shortest = int(lengths.min(initial=self.longest))
        self.parts = [self._shingles(t) for _, t in items]
        self.terms, term = np.unique(hashes, return_inverse=True)
        pairs, tf = np.unique(term * max(1, n) + np.repeat(np.arange(n), lengths), return_counts=True)
        term, self.items = np.divmod(pairs, max(1, n))
        df = np.bincount(term, minlength=len(self.terms))
        weight = np.log1p((n - df + 0.5) / (df + 0.5))[term] * tf * (K1 + 1) / (
            tf + K1 * (1 - B + B * lengths[self.items] / max(1.0, lengths.mean() if n else 1.0)))
        self.impacts = weight / np.bincount(self.items, weight, minlength=n)[self.items]
        self.lists = np.r_[0, np.cumsum(df)]
        self.block_size = -(-max(1, n) // BLOCKS)
        self.block_max = np.zeros((len(self.terms), BLOCKS), np.float32)
        np.maximum.at(self.block_max, (term, self.items // self.block_size), self.impacts)
        self.list_max = self.block_max.max(axis=1, initial=0)

    @staticmethod
    def _shingles(text: str) -> list[tuple[int, np.ndarray]]:
        """Shingle length and shingles of the whole text, its question and its answer.

        A short text is one shingle.
        """
        hashes, counts = word_hashes(pa.array([text]), lower=True)
        if len(hashes) < LONG_ITEM:
            return [(len(hashes), windows(hashes, counts, len(hashes))[0])]
        out = []
        for part in (text, *LAST_SENTENCE.split(text, maxsplit=1)):
            hashes, counts = word_hashes(pa.array([part]), lower=True)
            size = min(SHINGLE, max(1, len(hashes)))
            out.append((size, np.unique(windows(hashes, counts, size)[0])))
        return out

    def search(self, terms: np.ndarray) -> list[int]:
        """Positions of all items that reach ``MIN_SCORE`` for the distinct ``terms`` of a passage."""
        at, end = self.lists[terms].tolist(), self.lists[terms + 1].tolist()
        found, alive = [], list(range(len(terms)))
        while alive:
            alive.sort(key=lambda j: self.items[at[j]])
            bound = 0.0
            for rank, j in enumerate(alive):
                bound += self.list_max[terms[j]]
                if bound >= MIN_SCORE - 1e-6:
                    break
            else:
                break
            pivot = self.items[at[alive[rank]]]
            while rank + 1 < len(alive) and self.items[at[alive[rank + 1]]] == pivot:
                rank += 1
            block = pivot // self.block_size
            if self.block_max[terms[alive[:rank + 1]], block].sum() < MIN_SCORE - 1e-6:
                # No item of this block reaches the score with these lists alone.
                target = (block + 1) * self.block_size
                if rank + 1 < len(alive):
                    target = min(target, self.items[at[alive[rank + 1]]])
                moved = alive[:rank + 1]
            elif self.items[at[alive[0]]] == pivot:
                if sum(self.impacts[at[j]] for j in alive[:rank + 1]) >= MIN_SCORE:
                    found.append(int(pivot))
                target, moved = pivot + 1, alive[:rank + 1]
            else:
                target, moved = pivot, [j for j in alive[:rank + 1] if self.items[at[j]] < pivot]
            for j in moved:
                at[j] += int(np.searchsorted(self.items[at[j]:end[j]], target))
            alive = [j for j in alive if at[j] < end[j]]
        return found

    def overlap(self, item: int, passage: np.ndarray) -> float:
        """Share of the item's shingles in the passage, or 0 if too little of its question or answer is there."""
        counts = np.array([0, len(passage)])
        shares = [np.isin(own, windows(passage, counts, size)[0]).mean() for size, own in self.parts[item]]
        return float(shares[0]) if min(shares) >= MIN_PART_OVERLAP else 0.0

    def leaks(self, texts: pa.Array) -> Iterator[tuple[int, int, float]]:
        """Row, item position and overlap of each item found in a passage."""
        hashes, counts = word_hashes(texts, lower=True)
        step = self.longest
        n = np.diff(counts)
        passages = np.maximum(1, -(-n // step) - 1) * (n >= self.shortest)  # of two steps each, half overlapping
        row = np.repeat(np.arange(len(texts)), passages)
        first = counts[row] + (np.arange(len(row)) - np.repeat(np.cumsum(passages) - passages, passages)) * step
        last = np.minimum(first + 2 * step, counts[row + 1])
        term = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        where = np.flatnonzero(self.terms[term] == hashes)
        term = term[where]
        a, b = np.searchsorted(where, first), np.searchsorted(where, last)
        begin = 0
        while begin < len(row):
            end = max(begin + 1, int(np.searchsorted(np.cumsum(b[begin:] - a[begin:]), ROWS_AT_ONCE)) + begin)
            size = b[begin:end] - a[begin:end]
            index = np.repeat(a[begin:end] - np.cumsum(size) + size, size) + np.arange(size.sum())
            owner = np.repeat(np.arange(end - begin), size)
            key = np.unique(owner * len(self.terms) + term[index])
            owner, terms = np.divmod(key, len(self.terms))
            present, starts = np.unique(owner, return_index=True)
            if len(present):
                bounds = np.add.reduceat(self.block_max[terms], starts, axis=0).max(axis=1)
                ends = np.r_[starts[1:], len(terms)]
                for k in np.flatnonzero(bounds >= MIN_SCORE - 1e-4):
                    p = begin + present[k]
                    for item in self.search(terms[starts[k]:ends[k]]):
                        share = self.overlap(item, hashes[first[p]:last[p]])
                        if share >= MIN_OVERLAP:
                            yield int(row[p]), item, share
            begin = end


def find_leaks(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``_key``, ``_text`` (``row_identity``), ``item_id`` and ``overlap`` of each item found in a document.

    ``items`` has ``item_id`` and ``text``; repeated items are one.
    """
    spark = docs.sparkSession
    ship(spark)
    rows = docs.select(*row_identity(key, text), F.col(text).cast("string").alias("text"))
    schema = f"_key {rows.schema['_key'].dataType.simpleString()}, _text long, item_id long, overlap double"
    known = items.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("long"), "text").distinct()
    n_indexes = max(1, -(-known.count() // (ITEMS_PER_INDEX // 2)))
    found = None
    for i in range(n_indexes):
        part = known.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_indexes)) == i).sort("item_id", "text")
        found_here = _search(rows, [tuple(r) for r in part.collect()], schema)
        found = found_here if found is None else found.union(found_here)
    return found.groupBy("_key", "_text", "item_id").agg(F.max("overlap").alias("overlap"))


def _search(rows: DataFrame, items: list[tuple[int, str]], schema: str) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast(items)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(shared.value)
        for batch in batches:
            at = 0
            for texts in slices(batch.column("text")):
                found = list(index.leaks(texts)) if index.ids else []
                at_rows = pa.array([at + r for r, _, _ in found], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("_key").take(at_rows), batch.column("_text").take(at_rows),
                     pa.array([index.ids[i] for _, i, _ in found], pa.int64()),
                     pa.array([s for _, _, s in found], pa.float64())], ["_key", "_text", "item_id", "overlap"])
                at += len(texts)

    return rows.mapInArrow(run, schema)


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item."""
    leaking = stored(find_leaks(docs, items).select("_key", "_text").distinct(), "leaks")
    return keep_rows(docs, leaking, "doc_id", "text", "left_anti")


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each benchmark item found in each document."""
    docs, items = (read_table(spark, folder, t) for t in ("documents", "benchmark"))
    return find_leaks(docs, items).select(F.col("_key").alias("doc_id"), "item_id", "overlap")
