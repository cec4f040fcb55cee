"""Logistic regression on hashed word n-grams, trained by follow-the-regularised-leader.

Features of a text are hashed into a table of fixed size:

- each word, and each pair of neighbouring words;
- each word's outline (which kinds of characters it has), since most words of
  unseen text were never in a training text;
- "the previous word again", as one feature for all words.

A text's score is the logistic function of a sparse dot product: the weights of
its features, summed and divided by the square root of their number.  Training
takes a bounded sample of labelled rows (``max_rows``), whose size doesn't
depend on the corpus; the model is one array of ``2 ** bits`` numbers, small
enough to send to every task.

Null and empty texts have only the bias and get its score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from abundance.llm.tables import read_table, ship
from abundance.llm.words import mix, slices, text_bytes, word_hashes

BITS = 18
MAX_ROWS = 10_000

#: Kinds of characters in an outline: blank, lower, upper, digit, non-ASCII, and each sign for itself.
_KIND = np.arange(256)
_KIND[97:123], _KIND[65:91], _KIND[48:58], _KIND[128:] = 97, 65, 48, 97
_KIND_VALUE = mix(_KIND.astype(np.uint64) + np.uint64(1000))
_BLANKS = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_KIND[_BLANKS], _KIND_VALUE[_BLANKS] = 32, 0


def features(texts: pa.Array, bits: int = BITS) -> tuple[np.ndarray, np.ndarray]:
    """Indices of all features, and their offsets by text."""
    words, counts = word_hashes(texts)
    if not len(words):
        return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
    body, starts = text_bytes(texts)
    kind = _KIND[body]
    fresh = np.r_[True, kind[1:] != kind[:-1]]
    fresh[starts[starts < len(body)]] = True
    begins = kind != 32
    begins[1:] &= (kind[:-1] == 32)
    rows = starts[starts < len(body)]
    begins[rows] = kind[rows] != 32
    outline = np.add.reduceat(np.where(fresh, _KIND_VALUE[body], np.uint64(0)), np.flatnonzero(begins))
    before = np.r_[np.uint64(0), words[:-1]]
    before[counts[:-1][counts[:-1] < len(words)]] = 0  # a text's first word follows the text's start
    pairs = np.where(before == words, np.uint64(1), before * np.uint64(0x9E3779B97F4A7C15) + words)
    shift = np.uint64(64 - bits)
    table = np.stack([mix(words) >> shift, mix(pairs) >> shift, mix(outline) >> shift], axis=1)
    return table.ravel().astype(np.int32), counts * 3


def _featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        for texts in slices(batch.column("text")):
            index, offsets = features(texts)
            rows = [index[a:b].tobytes() for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows, pa.binary()), *(batch.column(c).slice(at, len(texts)) for c in ("good", "pick"))],
                ["features", "good", "pick"])
            at += len(texts)


def follow_regularised_leader(rows: list[tuple[np.ndarray, int]], bits: int = BITS, epochs: int = 3,
                              alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02,
                              l2: float = 0.1) -> np.ndarray:
    """Weights after ``epochs`` passes of per-coordinate FTRL updates; the last one is the bias."""
    bias = 1 << bits
    z, n = np.zeros(bias + 1), np.zeros(bias + 1)

    def weights(i: np.ndarray | slice) -> np.ndarray:
        w = -(z[i] - np.sign(z[i]) * l1) / ((beta + np.sqrt(n[i])) / alpha + l2)
        return np.where(np.abs(z[i]) <= l1, 0.0, w)

    compact = []
    for index, good in rows:
        i, times = np.unique(index, return_counts=True)
        compact.append((np.r_[i, bias], np.r_[times / np.sqrt(max(1, len(index))), 1.0], good))
    for _ in range(epochs):
        for i, x, good in compact:
            w = weights(i)
            p = 1 / (1 + np.exp(-np.clip(w @ x, -35, 35)))
            g = (p - good) * x
            z[i] += g - (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / alpha * w
            n[i] += g * g
    return weights(slice(None))


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = sorted((p, f, g) for b in batches for f, g, p in zip(*(b.column(i).to_pylist() for i in range(3))))
    weights = follow_regularised_leader([(np.frombuffer(f, np.int32), g) for _, f, g in rows]).astype(np.float32)
    yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()], pa.binary())], ["weights"])


def train(labelled: DataFrame, key: str, text: str, good: str, max_rows: int = MAX_ROWS) -> np.ndarray:
    """Weights from about ``max_rows`` rows of ``labelled``, picked by a hash of ``key``.

    Without any labelled row all weights are 0, and every score is 0.5.
    """
    ship(labelled.sparkSession)
    rows = labelled.where(F.col(good).isNotNull()).select(
        F.col(text).cast("string").alias("text"), F.col(good).cast("int").alias("good"),
        F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1_000_003)).alias("pick"))
    share = min(1.0, max_rows / max(1, labelled.where(F.col(good).isNotNull()).count()))
    sample = rows.where(F.col("pick") < share * 1_000_003)
    hashed = sample.mapInArrow(_featurise, "features binary, good int, pick long")
    model = hashed.repartition(1).mapInArrow(_fit, "weights binary").collect()
    return np.frombuffer(model[0]["weights"], np.float32) if model else np.zeros((1 << BITS) + 1, np.float32)


def score(docs: DataFrame, key: Column, text: str, weights: np.ndarray) -> DataFrame:
    """``key`` and ``score`` (0 to 1, higher: more likely good) for every row."""
    ship(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = shared.value
        for batch in batches:
            totals = []
            for texts in slices(batch.column("text")):
                index, offsets = features(texts)
                sums = np.r_[0.0, np.cumsum(w[index], dtype=np.float64)]
                totals.append((sums[offsets[1:]] - sums[offsets[:-1]]) / np.sqrt(np.maximum(1, np.diff(offsets))))
            z = np.concatenate(totals) + w[-1] if totals else np.zeros(0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(1 / (1 + np.exp(-z)), pa.float64())], ["key", "score"])

    rows = docs.select(key.alias("key"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(run, f"key {rows.schema['key'].dataType.simpleString()}, score double")


def is_held_out(key: str) -> Column:
    """A quarter of all rows never takes part in training."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 4 == 2, F.lit(False))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is of good quality, and the decision at 0.7."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").select("doc_id", "quality").where(~is_held_out("doc_id"))
    weights = train(docs.select("doc_id", "text").join(labels, "doc_id"), "doc_id", "text", "quality")
    return score(docs, F.col("doc_id"), "text", weights).select(
        F.col("key").alias("doc_id"), is_held_out("key").alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))
