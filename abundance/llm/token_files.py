"""Token ids of documents in compact binary files.

Documents are put in the order of their keys, encoded by a tokenizer of the
``tokenizers`` library, and written in blocks.  Each block can be read by itself:

    "TOK1", then six 64-bit numbers: task, block of the task, documents, ids, table entries, data bytes
    keys             64 bits each, then one byte each: 1, or 0 for a null key
    ids by document  32 bits each
    table            the ids that occur in the block, most frequent first, 32 bits each
    control bytes    two bits for each id: how many bytes its place in the table takes, less one
    data bytes       the places, lowest byte first, without leading zeros

Frequent ids thus take one byte.  Lengths and values stand apart, so all ids of a
block are decoded by a few array operations instead of one at a time.

A tokenizer that keeps no white space splits a text at it, so every distinct word
is encoded once by each worker.  Null and empty texts have the end id only.  Rows with
equal keys stand next to each other in any order, those without a key come first.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from abundance.llm.tables import read_table, ship
from abundance.llm.words import slices
from abundance.session import new_output_dir

MAGIC = b"TOK1"
HEADER = 6
END_ID = 1
BLOCK_IDS = 1 << 21
BLOCKS_PER_FILE = 32
WORDS_KEPT = 1 << 20
WORDS_IN_TEXT = 64
TEXTS_AT_ONCE = 256
#: Stands between words that are encoded together.
MARK = "\x01"
_BYTES = np.arange(4)
#: For each control byte, the lengths of its four values.
_LENGTHS = (((np.arange(256)[:, None] >> (2 * _BYTES)) & 3) + 1).astype(np.uint8)


def _parts(array: pa.Array, size: int) -> Iterator[pa.Array]:
    return (array.slice(i, size) for i in range(0, len(array), size))


class TextEncoder:
    """A tokenizer file of the ``tokenizers`` library that splits texts at white space and around runs of letters.

    Words that were encoded before are remembered, up to ``WORDS_KEPT`` of them.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        mark, a, b, both, blank = map(np.ndarray.tolist, self._ids([MARK, "a", ".", "a. ", " "]))
        if len(mark) != 1 or both != a + b or blank:
            raise ValueError(f"{path} does not split texts at white space, so words cannot be encoded by themselves")
        self.mark = mark[0]
        self._forget()

    def _forget(self) -> None:
        self.words = pa.array([], pa.string())
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _places(self, words: pa.Array) -> np.ndarray:
        """Where each of the distinct words stands among the known ones."""
        if len(self.words) > WORDS_KEPT:
            self._forget()
        place = pc.fill_null(pc.index_in(words, value_set=self.words), -1).to_numpy().astype(np.int64)
        fresh = np.flatnonzero(place < 0)
        marked = pc.match_substring(words.take(pa.array(fresh)), MARK).to_numpy(zero_copy_only=False)
        fresh = np.r_[fresh[~marked], fresh[marked]]
        place[fresh] = len(self.words) + np.arange(len(fresh))
        added = words.take(pa.array(fresh))
        known, sizes = [self.ids], [np.zeros(0, np.int64)]
        # Many words make one text, with a mark after each.
        for part in _parts(added.slice(0, len(fresh) - marked.sum()), WORDS_IN_TEXT * TEXTS_AT_ONCE):
            texts = [f" {MARK} ".join(some.to_pylist() + [""]) for some in _parts(part, WORDS_IN_TEXT)]
            ids = np.concatenate(self._ids(texts))
            ends = np.flatnonzero(ids == self.mark)
            known.append(np.delete(ids, ends))
            sizes.append(np.diff(ends, prepend=-1) - 1)
        for ids in self._ids(added.slice(len(fresh) - marked.sum()).to_pylist()):
            known.append(ids)
            sizes.append([len(ids)])
        self.words = pa.concat_arrays([self.words, added])
        self.ids = np.concatenate(known)
        self.ends = np.r_[self.ends, self.ends[-1] + np.cumsum(np.concatenate(sizes))]
        return place

    def _cut(self, texts: pa.Array) -> pa.Array:
        """Texts with a blank where a letter meets another sign, as no token crosses that place.

        Texts that hold control strings stay as they are.
        """
        cut = pc.replace_substring_regex(texts, r"([A-Za-z])([!-@\[-`{-~])", r"\1 \2")
        for name in self.special:
            cut = pc.if_else(pc.match_substring(texts, name), texts, cut)
        return cut

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, ``end`` after each, and the number of ids of each text."""
        words = pc.ascii_split_whitespace(self._cut(pc.fill_null(texts, "")))
        coded = words.flatten().dictionary_encode()
        place = self._places(coded.dictionary)[coded.indices.to_numpy(zero_copy_only=False)]
        first, sizes = self.ends[place], self.ends[place + 1] - self.ends[place]
        before = np.r_[0, np.cumsum(sizes)]
        ends = before[np.r_[0, np.cumsum(words.value_lengths().to_numpy(zero_copy_only=False), dtype=np.int64)]]
        ids = self.ids[np.repeat(first - before[:-1], sizes) + np.arange(before[-1])]
        return np.insert(ids, ends[1:], end), np.diff(ends) + 1


@lru_cache(1)
def encoder_of(path: str) -> TextEncoder:
    """The encoder of this process, so that later tasks know the words of earlier ones."""
    return TextEncoder(path)


def pack(task: int, block: int, keys: pa.Array, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """One block of the file format."""
    counts = np.bincount(ids)
    table = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)]
    rank = np.zeros(len(counts), "<u4")
    rank[table] = np.arange(len(table))
    places = rank[ids]
    more = np.zeros(-(-len(ids) // 4) * 4, np.uint8)  # bytes beyond the first
    for k in (1, 2, 3):
        if len(table) > 1 << 8 * k:
            more[:len(ids)] += places >= 1 << 8 * k
    control = more[::4] | more[1::4] << 2 | more[2::4] << 4 | more[3::4] << 6
    width = 1 + int(more.max(initial=0))
    data = places.view(np.uint8).reshape(-1, 4)[:, :width][_BYTES[:width] <= more[:len(ids), None]]
    head = np.array([task, block, len(keys), len(ids), len(table), len(data)], "<i8")
    parts = (head, pc.fill_null(keys, 0).to_numpy(zero_copy_only=False).astype("<i8"),
             pc.is_valid(keys).to_numpy(zero_copy_only=False).astype(np.uint8), lengths.astype("<u4"),
             table.astype("<u4"), control, data)
    return MAGIC + b"".join(p.tobytes() for p in parts)


def headers(content: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """Where each block's arrays begin, and the six numbers of its header."""
    at = 0
    while at < len(content):
        if content[at:at + len(MAGIC)] != MAGIC:
            raise ValueError(f"no block of token ids at byte {at}")
        head = np.frombuffer(content, "<i8", HEADER, at + len(MAGIC))
        at += len(MAGIC) + head.nbytes
        yield at, head
        _, _, documents, ids, entries, data = head.tolist()
        at += 13 * documents + 4 * entries + -(-ids // 4) + data + 1  # and a line break


def unpack(content: bytes, at: int, head: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Keys, ids by document, and all ids of the block whose arrays begin at ``at``."""
    _, _, documents, n_ids, entries, n_data = head.tolist()

    def take(kind: str, n: int) -> np.ndarray:
        nonlocal at
        part = np.frombuffer(content, kind, n, at)
        at += part.nbytes
        return part

    keys, valid, lengths = take("<i8", documents), take("u1", documents), take("<u4", documents)
    table, control, data = take("<u4", entries), take("u1", -(-n_ids // 4)), take("u1", n_data)
    size = _LENGTHS[control].reshape(-1)[:n_ids]
    first = np.cumsum(size, dtype=np.int64) - size
    places = data[first].astype(np.uint32)
    for k in (1, 2, 3):
        if len(table) > 1 << 8 * k:
            longer = np.flatnonzero(size > k)
            places[longer] |= data[first[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return pa.array(keys, mask=valid == 0), lengths, table[places]


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end: int = END_ID,
                      key: str = "doc_id", text: str = "text") -> None:
    """Encode all texts and write them to ``folder`` in the order of ``key``, a whole number.

    Only keys and texts are shuffled, once.  A task holds one block at a time.
    """
    ship(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, block = encoder_of(tokenizer), TaskContext.get().partitionId(), 0
        keys, lengths, ids, size = [], [], [], 0

        def packed() -> pa.RecordBatch:
            body = pack(task, block, pa.concat_arrays(keys), np.concatenate(lengths), np.concatenate(ids))
            return pa.RecordBatch.from_arrays([pa.array([body], pa.binary())], ["block"])

        for batch in batches:
            at = 0
            for texts in slices(batch.column("text"), BLOCK_IDS):
                some, n = encoder.encode(texts, end)
                keys.append(batch.column("key").slice(at, len(texts)))
                lengths.append(n)
                ids.append(some)
                at, size = at + len(texts), size + len(some)
                if size >= BLOCK_IDS:
                    yield packed()
                    keys, lengths, ids, size, block = [], [], [], 0, block + 1
        if keys:
            yield packed()

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    # The text's hash spreads rows that share a key, or have none, over tasks.
    order = [F.col("key"), F.xxhash64("text")]
    blocks = rows.repartitionByRange(*order).sortWithinPartitions("key").mapInArrow(run, "block binary")
    blocks.select(F.col("block").cast("string").alias("value")).write.option(
        "maxRecordsPerFile", BLOCKS_PER_FILE).text(folder)


def read_token_files(spark: SparkSession, folder: str, value: str = "ids") -> DataFrame:
    """``key``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``, packed as little-endian
    unsigned 32-bit integers, of each document in the files of ``folder``.

    ``value`` is an SQL expression that takes the place of ``ids``.  It is worked out before the ids would be moved.
    """
    ship(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("content")

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                heads = np.array([head for _, head in headers(content.as_py())]).reshape(-1, HEADER)
                yield pa.RecordBatch.from_arrays([pa.array(heads[:, k]) for k in (0, 1, 3)], ["task", "block", "n"])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                body = content.as_py()
                for at, head in headers(body):
                    keys, lengths, ids = unpack(body, at, head)
                    ends = np.cumsum(lengths, dtype=np.int64)
                    packed = pa.LargeBinaryArray.from_buffers(
                        pa.large_binary(), len(keys), [None, pa.py_buffer(np.r_[0, 4 * ends]), pa.py_buffer(ids)])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(keys), head[0])), pa.array(np.full(len(keys), head[1])), keys,
                         pa.array(ends - lengths), pa.array(lengths, pa.int64()), packed.cast(pa.binary())],
                        ["task", "block", "key", "place", "n_tokens", "ids"])

    # One short row for each block of millions of ids.
    before = Window.orderBy("task", "block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = files.mapInArrow(sizes, "task long, block long, n long").select(
        "task", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    docs = files.mapInArrow(decode, "task long, block long, key long, place long, n_tokens long, ids binary")
    return docs.withColumn("ids", F.expr(value)).join(blocks, ["task", "block"]).select(
        "key", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids")


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place, number and checksum of every document's token ids, as read back from the written files."""
    path = new_output_dir(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), path,
                      os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_token_files(spark, path, "crc32(ids)").withColumnsRenamed({"key": "doc_id", "ids": "ids_crc32"})
