"""Byte-level BPE: texts to token ids and back.

A text is cut by the split pattern that goes with the rank files (contractions,
then runs of letters, numbers, or other signs, each with one leading space,
then white space).  Each distinct piece is encoded once.  A piece that is a
token stays whole.  In the others, the neighbouring pair with the smallest
rank, the leftmost of equals, is merged until no pair has a rank.

A segment tree over a piece's byte positions holds that minimum: its leaves are
the ranks of the pairs that begin at each live position.  A merge changes three
leaves, so it costs a logarithmic number of updates even in a very long piece.
Pieces of similar length are encoded side by side in one array.

Token ids travel as little-endian unsigned 32-bit integers in a binary column.
Null and empty texts have no tokens.
"""

from __future__ import annotations

import base64
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from abundance.llm.tables import read_table, ship
from abundance.llm.words import hash_runs, slices, text_bytes

NONE = np.int64(1) << 62
LETTER, NUMBER, OTHER, BLANK = range(4)
#: White space as the split pattern has it.
WHITE_SPACE = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
CACHED_PIECES = 400_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks, which are also their ids, from a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=1)
def _character_kinds() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
    table[WHITE_SPACE] = BLANK
    return table


def split_pieces(body: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Byte positions at which the pieces of all texts begin.

    ``body`` has the UTF-8 bytes of the texts, which begin at ``starts``.
    """
    chars = np.frombuffer(body.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    at = np.flatnonzero((body & 0xC0) != 0x80)
    if len(at) != len(chars):
        raise ValueError("a text is not valid UTF-8")
    kind = _character_kinds()[chars]
    first = np.zeros(len(chars) + 1, bool)
    first[np.searchsorted(at, starts)] = True  # the last of them is the end of all texts
    blank = kind == BLANK
    run = first[:-1] | np.r_[True, kind[1:] != kind[:-1]]
    # The last blank before something else goes with it if it is a space, else stands alone.
    last_blank = np.r_[blank[:-1] & ~blank[1:], False] & ~first[1:]
    space = last_blank & (chars == 0x20)
    begins = run | last_blank
    begins[1:] &= ~space[:-1]
    begins[1:] |= (last_blank & ~space)[:-1]
    # Contractions cut the letters that follow an apostrophe.
    quote = np.flatnonzero((chars == 0x27) & begins)
    padded = np.r_[chars, np.zeros(2, np.uint32)]
    inside = np.r_[~first, False, False]
    one, two = padded[quote + 1], padded[quote + 2]
    short = np.isin(one, [ord(c) for c in "stmd"]) & inside[quote + 1]
    long = np.zeros(len(quote), bool)
    for a, b in ("re", "ve", "ll"):
        long |= (one == ord(a)) & (two == ord(b)) & inside[quote + 1] & inside[quote + 2]
    found = short | long
    quote, end = quote[found], quote[found] + np.where(long[found], 3, 2)
    begins[quote + 1] = False
    begins[end[end < len(chars)]] = True
    return at[begins]


class Encoder:
    """Encodes pieces by a table of ranks."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.keys = np.array(sorted(pairs) or [-1], np.int64)
        self.merged = np.array([pairs.get(k, 0) for k in self.keys.tolist()], np.int64)
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.known: dict[int, bytes] = {}

    def _pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of tokens; NONE without one, or where a side is missing (-1)."""
        key = left << 32 | right
        i = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[i] == key) & (left >= 0) & (right >= 0), self.merged[i], NONE)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Packed token ids of pieces that aren't tokens themselves."""
        out: list[bytes] = [b""] * len(pieces)
        by_width: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            by_width.setdefault(1 << max(1, (len(piece) - 1).bit_length()), []).append(i)
        for width, members in by_width.items():
            step = max(1, (1 << 19) // width)
            for k in range(0, len(members), step):
                some = members[k:k + step]
                for i, ids in zip(some, self._merge_side_by_side([pieces[i] for i in some], width)):
                    out[i] = ids
        return out

    def _merge_side_by_side(self, pieces: list[bytes], width: int) -> list[bytes]:
        m = len(pieces)
        lengths = np.array([len(p) for p in pieces])
        column = np.arange(width + 1)
        token = np.full((m, width + 1), -1, np.int64)
        token[column < lengths[:, None]] = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.tile(column + 1, (m, 1))
        before = np.tile(column - 1, (m, 1))
        tree = np.full((m, 2 * width), NONE, np.int64)

        def leaf(rank: np.ndarray, at: np.ndarray) -> np.ndarray:
            return np.where(rank < NONE, rank * width + at, NONE)

        tree[:, width:] = leaf(self._pair(token[:, :-1], token[:, 1:]), column[:-1])
        for node in range(width - 1, 0, -1):
            np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1], out=tree[:, node])
        live = np.flatnonzero(tree[:, 1] < NONE)
        while len(live):
            rank, at = np.divmod(tree[live, 1], width)
            gone = after[live, at]
            then = after[live, gone]
            after[live, at], before[live, np.minimum(then, width)] = then, at
            token[live, at], token[live, gone] = rank, -1
            prior = before[live, at]
            tree[live, width + gone] = NONE
            tree[live, width + at] = leaf(self._pair(rank, token[live, np.minimum(then, width)]), at)
            has = prior >= 0
            rows, left = live[has], prior[has]
            tree[rows, width + left] = leaf(self._pair(token[rows, left], rank[has]), left)
            for r, changed in ((live, gone), (live, at), (rows, left)):
                node = (changed + width) >> 1
                while len(node) and node[0]:
                    tree[r, node] = np.minimum(tree[r, 2 * node], tree[r, 2 * node + 1])
                    node >>= 1
            live = live[tree[live, 1] < NONE]
        kept = token >= 0
        packed = token[kept].astype("<u4").tobytes()
        ends = np.cumsum(kept.sum(axis=1)) * 4
        return [packed[a:b] for a, b in zip(np.r_[0, ends[:-1]].tolist(), ends.tolist())]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Packed token ids of each text."""
        body, starts = text_bytes(texts)
        if not len(body):
            return pa.array([b""] * len(texts), pa.binary())
        begins = split_pieces(body, starts)
        distinct, first, which = np.unique(hash_runs(body, begins), return_index=True, return_inverse=True)
        known, keys = self.known, distinct.tolist()
        if len(known) > CACHED_PIECES:
            known.clear()
        new = [i for i, key in enumerate(keys) if key not in known]
        ends = np.r_[begins[1:], len(body)]
        raw = body.tobytes()
        unmerged: list[tuple[int, bytes]] = []
        for i, a, b in zip(new, begins[first[new]].tolist(), ends[first[new]].tolist()):
            whole = self.ranks.get(raw[a:b])
            if whole is None:
                unmerged.append((keys[i], raw[a:b]))
            else:
                known[keys[i]] = whole.to_bytes(4, "little")
        known.update(zip([k for k, _ in unmerged], self.merge([p for _, p in unmerged])))
        tokens = [known[k] for k in keys]
        flat = np.frombuffer(b"".join(tokens), "<u4")
        ids, ends = gather(flat, np.array([len(t) // 4 for t in tokens]), which)
        per_text = np.r_[0, ends][np.searchsorted(begins, starts)]
        return packed_binary(ids, per_text * 4)


def gather(flat: np.ndarray, lengths: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of ``flat`` (of the given lengths) in the order ``which``, and where each ends."""
    begins = np.cumsum(lengths) - lengths
    chosen = lengths[which]
    ends = np.cumsum(chosen)
    index = np.repeat(begins[which] - (ends - chosen), chosen)
    index += np.arange(len(index))
    return flat[index], ends


def packed_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [
        None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def _as_batch(batch: pa.RecordBatch, old: str, new: str, values: pa.Array, at: int) -> pa.RecordBatch:
    """The rows of ``batch`` from ``at`` on, with column ``old`` replaced by ``new``."""
    columns = [values if n == old else c.slice(at, len(values)) for n, c in zip(batch.schema.names, batch.columns)]
    return pa.RecordBatch.from_arrays(columns, [new if n == old else n for n in batch.schema.names])


@lru_cache(maxsize=2)
def _encoder(ranks: tuple[tuple[bytes, int], ...]) -> Encoder:
    """One encoder for all tasks of a worker, with the pieces that it knows."""
    return Encoder(dict(ranks))


def encode(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", tokens: str = "tokens") -> DataFrame:
    """``docs`` with its column ``text`` replaced by the packed ids ``tokens``."""
    ship(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tuple(shared.value.items()))
        for batch in batches:
            at = 0
            for texts in slices(batch.column(text)):
                yield _as_batch(batch, text, tokens, encoder.encode(texts), at)
                at += len(texts)

    others = [c for c in docs.columns if c not in (text, tokens)]
    rows = docs.select(*others, F.coalesce(F.col(text).cast("string"), F.lit("")).alias(text))
    return rows.mapInArrow(run, rows.select(*others, F.lit(b"").alias(tokens)).schema)


def decode(encoded: DataFrame, ranks: dict[bytes, int], tokens: str = "tokens", data: str = "bytes") -> DataFrame:
    """``encoded`` with a further column ``data``: the bytes that ``tokens`` stand for."""
    ship(encoded.sparkSession)
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = sorted(shared.value.items(), key=lambda item: item[1])
        lengths = np.zeros(order[-1][1] + 1, np.int64)
        lengths[[rank for _, rank in order]] = [len(token) for token, _ in order]
        flat = np.frombuffer(b"".join(token for token, _ in order), np.uint8)
        for batch in batches:
            at = 0
            for packed in slices(batch.column(tokens)):
                body, starts = text_bytes(packed)
                values, ends = gather(flat, lengths, np.frombuffer(body.tobytes(), "<u4"))
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(at, len(packed)) for c in batch.columns),
                     packed_binary(values, np.r_[0, ends][starts // 4])], [*batch.schema.names, data])
                at += len(packed)

    return encoded.mapInArrow(run, encoded.withColumn(data, F.lit(b"")).schema)


def encode_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """``docs`` with its text replaced by ``tokens``."""
    return encode(docs, read_ranks(rank_file))


def document_tokens(spark: SparkSession, folder: str, rank_file: str | None = None) -> DataFrame:
    """Token count of each document, and digests of its ids and of the bytes decoded from them."""
    ranks = read_ranks(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = encode(read_table(spark, folder, "documents").select("doc_id", "text"), ranks)
    return decode(encoded, ranks).select(
        "doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"))
