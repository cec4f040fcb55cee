import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from abundance.llm.byte_pairs import Encoder, decode, encode, read_ranks

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Made up for the test: white space at every place, contractions, long runs, several scripts.
ODD_TEXTS = [
    "", None, " ", "\n", "  a", "a  ", "a \n b", "a\n b", "a \n\n  b\t", "don't we'll they've 'store ''s 's's it's'll",
    " 's 'S 'r 'v 've' 'lx 'l", "x y  z　 ", "a\x1cb \x85 c", "½ ²3 Ⅷ १२", "日本語 テスト。", "👩‍👩‍👧 🎉🎉",
    "éa", "#" * 3000, " " * 500 + "x", "\n" * 70, "ab" * 2000, "<|endoftext|> <|im_end|>", "snake_case 12ab3", "'", "a'",
    "aaaaaaaaaaaaaaaaaaaaa", "The quick brown fox; jumps! 3.14159", "\x00\x01 \x7f",
]


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def ids(packed):
    return np.frombuffer(packed, "<u4").tolist()


def test_equals_tiktoken(ranks, library):
    some = random.Random(5)
    signs = "abcdefghij ABC '''stmdrevl \n\t..,#12é日  "
    texts = ODD_TEXTS + ["".join(some.choices(signs, k=some.randrange(60))) for _ in range(3000)]
    packed = Encoder(ranks).encode(pa.array(texts, pa.string())).to_pylist()
    for text, got in zip(texts, packed):
        assert ids(got) == library.encode_ordinary(text or ""), repr(text)


def test_round_trip_keeps_rows_and_columns(spark, ranks):
    rows = [(i, t, "kept") for i, t in enumerate(ODD_TEXTS)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, bytes string").withColumnRenamed("bytes", "source")
    out = decode(encode(docs, ranks), ranks).collect()
    assert sorted(r["doc_id"] for r in out) == sorted(r[0] for r in rows)
    assert all(bytes(r["bytes"]).decode() == (ODD_TEXTS[r["doc_id"]] or "") and r["source"] == "kept" for r in out)


def test_empty_table(spark, ranks):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert decode(encode(docs, ranks), ranks).collect() == []
