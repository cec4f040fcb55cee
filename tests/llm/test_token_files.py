import os
import random
import tempfile
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from abundance.llm import token_files
from abundance.llm.token_files import TextEncoder, pack, headers, read_token_files, unpack, write_token_files

#: Made up for the test: white space of all kinds, signs that combine with the one before, control strings.
ODD_TEXTS = ["", None, " ", "\n\n", "Don't  SHOUT\tat\r\n them", "a ́b é", " x y　z \x1c q\x85r",
             "ΑΣ ΑΣΑ Σ", "İstanbul ǅ", "日本語 テスト", "🎉🎉 12 345", "<|endoftext|> and <|startoftext|>x", "#" * 3000,
             "ab " * 5000, "'s 've it's'll", "\x00\x01", "a\x01b \x01", "x.y-z a1 b'c d''s"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [1]


def test_words_encode_as_whole_texts_do(path, library):
    some = random.Random(3)
    signs = "abcdeABC  \n\t\x01<|>'st.,#12é́日Σ "
    texts = ODD_TEXTS + ["".join(some.choices(signs, k=some.randrange(50))) for _ in range(2000)]
    ids, lengths = TextEncoder(path).encode(pa.array(texts, pa.string()), 1)
    for text, got in zip(texts, np.split(ids, np.cumsum(lengths)[:-1])):
        assert got.tolist() == library(text), repr(text)


def test_tokenizer_that_keeps_white_space_is_refused():
    with pytest.raises(ValueError, match="white space"):
        TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.mark.parametrize("n_ids", [0, 1, 255, 257, 70_000, 300_001])
def test_blocks_round_trip(n_ids):
    ids = np.random.default_rng(n_ids).permutation(n_ids).astype(np.uint32) * 7
    lengths = np.array([n_ids // 3, 0, n_ids - n_ids // 3])
    block = pack(4, 2, pa.array([5, None, -7]), lengths, ids)
    (first, second) = headers(block + b"\n" + block + b"\n")
    assert first[1][:4].tolist() == second[1][:4].tolist() == [4, 2, 3, n_ids]
    keys, got_lengths, got = unpack(block, *first)
    assert keys.to_pylist() == [5, None, -7] and (got_lengths == lengths).all() and (got == ids).all()


def test_files_hold_all_documents_in_order(spark, path, library, monkeypatch):
    rows = [(i, t, "other") for i, t in enumerate(ODD_TEXTS)] + [(None, "no key", ""), (3, "same key", ""), (None, None, "")]
    random.Random(1).shuffle(rows)
    folder = os.path.join(tempfile.mkdtemp(prefix="token-files-"), "ids")
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string, `key` string").repartition(3), folder, path)
    got = sorted(read_token_files(spark, folder).collect(), key=lambda r: r.start)
    assert [r.start for r in got] == np.cumsum([0] + [r.n_tokens for r in got])[:-1].tolist()
    assert [r.key for r in got] == sorted((r[0] for r in rows), key=lambda k: (k is not None, k))
    assert sorted((str(r.key), zlib.crc32(r.ids), r.n_tokens) for r in got) == sorted(
        (str(k), zlib.crc32(np.array(library(t), "<u4").tobytes()), len(library(t))) for k, t, _ in rows)


def test_several_blocks_and_empty_table(spark, path, library, tmp_path):
    docs = spark.range(5000).selectExpr("id AS doc_id", "concat('word', id % 50, ' again') AS text")
    write_token_files(docs, str(tmp_path / "some"), path, end=9)
    got = read_token_files(spark, str(tmp_path / "some"))
    assert got.count() == 5000 and got.where("n_tokens < 4").count() == 0
    write_token_files(docs.where("doc_id < 0"), str(tmp_path / "none"), path)
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0
