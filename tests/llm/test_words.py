import pyarrow as pa

from abundance.llm import words
from abundance.llm.words import windows, word_hashes


def test_same_words_have_same_hashes(monkeypatch):
    monkeypatch.setattr(words, "BLOCK", 7)  # texts then span many blocks
    texts = ["the cat  sat\n", None, "", "sat the", "THE averyveryverylongword cat", "été cat", "cat"]
    hashes, counts = word_hashes(pa.array(texts))
    expected = [w for t in texts for w in (t or "").split()]
    assert counts.tolist() == [0, 3, 3, 3, 5, 8, 10, 11]
    assert len(set(hashes.tolist())) == len(set(expected))
    by_word = dict(zip(expected, hashes.tolist()))
    assert [by_word[w] for w in expected] == hashes.tolist()
    low, _ = word_hashes(pa.array(texts), lower=True)
    assert low[5] == low[0] and low[0] == hashes[0]


def test_slices_of_arrays_are_independent():
    texts = pa.array(["a b", "c", "a b c"])
    assert word_hashes(texts.slice(2))[0].tolist()[:2] == word_hashes(texts.slice(0, 1))[0].tolist()


def test_windows_stay_inside_a_text():
    hashes, counts = word_hashes(pa.array(["a b c d e", "a b", "", "b c d e"]))
    runs, offsets = windows(hashes, counts, 4)
    assert offsets.tolist() == [0, 2, 3, 3, 4]
    assert runs[1] == runs[3] and len(set(runs.tolist())) == 3
