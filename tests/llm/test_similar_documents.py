import random

import numpy as np
import pytest

from abundance.llm.similar_documents import index_keys, one_of_each_group, similar_groups


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def brute_force(rows):
    """Smallest key reachable from each key by links of 85 percent."""
    sets = {k: shingles(t) for k, t in rows}
    group = {k: k for k in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                x, y = sets[a], sets[b]
                if x and y and 100 * len(x & y) >= 85 * len(x | y) and group[a] < group[b]:
                    group[b], changed = group[a], True
    return {(k, len(s), group[k]) for k, s in sets.items()}


def copies(rng):
    """Texts of many lengths with exact copies, near ones and a passage that many share."""
    vocabulary = [f"w{i}" for i in range(300)]
    common = rng.choices(vocabulary, k=40)
    rows = []
    while len(rows) < 150:
        words = rng.choices(vocabulary, k=rng.choice([1, 3, 5, 20, 80, 300, 1500]))
        if rng.random() < 0.3:
            words = common + words
        for _ in range(rng.choice([1, 1, 2, 6])):
            rows.append((len(rows), " ".join(words)))
            words = list(words)
            for _ in range(rng.randint(0, 1 + len(words) // 60)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
    return rows


def test_groups_equal_brute_force(spark):
    rows = copies(random.Random(3)) + [(1000, None), (1001, " \n"), (1002, "")]
    docs = spark.createDataFrame([(k, t, 0) for k, t in rows], "doc_id long, text string, n int")
    expected = brute_force(rows)
    assert {(r.key, r.n, r.group) for r in similar_groups(docs).collect()} == expected
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns
    left = [r.doc_id for r in kept.collect()]
    assert len(left) == len(set(left)) and {0, 1000, 1001, 1002} <= set(left) <= {g for _, _, g in expected}


def test_odd_rows(spark):
    text = "one two three four five six"
    docs = spark.createDataFrame([(None, text), (5, text), (5, text), (7, "other words here"), (7, text), (None, "alone"),
                                  (8, None), (8, None)], "doc_id long, text string")
    kept = sorted((r.doc_id or 0, r.text or "") for r in one_of_each_group(docs).collect())
    assert kept == [(0, "alone"), (5, text), (7, "other words here"), (8, "")]
    assert one_of_each_group(docs.limit(0)).count() == 0


@pytest.mark.parametrize("threshold", [80, 85])
def test_barely_similar_long_sets_share_a_key(threshold):
    rng = np.random.default_rng(threshold)
    for _ in range(300):
        a = int(rng.integers(900, 5000))
        b = int(rng.integers(-(-threshold * a // 100), a * 100 // threshold + 1))
        common = -(-threshold * (a + b) // (100 + threshold))
        if common > min(a, b):
            continue
        values = rng.integers(0, 1 << 50, a + b - common, dtype=np.uint64)
        x, y = np.sort(values[:a]), np.sort(np.r_[values[:common], values[a:]])
        assert len(np.intersect1d(index_keys(x, a, threshold), index_keys(y, b, threshold)))
