import math
import random
import re
from collections import Counter

import pytest

from abundance.llm import ranked_search as module
from abundance.llm.ranked_search import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def brute_force(docs, items):
    """Plain loops over all items and documents."""
    held = [(d, Counter(terms(t))) for d, t in docs if d is not None]
    n_docs, n_terms = sum(1 for _, c in held if c), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in {(i, t) for i, t in items}:
        scored = []
        for doc, counts in held:
            m = 100 - 25 + (25 * counts.total() * n_docs) // max(1, n_terms)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * ((1_000_000_000 * counts[t]) // (1000 * counts[t] + 12 * m)) for t in terms(text) if counts[t])
            if score > 0:
                scored.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:20], 1)]
    return sorted(out, key=str)


def corpus(n, seed):
    """Words drawn unevenly, so that some are in most documents and others in one."""
    some = random.Random(seed)
    words = [f"w{i}" for i in range(600)]
    weights = [1 / (i + 1) for i in range(600)]
    return [" ".join(some.choices(words, weights, k=some.randrange(1, 60))) for _ in range(n)]


@pytest.mark.parametrize("bundle,chars", [(256, 1 << 26), (3, 1500)])
def test_equals_brute_force(spark, monkeypatch, bundle, chars):
    monkeypatch.setattr(module, "ITEMS_IN_BUNDLE", bundle)
    monkeypatch.setattr(module, "ITEM_CHARS", chars)
    docs = list(enumerate(corpus(500, 1)))
    docs += [(500, None), (501, ""), (502, "..."), (None, "w1 w2 w599"), (503, "W1-w2, Ünï É9 日本 w3_w4"), (504, docs[3][1]),
             (505, docs[3][1]), (506, "w500 " * 30_000)]
    items = list(enumerate(corpus(20, 2))) + [(30, docs[3][1]), (31, None), (32, "É9 ünï 日本"), (33, "nowhere"), (34, "w0 w0 W0"),
                                              (35, "w500"), (30, "w7 w8"), (30, "w7 w8")]
    got = ranked_search(spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, block int").repartition(4),
                        spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, got.collect()), key=str) == brute_force(docs, items)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame(
        [(1, "a b")], "item_id long, text string")
    assert ranked_search(docs.limit(0), items).count() == 0
    assert ranked_search(docs, items.limit(0)).count() == 0
    assert ranked_search(docs, items).count() == 1
