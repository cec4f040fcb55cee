import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from abundance.llm import hard_negatives as module
from abundance.llm.hard_negatives import Block, TreeScores, hard_negatives, spanning_tree


def brute_force(rows, is_anchor):
    """Plain loops over all pairs."""
    sound = {}
    for key, label, vector in rows:
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            sound.setdefault(key, (label, [math.floor(256 * x) for x in vector]))
    out = []
    for a, (label, vector) in sound.items():
        if not is_anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), k, lab) for k, (lab, v) in sound.items() if k != a)
        for ps, p, _ in [s for s in scored if s[2] == label][:5]:
            below = [s for s in scored if s[2] != label and 80 * -ps <= 100 * -s[0] <= 100 * -ps]
            out += [(a, p, rank, n, -ps, -ns) for rank, (ns, n, _) in enumerate(below[:5], 1)]
    return sorted(out)


def vectors(n, seed, width=6):
    """Loose clusters, with exact copies among them."""
    some = np.random.default_rng(seed)
    centres = some.normal(size=(5, width))
    rows = centres[some.integers(0, 5, n)] + some.normal(scale=0.4, size=(n, width))
    rows[n // 2:n // 2 + 20] = rows[0]
    return [[float(np.float32(x)) for x in row] for row in rows]


@pytest.mark.parametrize("part_rows,tree_anchors", [(4096, 1024), (70, 11)])
def test_equals_brute_force(spark, monkeypatch, part_rows, tree_anchors):
    monkeypatch.setattr(module, "PART_ROWS", part_rows)
    monkeypatch.setattr(module, "TREE_ANCHORS", tree_anchors)
    some = random.Random(2)
    rows = [(i, some.randrange(3), v) for i, v in enumerate(vectors(400, 1))]
    rows += [(500, None, rows[0][2]), (510, 1, None), (520, 1, [1.0, None]), (530, 1, [math.nan] * 6),
             (540, 1, [math.inf] * 6), (550, 1, []), (560, 2, [1.0, 2.0]), (570, 7, rows[3][2]), (580, 0, [0.0] * 6)]
    df = spark.createDataFrame([(*r, "other") for r in rows], "vec_id long, label int, embedding array<float>, part string")
    got = sorted(tuple(r) for r in hard_negatives(df.repartition(3), F.col("vec_id") % 10 == 0).collect())
    assert got == brute_force(rows, lambda k: k % 10 == 0) and got


def test_repeated_rows_and_empty_table(spark):
    rows = [(i, i % 2, v) for i, v in enumerate(vectors(60, 4))]
    schema = "vec_id long, label int, embedding array<float>"
    once, twice = (sorted(map(tuple, hard_negatives(spark.createDataFrame(r, schema), F.col("vec_id") < 5).collect()))
                   for r in (rows, rows * 2))
    assert once == twice == brute_force(rows, lambda k: k < 5)
    assert hard_negatives(spark.createDataFrame([], schema), F.lit(True)).count() == 0
    assert hard_negatives(spark.createDataFrame(rows, schema), F.lit(False)).count() == 0


def test_bounds_hold_and_rule_candidates_out():
    some = np.random.default_rng(7)
    centres = some.normal(size=(4, 8)) * 300
    rows = np.floor(np.repeat(centres, 50, axis=0) + some.normal(size=(200, 8))).astype(np.int64)
    block = Block(np.arange(200), np.zeros(200, np.int64), rows)
    order, parent, distance = spanning_tree(rows)
    assert sorted(order) == list(range(200)) and (distance[order[1:]] > 0).any()
    scores, settled = TreeScores(block, block, parent, distance), []
    for anchor in order:
        low, high = scores.enter(int(anchor))
        exact = rows @ rows[anchor]
        assert (low <= exact).all() and (exact <= high).all()
        top = exact.max()
        settled.append((high < 0.8 * top).mean())
        scores.score(int(anchor), np.flatnonzero(high >= 0.8 * top), low, high)
    assert np.mean(settled) > 0.5


def test_copies_of_trees_stay_out_of_the_driver(spark):
    parts, trees = spark.range(150).withColumnRenamed("id", "part"), spark.range(3).withColumnRenamed("id", "tree")
    met = module._meetings(parts, trees)
    assert sorted(map(tuple, met.collect())) == [(p, t) for p in range(150) for t in range(3)]
    assert "Broadcast" not in met._jdf.queryExecution().executedPlan().toString()
