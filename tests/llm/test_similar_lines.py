import random

import numpy as np
import pyarrow as pa

from abundance.llm.similar_lines import Lines, pair_keys, pair_ranks, remove_repeated_lines, without_repeated_lines

LINE = "subscribe to our weekly newsletter for the latest stories about gardens rivers mountains and towns"


def test_one_occurrence_of_each_group_stays(spark):
    docs = spark.createDataFrame([
        (1, f"first text here\n{LINE}\nends"),
        (2, f"second thing\n{LINE.upper()}!\n***"),
        (3, f"{LINE.replace('towns', 'cities')}\nsomething of its own"),
        (4, "first words that no other text has\n\nfirst words that no other text has"),
    ], "doc_id long, text string")
    texts = {r.doc_id: r.text for r in remove_repeated_lines(docs).collect()}
    assert texts[1] == f"first text here\n{LINE}\nends"
    assert texts[2] == "second thing\n***"
    assert texts[3] == "something of its own"
    assert texts[4] == "first words that no other text has\n"


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, LINE), (1, None), (2, ""), (3, LINE), (3, LINE), (4, "---\n---")],
                                 "doc_id long, text string")
    rows = sorted((r.doc_id or 0, r.text) for r in remove_repeated_lines(docs).where("doc_id IS NULL OR doc_id != 1").collect())
    assert rows == [(0, LINE), (2, ""), (3, ""), (3, ""), (4, "---\n---")]
    assert sorted(r.doc_id or 0 for r in without_repeated_lines(docs).collect()) == [0, 1, 2, 4]
    assert remove_repeated_lines(docs.limit(0)).count() == 0


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        at = rng.randrange(len(words))
        words[at:at + 1] = rng.choice([["changed"], [], [words[at], "inserted"]])
    return words


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_all_near_copies_up_to_the_limit_are_found(spark):
    rng = random.Random(3)
    docs, expected = [], {}
    for i in range(400):
        n = rng.choice([3, 4, 5, 9, 10, 14, 15, 20, 31, 60])
        few = i % 4 == 0  # lines that repeat the same words
        line = [f"w{i}" + rng.choice("ab") if few else "".join(rng.choices("abcdefgh", k=rng.randint(3, 9))) for _ in range(n)]
        near = edited(rng, line, rng.randint(1, n // 5 + 1))
        docs += [(2 * i, " ".join(line)), (2 * i + 1, " ".join(near))]
        expected[2 * i + 1] = int(5 * distance(line, near) <= max(len(line), len(near)))
    assert 100 < sum(expected.values()) < 350
    found = remove_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: r.removed_lines for r in found if r.doc_id % 2} == expected


def test_a_fifth_of_the_words_may_differ(spark):
    docs = spark.createDataFrame([(1, "gardens rivers mountains and towns"), (2, "gardens rivers mountains or towns")],
                                 "doc_id long, text string")
    assert {r.doc_id: r.removed_lines for r in remove_repeated_lines(docs).collect()} == {1: 0, 2: 1}


def test_lines_meet_at_rare_pairs(spark):
    rng = random.Random(5)
    # Made-up lines: ten long words that all lines have, and short ones that few have.
    common = [f"commonlongword{i}" for i in range(10)]
    lines = [" ".join(common + [f"{rng.randrange(16 ** 4):04x}" for _ in range(15)]) for _ in range(300)]
    ranks = pair_ranks(spark.createDataFrame([(t,) for t in lines], "text string"), "text")
    keys, _ = pair_keys(Lines(pa.array(lines)), ranks)
    _, met = np.unique(keys, return_counts=True)
    assert met.max() < 10
