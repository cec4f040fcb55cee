import random

from abundance.llm.benchmark_leaks import find_leaks, without_leaks


def sentence(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=4)) for _ in range(n)).capitalize() + "."


def tables(spark):
    """Items with a question and an answer, and documents of which some hold one."""
    rng = random.Random(5)
    items = [(i, f"{sentence(rng, rng.randint(8, 30))} {sentence(rng, 8)}") for i in range(60)]
    docs, expected = [], set()
    for i in range(120):
        text = sentence(rng, rng.randint(0, 400))
        if i % 3 == 0:
            item = rng.choice(items)
            text = f"{text}\n{item[1].upper()} {sentence(rng, rng.randint(0, 400))}"
            expected.add((i, item[0]))
        elif i % 3 == 1:  # only the question, or too little of it
            text += " " + " ".join(rng.choice(items)[1].split()[:7])
        docs.append((i, text, "x"))
    return (spark.createDataFrame(docs, "doc_id long, text string, overlap string"),
            spark.createDataFrame(items, "item_id long, text string"), expected)


def test_whole_items_are_found_and_nothing_else(spark):
    docs, items, expected = tables(spark)
    found = find_leaks(docs, items)
    assert {(r._key, r.item_id) for r in found.where("overlap = 1").collect()} == expected
    assert {(r._key, r.item_id) for r in found.collect()} == expected
    kept = without_leaks(docs, items)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(120)) - {d for d, _ in expected}


def test_odd_rows(spark):
    item = "One two three four five six seven eight? Nine ten eleven twelve thirteen."
    docs = spark.createDataFrame([(None, item), (1, None), (2, ""), (3, item), (3, item), (4, "word " * 5000)],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (1, item), (2, item), (3, None), (None, item), (4, ""), (5, "short")],
                                  "item_id long, text string")
    found = sorted((r._key or 0, r.item_id) for r in find_leaks(docs, items).collect())
    assert found == [(0, 1), (0, 2), (3, 1), (3, 2)]
    assert find_leaks(docs, items.limit(0)).count() == 0
    assert find_leaks(docs.limit(0), items).count() == 0
    assert sorted(r.doc_id for r in without_leaks(docs, items).collect()) == [1, 2, 4]


def test_short_items_need_their_whole_word_sequence(spark):
    items = spark.createDataFrame([(1, "Capital of France? Paris."), (2, "Two plus two? Four.")], "item_id long, text string")
    docs = spark.createDataFrame([
        (1, "Some words before it. Capital of France? Paris. Some words after it."),
        (2, "Paris is the capital of France, and two plus three is not four."),
        (3, "two plus two? four."),
    ], "doc_id long, text string")
    assert {(r._key, r.item_id, r.overlap) for r in find_leaks(docs, items).collect()} == {(1, 1, 1.0), (3, 2, 1.0)}
