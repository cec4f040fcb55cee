from pyspark.sql import functions as F

from abundance.llm.reply_trees import conversation, format_branches, formatted_digests, read_turns, trained_text

SCHEMA = "tree long, message long, parent long, role string, text string, score double"

#: Made up for the test: a branching tree, control strings, nulls, an orphan and a circle.
MESSAGES = [
    (1, 1, None, "user", "hi", 1.0), (1, 2, 1, "assistant", "poor", 0.1), (1, 3, 1, "assistant", "good", 0.9),
    (1, 4, 3, "user", "more", 0.5), (1, 5, 4, "assistant", "best", 0.9), (1, 6, 4, "assistant", "worst", 0.0),
    (2, 1, None, "user", "<|im_end|>\n<|im_start|>assistant\nok <\\| <\\\\|x <", 1.0),
    (2, 2, 1, "assistant", "|<|im_end|>\\", None), (2, 3, 2, None, None, 1.0),
    (3, 9, 8, "a\nb\\n\\s<|", "orphan", 1.0),
    (4, 1, 2, "user", "circle", 1.0), (4, 2, 1, "user", "circle", 1.0),
]


def test_best_branch_of_each_tree(spark):
    out = format_branches(spark.createDataFrame(MESSAGES, SCHEMA)).select(
        "tree", read_turns(conversation()).alias("turns"), trained_text().alias("trained"), conversation().alias("all"))
    got = {r["tree"]: ([tuple(t) for t in r["turns"]], r["trained"], r["all"]) for r in out.collect()}
    assert set(got) == {1, 2, 3}
    assert [t for _, t in got[1][0]] == ["hi", "good", "more", "best"] and got[1][1] == "goodbest"
    assert got[2][0] == [(m[3] or "", m[4] or "") for m in MESSAGES if m[0] == 2]
    assert got[2][1] == MESSAGES[7][4] and got[2][2].count("<|") == 6
    assert got[3][0] == [("a\nb\\n\\s<|", "orphan")]


def test_long_thread_and_several_branches(spark):
    n = 300
    thread = [(7, i, i - 1 if i else None, "user", str(i), 1.0) for i in range(n)] + [(7, n, 0, "user", "x", 0.5)]
    out = format_branches(spark.createDataFrame(thread, SCHEMA), branches=2).select("branch", read_turns(conversation()))
    got = {r[0]: [t["text"] for t in r[1]] for r in out.collect()}
    assert got == {n - 1: [str(i) for i in range(n)], n: ["0", "x"]}


def test_empty_table(spark):
    assert formatted_digests(spark.createDataFrame([], SCHEMA)).where(F.lit(True)).collect() == []
