import math
import random
import re

from pyspark.sql import functions as F

from abundance.llm.quality_rules import binomial_tail, certified_cutoffs, filter_quality_documents, judge, text_statistics

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(text):
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))


def test_statistics_equal_brute_force(spark):
    rng = random.Random(5)
    texts = [None, "", " \n\t ", "a", "a a a a", "é #1\x0bb\n\né #1\x0bb\n", "x y \U0001F600 <b>", "a b c a b c a b"]
    texts += ["".join(rng.choice(["a ", "b ", "c\n", "d* ", " \n"]) for _ in range(rng.randrange(60))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").withColumn("n_words", F.lit("clash"))
    found = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
             for r in text_statistics(docs).collect()}
    assert found == {i: brute_force(t) for i, t in enumerate(texts)}


def test_binomial_tail_is_exact(spark):
    cases = [(0, 1), (0, 200), (3, 200), (10, 900), (50, 50)]
    tails = spark.createDataFrame(cases, "k long, n long").select("k", "n", binomial_tail(F.col("k"), F.col("n"), 0.02).alias("p"))
    for k, n, p in tails.collect():
        exact = sum(math.comb(n, i) * 0.02**i * 0.98**(n - i) for i in range(k + 1))
        assert math.isclose(p, exact, rel_tol=1e-9)


def _document(rng, symbols):
    return " ".join(f"w{rng.randrange(10**6)}" + "#" * (i < symbols) for i in range(60))


def test_cutoffs_need_enough_labels(spark):
    """Symbols mark bad documents in both languages, but only one has labels enough to prove a cutoff."""
    rng = random.Random(1)
    rows = [(i, _document(rng, 50 if i % 4 == 0 else 0), "en" if i < 800 else "fr", int(i % 4 > 0)) for i in range(840)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    labels = docs.select("doc_id", "quality")
    verdicts = {r["_key"]: r.kept for r in judge(docs, labels).collect()}
    assert verdicts == {i: lang == "fr" or good == 1 for i, _, lang, good in rows}


def test_odd_rows_of_documents_and_labels(spark):
    rng = random.Random(2)
    text = _document(rng, 0)
    docs = spark.createDataFrame([(None, text, None), (1, text, "en"), (1, text, "en"), (2, None, "en"), (3, "short", None)],
                                 "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(1, 1), (1, 0), (None, 1), (2, None), (9, 0)], "doc_id long, quality int")
    kept = filter_quality_documents(docs, labels)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 1]
    assert filter_quality_documents(docs.limit(0), labels.limit(0)).count() == 0


def test_a_cutoff_without_gain_is_not_applied(spark):
    rows = spark.range(1000).selectExpr(
        "'en' AS lang", "1 AS quality", "100L AS n_words", "IF(id < 5, 90L, 0L) AS n_symbols",
        "0L AS n_repeat_words", "0L AS n_dup_lines")
    cutoffs = certified_cutoffs(rows, "lang", "quality").first().asDict()
    assert cutoffs.pop("stratum") == "en" and set(cutoffs.values()) == {None}
