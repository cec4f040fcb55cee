"""Quality rules whose cutoffs carry a guarantee on false rejections.

Every document gets plain text statistics.  A fixed base rule rejects short
and repetitive texts.  Further rules compare a ratio with a cutoff that is
chosen for each stratum (here: language) from labelled documents:

1. Each rule has a fixed ladder of cutoffs, from lenient to strict.
2. For each step, the good labelled documents that it would reject are
   counted.  The exact binomial tail gives the p-value of "the step rejects
   more than ``max_false_rejection`` of the good documents".
3. A step is certified when it and all more lenient steps have a p-value of at
   most ``error / (strata * rules)``.  Steps are tested in a fixed order, so
   only strata and rules need Bonferroni's correction.
4. Of the certified steps, the one that separates bad from good labelled
   documents best is used; of equals, the most lenient.

With probability ``1 - error``, no rule rejects more than
``max_false_rejection`` of the good documents of any stratum.  A stratum with
too few labels to certify anything keeps all that passes the base rule.

Null and empty texts have no words and fail the base rule.  Documents without
a stratum form one of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from abundance.llm.tables import BLANKS, keep_rows, read_table, row_identity, stored

SYMBOLS = "[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

#: Ratios that grow as text gets worse, each with its ladder of cutoffs, lenient first.
RULES: dict[str, tuple[float, ...]] = {
    "symbols_per_word": (3.0, 2.0, 1.5, 1.0, 0.8, 0.6, 0.5, 0.4, 0.3, 0.2, 0.1),
    "repeated_share": (0.45, 0.4, 0.35, 0.3, 0.25, 0.2, 0.15, 0.1),
    "duplicate_lines_per_100_words": (10.0, 5.0, 3.0, 2.0, 1.0),
}


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text, with five counts for each row.

    ``n_words``; ``word_chars``: code points in words; ``n_symbols``;
    ``n_dup_lines``: lines with a word that equal an earlier line;
    ``n_repeat_words``: words inside a window of three that occurs again in the
    text.  Columns of these names in ``docs`` are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    others = [F.col(c) for c in docs.columns if c != text and c not in _COUNTS]
    split = docs.select(
        *others,
        F.array_remove(F.split(body, BLANKS), "").alias("_words"),
        F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("_lines"),
        (F.length(body) - F.length(F.regexp_replace(body, SYMBOLS, ""))).cast("long").alias("n_symbols"),
    )
    words = F.col("_words")
    counted = split.select(
        *others,
        "n_symbols",
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.slice(
            F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))),
            1, F.greatest(F.size(words) - 2, F.lit(0)),
        ).alias("_windows"),
    )
    windows = F.col("_windows")
    # Most texts repeat nothing; only the others are sorted to find what they repeat.
    ordered = counted.withColumn(
        "_windows",
        F.when(
            F.size(F.array_distinct(windows)) < F.size(windows),
            F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
    )
    found_again = ordered.withColumn("_windows", F.sort_array(F.transform(
        F.filter(windows, lambda x, j: (x["h"] == F.get(windows, j + 1)["h"])
                 | (x["h"] == F.get(windows, j - 1)["h"])),
        lambda x: x["i"],
    )))
    covered = F.aggregate(
        F.transform(windows, lambda i, j: F.least(F.lit(3), F.coalesce(F.get(windows, j + 1) - i, F.lit(3)))),
        F.lit(0), lambda a, b: a + b,
    )
    return found_again.select(*others, *[F.col(c) for c in _COUNTS[:-1]],
                              F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def rule_ratios() -> dict[str, Column]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "symbols_per_word": F.col("n_symbols") / words,
        "repeated_share": F.col("n_repeat_words") / words,
        "duplicate_lines_per_100_words": 100 * F.col("n_dup_lines") / words,
    }


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), summed in logarithms."""
    first = n * F.log(F.lit(1 - p))
    odds = F.log(F.lit(p / (1 - p)))

    def add(state: Column, i: Column) -> Column:
        term = state["term"] + F.log((n - i + 1) / i) + odds
        high, low = F.greatest(state["total"], term), F.least(state["total"], term)
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("total"))

    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>"))
    start = F.struct(first.alias("term"), first.alias("total"))
    return F.aggregate(steps, start, add, lambda s: F.exp(s["total"]))


def certified_cutoffs(labelled: DataFrame, stratum: str, good: str,
                      max_false_rejection: float = 0.02, error: float = 0.05) -> DataFrame:
    """One row (stratum, a column for each rule) with the cutoffs to apply.

    ``labelled``: statistics of labelled documents that pass the base rule,
    with ``good`` 1 or 0.  A rule without a certified cutoff is null.
    """
    steps = F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.lit(i).alias("step"), F.lit(cut).alias("cutoff"),
                 (rule_ratios()[rule] > cut).alias("rejected"))
        for rule, ladder in RULES.items() for i, cut in enumerate(ladder)])
    counts = (
        labelled.where(F.col(good).isNotNull())
        .select(F.col(stratum).alias("stratum"), F.col(good).alias("good"), F.explode(steps).alias("s"))
        .groupBy("stratum", "s.rule", "s.step", "s.cutoff")
        .agg(F.count_if(F.col("good") == 1).alias("n_good"),
             F.count_if((F.col("good") == 1) & F.col("s.rejected")).alias("good_rejected"),
             F.count_if((F.col("good") == 0) & F.col("s.rejected")).alias("bad_rejected"))
    )
    # Beyond the expected count the tail is about a half or more: no need to sum it.
    tail = F.when(F.col("good_rejected") <= max_false_rejection * F.col("n_good"),
                  binomial_tail(F.col("good_rejected"), F.col("n_good"), max_false_rejection)).otherwise(1.0)
    ladders = (
        counts.withColumn("p_value", tail)
        .groupBy("stratum", "rule")
        .agg(F.sort_array(F.collect_list(F.struct(
            "step", "cutoff", "p_value", (F.col("bad_rejected") - F.col("good_rejected")).alias("gain"),
        ))).alias("steps"))  # as many as the ladder has
    )
    n_strata = labelled.select(stratum).distinct().count()
    level = error / (max(1, n_strata) * len(RULES))
    failed = F.filter("steps", lambda s: s["p_value"] > level)
    passed = F.filter("steps", lambda s: F.coalesce(s["step"] < F.get(failed, F.lit(0))["step"], F.lit(True)))
    useful = F.filter(passed, lambda s: s["gain"] > 0)  # rejects more bad documents than good ones
    best = F.array_max(F.transform(useful, lambda s: F.struct(s["gain"].alias("gain"), (-s["step"]).alias("lenient"),
                                                              s["cutoff"].alias("cutoff"))))
    chosen = ladders.select("stratum", "rule", best["cutoff"].alias("cutoff"))
    return chosen.groupBy("stratum").agg(*[
        F.max(F.when(F.col("rule") == rule, F.col("cutoff"))).alias(f"_max_{rule}") for rule in RULES])


def judge(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
          stratum: str = "lang", good: str = "quality") -> DataFrame:
    """Statistics, ``base_failed`` and ``kept`` for every row of ``docs``.

    ``labels`` has ``key`` and ``good`` (1: to be kept, 0: not, null: unknown).
    Its rows without a document, and documents without a label, do no harm.
    The columns ``_key`` and ``_text`` identify the row.
    """
    measured = stored(text_statistics(docs.select(
        *row_identity(key, text), F.col(stratum).alias("_stratum"), F.col(text).alias("text"))), "quality")
    marks = labels.where(F.col(good).isNotNull()).groupBy(F.col(key).alias("_key")).agg(F.min(good).alias("_good"))
    known = measured.where(~base_failed()).join(marks, "_key")
    cutoffs = certified_cutoffs(known, "_stratum", "_good")
    joined = measured.join(cutoffs, measured["_stratum"].eqNullSafe(cutoffs["stratum"]), "left")
    rejected = F.lit(False)
    for rule, ratio in rule_ratios().items():
        rejected = rejected | F.coalesce(ratio > F.col(f"_max_{rule}"), F.lit(False))
    return joined.select("_key", "_text", *_COUNTS, base_failed().alias("base_failed"),
                         (~base_failed() & ~rejected).alias("kept"))


def filter_quality_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass the base rule and every certified rule."""
    kept = judge(docs, labels).where("kept").select("_key", "_text")
    return keep_rows(docs, kept, "doc_id", "text")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict for each row of ``documents``."""
    docs, labels = (read_table(spark, folder, t) for t in ("documents", "labels"))
    return judge(docs, labels).drop("_text").withColumnRenamed("_key", "doc_id").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
