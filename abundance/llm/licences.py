"""Finding licence declarations and notices in texts.

Every sentence, line and paragraph, every run of neighbouring paragraphs and every
whole text is compared with licence templates by the Dice coefficient of their word bigrams, repeated bigrams
counted: twice what they have in common over the sum of their sizes.  Both are
normalised first: lower case, letters and digits only, copyright statements left out.

A coefficient of ``t`` bounds the sizes: neither side can have more than
``(2 - t) / t`` times the bigrams of the other.  So passages that are too long
or short for every template are dropped before they are cut into words, and those
with too few bigrams of any template before they meet one.  The rest
meet the templates of fitting size only.  Texts without any word of a small set, which
no similar passage can lack altogether (``cue_words``), aren't cut into passages at all.

A run gets more similar without a first or last paragraph of which less than ``t / 2``
is in the template.  So only runs between more familiar paragraphs are compared.

Null and empty texts have no licence.  Of equally similar licences the first by
name is reported.  Rows with the same key and text are one document.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from abundance.llm.licence_templates import COMMON_WORDS, licence_templates
from abundance.llm.tables import read_table, row_identity, stored

MIN_SIMILARITY = 0.85
LONG_WORD = 4
#: A copyright statement at the start of a line, up to the end of its sentence or the terms that follow it.
COPYRIGHT = (r"(?im)^[^\w\n]*(copyright\b[^\n]*?(\d{4}|©|\(c\))|©|\(c\))[^\n]*?"
             r"((?<=\w\w)\.(?=\s)|(?=\b(licensed|released|permission|redistribution|this (work|project|program))\b)|$)"
             r"([ \t]*all rights reserved\b\.?)?")


#: Stands for the end of a sentence in texts that have no other signs left.
STOP = "\u2029"


def plain_text(text: Column) -> Column:
    """Lower case words, line breaks and ends of sentences."""
    stops = F.regexp_replace(F.regexp_replace(text, COPYRIGHT, ""), r"(?<=[\w)\"'][.!?;])[ \t]+", STOP)
    return F.lower(F.regexp_replace(stops, rf"[^\p{{L}}\p{{N}}\n{STOP}]+", " "))


def flat(passage: Column) -> Column:
    return F.trim(F.regexp_replace(passage, rf"[\n {STOP}]+", " "))


def template_text(text: str) -> Column:
    return flat(plain_text(F.col(text)))


def normal_passages(docs: DataFrame, text: str, longest: int, vocabulary: list[int], familiar_share: float) -> DataFrame:
    """The other columns of ``docs`` with each distinct ``passage`` in normal form.

    Passages are sentences, lines, paragraphs, runs of paragraphs and the whole text.
    Runs have up to ``longest`` bigrams, and begin and end with a paragraph of which
    at least ``familiar_share`` is in the ``vocabulary``.
    """
    others = [c for c in docs.columns if c != text]
    parts = docs.select(*others, plain_text(F.col(text)).alias("_plain")).select(
        "*", F.split("_plain", rf"\n[ {STOP}]*(?=\n)").alias("_paragraphs"))
    sentences = F.flatten(F.transform("_paragraphs", lambda p: F.split(F.regexp_replace(p, r"[\n ]+", " "), STOP)))
    single = parts.select(*others, F.explode(F.array_distinct(F.transform(F.concat(
        F.split("_plain", rf"[\n{STOP}]"), F.split("_plain", r"\n"), sentences, "_paragraphs", F.array("_plain")),
        flat))).alias("passage"))

    # All further steps need two familiar paragraphs, which few texts have.
    known = parts.where(F.size("_paragraphs") > 1).select(*others, F.filter(
        F.transform("_paragraphs", flat), lambda p: p != "").alias("_paragraphs"))

    def familiar(p: Column) -> Column:
        # The bigram that joins the paragraph to the others counts as familiar.
        return F.size(F.filter(bigrams(p), lambda h: h.isin(vocabulary))) + 1 >= familiar_share * (n_bigrams(p) + 1)

    begins = known.select("*", F.posexplode("_paragraphs").alias("_first", "_begin")).where(
        (n_bigrams(F.col("_begin")) <= longest) & familiar(F.col("_begin")))
    # Each paragraph has a word at least, so a run has no more paragraphs than words.
    after = F.slice("_paragraphs", F.col("_first") + 2, F.lit(longest))
    runs = begins.select(*others, "_begin", after.alias("_after")).select(
        "*", F.posexplode("_after").alias("_last", "_end")).where(n_bigrams(F.col("_end")) <= longest).select(
        *others, "_end", F.concat_ws(" ", "_begin", F.slice("_after", F.lit(1), F.col("_last") + 1)).alias("passage")).where(
        (n_bigrams(F.col("passage")) <= longest) & familiar(F.col("_end")))
    return single.union(runs.select(*others, "passage"))


def cue_words(templates: list[str], share: float) -> list[str]:
    """Words of which every passage that is similar to a template has one at least.

    A similar passage has at least ``share`` of the template's bigrams.  So words that
    stand in more of them than it can lack are enough.  Few and telling words are chosen.
    """
    bigrams_left, needed = [], []
    for words in (t.split(" ") for t in templates):
        pairs = list(zip(words, words[1:]))
        bigrams_left.append(pairs)
        needed.append(len(pairs) - math.ceil(share * len(pairs) - 1e-9) + 1)
    cues: list[str] = []
    while any(n > 0 for n in needed):
        gains: Counter[str] = Counter()
        for pairs, n in zip(bigrams_left, needed):
            if n > 0:
                found = Counter(w for pair in pairs for w in set(pair))
                gains.update({w: min(k, n) for w, k in found.items()})
        best = max(gains, key=lambda w: (w.isalpha() and w not in COMMON_WORDS, gains[w], w))
        cues.append(best)
        for i, pairs in enumerate(bigrams_left):
            rest = [p for p in pairs if best not in p]
            needed[i] -= len(pairs) - len(rest)
            bigrams_left[i] = rest
    return cues


def has_word(text: Column, words: list[str]) -> Column:
    """Whether ``text`` holds one of ``words``, or a longer word with one of at least ``LONG_WORD`` letters in it.

    A plain search is much faster than a pattern, but short words are part of too many others.
    """
    # What stands before a word is looked at once the word is there.
    short = "|".join(rf"{w}(?<![\p{{L}}\p{{N}}]{w})" for w in words if len(w) < LONG_WORD)
    found = text.rlike(rf"({short})(?![\p{{L}}\p{{N}}])") if short else F.lit(False)
    for word in reversed([w for w in words if len(w) >= LONG_WORD]):
        found = text.contains(word) | found
    return found


def n_bigrams(passage: Column) -> Column:
    return F.length(passage) - F.length(F.replace(passage, F.lit(" "), F.lit("")))


def bigrams(passage: Column) -> Column:
    """Hashes of all pairs of neighbouring words."""
    words = F.split(passage, " ")
    return F.transform(F.slice(words, 1, F.size(words) - 1), lambda w, i: F.xxhash64(w, F.get(words, i + 1)))


def numbered(hashes: Column) -> Column:
    """The hashes, told apart by how often each has occurred before."""
    ordered = F.sort_array(hashes)
    return F.transform(ordered, lambda h, i: F.struct(h.alias("h"), (i - F.array_position(ordered, h)).alias("i")))


def find_licences(docs: DataFrame, templates: list[tuple[str, str]], key: str = "doc_id", text: str = "text",
                  min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """``_key``, ``_text`` (``row_identity``), ``licence``, ``similarity`` and ``passages`` for each licence in a document.

    ``templates`` has (licence, text); it must fit into the memory of the driver, and is sent to all executors.
    """
    spark = docs.sparkSession
    share = min_similarity / (2 - min_similarity)  # the smaller side has at least this share of the larger one's bigrams
    whole = spark.createDataFrame(templates, "licence string, text string").select(
        "licence", template_text("text").alias("passage"))
    known = whole.select("licence", "passage", bigrams(F.col("passage")).alias("hashes")).where("size(hashes) > 0").distinct().collect()
    cues = cue_words([row.passage for row in known], share)
    vocabulary = sorted({h for row in known for h in row.hashes})
    sizes = [len(row.hashes) for row in known] or [0]
    by_size = spark.createDataFrame([(r.licence, r.hashes) for r in known], "licence string, hashes array<long>").select(
        "licence", numbered(F.col("hashes")).alias("template"),
        F.explode(F.sequence(F.ceil(F.size("hashes") * share - 1e-9), F.floor(F.size("hashes") / share + 1e-9))).alias("n"))

    # Most texts have none of these words, and are done.  The others are read several times.
    hopeful = stored(docs.where(F.exists(F.array(F.lower(text)), lambda t: has_word(t, cues))).select(
        *row_identity(key, text), F.col(text).alias("text")), "hopeful-texts")
    passages = normal_passages(hopeful, "text",
                               int(max(sizes) / share + 1e-9), vocabulary, min_similarity / 2).select(
        "_key", "_text", "passage", n_bigrams(F.col("passage")).cast("long").alias("n")).where(
        (F.col("n") > 0) & F.col("n").between(min(sizes) * share - 1e-9, max(sizes) / share + 1e-9))
    familiar = F.size(F.filter(bigrams(F.col("passage")), lambda h: h.isin(vocabulary)))
    compared = passages.where(familiar >= share * F.col("n") - 1e-9).join(F.broadcast(by_size), "n")
    common = F.size(F.array_intersect(numbered(bigrams(F.col("passage"))), "template"))
    best = (
        compared.withColumn("similarity", 2 * common / (F.col("n") + F.size("template")))
        .where(F.col("similarity") >= min_similarity)
        .groupBy("_key", "_text", F.xxhash64("passage").alias("passage"))
        .agg(F.min(F.struct((-F.col("similarity")).alias("distance"), "licence")).alias("best"))
    )
    return best.groupBy("_key", "_text", "best.licence").agg(
        F.max(-F.col("best.distance")).alias("similarity"), F.count("*").alias("passages"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Each licence declared or granted in each document."""
    found = find_licences(read_table(spark, folder, "documents"), licence_templates())
    return found.select(F.col("_key").alias("doc_id"), "licence", "similarity", "passages")
