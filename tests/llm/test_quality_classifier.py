import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from abundance.llm.quality_classifier import document_quality_scores, features, is_held_out, score, train


def test_features_do_not_depend_on_neighbours():
    texts = ["", "one two two", None, "Üb 12\x0b", "  one two two", "x"]
    index, offsets = features(pa.array(texts))
    for text, a, b in zip(texts, offsets, offsets[1:]):
        assert index[a:b].tolist() == features(pa.array([text], pa.string()))[0].tolist()
    assert np.diff(offsets).tolist() == [0, 9, 0, 6, 9, 3]


def test_learns_words_and_scores_every_row(spark):
    rng = random.Random(4)
    words = {1: [f"good{i}" for i in range(40)], 0: [f"bad{i}" for i in range(40)]}
    rows = [(i, " ".join(rng.choices(words[i % 2] + ["and", "of"], k=30)), i % 2) for i in range(400)]
    docs = spark.createDataFrame(rows + [(None, None, None), (1000, "", None)], "doc_id long, text string, good int")
    weights = train(docs.where("doc_id < 300 OR good IS NULL"), "doc_id", "text", "good")
    scores = {r.key: r.score for r in score(docs, F.col("doc_id"), "text", weights).collect()}
    assert len(scores) == 402 and scores[None] == scores[1000]
    assert all((scores[i] >= 0.5) == (good == 1) for i, _, good in rows if i >= 300)


def test_no_labels(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, good int")
    weights = train(docs, "doc_id", "text", "good")
    assert [r.score for r in score(docs, F.col("doc_id"), "text", weights).collect()] == [0.5]


def test_held_out_accuracy(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").where("quality IS NOT NULL").where(is_held_out("doc_id"))
    right = document_quality_scores(spark, sf001).where("held_out").join(labels, "doc_id").agg(
        F.avg(((F.col("score") >= 0.5) == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert right >= 0.8
