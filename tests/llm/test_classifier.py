"""The quality classifier on held-out texts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from estatelake.llm import classifier


def test_held_out_texts_are_told_apart(spark):
    rng = random.Random(9)
    good = lambda: " ".join(rng.choice(["the", "house", "stands", "near", "a", "quiet", "river"]) + rng.choice(["", "", ","]) for _ in range(40))
    bad = lambda: " ".join(rng.choice(["the", "BUY", "house", "!!!", "$$$", "now", "a"]) for _ in range(40))
    rows = [(i, good() if i % 2 else bad(), i % 2) for i in range(400)] + [(900, None, 1), (901, "", 0), (902, "x", None), (None, "x", 1)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, label int")
    model = classifier.train(table.filter("doc_id < 200 OR doc_id >= 900 OR doc_id IS NULL"))
    scored = table.withColumn("score", classifier.quality_score(F.col("text"), model)).collect()
    held_out = [r for r in scored if r["doc_id"] is not None and 200 <= r["doc_id"] < 400]
    assert sum((r["score"] >= 0.5) == (r["label"] == 1) for r in held_out) >= 0.97 * len(held_out)
    assert all(0 <= r["score"] <= 1 for r in scored)


def test_without_training_texts_every_score_is_defined(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string, label int")
    texts = spark.createDataFrame([("a",), (None,)], "text string")
    scores = texts.select(classifier.quality_score(F.col("text"), classifier.train(empty))).collect()
    assert all(0 <= r[0] <= 1 for r in scores)


def test_the_end_of_a_very_long_word_counts(spark):
    bad, good = "漢字仮名" * 200, "山川草木" * 200                       # invented lines without blanks
    rows = [(i, ("一二三四" * (i % 7 + 5)) + (good if i % 2 else bad), i % 2) for i in range(60)]
    model = classifier.train(spark.createDataFrame(rows, "doc_id bigint, text string, label int"))
    start = "一二三四" * 500
    texts = spark.createDataFrame([(start + bad,), (start + good,)], "text string")
    scores = [r[0] for r in texts.select(classifier.quality_score(F.col("text"), model)).collect()]
    assert scores[0] < 0.5 < scores[1]
