"""Language-model scores against plain counting, and against the word frequencies alone on held-out texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from estatelake.llm import language_model

SCHEMA = "doc_id bigint, text string, training string, words int"


def tokens(text: str | None) -> list[str]:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), " "]


def test_counts_and_base_scores_equal_plain_counting(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 4000)       # several blocks
    rng = random.Random(4)
    follow = {w: [rng.choice("abcdefghijklmnop") for _ in range(2)] for w in "abcdefghijklmnop"}
    texts = []
    for _ in range(300):
        word, line = rng.choice("abcdefghijklmnop"), []
        for _ in range(rng.randint(1, 60)):
            line.append(word)
            word = rng.choice(follow[word])
        texts.append(" ".join(line))
    texts += [None, "", " \n ", "É É é A a", "unseen words only"]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(0, texts[0], None, None), (None, "a b", None, None)]
    held = lambda i: i is not None and i % 5 == 4
    scored = language_model.score_documents(spark.createDataFrame(rows, SCHEMA), F.col("doc_id") % 5 != 4).collect()
    assert len(scored) == len(rows)

    count = Counter(t for i, text, *_ in rows if i is not None and not held(i) for t in tokens(text))
    total, distinct = sum(count.values()), len(count)
    by_id = {r["doc_id"]: r for r in scored}
    for i, text, *_ in rows:
        found, r = tokens(text), by_id[i]
        assert (r["n_tokens"], r["train_tokens"]) == (len(found), total)
        assert r["n_known"] == sum(count[t] > 0 for t in found)
        assert r["base_score"] == pytest.approx(sum(math.log10((count[t] + 1) / (total + distinct + 1)) for t in found))
        assert r["score"] < 0
    held_out = [r for r in scored if held(r["doc_id"])]
    assert sum(r["score"] for r in held_out) > 0.8 * sum(r["base_score"] for r in held_out)


def test_no_documents(spark):
    assert language_model.score_documents(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
