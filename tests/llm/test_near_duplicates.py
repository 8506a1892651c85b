"""Near-duplicate groups against all pairs of full shingle sets."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest

from estatelake.llm import near_duplicates

SCHEMA = "doc_id bigint, text string, id string, component string"


def shingles(text: str | None) -> set:
    words = (text or "").lower().split()
    width = min(5, len(words))
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} if words else set()


@pytest.mark.parametrize("percent", [85, 80])
def test_groups_equal_all_pairs(spark, percent):
    rng = random.Random(6)
    word = lambda: rng.choice("abcdefghij") + str(rng.randrange(300))
    texts = []
    for _ in range(30):
        base = [word() for _ in range(rng.randint(20, 150))]
        for edits in (0, 0, 1, 1, 2, 3, 6):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    texts += ["A b", "a B", "a", None, None, "", "  ", "a b c d e f", "a b c d e g"]
    texts += ["s t u v w x y z", "s t u v w x y z 1"]                              # 4 of 5 shingles
    rows = [(i + 10, t, "x", None) for i, t in enumerate(texts)] + [(10, texts[0], None, None), (None, texts[1], None, None)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = near_duplicates.near_duplicate_groups(table, percent).collect()
    assert len(found) == len(rows)

    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    for r in found:
        if r["doc_id"] is None:
            assert not r["kept"]
            continue
        at = r["doc_id"] - 10
        assert (r["component_id"], r["n_shingles"], r["kept"]) == (root[at] + 10, len(sets[at]), root[at] == at)
    left = near_duplicates.keep_one_of_each(table, percent)
    assert left.columns == table.columns
    kept = [r["doc_id"] for r in left.collect()]                                   # doc_id 10 is there twice
    assert len(kept) == len(set(kept)) and set(kept) == {r + 10 for r in root} | {None}


def test_no_documents(spark):
    assert near_duplicates.near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_pipeline_drops_copies_that_share_four_fifths(spark):
    words = [f"w{i}" for i in range(104)]
    texts = [" ".join(words), " ".join(words[:85]), "s t u v w x y z", "s t u v w x y z 1"]    # 81 of 100, 4 of 5
    table = spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], SCHEMA)
    assert sorted(r["doc_id"] for r in corpus_pipeline.near_dedup(spark, table, "").collect()) == [0, 2]
