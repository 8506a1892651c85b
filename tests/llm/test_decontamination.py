"""Benchmark leaks, compared with a plain search for every window of every item."""

from __future__ import annotations

import math
import random
import re

import pytest

from estatelake.llm import decontamination

SCHEMA = "doc_id bigint, text string, n_chars int, items string, n_hit int"


def words_of(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_search(text: str | None, items: list[tuple], limit: int, coverage: float) -> tuple[list[bool], set[str]]:
    words, leaked = words_of(text), set()
    hit = [False] * len(words)
    for item, item_text in items:
        asked = words_of(item_text)
        size = min(limit, max(1, math.ceil(coverage * len(asked))))
        windows = {tuple(asked[i:i + size]) for i in range(len(asked) - size + 1)} if asked else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hit[i:i + size] = [True] * size
                leaked |= {str(item)} - {"None"}
    return hit, leaked


def sample(seed: int = 4) -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(seed)
    prose = lambda n: " ".join(rng.choice(["a", "b", "Ab", "é", "漢字", "7", "x,", "End."]) for _ in range(n))
    items = [(i, prose(rng.choice([1, 2, 4, 9, 10, 11, 30]) if i > 3 else 25)) for i in range(14)]
    items += [(3, items[3][1]), (90, items[2][1]), (91, None), (92, ""), (93, " .,! "), (None, prose(12)), (94, "b " * 20)]
    texts = [prose(rng.randrange(60)) + " " + (rng.choice(items)[1] or "").upper() + "\n" + prose(5) for _ in range(50)]
    texts += [None, "", "?!", "b", items[0][1], "b " * 300, " ".join(i[1] or "" for i in items)]
    rows = [(i, t, len(t or ""), "x", i) for i, t in enumerate(texts)]
    return rows + [rows[2], rows[2], (None, items[1][1], None, None, None)], items


@pytest.mark.parametrize("limit, coverage, item_bytes", [(10, 1.0, 16_000_000), (10, 1.0, 300), (6, 0.5, 16_000_000)])
def test_leaks_equal_a_plain_search(spark, monkeypatch, limit, coverage, item_bytes):
    monkeypatch.setattr(decontamination, "ITEM_BYTES", item_bytes)
    rows, items = sample()
    found = decontamination.find_leaks(spark.createDataFrame(rows, SCHEMA),
                                       spark.createDataFrame(items, "item_id int, text string"), limit, coverage)
    expected = []
    for doc_id, text, *_ in rows:
        hit, leaked = plain_search(text, items, limit, coverage)
        expected.append((doc_id, len(hit), sum(hit), sorted(leaked)))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    assert any(e[2] for e in expected) and not all(e[2] for e in expected)


def test_leaks_are_cut_out_and_the_rest_stays(spark):
    item = "Which of these twelve made up words stands last in this question"       # invented for the test
    rows = [(1, f"Before it. {item.upper()}? After it.", 0, "x", None), (2, "Nothing of it here.", 19, None, 4),
            (3, None, None, "y", 1), (4, item, 5, "", 0)]
    documents = spark.createDataFrame(rows, SCHEMA)
    cleaned = decontamination.remove_leaks(documents, spark.createDataFrame([("q", item)], "item_id string, text string"))
    assert cleaned.columns == documents.columns
    assert sorted(map(tuple, cleaned.collect())) == [
        (1, "Before it. ? After it.", 22, "x", None), rows[1], rows[2], (4, "", 0, "", 0)]


def test_empty_tables(spark):
    rows, items = sample()
    documents, benchmark = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items, "item_id int, text string")
    assert decontamination.find_leaks(documents.limit(0), benchmark).count() == 0
    clean = decontamination.find_leaks(documents, benchmark.limit(0))
    assert clean.count() == len(rows) and clean.filter("n_hit > 0 OR size(items) > 0").count() == 0
