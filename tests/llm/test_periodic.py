"""Periodic runs, compared with trying every period at every word."""

from __future__ import annotations

import random
import re

from estatelake.llm import periodic

SCHEMA = "doc_id bigint, text string, runs string, start int"


def every_run(words: list[str]) -> list[tuple[int, int, int]]:
    n, found = len(words), {}
    for period in range(1, n // 2 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(12, 2 * period):
                found.setdefault((start, length), period)        # the smallest period comes first
            start = max(end, start) + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def expected(text: str | None) -> tuple[list, str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = every_run(words)
    dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
    return runs, " ".join(w for i, w in enumerate(words) if i not in dropped)


def sample() -> list[str | None]:
    rng = random.Random(11)
    prose = lambda n, k=40: " ".join(rng.choice(["é", "b", "c d"] if k == 3 else [str(i) for i in range(k)]) for _ in range(n))
    texts = [prose(rng.randrange(80), 3) for _ in range(60)]
    for _ in range(60):
        loop = prose(rng.randint(1, 15), rng.choice([3, 40]))
        texts.append(" ".join([prose(rng.randrange(20)), *[loop] * rng.randint(1, 9), loop[:rng.randrange(20)], prose(rng.randrange(9))]))
    fib = ["a", "b"]
    while len(fib) < 200:
        fib = [*fib, *fib[:len(fib) * 5 // 8]]
    texts += [None, "", " \n\t", "x " * 11, "x " * 12, "x y " * 6, "x y z\n" * 500, " ".join(fib), "x " * 3000]
    return texts


def test_runs_equal_a_plain_search(spark):
    rows = [(i, t, "x", i) for i, t in enumerate(sample())]
    rows += [rows[70], rows[70], (None, rows[80][1], None, None)]
    found = periodic.find_runs(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    wanted = [(i, *expected(t)) for i, t, *_ in rows]
    assert sorted(((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in found), key=str) == sorted(wanted, key=str)
    assert sum(bool(w[1]) for w in wanted) > 40


def test_no_documents(spark):
    assert periodic.find_runs(spark.createDataFrame([], SCHEMA)).count() == 0
