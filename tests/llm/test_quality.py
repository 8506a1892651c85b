"""Quality counts against plain Python, and verdicts of clean and spoiled documents."""

from __future__ import annotations

import random
import re
from collections import Counter

from estatelake.llm import quality

SCHEMA = "doc_id bigint, text string, lang string, source string, kept string, row int"


def plain_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    repeated = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated), failed)


def documents(spark):
    rng = random.Random(8)
    prose = lambda n: " ".join("".join(rng.choice("abcdefgéö漢") for _ in range(rng.randint(2, 9))) for _ in range(n))
    texts = [prose(rng.randint(60, 200)) for _ in range(400)]
    spoiled = [re.sub(r" ", " #$% ", prose(100)), "\n".join([prose(8)] * 3 + [prose(60)]), "word " * 80, prose(10), None, "",
               " \t\n", "a b c " * 2 + prose(60), "a b c " * 20, prose(3000)]
    rows = [(i, t, ("en", None)[i % 2], ("web", "book", None)[i % 3 if i % 5 else 0], "x", i) for i, t in enumerate(texts + spoiled)]
    return rows + rows[:3] + [(None, None, None, None, None, None)], len(texts)


def test_counts_and_verdicts(spark):
    rows, clean = documents(spark)
    found = quality.quality_verdicts(spark.createDataFrame(rows, SCHEMA)).collect()
    got = sorted((str(r["doc_id"]), r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"], r["base_failed"])
                 for r in found)
    assert got == sorted((str(r[0]), *plain_counts(r[1])) for r in rows)
    kept = {r["doc_id"] for r in found if r["kept"]}
    assert len(kept & set(range(clean))) == clean
    assert clean not in kept and not any(r["kept"] and r["base_failed"] for r in found)


def test_filter_keeps_columns(spark):
    rows, clean = documents(spark)
    table = spark.createDataFrame(rows, SCHEMA)
    good = quality.keep_good_documents(table)
    assert good.columns == table.columns
    assert set(map(tuple, good.collect())) <= set(rows) and good.count() >= clean
    assert quality.keep_good_documents(table.limit(0)).count() == 0


def test_fences_change_smoothly_with_the_size_of_a_source(spark):
    rows = []
    for n in (190, 200, 210, 5000):                                  # documents of a source with longer words
        rows += [(f"lang{n}", "small", 9.0 + i % 3, n) for i in range(n)] + [(f"lang{n}", "large", 5.0 + i % 3, n) for i in range(20_000)]
    signals = spark.createDataFrame(rows, "lang string, source string, word_length double, n int")
    signals = signals.selectExpr("lang", "source", "word_length", "false AS base_failed",
                                 *[f"0.0D AS {s}" for s in quality.SIGNALS if s != "word_length"])
    upper = {r["lang"]: r["word_length_upper"] for r in quality.adaptive_thresholds(signals).filter("source = 'small'").collect()}
    assert upper["lang190"] < upper["lang200"] < upper["lang210"] < upper["lang5000"]
    assert upper["lang210"] - upper["lang190"] < 0.1 * (upper["lang5000"] - upper["lang200"])


def test_the_counts_of_a_text_are_made_once(spark):
    rows, _ = documents(spark)
    plan = quality.quality_signals(spark.createDataFrame(rows, SCHEMA))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 1
