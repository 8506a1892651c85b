"""Quality rules whose cut-offs follow the corpus: each language and source is judged by its own spread.

Text signals (symbols, repeated lines, repeated word windows, word length) are summarised per
language and source in a mergeable quantile sketch: a histogram over logarithmic buckets, so a
quantile is right within ``ACCURACY`` of its value and partial histograms merge by adding counts.
The sketches give each group its own fences, which are joined back to filter the documents.
All of it is DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from estatelake.llm.common import staged

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
BLANKS = " \t\x0b\f\r"

#: Relative error of a sketched quantile.
ACCURACY = 0.01
#: A source with this many documents is judged half by its own fences, half by those of its language.
#: The weight of its own grows with its documents.
HALF_WEIGHT = 200
#: A document is an outlier beyond the median plus or minus this many spreads.
FENCE = 5.0
#: Signal -> least spread.  It keeps the fences of very uniform groups away from ordinary documents.
SIGNALS = {
    "symbol_ratio": 0.04,    # symbols per word
    "line_ratio": 0.08,      # repeated lines per line
    "repeat_ratio": 0.08,    # share of words in repeated three-word windows
    "word_length": 1.2,      # code points per word
}


def text_counts(text: Column) -> Column:
    """Struct of the base counts of one text; NULL counts as empty.

    Words are runs of characters other than ASCII white space.  ``n_repeat_words`` counts the words
    that lie in a three-word window found at least twice in the text.  Windows are compared by a
    64-bit hash, so two different windows of a text count as equal only with a chance near
    words^2 / 2^64.
    """
    text = F.coalesce(text, F.lit(""))

    def let(value: Column, use) -> Column:
        """``use(value)`` with the value computed once."""
        return F.get(F.transform(F.array(value), use), F.lit(0))

    def repeated(windows: Column) -> Column:
        same = lambda x, k: x["h"] == F.get(windows, k)["h"]
        twice = F.filter(windows, lambda x, k: F.coalesce(same(x, k - 1), F.lit(False))
                         | F.coalesce(same(x, k + 1), F.lit(False)))
        starts = F.sort_array(F.transform(twice, lambda x: x["i"]))
        covered = F.aggregate(
            starts, F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")),
            lambda s, i: F.struct(i.alias("last"), (s["n"] + F.least(F.lit(3), i - s["last"])).alias("n")))
        return covered["n"].cast("long")

    def counts(words: Column) -> Column:
        n = F.size(words)
        window = lambda i: F.struct(
            F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i"))
        starts = F.when(n >= 3, F.sequence(F.lit(0), n - 3)).otherwise(F.array().cast("array<int>"))
        return F.struct(n.cast("long").alias("n_words"), F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
                        let(F.sort_array(F.transform(starts, window)), repeated).alias("n_repeat_words"))

    def lines(with_word: Column) -> Column:
        return F.struct(F.size(with_word).cast("long").alias("n_lines"),
                        (F.size(with_word) - F.size(F.array_distinct(with_word))).cast("long").alias("n_dup_lines"))

    in_words = let(F.filter(F.split(text, SPACES), lambda w: w != ""), counts)
    in_lines = let(F.filter(F.split(text, "\n"), lambda x: F.trim(x, F.lit(BLANKS)) != ""), lines)
    return F.struct(
        in_words.alias("w"), in_lines.alias("l"),
        F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"))


def quality_signals(documents: DataFrame) -> DataFrame:
    """Per document: ``row`` (the document's own columns), its counts, ratios and the base verdict.

    A document fails the base rule with fewer than 50 words, or with more than half of its words in
    repeated windows.  Empty and NULL texts have no words and fail.
    """
    # Lifted by inline, the counts are made once, however often they are used below.
    counted = documents.select(F.struct("*").alias("row"), F.inline(F.array(text_counts(F.col("text")))))
    flat = counted.select("row", "w.n_words", "w.word_chars", "n_symbols", "l.n_dup_lines", "l.n_lines", "w.n_repeat_words")
    words, share = F.greatest("n_words", F.lit(1)), lambda n, of: F.col(n) / of
    return flat.withColumns({
        "symbol_ratio": share("n_symbols", words),
        "line_ratio": share("n_dup_lines", F.greatest("n_lines", F.lit(1))),
        "repeat_ratio": share("n_repeat_words", words),
        "word_length": share("word_chars", words),
        "base_failed": (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
    })


def signal_sketches(signals: DataFrame) -> DataFrame:
    """Mergeable sketch per language, source and signal: document counts in logarithmic buckets.

    Only documents that pass the base rule count, so junk does not widen the fences.
    """
    width = math.log((1 + ACCURACY) / (1 - ACCURACY))
    values = F.array(*[F.struct(F.lit(s).alias("signal"), F.col(s).alias("value")) for s in SIGNALS])
    rows = (signals.filter(~F.col("base_failed"))
            .select("lang", "source", F.explode(values).alias("s")).select("lang", "source", "s.*"))
    bucket = F.when(F.col("value") > 0, F.ceil(F.log("value") / width).cast("int"))   # zero: the NULL bucket
    return rows.groupBy("lang", "source", "signal", bucket.alias("bucket")).agg(F.count("*").alias("n"))


def _fences(sketches: DataFrame, keys: list[str]) -> DataFrame:
    """Lower and upper fence per key and signal, read from the merged sketches."""
    ratio = (1 + ACCURACY) / (1 - ACCURACY)
    merged = sketches.groupBy(*keys, "signal", "bucket").agg(F.sum("n").alias("n"))
    whole = Window.partitionBy(*keys, "signal")
    so_far = whole.orderBy(F.col("bucket").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    value = F.coalesce(2 * F.pow(F.lit(ratio), F.col("bucket")) / (1 + ratio), F.lit(0.0))
    ranked = merged.select(*keys, "signal", value.alias("value"),
                           F.sum("n").over(so_far).alias("upto"), F.sum("n").over(whole).alias("total"))
    at = lambda q: F.min(F.when(F.col("upto") >= q * F.col("total"), F.col("value")))
    least = F.create_map(*[F.lit(x) for pair in SIGNALS.items() for x in pair])
    spread = F.greatest(F.col("high") - F.col("mid"), F.col("mid") - F.col("low"), least[F.col("signal")])
    return (ranked.groupBy(*keys, "signal")
            .agg(at(0.25).alias("low"), at(0.5).alias("mid"), at(0.75).alias("high"), F.max("total").alias("documents"))
            .select(*keys, "signal", "documents", (F.col("mid") - FENCE * spread).alias("lower"),
                    (F.col("mid") + FENCE * spread).alias("upper")))


def adaptive_thresholds(signals: DataFrame) -> DataFrame:
    """One row per language and source with the fences of every signal.

    The fences of a source and of its language are mixed; the more documents a source has, the more its own
    count.  NULL languages and sources are groups like any other.
    """
    sketches = staged(signal_sketches(signals), "quality-sketches")
    own = _fences(sketches, ["lang", "source"]).alias("own")
    shared = _fences(sketches, ["lang"]).alias("shared")
    weight = F.col("own.documents") / (F.col("own.documents") + HALF_WEIGHT)
    mixed = lambda c: (weight * F.col(f"own.{c}") + (1 - weight) * F.col(f"shared.{c}")).alias(c)
    chosen = own.join(shared, F.col("own.lang").eqNullSafe(F.col("shared.lang"))
                      & (F.col("own.signal") == F.col("shared.signal"))) \
        .select("own.lang", "own.source", "own.signal", mixed("lower"), mixed("upper"))
    of = lambda s, c: F.max(F.when(F.col("signal") == s, F.col(c))).alias(f"{s}_{c}")
    return chosen.groupBy("lang", "source").agg(*[of(s, c) for s in SIGNALS for c in ("lower", "upper")])


def judge(signals: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add ``kept``: the base rule holds and every signal lies within its group's fences.

    A group without a document that passes the base rule has no thresholds, and none to keep.
    """
    inside = F.lit(True)
    for s in SIGNALS:
        inside = inside & F.col(s).between(F.col(f"t.{s}_lower"), F.col(f"t.{s}_upper"))
    return (signals.alias("s").join(thresholds.alias("t"), F.col("s.lang").eqNullSafe(F.col("t.lang"))
                                    & F.col("s.source").eqNullSafe(F.col("t.source")), "left")
            .select("s.*", (~F.col("base_failed") & F.coalesce(inside, F.lit(False))).alias("kept")))


def quality_verdicts(documents: DataFrame) -> DataFrame:
    """Counts, ratios, ``base_failed`` and ``kept`` for every row of ``documents``.

    Needs the columns doc_id, text, lang and source; others are ignored.  Repeated rows are judged
    one by one, and an empty table gives an empty result.
    """
    signals = quality_signals(documents.select("doc_id", "text", "lang", "source"))
    signals = staged(signals.select("row.doc_id", "row.lang", "row.source", *signals.columns[1:]), "quality-signals")
    thresholds = staged(adaptive_thresholds(signals), "quality-thresholds")
    return judge(signals, thresholds)


def keep_good_documents(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` that the quality rules keep, with their columns unchanged."""
    signals = staged(quality_signals(documents).withColumns({"lang": F.col("row.lang"), "source": F.col("row.source")}),
                     "quality-signals")
    thresholds = staged(adaptive_thresholds(signals), "quality-thresholds")
    return judge(signals, thresholds).filter("kept").select("row.*")
