"""Named queries that apply the corpus operators to whole tables: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.llm import (
    alignment,
    bpe,
    classifier,
    decontamination,
    language_model,
    lattice,
    licenses,
    near_duplicates,
    packing,
    periodic,
    quality,
    repeats,
)
from estatelake.llm.common import crc_remainder, read_table


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality.quality_verdicts(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        *quality.SIGNALS)


def quality_model(spark: SparkSession, folder: str) -> tuple:
    """Classifier learned from the labelled documents outside the held-out third."""
    labels = read_table(spark, folder, "labels").filter(crc_remainder("doc_id", 3) != 1)
    labels = labels.select("doc_id", F.col("quality").alias("label"))
    return classifier.train(classifier.labelled_sample(read_table(spark, folder, "documents"), labels))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from labelled documents outside the held-out third."""
    score = classifier.quality_score(F.col("text"), quality_model(spark, folder))
    scored = read_table(spark, folder, "documents").select(
        "doc_id", (crc_remainder("doc_id", 3) == 1).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE round trip of every document: token count and digests of ids and decoded bytes."""
    return bpe.round_trip_digests(read_table(spark, folder, "documents"), "byte_bpe_multi_50k.tiktoken")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of every document: exact places of the base notices and labels of all found."""
    found = licenses.scan_licenses(read_table(spark, folder, "documents"))
    base = F.array(*[F.lit(n.words) for n in licenses.BASE_NOTICES])
    exact = F.filter("spans", lambda s: (s["edits"] == 0) & F.array_contains(base, s["words"]))
    names = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    starts = F.transform("exact", lambda s: s["first_word"])
    return found.withColumn("exact", exact).select(
        "doc_id", "n_words", F.size("exact").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), names(F.col("exact")).alias("base_labels"),
        names(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["similarity"])), F.lit(0.0)).alias("score"), "spans")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces packed into sequences of 1024 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), "byte_bpe_50k.tiktoken", end_id=2)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates.near_duplicate_groups(read_table(spark, folder, "documents"))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group and number of links of every embedding."""
    return lattice.near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that repeat from earlier documents."""
    return repeats.repeat_digests(read_table(spark, folder, "documents"))


def document_perplexity(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document, learned from six sevenths of them."""
    held_out = crc_remainder("doc_id", 7) == 2
    scored = language_model.score_documents(read_table(spark, folder, "documents"), ~held_out)
    return scored.withColumn("held_out", held_out)


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that repeat ten words of a benchmark item, or a shorter item as a whole."""
    found = decontamination.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def run_digests(documents: DataFrame) -> DataFrame:
    """Number of periodic runs of every text, the longest one, and digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"),
                                                               r["period"].cast("string")), F.lit("\n")))
    return periodic.find_runs(documents).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length",
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level BPE and of a piece model line up in every document."""
    return alignment.alignment_digests(read_table(spark, folder, "documents"), "byte_bpe_50k.tiktoken", "piece_bpe_32k.model")
