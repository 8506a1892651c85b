"""From raw documents to packed training sequences: filter, deduplicate, cut repeats, pack.

Each stage takes (spark, documents, folder of tables) and returns a DataFrame.  All but the last keep the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.llm import classifier, near_duplicates, packing, quality, repeats
from estatelake.llm.common import staged
from estatelake.llm.queries import quality_model


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents within the fences of their language and source; NULL and empty texts are too short and go."""
    return quality.keep_good_documents(docs)


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier learned from the folder's labelled documents calls good."""
    return docs.filter(classifier.quality_score(F.col("text"), quality_model(spark, sf_dir)) >= 0.5)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near-duplicates, linked when 80 % of their shingles are shared.

    Documents with a NULL or empty text are linked with nothing and stay.
    """
    return near_duplicates.keep_one_of_each(docs, percent=80)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages that an earlier one holds too; NULL and empty texts stay as they are."""
    return repeats.remove_repeats(docs)


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents with their places in training sequences; a NULL or empty text gives only the end token."""
    return packing.pack_documents(docs, "byte_bpe_50k.tiktoken", end_id=2)


STAGES = [
    ("quality_rules", quality_rules),
    ("quality_classifier", quality_classifier),
    ("near_dedup", near_dedup),
    ("repeated_passages", repeated_passages),
    ("sequence_packing", sequence_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
