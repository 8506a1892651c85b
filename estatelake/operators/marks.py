"""High-water marks: the per-partition state that makes silver incremental."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTITION_KEYS = ("topic", "partition")


def high_water_marks(df: DataFrame, keys: Iterable[str] = PARTITION_KEYS, order: str = "offset") -> DataFrame:
    """Highest stored offset per topic and partition, as ``max_offset``."""
    return df.groupBy(*keys).agg(F.max(order).alias("max_offset"))


def after_high_water(df: DataFrame, marks: DataFrame, keys: Iterable[str] = PARTITION_KEYS,
                     order: str = "offset") -> DataFrame:
    """Keep rows whose partition has no mark or whose offset is strictly above it.

    The marks hold one row per topic partition.  The plan joins them without a hint: adaptive
    execution measures the aggregated marks at runtime and broadcasts them when they are small,
    and keeps a shuffle join when a topic has very many partitions.
    """
    keys = list(keys)
    joined = df.join(marks.select(*keys, F.col("max_offset").alias("_mark")), keys, "left")
    kept = joined.where(F.col("_mark").isNull() | (F.col(order) > F.col("_mark")))
    return kept.select(*df.columns)

