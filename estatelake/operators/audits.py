"""Audits of the bronze archive: how completely it holds the log, how late it archives and what payloads hold."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelake.functions.json_fields import allow_repeated_names, is_json_value
from estatelake.operators.marks import PARTITION_KEYS

# The archiver flushes at least this often, so a delivery archived later than this after the
# producer created it waited for more than one flush.
FLUSH_SECONDS = 180


def archive_completeness(bronze: DataFrame, keys: Iterable[str] = PARTITION_KEYS, order: str = "offset") -> DataFrame:
    """Per topic partition: the archived offset span, distinct positions, redeliveries and holes.

    ``archived_offsets`` counts distinct non-NULL offsets, ``deliveries`` every archived row,
    ``redeliveries`` the rows beyond one per archived offset (NULL offsets included) and
    ``missing_offsets`` the offsets between the first and the last that were never archived.

    The first aggregation groups by log position, so a topic partition that holds most of the
    archive still spreads over many tasks by offset; both levels combine map-side, so the second
    shuffle carries at most one row per partition and task.
    """
    keys = list(keys)
    positions = bronze.groupBy(*keys, order).agg(F.count(F.lit(1)).alias("_rows"))
    per_partition = positions.groupBy(*keys).agg(
        F.min(order).alias("first_offset"), F.max(order).alias("last_offset"),
        F.count(order).alias("archived_offsets"), F.sum("_rows").alias("deliveries"))
    return per_partition.select(
        *keys, "first_offset", "last_offset", "archived_offsets", "deliveries",
        (F.col("deliveries") - F.col("archived_offsets")).alias("redeliveries"),
        F.coalesce(F.col("last_offset") - F.col("first_offset") + 1 - F.col("archived_offsets"),
                   F.lit(0)).alias("missing_offsets"))


def ingest_delay(bronze: DataFrame, late_after_seconds: float = FLUSH_SECONDS,
                 keys: Iterable[str] = ("dt", "hour", "topic")) -> DataFrame:
    """Per flush date, hour and topic: how long deliveries took from producer to archive.

    The delay is the ingest time minus the producer's create time, in seconds.  An ingest time
    that does not parse as an ISO timestamp (zone offsets are applied) leaves the delivery
    untimed.  ``late_deliveries`` counts timed deliveries later than ``late_after_seconds``, which
    includes redeliveries archived again minutes or hours later.  Everything is a plain aggregate
    that combines map-side.
    """
    ingest = F.unix_micros(F.col("ingest_time_utc").try_cast("timestamp"))
    delay = ((ingest - F.col("kafka_timestamp_ms") * 1000) / 1_000_000).alias("_delay")
    timed = bronze.select(*keys, delay)
    return timed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("deliveries"), F.count("_delay").alias("timed_deliveries"),
        F.avg("_delay").alias("mean_delay_seconds"), F.max("_delay").alias("max_delay_seconds"),
        F.count(F.when(F.col("_delay") > late_after_seconds, True)).alias("late_deliveries"))


def _json_type(value: Column) -> Column:
    """The JSON name of a VARIANT value's type."""
    kind = F.schema_of_variant(value)
    named = F.when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean").when(kind == "VOID", "null")
    return named.when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array").otherwise("number")


def payload_drift(bronze: DataFrame) -> DataFrame:
    """Which top-level fields arrived each day with which JSON types, and which of these are new.

    ``deliveries`` counts the day's payloads that hold the field with that type, ``payloads`` all its payloads.
    ``is_new`` says that no earlier day had the field with that type.  Payloads that are not JSON objects do
    not count.  If a name repeats in a payload, its last value counts.

    Every payload also yields one entry without a name, so one pass and one shuffle give both counts.
    """
    allow_repeated_names(bronze.sparkSession)
    text = F.col("payload_json")
    is_object = is_json_value(text) & text.rlike(r"^\s*\{")
    fields = F.map_entries(F.try_variant_get(F.try_parse_json(F.when(is_object, text)), "$", "map<string,variant>"))
    typed = F.transform(fields, lambda f: F.struct(f["key"].alias("field"), _json_type(f["value"]).alias("json_type")))
    payload = F.array(F.struct(F.lit(None).cast("string").alias("field"), F.lit(None).cast("string").alias("json_type")))
    found = bronze.select("dt", F.inline(F.concat(payload, typed)))       # NULL, so no rows, for other texts
    counts = found.groupBy("dt", "field", "json_type").agg(F.count(F.lit(1)).alias("deliveries"))
    of_day = F.max(F.when(F.col("field").isNull(), F.col("deliveries"))).over(Window.partitionBy("dt"))
    first_day = F.min("dt").over(Window.partitionBy("field", "json_type"))
    return counts.withColumn("payloads", of_day).where(F.col("field").isNotNull()).withColumn(
        "is_new", F.col("dt") == first_day)
