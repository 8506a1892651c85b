"""Listings over time: their versions with validity spans, and the market with its newest messages merged in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelake.config import LATEST_ORDER, LISTING_FIELDS
from estatelake.operators.cleaning import clean_messages
from estatelake.operators.dedup import latest_per_key
from estatelake.operators.marks import after_high_water, high_water_marks

#: What makes a new version when it changes.
VERSION_FIELDS = tuple(c for c in LISTING_FIELDS if c != "id")
_ORDER = ("timestamp", "offset", "partition", "topic")


def listing_versions(messages: DataFrame, span: str = "day") -> DataFrame:
    """Every version of each listing, with the time in which it was valid and how many messages stated it.

    A version is a longest run of successive messages of one ``id`` (by message time, then log position) with
    equal fields after cleaning.  ``valid_to`` is the start of the next version, NULL for the last.  Messages
    that cleaning drops and those without an id do not count.

    Runs are found within each ``span`` of time first, and only one summary row per listing and span is put in
    order across spans.  So a listing that is re-sent constantly is spread over as many tasks as it has spans.
    """
    rows = clean_messages(messages, _ORDER).where(F.col("id").isNotNull())
    rows = rows.select("id", F.date_trunc(span, "timestamp").alias("span"), F.struct(*_ORDER).alias("at"),
                       F.struct(*VERSION_FIELDS).alias("fields"))
    in_span = Window.partitionBy("id", "span").orderBy("at")
    changed = ~F.col("fields").eqNullSafe(F.lag("fields").over(in_span))
    starts = rows.withColumn("changed", changed.cast("int")).withColumn("run", F.sum("changed").over(in_span))
    # The first row of a span is compared with NULL, so every span starts with run 1.
    runs = starts.groupBy("id", "span", "run").agg(
        F.min("at.timestamp").alias("valid_from"), F.count(F.lit(1)).alias("messages"), F.first("fields").alias("fields"))

    spans = runs.groupBy("id", "span").agg(F.max("run").alias("runs"), F.min_by("fields", "run").alias("first"),
                                           F.max_by("fields", "run").alias("last"))
    by_time = Window.partitionBy("id").orderBy("span")
    goes_on = F.col("first").eqNullSafe(F.lag("last").over(by_time)).cast("int")
    spans = spans.withColumn("goes_on", goes_on)
    before = F.sum(F.col("runs") - F.col("goes_on")).over(by_time) - F.col("runs")
    placed = runs.join(spans.select("id", "span", before.alias("before")), ["id", "span"])

    version = (F.col("before") + F.col("run")).cast("int")
    versions = placed.groupBy("id", version.alias("version")).agg(
        F.min("valid_from").alias("valid_from"), F.sum("messages").alias("messages"), F.first("fields").alias("fields"))
    # Each version tells the one before it when it ended.
    told = versions.select("id", F.inline(F.array(
        F.struct("version", "valid_from", F.lit(None).cast("timestamp").alias("valid_to"), "messages", "fields"),
        F.struct((F.col("version") - 1).alias("version"), F.lit(None).cast("timestamp").alias("valid_from"),
                 F.col("valid_from").alias("valid_to"), F.lit(None).cast("bigint").alias("messages"),
                 F.lit(None).cast(versions.schema["fields"].dataType).alias("fields")))))
    whole = told.where("version > 0").groupBy("id", "version").agg(
        *[F.max(c).alias(c) for c in ("valid_from", "valid_to", "messages")], F.first("fields", True).alias("fields"))
    return whole.select("id", "version", "valid_from", "valid_to", "messages", "fields.*")


def merged_listings(fact: DataFrame, messages: DataFrame) -> DataFrame:
    """The latest row of each listing over the stored rows and the messages that are not stored yet.

    ``layer`` is 'batch' for a stored row and 'speed' for a message above its partition's highest stored
    offset.  Such messages are cleaned as the batch layer would clean them.
    """
    fresh = clean_messages(after_high_water(messages, high_water_marks(fact)), ("topic", "partition", "offset"))
    columns = ["topic", "partition", "offset", *LISTING_FIELDS]
    both = fact.select(F.lit("batch").alias("layer"), *columns).unionByName(
        fresh.select(F.lit("speed").alias("layer"), *columns))
    return latest_per_key(both, order=(*LATEST_ORDER, "bedrooms", "bathrooms", "condition"))
