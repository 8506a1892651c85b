"""Deduplication: one delivery per log position, one row per listing business key."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelake.config import BUSINESS_KEY, LATEST_ORDER, LOG_POSITION


def dedup_deliveries(df: DataFrame, keys: Iterable[str] = LOG_POSITION) -> DataFrame:
    """Keep one row per log position, removing redeliveries of the same message.

    Deliveries of a position differ only in when they were archived; the earliest (by the
    remaining columns in order, NULL first) is kept, so a rerun keeps the same row.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    first = df.groupBy(*keys).agg(F.min(F.struct(*rest)).alias("_first"))
    return first.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in rest]).select(*df.columns)


def latest_per_key(df: DataFrame, keys: Iterable[str] = BUSINESS_KEY,
                   order: Iterable[str] = LATEST_ORDER) -> DataFrame:
    """Keep the row with the greatest ``order`` tuple per key; NULL key values group together.

    This is an aggregation of ``max(struct(order..., rest...))`` rather than a window, so each
    task reduces its rows to one per key before the shuffle.  A key that holds a large share of
    all rows, such as one listing re-sent constantly, then costs one row per task instead of
    landing whole in a single task.  Exact repeats collapse.
    """
    keys, order = list(keys), list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    latest = df.groupBy(*keys).agg(F.max(F.struct(*order, *rest)).alias("_latest"))
    return latest.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in order + rest]).select(*df.columns)


def price_history(deliveries: DataFrame, listing: str = "id", order: Iterable[str] = LATEST_ORDER) -> DataFrame:
    """How each listing's asking price moved across its deliveries.

    Per ``listing`` value (NULL ids group together): the number of deliveries, the number of
    distinct prices, the price of the earliest and of the latest delivery by ``order``, the lowest
    and highest price, and ``price_change`` = latest - first.  A repriced house is a new business
    key in silver; this keeps the sequence visible.

    Everything is an aggregate: the distinct count is planned as a combine by (listing, price)
    first, and the first and latest prices are ``min/max(struct)``, so a listing re-sent
    constantly is reduced in every task before it is shuffled.
    """
    order = list(order)
    first = F.min(F.struct(*order, "price"))["price"]
    latest = F.max(F.struct(*order, "price"))["price"]
    history = deliveries.groupBy(listing).agg(
        F.count(F.lit(1)).alias("deliveries"), F.countDistinct("price").alias("prices"),
        first.alias("first_price"), latest.alias("latest_price"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"))
    return history.withColumn("price_change", F.col("latest_price").cast("bigint") - F.col("first_price"))
