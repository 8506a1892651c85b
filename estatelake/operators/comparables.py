"""Comparable listings: the stored houses most like the one in a valuation request."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelake.functions.labels import normalize_label
from estatelake.operators.dedup import latest_per_key
from estatelake.operators.valuation import validate_requests

_NEWEST = ("offset", "partition", "topic", "price", "sqft", "year_built", "location", "condition")


def nearest_values(asked: DataFrame, known: DataFrame, keys: Sequence[str], value: str, n: int) -> DataFrame:
    """For each ``asked`` value, the ``known`` values with the same ``keys`` that can hold its ``n`` nearest houses.

    ``houses`` in ``known`` is the number of houses that a row stands for.  Of the ``n`` closest distinct values on
    either side, those are kept that have fewer than ``n`` houses closer to the asked value; the result adds
    ``near_<value>``.  Asked values are put in one order with the known ones and look back and ahead in it, so no
    pairs are compared.
    """
    keys = list(keys)
    numbers = known.groupBy(*keys, value).agg(F.sum("houses").alias("houses"))
    both = numbers.select(*keys, value, F.struct(value, "houses").alias("known")).unionByName(
        asked.select(*keys, value).dropna(subset=keys).distinct(), allowMissingColumns=True)
    # At equal values the known one comes first, so an asked value finds it when it looks back.
    order = Window.partitionBy(*keys).orderBy(F.col(value), F.col("known").desc_nulls_last())
    around = [F.expr(f"{look}(known, {k}) IGNORE NULLS").over(order) for look in ("lag", "lead") for k in range(1, n + 1)]
    placed = both.select(*keys, value, "known", F.array(*around).alias("around")).where("known IS NULL")

    def distance(near: Column) -> Column:
        return F.abs(near[value] - F.col(value))

    def houses_closer_than(near: Column) -> Column:
        return F.aggregate("around", F.lit(0).cast("bigint"), lambda total, other: total + F.when(
            distance(other) < distance(near), other["houses"]).otherwise(0))

    kept = F.filter("around", lambda near: houses_closer_than(near) < n)
    return placed.select(*keys, value, F.explode(kept[value]).alias(f"near_{value}")).where(f"near_{value} IS NOT NULL")


def comparable_listings(requests: DataFrame, listings: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` listings most like each valid request, numbered by ``rank`` from the nearest.

    Only the newest row of each listing id counts, with a price and a size above 0 and the request's location
    and condition.  Nearest means the smallest difference in sqft, then in year_built, then the smallest id.
    With fewer such listings a request gets fewer rows.

    Requests are reduced to their distinct profiles.  A listing can only be among the nearest if its size is one
    of the ``n`` closest sizes on either side and fewer than ``n`` listings are closer in size, and its year likewise
    among houses of that size.  Per size and year, ``n`` ids are enough.  So each profile meets a bounded number of
    listings, however many are stored.
    """
    place = ["location", "condition"]
    newest = latest_per_key(listings.where(F.col("id").isNotNull()).select("id", *_NEWEST), ["id"], _NEWEST)
    kept = newest.where("price > 0 AND sqft > 0")
    ranked = kept.withColumn("nth", F.row_number().over(
        Window.partitionBy(*place, "sqft", "year_built").orderBy("id"))).where(F.col("nth") <= n)
    # Houses without a year are never among the nearest, so they do not count.
    known = ranked.groupBy(*place, "sqft", "year_built").agg(F.count("year_built").alias("houses"))
    valid = validate_requests(requests).where("valid").withColumns({c: normalize_label(c) for c in place})
    profiles = valid.select(*place, "sqft", "year_built").distinct()

    sizes = profiles.join(nearest_values(profiles, known, place, "sqft", n), [*place, "sqft"])
    wanted = sizes.select(*place, F.col("near_sqft").alias("sqft"), "year_built")
    years = nearest_values(wanted, known, [*place, "sqft"], "year_built", n)
    houses = ranked.select(*place, F.col("sqft").alias("near_sqft"), F.col("year_built").alias("near_year_built"),
                           "id", "price")
    near = (sizes.join(years.withColumnRenamed("sqft", "near_sqft"), [*place, "near_sqft", "year_built"])
            .join(houses, [*place, "near_sqft", "near_year_built"]))
    closest = Window.partitionBy(*place, "sqft", "year_built").orderBy(
        F.abs(F.col("near_sqft") - F.col("sqft")), F.abs(F.col("near_year_built") - F.col("year_built")), "id")
    best = near.withColumn("rank", F.row_number().over(closest)).where(F.col("rank") <= n)
    return valid.select("request_id", *place, "sqft", "year_built").join(best, [*place, "sqft", "year_built"]).select(
        "request_id", "rank", "id", "price", F.col("near_sqft").alias("sqft"), F.col("near_year_built").alias("year_built"),
        (F.col("price") / F.col("near_sqft")).alias("price_per_sqft"))
