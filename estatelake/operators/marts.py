"""Gold marts: market statistics by location, condition, bedroom count and construction decade.

Each mart is a grouping of silver rows with a list of measures drawn from :data:`MEASURES`.
:func:`all_marts` computes the four in a single scan of silver with grouping sets.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelake.config import MEDIAN_ACCURACY
from estatelake.functions.features import decade


def _measures(accuracy: int) -> dict[str, Column]:
    # Means skip NULLs; the median is a mergeable sketch whose rank error is at most n / accuracy.
    return {
        "total_houses": F.count(F.lit(1)),
        "avg_price": F.avg("price"),
        "std_price": F.stddev_samp("price"),
        "median_price": F.percentile_approx("price", 0.5, accuracy).cast("int"),
        "min_price": F.min("price"),
        "max_price": F.max("price"),
        "avg_sqft": F.avg("sqft"),
        "avg_bedrooms": F.avg("bedrooms"),
        "avg_bathrooms": F.avg("bathrooms"),
        "avg_price_per_sqft": F.avg("price_per_sqft"),
        "avg_house_age": F.avg("house_age"),
        "avg_age": F.avg("house_age"),
        "avg_condition_score": F.avg("condition_score"),
        "avg_total_rooms": F.avg("total_rooms"),
    }



def measures_of(spec: Mart, accuracy: int = MEDIAN_ACCURACY) -> list[Column]:
    """The mart's measures as named aggregates."""
    measures = _measures(accuracy)
    return [measures[m].alias(m) for m in spec.measures]


@dataclass(frozen=True)
class Mart:
    """A mart: its grouping column, measures in output order, a group filter and a sort."""

    name: str
    group: str
    measures: tuple[str, ...]
    min_group: int | None = None
    sort: bool = False


LOCATION = Mart("location_stats", "location", (
    "total_houses", "avg_price", "std_price", "median_price", "min_price", "max_price", "avg_sqft",
    "avg_bedrooms", "avg_bathrooms", "avg_price_per_sqft", "avg_house_age"))
CONDITION = Mart("condition_stats", "condition", (
    "total_houses", "avg_price", "median_price", "avg_price_per_sqft", "avg_house_age", "avg_sqft",
    "avg_condition_score"))
BEDROOMS = Mart("bedroom_analysis", "bedrooms", (
    "total_houses", "avg_price", "median_price", "min_price", "max_price", "avg_sqft",
    "avg_price_per_sqft", "avg_total_rooms"), min_group=1, sort=True)
DECADE = Mart("year_built_trends", "decade", (
    "total_houses", "avg_price", "avg_price_per_sqft", "avg_sqft", "avg_age", "median_price"), sort=True)
MARTS = (LOCATION, CONDITION, BEDROOMS, DECADE)


def _with_decade(silver: DataFrame) -> DataFrame:
    return silver if "decade" in silver.columns else silver.withColumn("decade", decade("year_built"))


def _stamp(df: DataFrame, now: datetime | None) -> DataFrame:
    as_of = F.lit(now).cast("timestamp") if now is not None else F.current_timestamp()
    return df.withColumn("as_of_utc", as_of)


def mart(silver: DataFrame, spec: Mart, now: datetime | None = None, accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """One mart over silver rows, stamped with ``as_of_utc``."""
    rows = _with_decade(silver) if spec.group == "decade" else silver
    if spec.min_group is not None:
        rows = rows.where(F.col(spec.group) >= spec.min_group)
    out = rows.groupBy(spec.group).agg(*measures_of(spec, accuracy))
    if spec.sort:
        out = out.orderBy(spec.group)
    return _stamp(out, now)


def location_stats(silver: DataFrame, now: datetime | None = None, accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Statistics per exact location string ('' is its own group)."""
    return mart(silver, LOCATION, now, accuracy)


def condition_stats(silver: DataFrame, now: datetime | None = None, accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Statistics per exact condition label, with the mean condition score."""
    return mart(silver, CONDITION, now, accuracy)


def bedroom_analysis(silver: DataFrame, now: datetime | None = None, accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Statistics per bedroom count, over listings with at least one bedroom, ascending."""
    return mart(silver, BEDROOMS, now, accuracy)


def year_built_trends(silver: DataFrame, now: datetime | None = None, accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Statistics per construction decade, ascending; a NULL year forms its own decade."""
    return mart(silver, DECADE, now, accuracy)


def all_marts(silver: DataFrame, now: datetime | None = None, accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """The four marts from one scan of silver, as one long DataFrame.

    Grouping sets expand each row once per mart and aggregate partially before the shuffle, so
    the shuffle carries one row per group and task.  ``mart`` names its grouping column, ``group_value`` is
    the group as text, the grouping columns keep their types and every measure of any mart is
    present.  :func:`split_marts` turns it back into the four marts.
    """
    rows = _with_decade(silver)
    groups = [m.group for m in MARTS]
    measures = _measures(accuracy)
    names = list(dict.fromkeys(n for m in MARTS for n in m.measures))
    agg = rows.groupingSets([[F.col(g)] for g in groups], *groups).agg(
        *[measures[n].alias(n) for n in names], F.grouping_id().alias("_gid"))
    # grouping_id sets a bit for every grouping column absent from the set, the first column highest.
    width = len(groups)
    mart_name = None
    group_value = None
    for i, m in enumerate(MARTS):
        gid = (1 << width) - 1 - (1 << (width - 1 - i))
        cond = F.col("_gid") == gid
        mart_name = F.when(cond, F.lit(m.group)) if mart_name is None else mart_name.when(cond, F.lit(m.group))
        value = F.col(m.group).cast("string")
        group_value = F.when(cond, value) if group_value is None else group_value.when(cond, value)
    out = agg.withColumns({"mart": mart_name, "group_value": group_value})
    bedrooms_ok = (F.col("mart") != BEDROOMS.group) | (F.col("bedrooms") >= BEDROOMS.min_group)
    return _stamp(out.where(bedrooms_ok).drop("_gid"), now)


def split_marts(combined: DataFrame) -> dict[str, DataFrame]:
    """The four marts, each with its own columns, from :func:`all_marts` output."""
    out = {}
    for m in MARTS:
        rows = combined.where(F.col("mart") == m.group).select(m.group, *m.measures, "as_of_utc")
        out[m.name] = rows.orderBy(m.group) if m.sort else rows
    return out
