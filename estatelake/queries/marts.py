"""Queries of the gold stage: the four market marts and the rankings and shares built on them.

The ``*_SQL`` constants state, in DuckDB's dialect over the same tables, what the query of the same
name returns; the median is the exact lower median, which the sketch must stay close to.
"""
from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from estatelake.operators import marts, reports
from estatelake.plans.gold import run_gold as gold_job
from estatelake.queries.silver import STORED_SILVER_SQL
from estatelake.queries.tables import new_lake, stored_silver, table
from estatelake.sources.lake import read_table, replace_table

_MEDIAN = "CAST(quantile_disc(price, 0.5) AS INTEGER)"

LOCATION_STATS_SQL = f"""
SELECT location, count(*) AS total_houses, avg(price) AS avg_price, stddev_samp(price) AS std_price,
       {_MEDIAN} AS median_price, min(price) AS min_price, max(price) AS max_price, avg(sqft) AS avg_sqft,
       avg(bedrooms) AS avg_bedrooms, avg(bathrooms) AS avg_bathrooms, avg(price_per_sqft) AS avg_price_per_sqft,
       avg(house_age) AS avg_house_age, CAST(now() AS TIMESTAMP) AS as_of_utc
FROM ({STORED_SILVER_SQL}) GROUP BY location
"""

CONDITION_STATS_SQL = f"""
SELECT condition, count(*) AS total_houses, avg(price) AS avg_price, {_MEDIAN} AS median_price,
       avg(price_per_sqft) AS avg_price_per_sqft, avg(house_age) AS avg_house_age, avg(sqft) AS avg_sqft,
       avg(condition_score) AS avg_condition_score, CAST(now() AS TIMESTAMP) AS as_of_utc
FROM ({STORED_SILVER_SQL}) GROUP BY condition
"""

BEDROOM_ANALYSIS_SQL = f"""
SELECT bedrooms, count(*) AS total_houses, avg(price) AS avg_price, {_MEDIAN} AS median_price,
       min(price) AS min_price, max(price) AS max_price, avg(sqft) AS avg_sqft,
       avg(price_per_sqft) AS avg_price_per_sqft, avg(total_rooms) AS avg_total_rooms,
       CAST(now() AS TIMESTAMP) AS as_of_utc
FROM ({STORED_SILVER_SQL}) WHERE bedrooms > 0 GROUP BY bedrooms ORDER BY bedrooms
"""

YEAR_BUILT_TRENDS_SQL = f"""
SELECT CAST(floor(year_built / 10) * 10 AS INTEGER) AS decade, count(*) AS total_houses, avg(price) AS avg_price,
       avg(price_per_sqft) AS avg_price_per_sqft, avg(sqft) AS avg_sqft, avg(house_age) AS avg_age,
       {_MEDIAN} AS median_price, CAST(now() AS TIMESTAMP) AS as_of_utc
FROM ({STORED_SILVER_SQL}) GROUP BY 1 ORDER BY 1
"""

RUN_GOLD_SQL = f"""
WITH s AS ({STORED_SILVER_SQL})
SELECT 'location' AS mart, location AS group_value, count(*) AS total_houses, avg(price) AS avg_price,
       {_MEDIAN} AS median_price, avg(sqft) AS avg_sqft, avg(price_per_sqft) AS avg_price_per_sqft
FROM s GROUP BY location
UNION ALL
SELECT 'condition', condition, count(*), avg(price), {_MEDIAN}, avg(sqft), avg(price_per_sqft)
FROM s GROUP BY condition
UNION ALL
SELECT 'bedrooms', CAST(bedrooms AS VARCHAR), count(*), avg(price), {_MEDIAN}, avg(sqft), avg(price_per_sqft)
FROM s WHERE bedrooms > 0 GROUP BY bedrooms
UNION ALL
SELECT 'decade', CAST(CAST(floor(year_built / 10) * 10 AS INTEGER) AS VARCHAR), count(*), avg(price),
       {_MEDIAN}, avg(sqft), avg(price_per_sqft)
FROM s GROUP BY CAST(floor(year_built / 10) * 10 AS INTEGER)
"""

def _rank_sql(group: str) -> str:
    return f"""
SELECT {group}, count(*) AS total_houses, avg(price) AS avg_price,
       CAST(row_number() OVER (ORDER BY avg(price) DESC NULLS LAST, {group} ASC NULLS LAST) AS INTEGER) AS price_rank
FROM fact_listings GROUP BY {group}
"""

LOCATION_RANK_SQL = _rank_sql("location")

CONDITION_RANK_SQL = _rank_sql("condition")

LOCATION_SHARE_SQL = """
SELECT location, count(*) AS total_houses, count(*) / sum(count(*)) OVER () AS share
FROM fact_listings GROUP BY location
"""


def run_gold(spark: SparkSession, root: str) -> DataFrame:
    """Replace the four marts from the stored silver rows; one summary row per group."""
    return gold_job(spark, new_lake(spark, "gold"), stored_silver(spark, root))


def _mart_query(spark: SparkSession, root: str, spec: marts.Mart) -> DataFrame:
    lake = new_lake(spark, spec.name)
    rows = marts.mart(stored_silver(spark, root), spec, datetime.now(timezone.utc))
    replace_table(rows, lake.gold(spec.name))
    return read_table(spark, lake.gold(spec.name))


def location_stats(spark: SparkSession, root: str) -> DataFrame:
    """Replace the location mart and return it."""
    return _mart_query(spark, root, marts.LOCATION)


def condition_stats(spark: SparkSession, root: str) -> DataFrame:
    """Replace the condition mart and return it."""
    return _mart_query(spark, root, marts.CONDITION)


def bedroom_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Replace the bedroom mart and return it."""
    return _mart_query(spark, root, marts.BEDROOMS)


def year_built_trends(spark: SparkSession, root: str) -> DataFrame:
    """Replace the decade mart and return it."""
    return _mart_query(spark, root, marts.DECADE)


def location_rank(spark: SparkSession, root: str) -> DataFrame:
    """Locations ranked by mean price, highest first."""
    return reports.mean_price_rank(table(spark, root, "fact_listings"), "location")


def condition_rank(spark: SparkSession, root: str) -> DataFrame:
    """Conditions ranked by mean price, highest first."""
    return reports.mean_price_rank(table(spark, root, "fact_listings"), "condition")


def location_share(spark: SparkSession, root: str) -> DataFrame:
    """Each location's share of all stored houses."""
    return reports.location_share(table(spark, root, "fact_listings"))
