"""Report queries over the two serving layers: the speed rows and the batch fact table.

The ``*_SQL`` constants state, in DuckDB's dialect over the same tables, what the query of the same
name returns.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.operators import cleaning, reports
from estatelake.queries.ingest import SPEED_ROWS_SQL
from estatelake.queries.tables import batch_rows, speed_rows, table

SERVE_LAYER_SQL = """
SELECT CAST(price AS DOUBLE) AS price, sqft, bedrooms, bathrooms, year_built, location, condition,
       try_strptime(created_at, '%Y-%m-%d %H:%M:%S.%f') AS created_at
FROM fact_listings
"""

FILTER_LISTINGS_SQL = f"""
SELECT * FROM ({SERVE_LAYER_SQL})
WHERE location IN ('Downtown', 'Waterfront') AND condition IN ('Good', 'Excellent') AND price BETWEEN 150000 AND 600000
"""

FILTERED_MARKET_REPORT_SQL = f"""
SELECT format('{{:,.0f}}', CAST(count(*) AS DOUBLE)) AS listings,
       '$' || format('{{:,.0f}}', coalesce(avg(price), 0)) AS avg_price,
       '$' || format('{{:,.1f}}', coalesce(sum(price), 0) / 1000000) || 'M' AS total_value,
       format('{{:,.0f}}', coalesce(avg(sqft), 0)) AS avg_sqft
FROM ({SERVE_LAYER_SQL}) WHERE location IN ('Downtown', 'Waterfront') AND price BETWEEN 200000 AND 800000
"""

MARKET_KPIS_SQL = """
SELECT count(*) AS listings, coalesce(avg(price), 0) AS avg_price, coalesce(avg(sqft), 0) AS avg_sqft,
       coalesce(sum(CAST(price AS DOUBLE)), 0) AS total_value,
       coalesce(sum(CAST(price AS DOUBLE)) / 1000000, 0) AS total_value_millions
FROM fact_listings
"""

LAYER_SUMMARY_SQL = """
SELECT count(*) AS listings, count(DISTINCT location) AS distinct_locations, avg(price) AS avg_price FROM fact_listings
"""

LAYER_COMPARISON_SQL = f"""
SELECT 'speed' AS layer, count(*) AS listings, count(DISTINCT location) AS distinct_locations,
       avg(price) AS avg_price FROM ({SPEED_ROWS_SQL})
UNION ALL
SELECT 'batch', count(*), count(DISTINCT location), avg(price) FROM fact_listings
"""

LAYER_VOLUMES_SQL = """
SELECT 'speed' AS layer, count(*) AS row_count FROM listing_messages
UNION ALL SELECT 'batch', count(*) FROM fact_listings
"""

FACET_VALUES_SQL = """
SELECT facet, value, CAST(row_number() OVER (PARTITION BY facet ORDER BY value) AS INTEGER) AS position FROM (
  SELECT DISTINCT 'location' AS facet, location AS value FROM fact_listings WHERE location IS NOT NULL
  UNION SELECT DISTINCT 'condition', condition FROM fact_listings WHERE condition IS NOT NULL)
"""

PRICE_BOUNDS_SQL = """
SELECT CASE WHEN count(price) > 0 THEN CAST(trunc(min(price)) AS BIGINT) ELSE 0 END AS min_price,
       CASE WHEN count(price) > 0 THEN CAST(trunc(max(price)) AS BIGINT) ELSE 1000000 END AS max_price
FROM fact_listings
"""

INGEST_COUNT_SQL = f"""
SELECT count(*) AS matching FROM ({SPEED_ROWS_SQL}) WHERE location = 'Downtown' AND price > 0
"""

HOURLY_COUNTS_SQL = """
SELECT date_trunc('hour', "timestamp") AS hour, count(*) AS listings FROM listing_messages GROUP BY 1 ORDER BY 1 DESC
"""

NEWEST_LISTINGS_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY created_at DESC NULLS LAST, price NULLS LAST, sqft NULLS LAST,
           bedrooms NULLS LAST, bathrooms NULLS LAST, year_built NULLS LAST, location NULLS LAST,
           condition NULLS LAST) AS INTEGER) AS position,
         created_at, price, sqft, bedrooms, bathrooms, year_built, location, condition FROM ({SERVE_LAYER_SQL}))
WHERE position <= 20
"""

SPEED_LIVE_FEED_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY created_at DESC NULLS LAST, location NULLS LAST, price NULLS LAST,
           sqft NULLS LAST, bedrooms NULLS LAST, condition NULLS LAST) AS INTEGER) AS position,
         created_at, location, price, sqft, bedrooms, condition FROM ({SPEED_ROWS_SQL}))
WHERE position <= 20
"""



def serve_layer(spark: SparkSession, root: str) -> DataFrame:
    """The batch layer through the eight served columns."""
    return batch_rows(spark, root)


def filter_listings(spark: SparkSession, root: str) -> DataFrame:
    """Batch rows in Downtown or Waterfront, Good or Excellent, priced 150,000 to 600,000."""
    return reports.filter_listings(batch_rows(spark, root), ["Downtown", "Waterfront"], ["Good", "Excellent"],
                                   (150000, 600000))


def filtered_market_report(spark: SparkSession, root: str) -> DataFrame:
    """Report header for Downtown and Waterfront listings priced 200,000 to 800,000."""
    rows = reports.filter_listings(batch_rows(spark, root), ["Downtown", "Waterfront"], [], (200000, 800000))
    return reports.filtered_market_report(rows)


def market_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Headline numbers of the batch layer."""
    return reports.market_kpis(table(spark, root, "fact_listings"))


def layer_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct locations and mean price of the batch layer."""
    return reports.layer_summary(table(spark, root, "fact_listings"))


def layer_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct locations and mean price of the speed and batch layers."""
    return reports.layer_comparison(speed_rows(spark, root), table(spark, root, "fact_listings"))


def layer_volumes(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each serving layer."""
    return reports.layer_volumes(speed_rows(spark, root), table(spark, root, "fact_listings"))


def facet_values(spark: SparkSession, root: str) -> DataFrame:
    """Sorted distinct locations and conditions of the batch layer."""
    return reports.facet_values(table(spark, root, "fact_listings"))


def price_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Lowest and highest batch price."""
    return reports.price_bounds(table(spark, root, "fact_listings"))


def ingest_count(spark: SparkSession, root: str) -> DataFrame:
    """Speed rows in Downtown with a positive price."""
    return reports.ingest_count(cleaning.speed_clean(table(spark, root, "listing_messages")),
                                (F.col("location") == "Downtown") & (F.col("price") > 0))


def hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Speed rows per hour of arrival, newest first."""
    return reports.hourly_counts(speed_rows(spark, root), ts="created_at")


def newest_listings(spark: SparkSession, root: str) -> DataFrame:
    """The twenty newest batch listings."""
    return reports.newest_listings(batch_rows(spark, root), 20)


def speed_live_feed(spark: SparkSession, root: str) -> DataFrame:
    """The twenty most recent speed rows."""
    return reports.speed_live_feed(speed_rows(spark, root), 20)
