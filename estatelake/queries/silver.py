"""Queries of the cleaning stage: typed and cleaned bronze rows, deduplication, marks and the silver job.

The ``*_SQL`` constants state, in DuckDB's dialect over the same tables, what the query of the same
name returns.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estatelake.operators import cleaning, dedup, marks
from estatelake.plans.silver import run_silver as silver_job
from estatelake.queries.ingest import FLATTEN_BRONZE_SQL, canonical_time_sql, label_sql
from estatelake.queries.tables import new_lake, stored_silver, table
from estatelake.sources.lake import stored

def cleaned_sql(flat: str) -> str:
    """The batch cleaning profile over flattened payloads."""
    return f"""
SELECT ingest_time_utc, topic, "partition", "offset", id, price, coalesce(sqft, 0) AS sqft,
       coalesce(bedrooms, 0) AS bedrooms, coalesce(bathrooms, 0.0) AS bathrooms, location, year_built,
       coalesce(condition, 'Unknown') AS condition
FROM (SELECT * REPLACE ({label_sql('location')} AS location, {label_sql('condition')} AS condition) FROM ({flat}))
WHERE price IS NOT NULL AND location IS NOT NULL AND year_built IS NOT NULL
"""

CLEAN_LISTINGS_SQL = cleaned_sql(FLATTEN_BRONZE_SQL)

_DEDUP_CLEAN = f"""
SELECT * FROM ({CLEAN_LISTINGS_SQL})
QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset"
    ORDER BY ingest_time_utc NULLS FIRST, id NULLS FIRST, price NULLS FIRST, sqft NULLS FIRST,
             bedrooms NULLS FIRST, bathrooms NULLS FIRST, location NULLS FIRST, year_built NULLS FIRST,
             condition NULLS FIRST) = 1
"""

_LATEST = f"""
SELECT * FROM ({_DEDUP_CLEAN})
QUALIFY row_number() OVER (PARTITION BY id, price, sqft, location, year_built
    ORDER BY "offset" DESC, "partition" DESC, topic DESC) = 1
"""

def features_sql(alias: str = "") -> str:
    a = f"{alias}." if alias else ""
    return (f"CAST({a}price AS DOUBLE) / ({a}sqft + 0.1) AS price_per_sqft, 2026 - {a}year_built AS house_age, "
            f"CAST({a}bedrooms + {a}bathrooms AS DOUBLE) AS total_rooms, "
            f"CASE {a}condition WHEN 'Excellent' THEN 3 WHEN 'Good' THEN 2 WHEN 'Fair' THEN 1 ELSE 0 END "
            f"AS condition_score")

STORED_SILVER_SQL = f"SELECT *, {features_sql()} FROM fact_listings"

_SILVER_ROWS = """
SELECT topic, "partition", "offset", {canonical} AS created_at, id, price, sqft, bedrooms, bathrooms, location,
       year_built, condition, {features}
FROM ({latest}) l
{marks}
"""

_MARKS_FILTER = """
LEFT JOIN (SELECT topic AS m_topic, "partition" AS m_partition, max("offset") AS mark FROM fact_listings
           GROUP BY 1, 2) m ON l.topic = m.m_topic AND l."partition" = m.m_partition
WHERE m.mark IS NULL OR l."offset" > m.mark
"""

DEDUP_DELIVERIES_SQL = """
SELECT * FROM bronze_records
QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset"
    ORDER BY ingest_time_utc NULLS FIRST, kafka_timestamp_ms NULLS FIRST, payload_json NULLS FIRST,
             dt NULLS FIRST, hour NULLS FIRST) = 1
"""

LATEST_PER_KEY_SQL = f"SELECT * EXCLUDE (ingest_time_utc) FROM ({_LATEST})"

# Per listing id over cleaned, deduplicated deliveries: how its price moved in log order.
PRICE_HISTORY_SQL = f"""
SELECT id, count(*) AS deliveries, count(DISTINCT price) AS prices,
       min(struct_pack(o := "offset", p := "partition", t := topic, price := price)).price AS first_price,
       max(struct_pack(o := "offset", p := "partition", t := topic, price := price)).price AS latest_price,
       min(price) AS min_price, max(price) AS max_price,
       CAST(max(struct_pack(o := "offset", p := "partition", t := topic, price := price)).price AS BIGINT)
         - min(struct_pack(o := "offset", p := "partition", t := topic, price := price)).price AS price_change
FROM ({_DEDUP_CLEAN})
GROUP BY id
"""

HIGH_WATER_MARKS_SQL = """
SELECT topic, "partition", max("offset") AS max_offset FROM fact_listings GROUP BY topic, "partition"
"""

NEW_SINCE_MARKS_SQL = """
SELECT b.* FROM bronze_records b
LEFT JOIN (SELECT topic, "partition", max("offset") AS mark FROM fact_listings GROUP BY 1, 2) m
  ON b.topic = m.topic AND b."partition" = m."partition"
WHERE m.mark IS NULL OR b."offset" > m.mark
"""

SILVER_FEATURES_SQL = f"""
SELECT created_at, id, price, sqft, bedrooms, bathrooms, location, year_built, condition, {features_sql()}
FROM fact_listings
"""

# Rows sharing a key and a log position (a position stored by two runs) tie; the greatest of the
# remaining columns, NULL lowest, wins.
CURRENT_LISTINGS_SQL = """
SELECT * FROM fact_listings
QUALIFY row_number() OVER (PARTITION BY id, price, sqft, location, year_built
    ORDER BY "offset" DESC, "partition" DESC, topic DESC, created_at DESC NULLS LAST, bedrooms DESC NULLS LAST,
             bathrooms DESC NULLS LAST, condition DESC NULLS LAST) = 1
"""

RUN_SILVER_SQL = _SILVER_ROWS.format(canonical=canonical_time_sql("l.ingest_time_utc"), features=features_sql("l"),
                                     latest=_LATEST, marks=_MARKS_FILTER)

SILVER_BACKFILL_SQL = _SILVER_ROWS.format(canonical=canonical_time_sql("l.ingest_time_utc"), features=features_sql("l"),
                                          latest=_LATEST, marks="")


def clean_listings(spark: SparkSession, root: str) -> DataFrame:
    """Bronze deliveries after the batch cleaning profile."""
    return cleaning.clean_listings(table(spark, root, "bronze_records"))


def dedup_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """One bronze delivery per log position."""
    return dedup.dedup_deliveries(table(spark, root, "bronze_records"))


def latest_per_key(spark: SparkSession, root: str) -> DataFrame:
    """The highest-offset cleaned delivery of each business key."""
    cleaned = dedup.dedup_deliveries(cleaning.clean_listings(table(spark, root, "bronze_records")))
    # With one row per log position, the archive time decides nothing more and need not be shuffled again.
    return dedup.latest_per_key(cleaned.drop("ingest_time_utc"))


def price_history(spark: SparkSession, root: str) -> DataFrame:
    """Per listing id, its deliveries, distinct prices, first and latest price and the change between them."""
    cleaned = dedup.dedup_deliveries(cleaning.clean_listings(table(spark, root, "bronze_records")))
    return dedup.price_history(cleaned)


def high_water_marks(spark: SparkSession, root: str) -> DataFrame:
    """Highest stored fact offset per topic and partition."""
    return marks.high_water_marks(table(spark, root, "fact_listings"))


def new_since_marks(spark: SparkSession, root: str) -> DataFrame:
    """Bronze rows above the fact table's marks."""
    fact_marks = stored(marks.high_water_marks(table(spark, root, "fact_listings")), "fact-marks")
    return marks.after_high_water(table(spark, root, "bronze_records"), fact_marks)


def silver_features(spark: SparkSession, root: str) -> DataFrame:
    """Stored fact rows with the four derived features."""
    return stored_silver(spark, root).drop("topic", "partition", "offset")


def current_listings(spark: SparkSession, root: str) -> DataFrame:
    """The latest fact row of each business key."""
    return dedup.latest_per_key(table(spark, root, "fact_listings"))


def run_silver(spark: SparkSession, root: str) -> DataFrame:
    """Run the incremental silver job over the bronze archive against the stored fact marks."""
    return silver_job(spark, new_lake(spark, "silver"), table(spark, root, "bronze_records"),
                      prior_fact=table(spark, root, "fact_listings"))


def silver_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild silver and fact from the whole bronze archive."""
    return silver_job(spark, new_lake(spark, "backfill"), table(spark, root, "bronze_records"), mode="overwrite")
