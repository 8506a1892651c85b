"""Queries that follow the market: listing versions, the live view, the merged layers, comparables and payload drift.

The ``*_SQL`` constants state, in DuckDB's dialect over the same tables, what the query of the same
name returns.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estatelake.operators import audits, comparables, versions
from estatelake.queries.ingest import DECODED_SQL, FLATTEN_BRONZE_SQL, label_sql
from estatelake.queries.silver import cleaned_sql
from estatelake.queries.tables import message_batches, new_lake, table
from estatelake.queries.valuation import VALIDATED_SQL
from estatelake.sources.lake import read_table, replace_table
from estatelake.streaming.market import read_live_market, run_live_market

#: Micro-batches that the stored messages are streamed in.
MICRO_BATCHES = 4

# Message values under the batch cleaning profile; the message time travels as ingest_time_utc.
_CLEAN_MESSAGES = cleaned_sql(FLATTEN_BRONZE_SQL.replace(
    "FROM bronze_records", """FROM (SELECT "timestamp" AS ingest_time_utc, topic, "partition", "offset",
                                           0 AS kafka_timestamp_ms, decode(value) AS payload_json FROM listing_messages)"""))

LISTING_VERSIONS_SQL = f"""
WITH changes AS (
  SELECT *, coalesce(fields IS DISTINCT FROM lag(fields) OVER w, true) AS changed
  FROM (SELECT *, ingest_time_utc AS sent_at, struct_pack(price, sqft, bedrooms, bathrooms, location, year_built, condition) AS fields
        FROM ({_CLEAN_MESSAGES}) WHERE id IS NOT NULL)
  WINDOW w AS (PARTITION BY id ORDER BY sent_at, "offset", "partition", topic)),
numbered AS (
  SELECT *, sum(changed::INT) OVER (PARTITION BY id ORDER BY sent_at, "offset", "partition", topic ROWS UNBOUNDED PRECEDING) AS version
  FROM changes),
versions AS (
  SELECT id, CAST(version AS INTEGER) AS version, min(sent_at) AS valid_from, count(*) AS messages, any_value(fields) AS fields
  FROM numbered GROUP BY ALL)
SELECT id, version, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY version) AS valid_to, messages,
       unnest(fields)
FROM versions
"""

LIVE_MARKET_SQL = f"""
SELECT date_trunc('hour', "timestamp") AS hour, {label_sql("coalesce(location, 'Unknown')")} AS location,
       count(*) AS messages, avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price
FROM ({DECODED_SQL}) GROUP BY 1, 2
"""

MERGED_LISTINGS_SQL = f"""
SELECT * FROM (
  SELECT 'batch' AS layer, * EXCLUDE (created_at) FROM fact_listings
  UNION ALL BY NAME
  SELECT 'speed' AS layer, c.* EXCLUDE (ingest_time_utc) FROM ({_CLEAN_MESSAGES}) c
  LEFT JOIN (SELECT topic, "partition", max("offset") AS mark FROM fact_listings GROUP BY 1, 2) m USING (topic, "partition")
  WHERE m.mark IS NULL OR c."offset" > m.mark)
QUALIFY row_number() OVER (PARTITION BY id, price, sqft, location, year_built
    ORDER BY "offset" DESC, "partition" DESC, topic DESC, bedrooms DESC NULLS LAST, bathrooms DESC NULLS LAST,
             condition DESC NULLS LAST) = 1
"""

COMPARABLE_LISTINGS_SQL = f"""
WITH candidates AS (
  SELECT * FROM fact_listings WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY "offset" DESC, "partition" DESC, topic DESC, price DESC, sqft DESC,
                             year_built DESC, location DESC, condition DESC) = 1),
requests AS (SELECT row_number() OVER () AS n, * FROM ({VALIDATED_SQL}) WHERE valid)
SELECT request_id, CAST(row_number() OVER nearest AS INTEGER) AS rank, c.id, c.price, c.sqft, c.year_built,
       c.price / c.sqft AS price_per_sqft
FROM requests r JOIN candidates c ON c.location = r.nloc AND c.condition = r.ncond AND c.price > 0 AND c.sqft > 0
WINDOW nearest AS (PARTITION BY r.n ORDER BY abs(c.sqft - r.sqft), abs(c.year_built - r.year_built), c.id)
QUALIFY row_number() OVER nearest <= 5
"""

PAYLOAD_DRIFT_SQL = r"""
WITH payloads AS (
  SELECT row_number() OVER () AS n, dt, payload_json FROM bronze_records
  WHERE CASE WHEN json_valid(payload_json) THEN json_type(payload_json) = 'OBJECT' ELSE false END),
fields AS (
  SELECT n, dt, e.key AS field, arg_max(e.type, e.id) AS type
  FROM payloads, json_each(payload_json) AS e GROUP BY n, dt, e.key),
counts AS (
  SELECT dt, field, CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                              WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type,
         count(*) AS deliveries
  FROM fields GROUP BY ALL)
SELECT dt, field, json_type, deliveries, payloads, dt = min(dt) OVER (PARTITION BY field, json_type) AS is_new
FROM counts JOIN (SELECT dt, count(*) AS payloads FROM payloads GROUP BY dt) USING (dt)
"""


def listing_versions(spark: SparkSession, root: str) -> DataFrame:
    """Write the history table of all listing versions and return it."""
    lake = new_lake(spark, "versions")
    replace_table(versions.listing_versions(table(spark, root, "listing_messages")), lake.listing_versions)
    return read_table(spark, lake.listing_versions)


def live_market(spark: SparkSession, root: str) -> DataFrame:
    """Stream all messages, in a few micro-batches, through the live market view and return its last state."""
    lake = new_lake(spark, "market")
    run_live_market(message_batches(spark, root, MICRO_BATCHES), lake.live_market, lake.checkpoint("market"),
                    available_now=True).awaitTermination()
    return read_live_market(spark, lake.live_market)


def merged_listings(spark: SparkSession, root: str) -> DataFrame:
    """Stored listings together with the messages that are not stored yet."""
    return versions.merged_listings(table(spark, root, "fact_listings"), table(spark, root, "listing_messages"))


def comparable_listings(spark: SparkSession, root: str) -> DataFrame:
    """The five stored listings most like each valid valuation request."""
    return comparables.comparable_listings(table(spark, root, "valuation_requests"), table(spark, root, "fact_listings"))


def payload_drift(spark: SparkSession, root: str) -> DataFrame:
    """Fields and JSON types of the archived payloads per day."""
    return audits.payload_drift(table(spark, root, "bronze_records"))
