"""Queries that watch the lake over time: rejects, mart history, backfill changes, unscored and differing rows.

The ``*_SQL`` constants state, in DuckDB's dialect over the same tables, what the query of the same
name returns.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estatelake import schemas
from estatelake.operators import changes, cleaning
from estatelake.plans.gold import run_gold
from estatelake.plans.silver import FACT_COLUMNS, SILVER_COLUMNS
from estatelake.plans.silver import run_silver
from estatelake.queries.ingest import FLATTEN_BRONZE_SQL, SPEED_ROWS_SQL
from estatelake.queries.marts import RUN_GOLD_SQL
from estatelake.queries.silver import RUN_SILVER_SQL, STORED_SILVER_SQL, features_sql
from estatelake.queries.tables import new_lake, stored_silver, table
from estatelake.session import run_stamp
from estatelake.sources import dumps
from estatelake.sources.lake import append_table, read_table, replace_table

REJECTED_DUMPS_SQL = """
SELECT dump_id, file_name, CASE WHEN json_valid(body) THEN 'not an array' ELSE 'invalid JSON' END AS reason
FROM listing_dumps WHERE CASE WHEN json_valid(body) THEN json_type(body) <> 'ARRAY' ELSE true END
"""

SILVER_REJECTS_SQL = f"""
SELECT ingest_time_utc, topic, "partition", "offset",
       CASE WHEN is_object THEN concat_ws(',', CASE WHEN price IS NULL THEN 'price' END,
            CASE WHEN location IS NULL THEN 'location' END, CASE WHEN year_built IS NULL THEN 'year_built' END)
       ELSE 'payload' END AS failed, payload_json
FROM ({FLATTEN_BRONZE_SQL.replace('SELECT ingest_time_utc', 'SELECT payload_json, p IS NOT NULL AS is_object, ingest_time_utc', 1)})
WHERE price IS NULL OR location IS NULL OR year_built IS NULL
"""

MART_HISTORY_SQL = f"""
SELECT generation_id, r.run_id, r.committed_at, location, count(*) AS total_houses, avg(price) AS avg_price,
       stddev_samp(price) AS std_price, CAST(quantile_disc(price, 0.5) AS INTEGER) AS median_price,
       min(price) AS min_price, max(price) AS max_price, avg(sqft) AS avg_sqft, avg(bedrooms) AS avg_bedrooms,
       avg(bathrooms) AS avg_bathrooms, avg(price_per_sqft) AS avg_price_per_sqft, avg(house_age) AS avg_house_age
FROM (SELECT *, {features_sql()} FROM silver_history) h
JOIN (SELECT generation_id, run_id, max(committed_at) AS committed_at FROM silver_history GROUP BY 1, 2) r
  USING (generation_id)
WHERE h.run_id <= r.run_id GROUP BY 1, 2, 3, 4
"""

BACKFILL_CHANGES_SQL = """
WITH g AS (SELECT generation_id AS g, min(run_id) AS first, lag(generation_id) OVER (ORDER BY generation_id) AS older
           FROM silver_history GROUP BY 1),
sides AS (
  SELECT g, true AS new, h.* FROM silver_history h JOIN g ON generation_id = g AND run_id = first WHERE older IS NOT NULL
  UNION ALL SELECT g, false, h.* FROM silver_history h JOIN g ON generation_id = older),
latest AS (SELECT * FROM sides QUALIFY row_number() OVER (PARTITION BY g, new, id, price, sqft, location, year_built
           ORDER BY "offset" DESC, "partition" DESC, topic DESC) = 1),
n AS (SELECT * FROM latest WHERE new), o AS (SELECT * FROM latest WHERE NOT new)
SELECT coalesce(n.g, o.g) AS generation_id, coalesce(n.id, o.id) AS id, coalesce(n.price, o.price) AS price,
       coalesce(n.sqft, o.sqft) AS sqft, coalesce(n.location, o.location) AS location,
       coalesce(n.year_built, o.year_built) AS year_built,
       CASE WHEN o.g IS NULL THEN 'added' WHEN n.g IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.bedrooms AS old_bedrooms, n.bedrooms AS new_bedrooms, o.bathrooms AS old_bathrooms,
       n.bathrooms AS new_bathrooms, o.condition AS old_condition, n.condition AS new_condition
FROM n FULL JOIN o ON n.g = o.g AND coalesce(n.id, -1) = coalesce(o.id, -1) AND (n.id IS NULL) = (o.id IS NULL)
     AND n.price = o.price AND n.sqft = o.sqft AND n.location = o.location AND n.year_built = o.year_built
WHERE n.g IS NULL OR o.g IS NULL
   OR (n.bedrooms, n.bathrooms, n.condition) IS DISTINCT FROM (o.bedrooms, o.bathrooms, o.condition)
"""

UNSCORED_LISTINGS_SQL = """
SELECT f.* FROM fact_listings f WHERE NOT EXISTS (
  SELECT 1 FROM silver_scores s WHERE s.run_id = (SELECT max(run_id) FROM silver_scores)
  AND s.created_at IS NOT DISTINCT FROM f.created_at AND s.id IS NOT DISTINCT FROM f.id
  AND s.actual_price IS NOT DISTINCT FROM CAST(f.price AS DOUBLE))
"""

_FIELDS = ("id", "price", "sqft", "bedrooms", "bathrooms", "location", "year_built", "condition")
_DIFFERING = ", ".join(f"CASE WHEN s.{c} IS DISTINCT FROM f.{c} THEN '{c}' END" for c in _FIELDS)
LAYER_DIFFERENCES_SQL = f"""
SELECT * FROM (
  SELECT s.topic, s."partition", s."offset", CASE WHEN f.topic IS NULL THEN 'absent' ELSE 'differs' END AS status,
         CASE WHEN f.topic IS NULL THEN '' ELSE concat_ws(',', {_DIFFERING}) END AS differing,
         s.price AS speed_price, f.price AS batch_price
  FROM ({SPEED_ROWS_SQL.replace('SELECT id', 'SELECT topic, "partition", "offset", id', 1)}) s
  JOIN (SELECT topic, "partition", max("offset") AS mark FROM fact_listings GROUP BY 1, 2) m
    ON s.topic = m.topic AND s."partition" = m."partition"
  LEFT JOIN (SELECT DISTINCT topic, "partition", "offset", {", ".join(_FIELDS)} FROM fact_listings) f
    ON s.topic = f.topic AND s."partition" = f."partition" AND s."offset" = f."offset"
  WHERE f.topic IS NOT NULL OR s."offset" <= m.mark)
WHERE status = 'absent' OR differing <> ''
"""

RUN_BATCH_SQL = RUN_GOLD_SQL.replace(STORED_SILVER_SQL, f"{STORED_SILVER_SQL} UNION ALL BY NAME ({RUN_SILVER_SQL})")


def rejected_dumps(spark: SparkSession, root: str) -> DataFrame:
    """Export files that do not hold one JSON array, with the reason."""
    return dumps.rejected_dumps(table(spark, root, "listing_dumps"))


def silver_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Write the deliveries that cleaning drops to the quarantine table and return them."""
    lake = new_lake(spark, "rejects")
    append_table(cleaning.rejected_listings(table(spark, root, "bronze_records")), lake.quarantine)
    return read_table(spark, lake.quarantine)


def mart_history(spark: SparkSession, root: str) -> DataFrame:
    """Location statistics after every cleaning run kept in the lake."""
    return changes.mart_history(table(spark, root, "silver_history"))


def backfill_changes(spark: SparkSession, root: str) -> DataFrame:
    """Listings that each backfill added, removed or changed."""
    return changes.backfill_changes(table(spark, root, "silver_history"))


def unscored_listings(spark: SparkSession, root: str) -> DataFrame:
    """Stored listings that the latest scoring run missed."""
    return changes.unscored_listings(table(spark, root, "fact_listings"), table(spark, root, "silver_scores"))


def layer_differences(spark: SparkSession, root: str) -> DataFrame:
    """Messages that the speed layer served otherwise than the batch layer stored them."""
    return changes.layer_differences(table(spark, root, "listing_messages"), table(spark, root, "fact_listings"))


def run_batch(spark: SparkSession, root: str) -> DataFrame:
    """Clean new bronze rows into the stored tables, then replace the four marts over all of silver."""
    lake, stamp = new_lake(spark, "batch"), run_stamp()
    silver = stored_silver(spark, root)
    replace_table(silver.select(*SILVER_COLUMNS), lake.silver, stamp)
    replace_table(silver.select(*FACT_COLUMNS), lake.fact, stamp)
    run_silver(spark, lake, table(spark, root, "bronze_records"))
    return run_gold(spark, lake, read_table(spark, lake.silver, schemas.SILVER))
