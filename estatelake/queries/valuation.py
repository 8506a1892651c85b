"""What-if valuation queries over a table of requests: checks, features, rule-based price, band and log.

The ``*_SQL`` constants state, in DuckDB's dialect over the same tables, what the query of the same
name returns.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake import schemas
from estatelake.operators import valuation
from estatelake.plans.valuation import value_requests as valuation_job
from estatelake.queries.ingest import label_sql
from estatelake.queries.tables import new_lake, table
from estatelake.sources.lake import read_table

_REQ = f"""
SELECT *, {label_sql('location')} AS nloc, {label_sql('condition')} AS ncond FROM valuation_requests
"""

_HEURISTIC = f"""
SELECT *, sqft * rate * adjustment * age_factor + 5000 * bedrooms + 3000 * bathrooms AS predicted_price
FROM (
  SELECT *,
    CAST(CASE nloc WHEN 'Waterfront' THEN 500 WHEN 'City Center' THEN 450 WHEN 'Downtown' THEN 400
         WHEN 'Mountain' THEN 300 WHEN 'Suburb' THEN 250 WHEN 'Countryside' THEN 180 WHEN 'Rural' THEN 150
         ELSE 250 END AS DOUBLE) AS rate,
    CAST(CASE ncond WHEN 'Excellent' THEN 1.3 WHEN 'Good' THEN 1.1 WHEN 'Fair' THEN 0.9 WHEN 'Poor' THEN 0.7
         ELSE 1.0 END AS DOUBLE) AS adjustment,
    CASE WHEN year_built IS NOT NULL THEN greatest(0.5, 1 - (2026 - year_built) / 200.0) END AS age_factor
  FROM ({_REQ}))
"""

VALIDATED_SQL = f"""
SELECT *, failed = '' AS valid FROM (
  SELECT *, concat_ws(',',
    CASE WHEN coalesce(sqft BETWEEN 100 AND 10000, false) THEN NULL ELSE 'sqft' END,
    CASE WHEN coalesce(bedrooms BETWEEN 0 AND 10, false) THEN NULL ELSE 'bedrooms' END,
    CASE WHEN coalesce(bathrooms BETWEEN 0 AND 10, false) THEN NULL ELSE 'bathrooms' END,
    CASE WHEN coalesce(year_built BETWEEN 1800 AND 2026, false) THEN NULL ELSE 'year_built' END,
    CASE WHEN coalesce(nloc IN ('Downtown', 'Suburb', 'Rural', 'Waterfront', 'Mountain', 'City Center',
                                'Countryside'), false) THEN NULL ELSE 'location' END,
    CASE WHEN coalesce(ncond IN ('Excellent', 'Good', 'Fair', 'Poor'), false) THEN NULL ELSE 'condition' END
  ) AS failed FROM ({_HEURISTIC}))
"""

VALIDATE_REQUESTS_SQL = f"SELECT request_id, valid, failed FROM ({VALIDATED_SQL})"

REQUEST_FEATURES_SQL = f"""
SELECT request_id, CAST(2026 - year_built AS DOUBLE) AS house_age, CAST(bedrooms + bathrooms AS DOUBLE) AS total_rooms,
       CAST(CASE ncond WHEN 'Excellent' THEN 3 WHEN 'Good' THEN 2 WHEN 'Fair' THEN 1 ELSE 0 END AS DOUBLE)
         AS condition_score,
       CASE WHEN price IS NULL THEN 0.0 ELSE CAST(price AS DOUBLE) / greatest(sqft, 1) END AS price_per_sqft
FROM ({_REQ})
"""

HEURISTIC_VALUATION_SQL = f"SELECT request_id, rate, adjustment, age_factor, predicted_price FROM ({_HEURISTIC})"

VALUATION_BAND_SQL = f"""
SELECT request_id, predicted_price, 0.9 * predicted_price AS lower_bound, 1.1 * predicted_price AS upper_bound,
       CASE WHEN sqft <> 0 THEN predicted_price / sqft END AS price_per_sqft
FROM ({_HEURISTIC}) WHERE predicted_price IS NOT NULL
"""

VALUATION_BREAKDOWN_SQL = f"""
SELECT request_id, factor, impact, share, share * predicted_price AS amount
FROM ({_HEURISTIC}) h,
     (VALUES ('Base (Location)', 'High', 0.40), ('Sqft Factor', 'High', 0.30), ('Condition Adj.', 'Medium', 0.15),
             ('Age Factor', 'Medium', 0.10), ('Room Premium', 'Low', 0.05)) AS f(factor, impact, share)
WHERE predicted_price IS NOT NULL
"""

VALUE_REQUESTS_FALLBACK_SQL = f"""
SELECT request_id, predicted_price, 0.9 * predicted_price AS lower_bound, 1.1 * predicted_price AS upper_bound,
       predicted_price / sqft AS price_per_sqft, 'heuristic' AS model_used
FROM ({VALIDATED_SQL}) WHERE valid
"""

VALUATION_HISTORY_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY requested_at, request_id) AS INTEGER) AS position, request_id, requested_at,
       sqft, bedrooms, bathrooms, location, predicted_price
FROM (SELECT * FROM ({VALIDATED_SQL}) WHERE valid ORDER BY requested_at DESC, request_id DESC LIMIT 10)
"""


def _requests(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "valuation_requests")


def validate_requests(spark: SparkSession, root: str) -> DataFrame:
    """Each request's validity and the form rules it fails."""
    return valuation.validate_requests(_requests(spark, root)).select("request_id", "valid", "failed")


def request_features(spark: SparkSession, root: str) -> DataFrame:
    """Derived model inputs of each request."""
    return valuation.request_features(_requests(spark, root)).select(
        "request_id", "house_age", "total_rooms", "condition_score", "price_per_sqft")


def heuristic_valuation(spark: SparkSession, root: str) -> DataFrame:
    """Rule-based price of every request."""
    return valuation.heuristic_price(_requests(spark, root)).select(
        "request_id", "rate", "adjustment", "age_factor", "predicted_price")


def _priced(spark: SparkSession, root: str) -> DataFrame:
    return valuation.heuristic_price(_requests(spark, root)).where(F.col("predicted_price").isNotNull())


def valuation_band(spark: SparkSession, root: str) -> DataFrame:
    """The fixed ±10% band and price per square foot of each rule-based valuation."""
    return valuation.valuation_band(_priced(spark, root)).select(
        "request_id", "predicted_price", "lower_bound", "upper_bound", "price_per_sqft")


def valuation_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Five fixed shares of each rule-based valuation."""
    return valuation.valuation_breakdown(_priced(spark, root))


def valuation_history(spark: SparkSession, root: str) -> DataFrame:
    """The last ten valuations logged by a rule-based run, oldest first."""
    lake = new_lake(spark, "valuations")
    valuation_job(spark, _requests(spark, root), model_root=lake.models, log_path=lake.valuations)
    return valuation.valuation_history(read_table(spark, lake.valuations, schemas.VALUATION_LOG))


def value_requests_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Value every valid request by the rules, as when no model exists."""
    lake = new_lake(spark, "valuations")
    return valuation_job(spark, table(spark, root, "valuation_requests"), model_root=lake.models,
                         log_path=lake.valuations)
