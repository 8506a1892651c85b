"""Queries over stored predictions and training metrics: errors, their summaries and per-run accuracy.

The ``*_SQL`` constants state, in DuckDB's dialect over the same tables, what the query of the same
name returns.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estatelake.operators import diagnostics, reports
from estatelake.queries.tables import table

_RECENT_ORDER = ("as_of_utc DESC NULLS LAST, id ASC NULLS LAST, created_at ASC NULLS LAST, "
                 "actual_price ASC NULLS LAST, predicted_price ASC NULLS LAST, model_path ASC NULLS LAST, "
                 "run_id ASC NULLS LAST")

_BOTH = "actual_price IS NOT NULL AND predicted_price IS NOT NULL"

RESIDUALS_SQL = """
SELECT id, run_id, actual_price, predicted_price, predicted_price - actual_price AS error,
       predicted_price - actual_price > 0 AS over_predicted
FROM price_predictions
"""

ERROR_SUMMARY_SQL = f"""
SELECT count(*) FILTER (WHERE {_BOTH}) AS scored_rows,
       avg(abs(predicted_price - actual_price)) AS mae,
       100 * avg(abs(predicted_price - actual_price) / actual_price) FILTER (WHERE actual_price <> 0) AS mape,
       count(*) FILTER (WHERE {_BOTH} AND actual_price = 0) AS zero_actuals
FROM price_predictions
"""

ERROR_HISTOGRAM_SQL = f"""
WITH e AS (SELECT predicted_price - actual_price AS err FROM price_predictions WHERE {_BOTH}),
r AS (SELECT min(err) AS lo, max(err) AS hi FROM e),
c AS (SELECT m * pow(10, k) AS step FROM (SELECT unnest([1.0, 2.0, 5.0]) AS m), (SELECT unnest(range(-12, 20)) AS k)),
s AS (SELECT CASE WHEN hi = lo THEN 1.0
                  ELSE (SELECT min(step) FROM c WHERE floor(r.hi / step) - floor(r.lo / step) + 1 <= 25) END AS step
      FROM r)
SELECT floor(err / step) * step AS bin_start, (floor(err / step) + 1) * step AS bin_end, step, count(*) AS "rows"
FROM e, s GROUP BY 1, 2, 3
"""

PARITY_EXTENT_SQL = """
SELECT least(min(actual_price), min(predicted_price)) AS lo, greatest(max(actual_price), max(predicted_price)) AS hi
FROM price_predictions
"""

ERROR_BY_RUN_SQL = """
SELECT run_id, count(*) AS total, avg(abs(actual_price - predicted_price)) AS mae
FROM price_predictions GROUP BY run_id ORDER BY run_id DESC LIMIT 10
"""

RECENT_PREDICTION_ERRORS_SQL = f"""
WITH r AS (SELECT * FROM price_predictions ORDER BY {_RECENT_ORDER} LIMIT 500)
SELECT count(*) FILTER (WHERE {_BOTH}) AS scored_rows, avg(abs(predicted_price - actual_price)) AS mae,
       100 * avg(abs(predicted_price - actual_price) / actual_price) FILTER (WHERE actual_price <> 0) AS mape
FROM r
"""

MODEL_ACCURACY_BY_RUN_SQL = f"""
SELECT run_id, count(*) FILTER (WHERE {_BOTH}) AS scored_rows,
       sqrt(avg(power(predicted_price - actual_price, 2))) AS rmse,
       CASE WHEN var_pop(actual_price) FILTER (WHERE {_BOTH}) > 0
            THEN 1 - sum(power(predicted_price - actual_price, 2))
                     / (var_pop(actual_price) FILTER (WHERE {_BOTH}) * count(*) FILTER (WHERE {_BOTH})) END AS r2
FROM price_predictions GROUP BY run_id
"""

RECENT_PREDICTIONS_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY {_RECENT_ORDER}) AS INTEGER) AS position, id, actual_price,
         predicted_price, run_id, as_of_utc FROM price_predictions)
WHERE position <= 500
"""

LATEST_METRICS_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY as_of_utc DESC NULLS LAST, run_id DESC NULLS LAST) AS INTEGER) AS position,
         run_id, rmse, r2, as_of_utc FROM model_runs)
WHERE position <= 10
"""


def residuals(spark: SparkSession, root: str) -> DataFrame:
    """Error of every stored prediction and whether it over-predicts."""
    return diagnostics.residuals(table(spark, root, "price_predictions"))


def error_summary(spark: SparkSession, root: str) -> DataFrame:
    """MAE and MAPE over all stored predictions."""
    return diagnostics.error_summary(table(spark, root, "price_predictions"))


def error_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Prediction errors in at most 25 bins of a round width."""
    return diagnostics.error_histogram(table(spark, root, "price_predictions"))


def parity_extent(spark: SparkSession, root: str) -> DataFrame:
    """Common axis range of the actual-versus-predicted chart."""
    return diagnostics.parity_extent(table(spark, root, "price_predictions"))


def error_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Row count and MAE of the ten most recent scoring runs."""
    return diagnostics.error_by_run(table(spark, root, "price_predictions"))


def recent_prediction_errors(spark: SparkSession, root: str) -> DataFrame:
    """MAE and MAPE over the 500 most recent predictions."""
    return diagnostics.recent_prediction_errors(table(spark, root, "price_predictions"))


def model_accuracy_by_run(spark: SparkSession, root: str) -> DataFrame:
    """RMSE and R-squared of each scoring run."""
    return diagnostics.accuracy_by_run(table(spark, root, "price_predictions"))


def recent_predictions(spark: SparkSession, root: str) -> DataFrame:
    """The 500 most recent predictions."""
    return reports.recent_predictions(table(spark, root, "price_predictions"))


def latest_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The ten newest training-metrics rows."""
    return reports.latest_metrics(table(spark, root, "model_runs"), 10)
