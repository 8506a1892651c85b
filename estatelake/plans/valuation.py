"""Bulk what-if valuation: validate requests, value them with the model or the rules, log them."""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake import schemas
from estatelake.functions.labels import normalize_label
from estatelake.operators.ml import ModelNotFound, load_model
from estatelake.operators.valuation import heuristic_price, request_features, valuation_band, validate_requests
from estatelake.sources.lake import append_table, stored

log = logging.getLogger(__name__)
RESULT_COLUMNS = ("request_id", "predicted_price", "lower_bound", "upper_bound", "price_per_sqft", "model_used")


def value_requests(spark: SparkSession, requests: DataFrame, model: PipelineModel | None = None,
                   model_root: str | None = None, log_path: str | None = None, rejects_path: str | None = None,
                   fallback_on_error: bool = False, now: datetime | None = None) -> DataFrame:
    """Value every valid request.

    With ``rejects_path`` the invalid ones are appended to the table there, each with the rules it fails.
    Requests are then checked once and kept in the work folder, so every one is in exactly one of the tables.

    The model is ``model``, or the latest one under ``model_root``.  Without a model the rule-based
    price is used and ``model_used`` says so.  Other model errors are raised unless
    ``fallback_on_error``.  With ``log_path`` each valuation is appended to the valuation log and
    the rows are read back from it.
    """
    moment = F.lit(now or datetime.now(timezone.utc)).cast("timestamp")
    checked = validate_requests(requests)
    if rejects_path is not None:
        checked = stored(checked, "checked-requests")
        rejected = checked.where(~F.col("valid")).withColumn("rejected_at", moment)
        append_table(rejected.select(*schemas.columns(schemas.REJECTED_REQUEST)), rejects_path)
    valid = checked.where(F.col("valid")).drop("valid", "failed")
    normalised = valid.withColumns({"_stored_location": F.col("location"), "location": normalize_label("location"),
                                    "condition": normalize_label("condition")})
    features = request_features(normalised)
    if model is None and model_root is not None:
        try:
            model = load_model(spark, model_root)
        except ModelNotFound:
            model = None
    priced = None
    if model is not None:
        try:
            # The assembler takes the int inputs as they are; the fitted stages run in each task.
            scored = model.transform(features)
            priced = scored.withColumns({"predicted_price": F.col("prediction").cast("double"),
                                         "model_used": F.lit("model")})
        except Exception:
            if not fallback_on_error:
                raise
            log.exception("model valuation failed; using the rule-based price")
    if priced is None:
        priced = heuristic_price(normalised).withColumn("model_used", F.lit("heuristic"))
    banded = valuation_band(priced)
    if log_path is None:
        return banded.select(*RESULT_COLUMNS)
    entries = banded.select(
        "request_id", "requested_at", "sqft", "bedrooms", "bathrooms", F.col("_stored_location").alias("location"),
        "predicted_price", "lower_bound", "upper_bound", "price_per_sqft", "model_used", moment.alias("logged_at"))
    run = append_table(entries, log_path)
    return spark.read.schema(schemas.VALUATION_LOG).parquet(run).select(*RESULT_COLUMNS)
