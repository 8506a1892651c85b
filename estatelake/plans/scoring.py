"""Batch scoring job: value every stored silver listing with the latest model."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from estatelake import schemas
from estatelake.operators.ml import RUN_ID_FORMAT, ModelNotFound, load_model, resolve_model_path, score_listings
from estatelake.plans.layout import Lake
from estatelake.sources.lake import append_table, read_table
from estatelake.sources.warehouse import Warehouse, write_warehouse


def run_scoring(spark: SparkSession, lake: Lake, silver: DataFrame | None = None, model_path: str | None = None,
                warehouse: Warehouse | None = None, now: datetime | None = None,
                model_root: str | None = None) -> DataFrame:
    """Score all of silver with the latest model (or ``model_path``) and append the predictions.

    Training rows are scored too.  All rows of the run share ``run_id``, ``as_of_utc`` and the
    path of the model version that was loaded.
    """
    root = model_root or lake.models
    used = resolve_model_path(spark, root, model_path)      # "latest" may move on while this run scores
    if used is None:
        raise ModelNotFound(model_path or root)
    model = load_model(spark, root, used)
    now = now or datetime.now(timezone.utc)
    silver = silver if silver is not None else read_table(spark, lake.silver, schemas.SILVER)
    predictions = score_listings(silver, model, used, now.strftime(RUN_ID_FORMAT), now)
    run = append_table(predictions, lake.predictions)
    written = spark.read.schema(schemas.PREDICTIONS).parquet(run)
    if warehouse is not None:
        write_warehouse(written, warehouse, "house_price_predictions", "append")
    return written
