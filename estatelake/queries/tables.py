"""Reading the lake's tables for the named queries, and the derived inputs several queries share."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from estatelake import schemas
from estatelake.functions.features import with_listing_features
from estatelake.operators import cleaning, ml, reports
from estatelake.plans.layout import Lake
from estatelake.plans.training import run_training as training_job
from estatelake.session import scratch_path, use_utc, work_root
from estatelake.sources.messages import read_message_stream

SCHEMAS = {
    "listing_messages": schemas.MESSAGE,
    "bronze_records": schemas.BRONZE,
    "fact_listings": schemas.FACT,
    "listing_dumps": schemas.LISTING_DUMP,
    "valuation_requests": schemas.VALUATION_REQUEST,
    "price_predictions": schemas.PREDICTIONS,
    "model_runs": schemas.METRICS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its fixed schema, in a UTC session."""
    use_utc(spark)
    path = table_path(root, name)
    return spark.read.schema(SCHEMAS[name]).parquet(path) if name in SCHEMAS else spark.read.parquet(path)


def new_lake(spark: SparkSession, name: str) -> Lake:
    """A fresh lake below the session's work root for one run of ``name``."""
    return Lake(scratch_path(spark, name))


def message_batches(spark: SparkSession, root: str, batches: int) -> DataFrame:
    """The stored messages as a stream of about ``batches`` micro-batches.

    Each micro-batch has one file for every core, so that all of them share its work.
    """
    files = spark.sparkContext.defaultParallelism
    path = f"{scratch_path(spark, 'messages')}/files"
    table(spark, root, "listing_messages").repartition(batches * files).write.parquet(path)
    return read_message_stream(spark, "files", path=path, max_files_per_trigger=files)


def stored_silver(spark: SparkSession, root: str) -> DataFrame:
    """The fact table as stored silver: its features are derived from the stored fields."""
    return with_listing_features(table(spark, root, "fact_listings"))


def speed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Speed-layer rows of every message; the message time stands in for the processing time."""
    messages = table(spark, root, "listing_messages")
    return cleaning.speed_clean(messages, keep=("timestamp",)).withColumnRenamed("timestamp", "created_at")


def batch_rows(spark: SparkSession, root: str) -> DataFrame:
    """The batch layer as reports see it."""
    return reports.batch_layer(table(spark, root, "fact_listings"))


def model_root_for(spark: SparkSession, root: str) -> str:
    """Where the model trained on the tables at ``root`` is kept, below the work root."""
    digest = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return f"{work_root(spark)}/models/house_price-{digest}"


def ensure_model(spark: SparkSession, root: str) -> str:
    """The model root for ``root``, training a model there first when none is published yet."""
    model_root = model_root_for(spark, root)
    if ml.resolve_model_path(spark, model_root) is None:
        training_job(spark, new_lake(spark, "training"), stored_silver(spark, root), model_root=model_root)
    return model_root
