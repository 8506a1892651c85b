"""Gold job: recompute the four market marts from all stored silver rows and replace them."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from estatelake import schemas
from estatelake.config import MEDIAN_ACCURACY
from estatelake.operators.marts import all_marts, split_marts
from estatelake.plans.layout import Lake
from estatelake.session import run_stamp, work_root
from estatelake.sources.lake import read_table, replace_table
from estatelake.sources.warehouse import Warehouse, write_warehouse

SUMMARY_COLUMNS = ("mart", "group_value", "total_houses", "avg_price", "median_price", "avg_sqft", "avg_price_per_sqft")


def run_gold(spark: SparkSession, lake: Lake, silver: DataFrame | None = None, warehouse: Warehouse | None = None,
             now: datetime | None = None, accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Replace the location, condition, bedroom and decade marts; return one summary row per group.

    All four come from one scan of silver.  The combined result, one row per group, is
    checkpointed once, so the four writes and the returned rows do not rescan silver.  Every mart
    row carries the same ``as_of_utc``.
    """
    now = now or datetime.now(timezone.utc)
    silver = silver if silver is not None else read_table(spark, lake.silver, schemas.SILVER)
    work_root(spark)
    combined = all_marts(silver, now, accuracy).checkpoint(eager=True)
    stamp = run_stamp(now)
    for name, rows in split_marts(combined).items():
        replace_table(rows, lake.gold(name), stamp)
        if warehouse is not None:
            write_warehouse(rows, warehouse, f"gold_{name}", "overwrite")
    return combined.select(*SUMMARY_COLUMNS)
