"""Queries that keep the lake in order: folding small runs, and what the warehouse never received.

The ``*_SQL`` constants state, in DuckDB's dialect over the same tables, what the query of the same
name returns.
"""
from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake import schemas
from estatelake.config import LISTING_FIELDS
from estatelake.functions.features import with_listing_features
from estatelake.operators.dedup import dedup_deliveries
from estatelake.plans.mirror import undelivered
from estatelake.plans.silver import FACT_COLUMNS, SILVER_COLUMNS
from estatelake.queries.ingest import SPEED_ROWS_SQL
from estatelake.queries.tables import message_batches, new_lake, table
from estatelake.sources.lake import APPEND, REPLACE, append_table, fold_runs, read_table, write_run
from estatelake.streaming.speed import fold_speed_table, read_speed_table, run_speed_layer

#: Micro-batches that the stored messages are streamed in before they are folded.
MICRO_BATCHES = 8

_NEWEST_SILVER_SQL = "SELECT * FROM silver_history WHERE generation_id = (SELECT max(generation_id) FROM silver_history)"
_FIELDS = ", ".join(LISTING_FIELDS)

COMPACT_LAKE_SQL = f"""
SELECT 'silver' AS table_name, * REPLACE (CAST(price AS DOUBLE) AS price) FROM (SELECT {_FIELDS} FROM ({_NEWEST_SILVER_SQL}))
UNION ALL BY NAME SELECT 'speed' AS table_name, {_FIELDS} FROM ({SPEED_ROWS_SQL})
"""

WAREHOUSE_CATCHUP_SQL = f"""
SELECT DISTINCT run_id, {", ".join(f'"{c}"' for c in FACT_COLUMNS)} FROM ({_NEWEST_SILVER_SQL}) s
WHERE NOT EXISTS (SELECT 1 FROM fact_listings f
                  WHERE f.topic = s.topic AND f."partition" = s."partition" AND f."offset" = s."offset")
"""


def newest_silver(spark: SparkSession, root: str) -> DataFrame:
    """The rows of the newest silver generation, with the run that committed each."""
    history = table(spark, root, "silver_history")
    return history.where(F.col("generation_id") == history.select(F.max("generation_id")).scalar())


def compact_lake(spark: SparkSession, root: str) -> DataFrame:
    """Store silver runs and speed batches one by one, fold each table into few files and read both back."""
    lake = new_lake(spark, "compaction")
    silver = with_listing_features(newest_silver(spark, root))
    for i, (run,) in enumerate(silver.select("run_id").distinct().orderBy("run_id").collect()):
        rows = silver.where(F.col("run_id") == run).select(*SILVER_COLUMNS)
        write_run(rows, lake.silver, APPEND if i else REPLACE, run)
    run_speed_layer(message_batches(spark, root, MICRO_BATCHES), lake.speed, lake.checkpoint("speed"),
                    available_now=True).awaitTermination()
    fold_runs(spark, lake.silver, schemas.SILVER)
    fold_speed_table(spark, lake.speed)
    price = F.col("price").cast("double").alias("price")
    fields = [price if c == "price" else c for c in LISTING_FIELDS]
    stored = {"silver": read_table(spark, lake.silver, schemas.SILVER), "speed": read_speed_table(spark, lake.speed)}
    sides = [rows.select(F.lit(name).alias("table_name"), *fields) for name, rows in stored.items()]
    return sides[0].unionByName(sides[1])


def warehouse_catchup(spark: SparkSession, root: str) -> DataFrame:
    """Deliver the stored silver rows that the fact table never received, and return them.

    They are appended to the fact table of a fresh lake, with a receipt for each run they come from.
    """
    lake = new_lake(spark, "catchup")
    silver = dedup_deliveries(newest_silver(spark, root).select("run_id", *FACT_COLUMNS))
    run = append_table(undelivered(silver, table(spark, root, "fact_listings")), lake.fact)
    missing = spark.read.schema(f"run_id STRING, {schemas.FACT}").parquet(run)
    receipts = missing.select(F.col("run_id").alias("run"), F.lit(True).alias("done"),
                              F.lit(datetime.now(timezone.utc)).cast("timestamp").alias("at"))
    append_table(receipts.distinct(), lake.receipts)
    return missing
