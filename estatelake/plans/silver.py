"""Silver job: bronze deliveries to clean, deduplicated silver and fact rows above the stored marks."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake import schemas
from estatelake.config import BUSINESS_KEY, LATEST_ORDER, LISTING_FIELDS, LOG_POSITION
from estatelake.functions.features import with_listing_features
from estatelake.functions.times import canonical_time
from estatelake.operators.cleaning import clean_listings
from estatelake.operators.dedup import dedup_deliveries, latest_per_key
from estatelake.operators.marks import PARTITION_KEYS, after_high_water, high_water_marks
from estatelake.plans.layout import Lake
from estatelake.plans.mirror import deliver_fact
from estatelake.session import run_stamp
from estatelake.sources.bronze import read_bronze_json, read_bronze_parquet
from estatelake.sources.lake import APPEND, REPLACE, committed_runs, current_runs, read_or_empty, stored, write_run
from estatelake.sources.warehouse import Warehouse

SILVER_COLUMNS = tuple(schemas.columns(schemas.SILVER))
FACT_COLUMNS = tuple(schemas.columns(schemas.FACT))


def with_silver_columns(latest: DataFrame) -> DataFrame:
    """Add canonical created_at and the derived features to cleaned rows."""
    stamped = latest.withColumn("created_at", canonical_time("ingest_time_utc"))
    return with_listing_features(stamped).select(*SILVER_COLUMNS)


def silver_rows(bronze: DataFrame) -> DataFrame:
    """Clean and deduplicate the whole bronze archive into silver rows with their log position.

    Order: batch cleaning; one row per log position; the highest offset per business key; canonical
    created_at; derived features.
    """
    return with_silver_columns(latest_per_key(dedup_deliveries(clean_listings(bronze))))


def new_silver_rows(bronze: DataFrame, marks: DataFrame) -> DataFrame:
    """The rows of :func:`silver_rows` above the marks, without cleaning and shuffling the whole archive.

    New deliveries are found by their position, before their payload is parsed, and only the latest per
    business key goes on.  It gives way to an older delivery of the same key that stands at a higher offset,
    in another partition.  Such rivals have an offset above the lowest new one, so Parquet skips the rest of
    the archive, and they are joined to the keys of the new rows, which Spark broadcasts when they are few.
    """
    fresh = stored(latest_per_key(dedup_deliveries(clean_listings(after_high_water(bronze, marks)))), "new-deliveries")
    lowest = fresh.agg(F.min("offset")).first()[0]
    if lowest is None:
        return with_silver_columns(fresh)
    older = marks.select(*PARTITION_KEYS, F.col("max_offset").alias("_mark"))
    rivals = bronze.where(F.col("offset") >= lowest).join(older, list(PARTITION_KEYS)).where("offset <= _mark")
    order = F.struct(*LATEST_ORDER)
    rivals = clean_listings(rivals).select(*[F.col(k).alias(f"_{k}") for k in BUSINESS_KEY], order.alias("_order"))
    same_key = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in BUSINESS_KEY]
    beaten = fresh.select(*BUSINESS_KEY, *LOG_POSITION).join(rivals, [*same_key, F.col("_order") > order]) \
        .select(*LOG_POSITION).distinct()
    return with_silver_columns(fresh.join(beaten, list(LOG_POSITION), "left_anti"))


def read_bronze(spark: SparkSession, lake: Lake, input_format: str = "parquet") -> DataFrame:
    if input_format == "parquet":
        return read_bronze_parquet(spark, lake.bronze)
    if input_format == "json":
        return read_bronze_json(spark, lake.bronze)
    raise ValueError("input_format must be 'parquet' or 'json'")


def finish_fact(spark: SparkSession, lake: Lake) -> list[str]:
    """Write the fact runs that a job left out when it died after its silver run; return their folders."""
    have, written = set(committed_runs(spark, lake.fact)), []
    for name in current_runs(spark, lake.silver):
        if name not in have:
            stamp, kind = name.rsplit(".", 1)
            rows = spark.read.schema(schemas.SILVER).parquet(f"{lake.silver}/{name}")
            written.append(write_run(rows.select(*FACT_COLUMNS), lake.fact, kind, stamp))
    return written


def run_silver(spark: SparkSession, lake: Lake, bronze: DataFrame | None = None, input_format: str = "parquet",
               prior_fact: DataFrame | None = None, warehouse: Warehouse | None = None, mode: str = "append",
               incremental: bool = True, marks: DataFrame | None = None,
               deliver: Callable[[SparkSession, Lake, Warehouse], object] = deliver_fact) -> DataFrame:
    """Run the silver job and return the rows it wrote.

    In ``append`` mode rows count from the marks on: the highest offsets per topic partition of the fact
    table, of ``prior_fact`` (fact rows stored elsewhere) and of ``marks`` (topic, partition, max_offset, such
    as a warehouse computes for itself).  A missing fact table means no marks, and a rerun on unchanged bronze
    appends nothing.  Silver also keeps its own marks, so a run that died between the two writes does not
    duplicate silver when repeated; its fact rows are written first.  ``overwrite`` is the backfill: no marks,
    and both tables get a new generation.  Fact rows are taken from the written silver run rather than
    recomputed.  With a ``warehouse``, all fact runs that it has not received yet are delivered at the end.
    """
    if mode not in ("append", "overwrite"):
        raise ValueError("mode must be 'append' or 'overwrite'")
    bronze = bronze if bronze is not None else read_bronze(spark, lake, input_format)
    stamp = run_stamp()
    if mode == "overwrite" or not incremental:
        rows, kind = silver_rows(bronze), REPLACE
    else:
        finish_fact(spark, lake)
        known = [high_water_marks(read_or_empty(spark, lake.fact, schemas.FACT)),
                 high_water_marks(read_or_empty(spark, lake.silver, schemas.SILVER))]
        if prior_fact is not None:
            known.append(high_water_marks(prior_fact))
        if marks is not None:
            known.append(marks.select(*PARTITION_KEYS, "max_offset"))
        highest = reduce(DataFrame.unionByName, known).groupBy(*PARTITION_KEYS).agg(F.max("max_offset").alias("max_offset"))
        rows, kind = new_silver_rows(bronze, stored(highest, "marks")), APPEND
    silver_run = write_run(rows, lake.silver, kind, stamp)
    written = spark.read.schema(schemas.SILVER).parquet(silver_run)
    write_run(written.select(*FACT_COLUMNS), lake.fact, kind, stamp)
    if warehouse is not None:
        deliver(spark, lake, warehouse)
    return written


def backfill_silver(spark: SparkSession, lake: Lake, bronze: DataFrame | None = None, input_format: str = "parquet",
                    warehouse: Warehouse | None = None) -> DataFrame:
    """Rebuild silver and fact from the whole bronze archive, ignoring marks, replacing both."""
    return run_silver(spark, lake, bronze, input_format, warehouse=warehouse, mode="overwrite")


def silver_view(df: DataFrame) -> DataFrame:
    """Silver's stored columns: log position, created_at, listing fields and features."""
    return df.select(*SILVER_COLUMNS)


def fact_view(df: DataFrame) -> DataFrame:
    """The fact table's columns: log position, created_at and the listing fields."""
    return df.select("topic", "partition", "offset", "created_at", *LISTING_FIELDS)
