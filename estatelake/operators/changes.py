"""Comparisons over time and between layers: mart history, backfill changes, unscored and differing rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from estatelake.config import LISTING_FIELDS
from estatelake.functions.features import with_listing_features
from estatelake.operators.cleaning import speed_clean
from estatelake.operators.marks import PARTITION_KEYS, high_water_marks
from estatelake.operators.marts import LOCATION
from estatelake.sources.lake import stored

BUSINESS_KEY = ("id", "price", "sqft", "location", "year_built")
POSITION = ("topic", "partition", "offset")


def _running(history: DataFrame, runs: DataFrame) -> DataFrame:
    """Sums, counts and extremes of each location after every run, from one row per run and location."""
    means = [m for m in LOCATION.measures if m.startswith("avg_")]
    price = F.col("price").cast("decimal(10,0)")
    per_run = (history.groupBy("generation_id", "location", "run_id")
               .agg(F.count("*").alias("rows"), F.sum(price * price).alias("squares"),
                    F.min("price").alias("low"), F.max("price").alias("high"),
                    *[F.sum(m.removeprefix("avg_")).alias(f"sum_{m}") for m in means],
                    *[F.count(m.removeprefix("avg_")).alias(f"n_{m}") for m in means]))
    since = per_run.groupBy("generation_id", "location").agg(F.min("run_id").alias("_since"))
    places = runs.join(since, "generation_id").where("run_id >= _since").drop("_since")
    so_far = Window.partitionBy("generation_id", "location").orderBy("run_id")
    total = lambda c: F.sum(c).over(so_far)
    n, squares, prices = total("n_avg_price"), total("squares"), total("sum_avg_price").cast("decimal(20,0)")
    spread = F.sqrt((n * squares - prices * prices).cast("double") / n / (n - 1))
    return (places.join(per_run, ["generation_id", "location", "run_id"], "left")
            .select("generation_id", "run_id", "committed_at", "location", total("rows").alias("total_houses"),
                    n.alias("_prices"), F.when(n > 1, spread).alias("std_price"),
                    F.min("low").over(so_far).alias("min_price"), F.max("high").over(so_far).alias("max_price"),
                    *[F.try_divide(total(f"sum_{m}"), total(f"n_{m}")).cast("double").alias(m) for m in means]))


def _running_medians(history: DataFrame, wanted: DataFrame) -> DataFrame:
    """The exact lower median price of each location after every run.

    ``wanted`` holds generation_id, location, run_id and ``_rank``, the median's place in ascending order.
    The price is found ten bits at a time: counts per run and next ten bits, summed over the runs so
    far, show where the rank falls.  So no row is copied to later runs, and no task holds a location's prices.
    """
    place = ["generation_id", "location", "_known"]
    value = F.col("price").cast("bigint") + F.lit(1 << 31)               # ints in ascending order from 0
    prices = stored(history.where("price IS NOT NULL").groupBy("generation_id", "location", "run_id", value.alias("_value"))
                    .agg(F.count("*").alias("_n")), "run-prices")
    wanted = wanted.withColumn("_known", F.lit(0).cast("bigint"))
    for shift in (20, 10, 0):
        if shift < 20:
            wanted = stored(wanted, "median-ranks")
        counts = (prices.withColumn("_known", F.shiftright("_value", shift + 10) if shift < 20 else F.lit(0).cast("bigint"))
                  .join(wanted.select(*place).distinct(), place, "left_semi")
                  .groupBy(*place, F.shiftright("_value", shift).alias("_next"), "run_id").agg(F.sum("_n").alias("_n")))
        asked = wanted.join(counts.select(*place, "_next").distinct(), place)
        so_far = Window.partitionBy("generation_id", "location", "_next").orderBy("run_id")
        ascending = Window.partitionBy("generation_id", "location", "run_id").orderBy("_next")
        wanted = (asked.unionByName(counts, allowMissingColumns=True)
                  .withColumn("_n", F.coalesce(F.sum("_n").over(so_far), F.lit(0))).where("_rank IS NOT NULL")
                  .withColumn("_below", F.sum("_n").over(ascending) - F.col("_n"))
                  .where("_below < _rank AND _rank <= _below + _n")
                  .select("generation_id", "location", "run_id", (F.col("_rank") - F.col("_below")).alias("_rank"),
                          F.col("_next").alias("_known")))
    return wanted.select("generation_id", "location", "run_id", (F.col("_known") - F.lit(1 << 31)).cast("int").alias("median_price"))


def mart_history(history: DataFrame) -> DataFrame:
    """Location statistics after every cleaning run, over all rows its generation held by then.

    Rows are summed up once per run and location, and these sums are added up over the runs.  The median is exact.
    """
    rows = with_listing_features(history)
    runs = history.groupBy("generation_id", "run_id").agg(F.max("committed_at").alias("committed_at"))
    running = stored(_running(rows, runs), "running-sums")
    ranks = running.where("_prices > 0").select("generation_id", "location", "run_id", F.ceil(F.col("_prices") / 2).alias("_rank"))
    return (running.join(_running_medians(history, ranks), ["generation_id", "location", "run_id"], "left")
            .select("generation_id", "run_id", "committed_at", "location", *LOCATION.measures))


def backfill_changes(history: DataFrame) -> DataFrame:
    """Listings that each backfill added, removed or changed against the generation it replaced.

    A backfill is the first run of a generation.  Per business key the row with the highest offset
    counts on either side.
    """
    first = history.groupBy("generation_id").agg(F.min("run_id").alias("_first"))
    in_order = Window.orderBy("generation_id")                # one row per generation
    older, newer = F.lag("generation_id").over(in_order), F.lead("generation_id").over(in_order)
    generations = stored(first.select("generation_id", "_first", older.alias("_older"), newer.alias("_newer")), "generations")
    rows = history.join(generations, "generation_id")
    is_new = F.col("_older").isNotNull() & (F.col("run_id") == F.col("_first"))
    sides = F.array_compact(F.array(
        F.when(is_new, F.struct(F.col("generation_id").alias("backfill"), F.lit(True).alias("new"))),
        F.when(F.col("_newer").isNotNull(), F.struct(F.col("_newer").alias("backfill"), F.lit(False).alias("new")))))
    values = F.struct("offset", "partition", "topic", "bedrooms", "bathrooms", "condition")
    latest = (rows.select(*BUSINESS_KEY, values.alias("row"), F.explode(sides).alias("side"))
              .groupBy(F.col("side.backfill").alias("generation_id"), *BUSINESS_KEY)
              .agg(F.max(F.when(~F.col("side.new"), F.col("row"))).alias("old"),
                   F.max(F.when(F.col("side.new"), F.col("row"))).alias("new")))
    compared = ("bedrooms", "bathrooms", "condition")
    same = F.lit(True)
    for c in compared:
        same = same & F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(~same, "changed")
    return latest.withColumn("change", change).where("change IS NOT NULL").select(
        "generation_id", *BUSINESS_KEY, "change",
        *[F.col(f"{side}.{c}").alias(f"{side}_{c}") for c in compared for side in ("old", "new")])


def unscored_listings(silver: DataFrame, scores: DataFrame) -> DataFrame:
    """Stored listings without a prediction of the latest scoring run.

    A prediction belongs to a listing with the same created_at, id and price, NULLs being equal.
    """
    latest = scores.where(F.col("run_id") == scores.select(F.max("run_id")).scalar()) \
        .select(F.col("created_at").alias("_created"), F.col("id").alias("_id"), F.col("actual_price").alias("_price"))
    scored = (F.col("created_at").eqNullSafe(F.col("_created")) & F.col("id").eqNullSafe(F.col("_id"))
              & F.col("price").cast("double").eqNullSafe(F.col("_price")))
    return silver.join(latest, scored, "left_anti")


def layer_differences(messages: DataFrame, fact: DataFrame) -> DataFrame:
    """Messages whose speed-layer values differ from the stored batch row, or that have none.

    A message above its partition's high-water mark is not loaded yet and gives no row.
    """
    speed = speed_clean(messages, keep=POSITION)
    batch = fact.select(*POSITION, *[F.col(c).alias(f"_{c}") for c in LISTING_FIELDS], F.lit(True).alias("_stored")).distinct()
    marks = stored(high_water_marks(fact), "fact-marks")
    differing = F.concat_ws(",", *[F.when(~F.col(c).eqNullSafe(F.col(f"_{c}")), F.lit(c)) for c in LISTING_FIELDS])
    status = (F.when(F.col("_stored").isNull(), F.when(F.col("offset") <= F.col("max_offset"), "absent"))
              .when(F.col("differing") != "", "differs"))
    joined = speed.join(marks, list(PARTITION_KEYS)).join(batch, list(POSITION), "left")
    return (joined.withColumn("differing", F.when(F.col("_stored"), differing).otherwise(""))
            .withColumn("status", status).where("status IS NOT NULL")
            .select(*POSITION, "status", "differing", F.col("price").alias("speed_price"), F.col("_price").alias("batch_price")))
