"""Report queries over the two serving layers: the speed table and the batch fact table.

Reports stay lazy DataFrames; each returns a small result and never collects a base table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelake.functions.formatting import format_count, format_millions, format_money
from estatelake.functions.times import parse_created_at

# The eight columns both layers serve, in report order.
SERVED_COLUMNS = ("price", "sqft", "bedrooms", "bathrooms", "year_built", "location", "condition", "created_at")


def batch_layer(fact: DataFrame) -> DataFrame:
    """The fact table as served: price as a double, created_at parsed as a timestamp (NULL if bad)."""
    return fact.select(F.col("price").cast("double").alias("price"), "sqft", "bedrooms", "bathrooms", "year_built",
                       "location", "condition", parse_created_at("created_at").alias("created_at"))


def speed_layer(speed: DataFrame) -> DataFrame:
    """The speed table as served, through the same eight columns."""
    return speed.select(F.col("price").cast("double").alias("price"), "sqft", "bedrooms", "bathrooms", "year_built",
                        "location", "condition", F.col("created_at").cast("timestamp").alias("created_at"))


def serve_layer(speed: DataFrame | None, batch: DataFrame | None, layer: str = "batch") -> DataFrame:
    """Serve one layer; the two are alternatives and are never merged."""
    if layer == "batch":
        return batch_layer(batch)
    if layer == "speed":
        return speed_layer(speed)
    raise ValueError("layer must be 'batch' or 'speed'")


def filter_listings(df: DataFrame, locations: Sequence[str] = (), conditions: Sequence[str] = (),
                    price_range: tuple[float, float] | None = None) -> DataFrame:
    """AND of location and condition membership and an inclusive price range.

    An empty list means no filter on that column; NULL never passes a test that applies.  The
    predicates are plain column comparisons, so they reach the Parquet scan as pushed filters.
    """
    cond = F.lit(True)
    if locations:
        cond = cond & F.col("location").isin(list(locations))
    if conditions:
        cond = cond & F.col("condition").isin(list(conditions))
    if price_range is not None:
        lo, hi = price_range
        cond = cond & F.col("price").between(lo, hi)
    return df.where(cond)


def market_kpis(df: DataFrame) -> DataFrame:
    """Listing count, mean price and size, total value, also in millions; all 0 on empty input."""
    total = F.sum(F.col("price").cast("double"))
    return df.agg(
        F.count(F.lit(1)).alias("listings"),
        F.coalesce(F.avg("price"), F.lit(0.0)).alias("avg_price"),
        F.coalesce(F.avg("sqft"), F.lit(0.0)).alias("avg_sqft"),
        F.coalesce(total, F.lit(0.0)).alias("total_value"),
        F.coalesce(total / 1_000_000, F.lit(0.0)).alias("total_value_millions"),
    )


def layer_summary(df: DataFrame) -> DataFrame:
    """Row count, exact number of distinct non-NULL locations and mean price."""
    return df.agg(F.count(F.lit(1)).alias("listings"), F.count_distinct("location").alias("distinct_locations"),
                  F.avg("price").alias("avg_price"))


def layer_comparison(speed: DataFrame, batch: DataFrame) -> DataFrame:
    """:func:`layer_summary` of each layer, as rows labelled 'speed' and 'batch'."""
    def labelled(df: DataFrame, name: str) -> DataFrame:
        return layer_summary(df).select(F.lit(name).alias("layer"), "*")
    return labelled(speed, "speed").unionByName(labelled(batch, "batch"))


def layer_volumes(speed: DataFrame, batch: DataFrame) -> DataFrame:
    """Row count of each layer as two labelled rows."""
    def count(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("layer"), "row_count")
    return count(speed, "speed").unionByName(count(batch, "batch"))


def facet_values(df: DataFrame, columns: Iterable[str] = ("location", "condition")) -> DataFrame:
    """Sorted distinct non-NULL values of each filterable column, numbered from 1.

    Values compare exactly in binary order.  The distinct values of a facet are a dimension, small
    next to the rows, so numbering them in one window per facet is cheap.
    """
    columns = list(columns)
    stacked = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("facet"), F.col(c).cast("string").alias("value"))
                                            for c in columns])).alias("f")).select("f.*")
    distinct = stacked.where(F.col("value").isNotNull()).distinct()
    position = F.row_number().over(Window.partitionBy("facet").orderBy(F.col("value").cast("binary")))
    return distinct.withColumn("position", position.cast("int"))


def price_bounds(df: DataFrame, default: tuple[int, int] = (0, 1_000_000)) -> DataFrame:
    """Lowest and highest price truncated to integers; ``default`` when no row has a price."""
    lo, hi = F.min("price"), F.max("price")
    has = F.count("price") > 0
    return df.agg(
        F.when(has, lo.cast("double").cast("bigint")).otherwise(F.lit(default[0]).cast("bigint")).alias("min_price"),
        F.when(has, hi.cast("double").cast("bigint")).otherwise(F.lit(default[1]).cast("bigint")).alias("max_price"),
    )


def location_share(df: DataFrame, group: str = "location") -> DataFrame:
    """Each group's row count and its share of all rows.

    The total comes from a scalar subquery over the same rows, so no join or global window runs.
    """
    total = df.select(F.count(F.lit(1))).scalar()
    counts = df.groupBy(group).agg(F.count(F.lit(1)).alias("total_houses"))
    return counts.withColumn("share", F.col("total_houses") / total)


def mean_price_rank(df: DataFrame, group: str) -> DataFrame:
    """Groups ranked 1, 2, ... by mean price, highest first; NULL means last, ties by group value.

    The ranking window sees one row per group, after the aggregation.
    """
    stats = df.groupBy(group).agg(F.count(F.lit(1)).alias("total_houses"), F.avg("price").alias("avg_price"))
    order = Window.orderBy(F.col("avg_price").desc_nulls_last(), F.col(group).cast("binary").asc_nulls_last())
    return stats.withColumn("price_rank", F.row_number().over(order).cast("int"))


def ingest_count(df: DataFrame, where: Column | str | None = None) -> DataFrame:
    """Number of rows matching a predicate, as ``matching``."""
    rows = df if where is None else df.where(where)
    return rows.agg(F.count(F.lit(1)).alias("matching"))


def hourly_counts(df: DataFrame, ts: str = "created_at", where: Column | str | None = None) -> DataFrame:
    """Rows per hour of ``ts``, newest hour first; hours without rows do not appear."""
    rows = df if where is None else df.where(where)
    return (rows.groupBy(F.date_trunc("hour", F.col(ts)).alias("hour")).agg(F.count(F.lit(1)).alias("listings"))
            .orderBy(F.col("hour").desc()))


def top_n(df: DataFrame, order: Sequence[Column], n: int, columns: Sequence[str | Column] | None = None) -> DataFrame:
    """The first ``n`` rows in ``order`` with ``position`` 1..n.

    ``orderBy().limit()`` plans as a per-partition top-n followed by a merge of at most n rows per
    partition, so no full sort runs; the position window then sees only those n rows.
    """
    picked = df.orderBy(*order).limit(n)
    position = F.row_number().over(Window.orderBy(*order)).cast("int").alias("position")
    cols = list(columns) if columns is not None else list(df.columns)
    return picked.select(position, *cols)


def newest_listings(batch: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` newest served rows by created_at; ties by the other columns, NULL last."""
    order = [F.col("created_at").desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in (
        "price", "sqft", "bedrooms", "bathrooms", "year_built", "location", "condition")]
    return top_n(batch, order, n, ["created_at", "price", "sqft", "bedrooms", "bathrooms", "year_built",
                                   "location", "condition"])


def speed_live_feed(speed: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most recent speed rows with the live feed's columns."""
    order = [F.col("created_at").desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in (
        "location", "price", "sqft", "bedrooms", "condition")]
    return top_n(speed, order, n, ["created_at", "location", "price", "sqft", "bedrooms", "condition"])


Renderer = Callable[[Column], Column]


def format_report(df: DataFrame, formats: Mapping[str, Renderer | tuple[str, Renderer]]) -> DataFrame:
    """Render report columns as display text, relabelling those given a label.

    ``formats`` maps a column to a renderer such as :func:`format_money`, or to ``(label,
    renderer)``.  Columns it does not name pass through unchanged, in their order.
    """
    unknown = set(formats) - set(df.columns)
    if unknown:
        raise ValueError(f"no such columns to format: {sorted(unknown)}")
    out = []
    for name in df.columns:
        spec = formats.get(name)
        if spec is None:
            out.append(df[name])
            continue
        label, render = spec if isinstance(spec, tuple) else (name, spec)
        out.append(render(df[name]).alias(label))
    return df.select(*out)


def filtered_market_report(df: DataFrame) -> DataFrame:
    """Report header as text: count, mean price, total value in millions and mean size."""
    kpis = market_kpis(df).select("listings", "avg_price", "total_value", "avg_sqft")
    return format_report(kpis, {"listings": format_count, "avg_price": format_money,
                                "total_value": format_millions, "avg_sqft": format_count})


def latest_metrics(metrics: DataFrame, n: int = 10) -> DataFrame:
    """The newest training-metrics rows; ``n=1`` gives the model card."""
    order = [F.col("as_of_utc").desc_nulls_last(), F.col("run_id").desc_nulls_last()]
    return top_n(metrics, order, n, ["run_id", "rmse", "r2", "as_of_utc"])


def recent_predictions_order() -> list[Column]:
    """Newest scoring run first; rows of one run share as_of_utc, so ties go by the other columns."""
    return [F.col("as_of_utc").desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in (
        "id", "created_at", "actual_price", "predicted_price", "model_path", "run_id")]


def recent_predictions(predictions: DataFrame, n: int = 500) -> DataFrame:
    """The ``n`` most recent predictions, feeding the error charts."""
    return top_n(predictions, recent_predictions_order(), n,
                 ["id", "actual_price", "predicted_price", "run_id", "as_of_utc"])
