"""What-if valuation of a table of requests: validation, features, rule-based price and its displays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelake.config import (
    AGE_DEPRECIATION_YEARS,
    AS_OF_YEAR,
    BATHROOM_PREMIUM,
    BEDROOM_PREMIUM,
    CONDITION_ADJUSTMENTS,
    DEFAULT_ADJUSTMENT,
    DEFAULT_RATE,
    FORM_LIMITS,
    KNOWN_CONDITIONS,
    KNOWN_LOCATIONS,
    LOCATION_RATES,
    MIN_AGE_FACTOR,
    VALUATION_BREAKDOWN,
)
from estatelake.functions.features import condition_score
from estatelake.functions.labels import normalize_label
from estatelake.operators.reports import top_n


def _lookup(mapping: dict[str, float], key: Column, default: float) -> Column:
    table = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(table, key), F.lit(default)).cast("double")


def validate_requests(requests: DataFrame) -> DataFrame:
    """Check each request against the form's limits: ``valid`` and the ``failed`` rule names.

    Labels are normalised first.  A NULL value fails its rule; rule names are joined by ',' in
    the order sqft, bedrooms, bathrooms, year_built, location, condition.
    """
    location, condition = normalize_label("location"), normalize_label("condition")
    checks = [(name, F.col(name).between(lo, hi)) for name, (lo, hi) in FORM_LIMITS.items()]
    checks += [("location", location.isin(list(KNOWN_LOCATIONS))), ("condition", condition.isin(list(KNOWN_CONDITIONS)))]
    failed = F.concat_ws(",", *[F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)) for name, ok in checks])
    return requests.withColumn("failed", failed).withColumn("valid", F.col("failed") == "")


def request_features(requests: DataFrame, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Model inputs of a request: age, rooms, condition score and price per square foot, as doubles.

    ``price_per_sqft`` is 0.0 without an asking price, else ``price / max(sqft, 1)``.
    """
    sqft_floor = F.when(F.col("sqft").isNotNull(), F.greatest(F.col("sqft"), F.lit(1)))
    return requests.withColumns({
        "house_age": (F.lit(as_of_year) - F.col("year_built")).cast("double"),
        "total_rooms": (F.col("bedrooms") + F.col("bathrooms")).cast("double"),
        "condition_score": condition_score(normalize_label("condition")).cast("double"),
        "price_per_sqft": F.when(F.col("price").isNull(), F.lit(0.0))
                           .otherwise(F.try_divide(F.col("price").cast("double"), sqft_floor)),
    })


def heuristic_price(requests: DataFrame, as_of_year: int = AS_OF_YEAR, jitter_seed: int | None = None) -> DataFrame:
    """Rule-based price: ``sqft * rate * adjustment * age_factor + 5000 * bedrooms + 3000 * bathrooms``.

    ``rate`` comes from the normalised location, ``adjustment`` from the normalised condition and
    ``age_factor = max(0.5, 1 - age / 200)``.  With ``jitter_seed`` the price is multiplied by noise
    in [0.95, 1.05) hashed from the request id, so a rerun gives the same price.
    """
    rate = _lookup(LOCATION_RATES, normalize_label("location"), DEFAULT_RATE)
    adjustment = _lookup(CONDITION_ADJUSTMENTS, normalize_label("condition"), DEFAULT_ADJUSTMENT)
    age = F.lit(as_of_year) - F.col("year_built")
    age_factor = F.when(F.col("year_built").isNotNull(),
                        F.greatest(F.lit(MIN_AGE_FACTOR), 1 - age / AGE_DEPRECIATION_YEARS))
    price = (F.col("sqft") * F.col("rate") * F.col("adjustment") * F.col("age_factor")
             + BEDROOM_PREMIUM * F.col("bedrooms") + BATHROOM_PREMIUM * F.col("bathrooms"))
    out = requests.withColumns({"rate": rate, "adjustment": adjustment, "age_factor": age_factor.cast("double")})
    if jitter_seed is not None:
        unit = (F.pmod(F.xxhash64(F.lit(jitter_seed), F.col("request_id")), F.lit(1_000_000)) / 1_000_000.0)
        price = price * (0.95 + 0.1 * unit)
    return out.withColumn("predicted_price", price.cast("double"))


def valuation_band(valued: DataFrame, width: float = 0.1) -> DataFrame:
    """Fixed band of ±``width`` around ``predicted_price`` and price per square foot (NULL at 0 sqft)."""
    price = F.col("predicted_price")
    return valued.withColumns({
        "lower_bound": price * (1 - width),
        "upper_bound": price * (1 + width),
        "price_per_sqft": F.when(F.col("sqft") != 0, price / F.col("sqft")),
    })


def valuation_breakdown(valued: DataFrame) -> DataFrame:
    """Five rows per request splitting ``predicted_price`` into fixed shares by factor."""
    parts = F.array(*[F.struct(F.lit(f).alias("factor"), F.lit(i).alias("impact"), F.lit(s).alias("share"))
                      for f, s, i in VALUATION_BREAKDOWN])
    rows = valued.select("request_id", "predicted_price", F.inline(parts))
    return rows.select("request_id", "factor", "impact", "share",
                       (F.col("share") * F.col("predicted_price")).alias("amount"))


def valuation_history(log: DataFrame, n: int = 10) -> DataFrame:
    """The last ``n`` logged valuations, oldest first, numbered 1..n."""
    newest = log.orderBy(F.col("requested_at").desc_nulls_last(), F.col("request_id").desc_nulls_last()).limit(n)
    order = [F.col("requested_at").asc_nulls_first(), F.col("request_id").asc_nulls_first()]
    return top_n(newest, order, n, ["request_id", "requested_at", "sqft", "bedrooms", "bathrooms", "location",
                                    "predicted_price"])
