"""Derived listing features, used by silver, the marts and the price model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelake.config import AS_OF_YEAR, CONDITION_SCORES, SQFT_EPSILON


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def price_per_sqft(price: Column | str = "price", sqft: Column | str = "sqft", epsilon: float = SQFT_EPSILON) -> Column:
    """``price / (sqft + epsilon)`` as a double; a sqft filled with 0 gives ten times the price."""
    return F.try_divide(_c(price).cast("double"), _c(sqft) + F.lit(epsilon))


def house_age(year_built: Column | str = "year_built", as_of_year: int = AS_OF_YEAR) -> Column:
    """Years since construction, negative for future years."""
    return (F.lit(as_of_year) - _c(year_built)).cast("int")


def total_rooms(bedrooms: Column | str = "bedrooms", bathrooms: Column | str = "bathrooms") -> Column:
    """Bedrooms plus bathrooms, as a double."""
    return (_c(bedrooms) + _c(bathrooms)).cast("double")


def condition_score(condition: Column | str = "condition", scores: dict[str, int] = CONDITION_SCORES) -> Column:
    """Exact, case-sensitive score of a condition label; any other label or NULL scores 0."""
    col = _c(condition)
    expr = None
    for label, score in scores.items():
        expr = (F.when(col == label, F.lit(score)) if expr is None else expr.when(col == label, F.lit(score)))
    return expr.otherwise(F.lit(0)).cast("int")


def decade(year_built: Column | str = "year_built") -> Column:
    """The year rounded down to a multiple of ten, as an int (1999 -> 1990, 0 -> 0)."""
    return (F.floor(_c(year_built) / 10) * 10).cast("int")


def with_listing_features(df: DataFrame, as_of_year: int = AS_OF_YEAR, epsilon: float = SQFT_EPSILON) -> DataFrame:
    """Add ``price_per_sqft``, ``house_age``, ``total_rooms`` and ``condition_score``."""
    return df.withColumns({
        "price_per_sqft": price_per_sqft("price", "sqft", epsilon),
        "house_age": house_age("year_built", as_of_year),
        "total_rooms": total_rooms("bedrooms", "bathrooms"),
        "condition_score": condition_score("condition"),
    })
