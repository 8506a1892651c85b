"""Learned price ranges: a price estimate for each house with a range that holds the price in a stated share of cases."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelake.operators.ml import CATEGORIES, NO_LEAKAGE_FEATURES, spread_for_fitting, train_price_model

#: Columns that a fitted price pipeline adds; they make room for the second one.
_ADDED = ", ".join([f"{c}_{kind}" for c in CATEGORIES for kind in ("key", "idx", "ohe")] + ["features", "prediction"])


def _renamed(name: str) -> SQLTransformer:
    return SQLTransformer(statement=f"SELECT * EXCEPT ({_ADDED}), prediction AS {name} FROM __THIS__")


def learn_price_ranges(train: DataFrame, key: Sequence[str], coverage: float = 0.9, seed: int = 42,
                       partitions: int | None = None) -> PipelineModel:
    """A model that adds ``predicted_price``, ``lower_bound`` and ``upper_bound`` to prepared listings or requests.

    ``train`` holds prepared rows with the price as ``label``, told apart by the columns ``key``.  A first forest learns the price on 60 % of
    them.  A second learns, on 20 %, how far the first one is usually off for such a house.  The last 20 %,
    which neither forest has seen, tell how many of these usual errors a range must reach to hold the share
    ``coverage`` of prices.  Asking prices are never an input.  Raises ValueError when there are too few rows
    to fill all three parts.
    """
    share = F.pmod(F.xxhash64(F.lit(seed + 1), *key), F.lit(10))
    part = lambda first, last: spread_for_fitting(train.where(share.between(first, last)), partitions, key).drop(*key)
    errors, checks = part(6, 7), part(8, 9)
    if errors.isEmpty() or checks.isEmpty():
        raise ValueError("too few listings to learn price ranges from")

    price = PipelineModel([train_price_model(part(0, 5), NO_LEAKAGE_FEATURES, seed=seed), _renamed("predicted_price")])
    off = price.transform(errors).withColumn("label", F.abs(F.col("label") - F.col("predicted_price")))
    error = train_price_model(off.drop("predicted_price"), NO_LEAKAGE_FEATURES, num_trees=20, max_depth=6, seed=seed)
    usual = PipelineModel([price, error, _renamed("usual_error")])

    # Rounded up to thousandths, the ratios have few distinct values, so the exact percentile stays small.
    ratio = F.ceil(F.abs(F.col("label") - F.col("predicted_price")) / F.greatest("usual_error", F.lit(1.0)) * 1000) / 1000
    reach = usual.transform(checks).select(F.percentile(ratio, F.lit(coverage))).first()[0]
    width = f"{reach!r}D * greatest(usual_error, 1D)"
    bounds = SQLTransformer(statement=f"""SELECT * EXCEPT (usual_error), greatest(0D, predicted_price - {width}) AS lower_bound,
                                                 predicted_price + {width} AS upper_bound FROM __THIS__""")
    return PipelineModel([usual, bounds])
