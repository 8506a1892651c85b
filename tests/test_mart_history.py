"""Market history against the statistics of all rows up to each run."""

from __future__ import annotations

import random
import statistics
from datetime import datetime, timedelta

import pytest

from estatelake.operators.changes import mart_history

SCHEMA = ("generation_id string, run_id string, committed_at timestamp, location string, price int, sqft int, "
          "bedrooms int, bathrooms int, year_built int, condition string")


def test_history_adds_up_all_rows_so_far(spark):
    rng, start = random.Random(5), datetime(2024, 1, 1)
    rows = []
    for run in range(12):
        for _ in range(rng.choice((1, 5, 40))):
            price = rng.choice((None, -7, 0, 250_000, 250_001, 2**31 - 1, rng.randint(-2**31, 2**31 - 1)))
            place = rng.choice(("a", "b")) if run != 6 else "late"
            rows.append((f"g{run // 8}", f"r{run:02}", start + timedelta(hours=run), place, price, 900, 3, 2, 1990, "good"))
    found = {(r["run_id"], r["location"]): r for r in mart_history(spark.createDataFrame(rows, SCHEMA)).collect()}

    expected = {}
    for generation, run in {r[:2] for r in rows}:
        for place in ("a", "b", "late"):
            so_far = [r[4] for r in rows if r[0] == generation and r[1] <= run and r[3] == place]
            if so_far:
                expected[run, place] = so_far
    assert found.keys() == expected.keys()
    for key, held in expected.items():
        prices = [p for p in held if p is not None]
        assert found[key]["total_houses"] == len(held)
        assert found[key]["median_price"] == (statistics.median_low(prices) if prices else None)
        assert found[key]["max_price"] == max(prices, default=None)
        assert found[key]["std_price"] == (pytest.approx(statistics.stdev(prices)) if len(prices) > 1 else None)


def test_no_history(spark):
    assert mart_history(spark.createDataFrame([], SCHEMA)).count() == 0
