"""Laws of the silver job: a rerun on unchanged bronze appends nothing, and both bronze formats agree."""

from __future__ import annotations

import json
import os
import re
import tempfile
from datetime import date

import pytest

from estatelake import schemas
from estatelake.plans.layout import Lake
from estatelake.plans.silver import run_silver
from estatelake.queries import silver
from estatelake.queries.tables import table
from estatelake.sources.lake import read_table

SCALES = ("sf0.001", "odd")


def _bronze(spark, data_root, sf):
    folder = os.path.join(data_root, sf)
    if not os.path.isdir(folder):
        pytest.skip(f"no {sf} tables")
    return table(spark, folder, "bronze_records")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("sf", SCALES)
def test_rerun_on_unchanged_bronze_appends_nothing(spark, data_root, sf):
    bronze = _bronze(spark, data_root, sf)
    lake = Lake(tempfile.mkdtemp(prefix="silver-rerun-"))
    first = _rows(run_silver(spark, lake, bronze))
    assert first
    assert run_silver(spark, lake, bronze).count() == 0
    assert _rows(read_table(spark, lake.silver)) == first
    assert read_table(spark, lake.fact).count() == len(first)


def test_fact_rows_lost_in_a_crash_are_written_by_the_next_run(spark, data_root, monkeypatch):
    from estatelake.plans import silver as job

    bronze = _bronze(spark, data_root, "sf0.001").limit(300)
    lake = Lake(tempfile.mkdtemp(prefix="silver-crash-"))
    write_run = job.write_run

    def dies_at_fact(rows, path, *rest):
        if path == lake.fact:
            raise OSError("executor host is gone")
        return write_run(rows, path, *rest)

    monkeypatch.setattr(job, "write_run", dies_at_fact)
    with pytest.raises(OSError):
        run_silver(spark, lake, bronze)
    monkeypatch.setattr(job, "write_run", write_run)
    run_silver(spark, lake, bronze)
    stored = read_table(spark, lake.silver).select(*job.FACT_COLUMNS)
    assert _rows(read_table(spark, lake.fact)) == _rows(stored) != []


def test_the_latest_listing_comes_from_first_deliveries_without_shuffling_their_archive_time(spark):
    def delivery(at, partition, offset, price, bedrooms=2, id=1):      # made up for this test
        listing = {"id": id, "price": price, "sqft": 900, "bedrooms": bedrooms, "bathrooms": 1, "location": " rural", "year_built": 1990}
        return at, "t", partition, offset, 0, json.dumps(listing), date(2026, 1, 5), 0

    rows = [delivery("02", 0, 1, 100), delivery("03", 0, 1, 300), delivery("03", 0, 1, 300),    # the later ones changed the price
            delivery("05", 0, 2, 100, 3), delivery("04", 0, 2, 100, 4), delivery("01", 1, 2, 200), delivery(None, 1, 2, 100, 5),
            delivery("09", 0, 3, 100, 6, None), delivery("08", 0, 4, 100, 7, None), delivery("07", 0, 9, None)]
    folder = tempfile.mkdtemp(prefix="deliveries-")
    spark.createDataFrame(rows, schemas.BRONZE).write.parquet(f"{folder}/bronze_records.parquet")
    found = silver.latest_per_key(spark, folder)
    assert sorted((r["partition"], r["offset"], r["price"], r["bedrooms"], r["id"]) for r in found.collect()) == [
        (0, 4, 100, 7, None), (1, 2, 100, 5, 1)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    (latest,) = re.findall(r"max\(struct\(.*", plan)
    assert "offset" in latest and "ingest_time_utc" not in latest
