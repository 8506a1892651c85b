"""Laws of the market queries on small tables made up for these tests, and of the learned price ranges."""

from __future__ import annotations

import json
import os
import random
import tempfile
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from estatelake import schemas
from estatelake.operators.audits import payload_drift
from estatelake.operators.comparables import comparable_listings, nearest_values
from estatelake.operators.versions import listing_versions, merged_listings
from estatelake.queries.tables import message_batches, table
from estatelake.sources.messages import read_message_stream
from estatelake.streaming.market import read_live_market, run_live_market

START = datetime(2026, 1, 5, 22)


def message(offset: int, hours: float, price: object = 100, **fields: object) -> tuple:
    """A made-up message; ``hours`` after the start is its time."""
    listing = {"id": 1, "price": price, "sqft": 900, "bedrooms": 2, "bathrooms": 1.0, "location": "Rural",
               "year_built": 1990, "condition": "Good"} | fields
    return None, bytearray(json.dumps(listing).encode()), "t", 0, offset, START + timedelta(hours=hours), 0


def test_versions_follow_message_time_across_days(spark):
    rows = [message(0, 0), message(1, 1, location=" RURAL "), message(2, 30), message(3, 60, 200), message(4, 90),
            message(5, 2, 150),                       # arrives last but one, belongs between the first day's and the next
            message(6, 0, id=None), message(7, 0, None), (None, None, "t", 0, 8, START, 0)]
    found = listing_versions(spark.createDataFrame(rows, schemas.MESSAGE)).orderBy("version").collect()
    assert [(r["version"], r["price"], r["messages"]) for r in found] == [(1, 100, 2), (2, 150, 1), (3, 100, 1), (4, 200, 1), (5, 100, 1)]
    assert [r["valid_to"] for r in found] == [r["valid_from"] for r in found[1:]] + [None]
    assert listing_versions(spark.createDataFrame([], schemas.MESSAGE)).count() == 0


def test_a_listing_sent_all_day_and_night_keeps_one_version(spark):
    rows = [message(i, i / 2) for i in range(300)]
    (only,) = listing_versions(spark.createDataFrame(rows, schemas.MESSAGE)).collect()
    assert (only["version"], only["messages"], only["valid_from"], only["valid_to"]) == (1, 300, START, None)


def test_a_stored_message_counts_only_through_its_row(spark):
    fact = spark.createDataFrame([("t", 0, 5, "", 1, 100, 900, 2, 1.0, "Rural", 1990, "Good")], schemas.FACT)
    messages = spark.createDataFrame([message(4, 0, 70), message(5, 0, 80), message(6, 0), message(7, 0, 90)], schemas.MESSAGE)
    found = merged_listings(fact, messages).collect()
    assert sorted((r["price"], r["layer"], r["offset"]) for r in found) == [(90, "speed", 7), (100, "speed", 6)]


def test_the_live_market_resumes_and_corrects_late_hours(spark):
    work = tempfile.mkdtemp()
    batches = [[message(0, 0, 100), message(1, 5, 300)], [message(2, 0.5, 200), message(3, 0, "x"), message(4, 5, location=None)]]
    for rows in batches:
        spark.createDataFrame(rows, schemas.MESSAGE).coalesce(1).write.mode("append").parquet(f"{work}/messages")
        run_live_market(read_message_stream(spark, "files", path=f"{work}/messages"), f"{work}/market", f"{work}/checkpoint",
                        available_now=True).awaitTermination()
    found = sorted((r["hour"], r["location"], r["messages"], r["avg_price"]) for r in read_live_market(spark, f"{work}/market").collect())
    late = START + timedelta(hours=5)
    assert found == [(START, "Rural", 3, 150.0), (late, "Rural", 1, 300.0), (late, "Unknown", 1, 100.0)]


def test_comparables_prefer_size_then_year_then_id(spark):
    houses = [(i, 100, sqft, year) for i, (sqft, year) in enumerate(
        [(1000, 1950), (1010, 1990), (990, 1991), (990, 1989), (1010, 1990), (1020, 1990), (980, 1990), (5000, 1990)])]
    fact = spark.createDataFrame([("t", 0, i, "", i, price, sqft, 2, 1.0, "Rural", year, "Good") for i, price, sqft, year in houses]
                                 + [("t", 0, 99, "", 7, 0, 1000, 2, 1.0, "Rural", 1990, "Good"),       # the newest row of id 7 has no price
                                    ("t", 0, 98, "", None, 1, 1000, 2, 1.0, "Rural", 1990, "Good")], schemas.FACT)
    asked = [(1, START, 1000, 2, 1.0, 1990, " rural", "GOOD", None), (2, START, 1000, 2, 1.0, 1990, "Rural", "Good", 5),
             (3, START, 1000, 2, 1.0, 1990, "Downtown", "Good", None), (4, START, 1, 2, 1.0, 1990, "Rural", "Good", None)]
    found = comparable_listings(spark.createDataFrame(asked, schemas.VALUATION_REQUEST), fact).orderBy("request_id", "rank").collect()
    assert [(r["request_id"], r["id"]) for r in found] == [(q, i) for q in (1, 2) for i in (0, 1, 4, 2, 3)]


def test_only_sizes_that_can_hold_the_nearest_houses_are_looked_up(spark):
    known = [("Rural", 990, 3), ("Rural", 1010, 1), ("Rural", 1020, 1), ("Rural", 1030, 9), ("Rural", 970, 9), ("Rural", 960, 9),
             ("Suburb", 1000, 1), (None, 1000, 9)]
    asked = [("Rural", 1000), ("Rural", 1000), ("Rural", 1030), ("Suburb", 5), ("Downtown", 1000), (None, 7)]
    found = nearest_values(spark.createDataFrame(asked, "location STRING, sqft INT"),
                           spark.createDataFrame(known, "location STRING, sqft INT, houses BIGINT"), ["location"], "sqft", 5)
    # Four houses are within 10 of 1000 and a fifth within 20; sizes further off cannot matter.
    assert sorted(tuple(r) for r in found.collect()) == [
        ("Rural", 1000, 990), ("Rural", 1000, 1010), ("Rural", 1000, 1020), ("Rural", 1030, 1030), ("Suburb", 5, 1000)]


def test_comparables_equal_a_comparison_with_every_house(spark):
    draw = random.Random(5)
    fact = [("t", 0, i, "", draw.choice([None, *range(150)]), draw.choice([None, 0, 100, 200, 300]), draw.choice([0, 500, 510, 520, 530, 900]), 2, 1.0,
             draw.choice([None, "Rural", "Suburb"]), draw.choice([1950, 1960, 1970, 1971]), draw.choice(["Good", "Fair"])) for i in range(400)]
    fact += [("t", 0, 900 + i, "", 900 + i, 100, 510, 2, 1.0, "Rural", None, "Good") for i in range(9)]      # without a year
    asked = [(i, START, draw.choice([None, 400, 505, 515, 600, 2000]), 2, 1.0, draw.choice([None, 1955, 1965, 1970]), draw.choice([None, "rural ", "Suburb"]),
              "Good", None) for i in range(60)]
    newest = {row[4]: row for row in fact}
    expected = []
    for request, _, sqft, _, _, year, location, *_ in asked:
        if None not in (sqft, year, location):
            near = sorted((abs(h[6] - sqft), abs(h[10] - year), h[4]) for h in newest.values()
                          if None not in (h[4], h[5], h[10]) and h[5] and h[6] and (h[9], h[11]) == (location.strip().title(), "Good"))
            expected += [(request, rank, house[2]) for rank, house in enumerate(near[:5], 1)]
    found = comparable_listings(spark.createDataFrame(asked, schemas.VALUATION_REQUEST), spark.createDataFrame(fact + fact, schemas.FACT))
    assert sorted((r["request_id"], r["rank"], r["id"]) for r in found.collect()) == expected
    assert comparable_listings(spark.createDataFrame(asked, schemas.VALUATION_REQUEST), spark.createDataFrame([], schemas.FACT)).count() == 0


def test_drift_reports_new_types_and_the_last_of_repeated_names(spark):
    day = lambda d, text: ("", "t", 0, 0, 0, text, datetime(2026, 1, d).date(), 0)
    rows = [day(1, '{"a": 1, "A": null}'), day(1, "{}"), day(1, "[1]"), day(1, '{"a": 1} x'), day(1, None),
            day(2, '{"a": 2, "a": "2"}'), day(2, '{"\\u0061": [1]}'), day(2, '{"a": 1.5}')]
    found = {(r["dt"].day, r["field"], r["json_type"]): (r["deliveries"], r["payloads"], r["is_new"])
             for r in payload_drift(spark.createDataFrame(rows, schemas.BRONZE)).collect()}
    assert found == {(1, "a", "number"): (1, 2, True), (1, "A", "null"): (1, 2, True), (2, "a", "string"): (1, 3, True),
                     (2, "a", "array"): (1, 3, True), (2, "a", "number"): (1, 3, False)}


def test_all_cores_share_each_batch_of_stored_messages(spark, data_root):
    work, seen = tempfile.mkdtemp(prefix="batches-"), []
    stream = message_batches(spark, os.path.join(data_root, "sf0.001"), 3).select(F.input_file_name().alias("file"))
    note = lambda batch, _: seen.append((batch.count(), batch.distinct().count()))
    stream.writeStream.foreachBatch(note).option("checkpointLocation", work).trigger(availableNow=True).start().awaitTermination()
    assert [files for _, files in seen] == [spark.sparkContext.defaultParallelism] * 3
    assert sum(rows for rows, _ in seen) == table(spark, os.path.join(data_root, "sf0.001"), "listing_messages").count()
