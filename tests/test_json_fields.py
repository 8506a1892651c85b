"""Numbers, payload literals and archive lines taken from untrusted JSON."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from estatelake.functions.json_fields import (
    allow_repeated_names, is_json_value, json_payload_text, lenient_double, lenient_int)
from estatelake.operators.cleaning import decode_messages, flatten_payload
from estatelake.sources.dumps import load_listing_dumps, rejected_dumps


def test_only_plain_numbers_count(spark):
    texts = ["12", " 7 ", "250000.7", "-1", "1e3", "NaN", "Infinity", "12d", "2f", "", "1,250", "4294967296", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(lenient_int("t"), lenient_double("t")).collect()
    assert [r[0] for r in rows] == [12, 7, 250000, -1, 1000, *[None] * 8]
    assert [r[1] for r in rows] == [12.0, 7.0, 250000.7, -1.0, 1000.0, *[None] * 6, 4294967296.0, None]


def test_text_that_is_not_json_is_kept_as_a_literal(spark):
    texts = ['{"price": ', "line\u2028separator", 'quo"te\nbreak']      # made-up broken messages
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(json_payload_text("t")).collect()
    assert [json.loads(r[0]) for r in rows] == texts


def test_a_payload_is_parsed_once(spark):
    rows = spark.createDataFrame([("t", "x", 0, 1, 2, "{}")], "ingest_time_utc string, topic string, partition int, "
                                 "offset bigint, kafka_timestamp_ms bigint, payload_json string")
    kept = flatten_payload(rows).filter(F.col("price").isNotNull() & F.col("location").isNotNull())
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_only_a_whole_json_value_counts(spark):
    # Made-up message texts, some of them broken on purpose.
    texts = ['{"a":1,"a":2}', ' [1, 2] ', "7", "null", "1] junk", '{"a":1} junk', '{"a":1}}', "1,2", "", '{"a":', "a b"]
    allow_repeated_names(spark)
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    found = rows.select("i", is_json_value("t").alias("ok"), json_payload_text("t").alias("kept")).orderBy("i").collect()
    assert [r.ok for r in found] == [True] * 4 + [False] * 7
    for text, row in zip(texts, found):
        assert row.kept == text if row.ok else json.loads(row.kept) == text


def test_message_fields_keep_their_json_type(spark):
    # Made-up messages with fields of the wrong type.
    texts = ['{"id":1,"price":2.5,"location":7,"condition":"Good"}', '{"id":"1","price":"NaN","location":"7"}', '{"id":1} junk', "[]"]
    rows = spark.createDataFrame([(bytearray(t.encode()), i) for i, t in enumerate(texts)], "value binary, offset long")
    found = decode_messages(rows.selectExpr("*", "'t' AS topic", "0 AS partition")).orderBy("offset").collect()
    assert [(r.id, r.price, r.location, r.condition) for r in found] == [
        (1, 2.5, None, "Good"), (None, None, "7", None), (None,) * 4, (None,) * 4]


def test_export_files_are_taken_whole_or_refused(spark):
    # Made-up export files: one repeats a field name, three are not one array.
    bodies = ['[{"id":1,"id":2}, 5]', "[]", '[{"id":1}] trailing', '{"items":[]}', ""]
    dumps = spark.createDataFrame([(i, f"f{i}", b) for i, b in enumerate(bodies)], "dump_id long, file_name string, body string")
    assert [r.dump_id for r in load_listing_dumps(dumps).collect()] == [0, 0]
    refused = {r.dump_id: r.reason for r in rejected_dumps(dumps).collect()}
    assert refused == {2: "invalid JSON", 3: "not an array", 4: "invalid JSON"}
