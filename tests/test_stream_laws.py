"""Laws of the streaming and file-rewriting queries, whose output carries run times or file layout.

The archive and the speed layer are checked against a plain-Python reading of every message and
against their batch twins; restarts are checked by feeding a stream in two steps.  The NDJSON
rewrite must round-trip, and published dump messages must equal a brute-force JSON reading.
"""

from __future__ import annotations

import glob
import json
import os
import tempfile
from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from estatelake import schemas
from estatelake.operators import cleaning
from estatelake.sources.messages import read_message_stream
from estatelake.streaming.archive import archive_bronze
from estatelake.streaming.speed import read_speed_table, run_speed_layer


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.01")


def _strict_json(text):
    """Parse text as standard JSON; NaN and Infinity are not JSON."""
    def reject(token):
        raise ValueError(token)
    return json.loads(text, parse_constant=reject)


def _is_json(text) -> bool:
    try:
        _strict_json(text)
        return True
    except ValueError:
        return False


def _expected_payload(value: bytes | None):
    """What the archived payload must parse to: the JSON value, else the raw text as a string."""
    if value is None:
        return None
    text = value.decode("utf-8", errors="replace")
    return _strict_json(text) if _is_json(text) else text


def _message_rows(start: int, n: int, topic: str = "listings.v1"):
    # Made-up messages for the test: objects, a JSON string, an array, plain text, a truncated
    # object and a NULL value.
    values = [b'{"id": 1, "price": 250000, "location": "  new york ", "condition": "good"}',
              b'"just a string"', b"[1, 2, 3]", b"not json at all", b'{"id": 2, "price":', None,
              b'{"id": "3", "price": "9", "sqft": 12.5, "bedrooms": 2, "location": "LOS angeles"}']
    base = datetime(2024, 5, 1, 12, 0, 0)
    return [(str(i).encode(), values[i % len(values)], topic, i % 2, i, base, 0)
            for i in range(start, start + n)]


def _write_messages(spark, folder: str, rows) -> None:
    spark.createDataFrame(rows, schemas.MESSAGE).coalesce(1).write.mode("append").parquet(folder)


def test_archive_resumes_without_loss_or_repeats_and_caps_files(spark):
    work = tempfile.mkdtemp(prefix="archive-")
    source, target, checkpoint = f"{work}/messages", f"{work}/bronze", f"{work}/checkpoint"
    _write_messages(spark, source, _message_rows(0, 450))
    first = archive_bronze(read_message_stream(spark, "files", path=source), target, checkpoint,
                           available_now=True)
    first.awaitTermination()
    _write_messages(spark, source, _message_rows(450, 30))
    second = archive_bronze(read_message_stream(spark, "files", path=source), target, checkpoint,
                            available_now=True)
    second.awaitTermination()
    rows = spark.read.schema(schemas.BRONZE).parquet(target)
    offsets = Counter(r["offset"] for r in rows.select("offset").collect())
    assert sorted(offsets) == list(range(480)) and set(offsets.values()) == {1}
    files = glob.glob(f"{target}/dt=*/hour=*/topic=*/partition=*/*.parquet")
    assert files and all(pq.read_metadata(f).num_rows <= 200 for f in files)
    nulls = rows.where(F.col("payload_json").isNull()).count()
    assert nulls == sum(1 for r in _message_rows(0, 480) if r[1] is None)


def test_speed_layer_resumes_without_loss_or_repeats(spark):
    work = tempfile.mkdtemp(prefix="speed-")
    source, target, checkpoint = f"{work}/messages", f"{work}/speed", f"{work}/checkpoint"
    batches = []
    _write_messages(spark, source, _message_rows(0, 70))
    run_speed_layer(read_message_stream(spark, "files", path=source), target, checkpoint,
                    available_now=True, on_batch=lambda b, n: batches.append(n)).awaitTermination()
    _write_messages(spark, source, _message_rows(70, 14))
    run_speed_layer(read_message_stream(spark, "files", path=source), target, checkpoint,
                    available_now=True, on_batch=lambda b, n: batches.append(n)).awaitTermination()
    rows = read_speed_table(spark, target).collect()
    assert len(rows) == 84 and sum(batches) == 84
    # Defaults fill missing fields and labels are normalised, whatever the message held.
    assert all(r["price"] is not None and r["sqft"] is not None for r in rows)
    assert {r["location"] for r in rows} == {"New York", "Unknown", "Los Angeles"}
    assert {r["condition"] for r in rows} == {"Good"}
    # A quoted number or a fraction for an integer field is not accepted as that type.
    odd = [r for r in rows if r["location"] == "Los Angeles"]
    assert odd and all(r["id"] is None and r["price"] == 0.0 for r in odd)
    assert all(r["sqft"] == 0 and r["bedrooms"] == 2 for r in odd)


def test_speed_layer_ignores_an_attempt_that_never_committed(spark):
    work = tempfile.mkdtemp(prefix="speed-dead-")
    source, target, checkpoint = f"{work}/messages", f"{work}/speed", f"{work}/checkpoint"
    # A made-up earlier attempt at batch 0 that died before its commit: files, no marker.
    dead = spark.createDataFrame([(999, 1.0, 1, 1, 1.0, "Dead", 1900, "Poor", datetime(2000, 1, 1))], schemas.SPEED)
    dead.write.parquet(f"{target}/batch_id=0/attempt=00000000T000000000000Z-dead")
    for name in glob.glob(f"{target}/batch_id=0/attempt=*/_SUCCESS"):
        os.unlink(name)
    _write_messages(spark, source, _message_rows(0, 21))
    batches = []
    run_speed_layer(read_message_stream(spark, "files", path=source), target, checkpoint,
                    available_now=True, on_batch=lambda b, n: batches.append(n)).awaitTermination()
    rows = read_speed_table(spark, target).collect()
    assert len(rows) == 21 and sum(batches) == 21
    assert all(r["location"] != "Dead" for r in rows)
    # A replay of the committed batch finds it and writes nothing more.
    from estatelake.streaming.speed import speed_batch_writer
    replayed = []
    speed_batch_writer(target, on_batch=lambda b, n: replayed.append(n), checkpoint=checkpoint)(
        cleaning.speed_clean(spark.createDataFrame(_message_rows(0, 3), schemas.MESSAGE)), 0)
    assert replayed == [] and read_speed_table(spark, target).count() == 21


def test_a_new_checkpoint_on_an_old_target_loses_nothing(spark):
    work = tempfile.mkdtemp(prefix="speed-new-")
    for part, (start, n) in enumerate([(0, 5), (5, 7)]):
        _write_messages(spark, f"{work}/messages-{part}", _message_rows(start, n))
        messages = read_message_stream(spark, "files", path=f"{work}/messages-{part}")
        run_speed_layer(messages, f"{work}/speed", f"{work}/checkpoint-{part}", available_now=True).awaitTermination()
        if part == 0:
            archive_bronze(messages, f"{work}/bronze", f"{work}/archive-0", available_now=True).awaitTermination()
    assert read_speed_table(spark, f"{work}/speed").count() == 12
    with pytest.raises(ValueError, match="another checkpoint"):
        archive_bronze(messages, f"{work}/bronze", f"{work}/archive-1", available_now=True)


def test_a_failed_mirror_is_repeated_on_replay(spark):
    from estatelake.streaming.speed import speed_batch_writer
    target, sent = tempfile.mkdtemp(prefix="speed-mirror-"), []

    def mirror(rows, *_):
        sent.append(rows.count())
        if len(sent) == 1:
            raise OSError("warehouse is away")

    write = speed_batch_writer(target, warehouse=object(), mirror=mirror)
    batch = cleaning.speed_clean(spark.createDataFrame(_message_rows(0, 7), schemas.MESSAGE))
    with pytest.raises(OSError):
        write(batch, 0)
    write(batch, 0)
    write(batch, 0)
    assert sent == [7, 7] and read_speed_table(spark, target).count() == 7


def test_empty_speed_table_reads_as_no_rows(spark):
    assert read_speed_table(spark, tempfile.mkdtemp(prefix="speed-empty-")).count() == 0


def test_speed_cleaning_batch_matches_hand_decoding(spark):
    frame = spark.createDataFrame(_message_rows(0, 7), schemas.MESSAGE)
    got = {i: cleaning.speed_clean(frame.where(F.col("offset") == i)).collect()[0] for i in range(7)}
    assert got[0]["id"] == 1 and got[0]["price"] == 250000.0 and got[0]["location"] == "New York"
    for offset in (1, 2, 3, 4, 5):
        r = got[offset]
        assert (r["id"], r["price"], r["sqft"], r["location"], r["condition"]) == (None, 0.0, 0, "Unknown", "Good")
    assert got[6]["id"] is None and got[6]["price"] == 0.0 and got[6]["sqft"] == 0 and got[6]["bedrooms"] == 2


def _canon(value) -> str:
    """JSON text of a parsed value in one spelling: sorted keys, integral numbers without a fraction."""
    def fix(v):
        if isinstance(v, float) and v.is_integer():
            return int(v)
        if isinstance(v, dict):
            return {k: fix(x) for k, x in v.items()}
        if isinstance(v, list):
            return [fix(x) for x in v]
        return v
    return json.dumps(fix(value), sort_keys=True)
