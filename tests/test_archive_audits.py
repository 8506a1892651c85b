"""Archive audits on small hand-built archives, checked against brute-force readings."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime, timezone

from estatelake import schemas
from estatelake.operators.audits import archive_completeness, ingest_delay


def _brute_force(rows):
    by_partition = defaultdict(list)
    for topic, partition, offset in rows:
        by_partition[(topic, partition)].append(offset)
    out = {}
    for key, offsets in by_partition.items():
        known = {o for o in offsets if o is not None}
        first, last = (min(known), max(known)) if known else (None, None)
        missing = (last - first + 1 - len(known)) if known else 0
        out[key] = (first, last, len(known), len(offsets), len(offsets) - len(known), missing)
    return out


def test_matches_brute_force_with_holes_repeats_and_nulls(spark):
    rows = [("listings", 0, o) for o in (0, 1, 2, 2, 2, 5, 9)]  # holes 3, 4, 6, 7, 8; offset 2 thrice
    rows += [("listings", 1, 7), ("listings", 1, 7)]               # one position, delivered twice
    rows += [("listings", 2, None), ("listings", 2, None)]         # no offset at all
    rows += [("listings", 3, None), ("listings", 3, 4)]            # a NULL beside a real offset
    rows += [(None, 0, 1), (None, 0, 3)]                           # no topic
    rows += [("hot", 0, o % 50) for o in range(600)]               # one partition holding most rows
    bronze = spark.createDataFrame(
        [("2024-01-01T00:00:00+00:00", t, p, o, 0, "{}", None, 0) for t, p, o in rows], schemas.BRONZE)
    got = {(r.topic, r.partition): (r.first_offset, r.last_offset, r.archived_offsets, r.deliveries,
                                    r.redeliveries, r.missing_offsets)
           for r in archive_completeness(bronze).collect()}
    assert got == _brute_force(rows)
    assert got[("hot", 0)] == (0, 49, 50, 600, 550, 0)
    assert got[("listings", 0)] == (0, 9, 5, 7, 2, 5)


def test_empty_archive_gives_no_rows(spark):
    empty = spark.createDataFrame([], schemas.BRONZE)
    assert archive_completeness(empty).count() == 0


def _delay(ingest_text, kafka_ms):
    try:
        ingest = datetime.fromisoformat(ingest_text)
    except (TypeError, ValueError):
        return None
    if ingest.tzinfo is None:
        ingest = ingest.replace(tzinfo=timezone.utc)
    return ingest.timestamp() - kafka_ms / 1000


def test_ingest_delay_matches_brute_force(spark):
    created = int(datetime(2024, 3, 1, 10, 0, tzinfo=timezone.utc).timestamp() * 1000)
    texts = ["2024-03-01T10:00:05.250000+00:00",   # 5.25 s
             "2024-03-01T10:04:00Z",               # 240 s: late
             "2024-03-01T17:00:30+07:00",          # local time, 30 s after creation
             "2024-03-01 10:00:01",                # no zone: read as UTC
             "unknown", "", "2024-02-30T10:00:00+00:00", None]  # untimed
    rows = [(t, "listings", 0, i, created, "{}", date(2024, 3, 1), 10) for i, t in enumerate(texts)]
    rows += [("2024-03-01T11:00:00+00:00", "other", 1, 0, created, "{}", date(2024, 3, 1), 11)]  # 3600 s
    bronze = spark.createDataFrame(rows, schemas.BRONZE)
    got = {(r.dt, r.hour, r.topic): r for r in ingest_delay(bronze).collect()}
    for key in {(r[6], r[7], r[1]) for r in rows}:
        delays = [_delay(r[0], r[4]) for r in rows if (r[6], r[7], r[1]) == key]
        timed = [d for d in delays if d is not None]
        row = got[key]
        assert row.deliveries == len(delays) and row.timed_deliveries == len(timed)
        assert abs(row.mean_delay_seconds - sum(timed) / len(timed)) < 1e-9
        assert abs(row.max_delay_seconds - max(timed)) < 1e-9
        assert row.late_deliveries == sum(d > 180 for d in timed)
    assert got[(date(2024, 3, 1), 10, "listings")].timed_deliveries == 4
    assert got[(date(2024, 3, 1), 10, "listings")].late_deliveries == 1
