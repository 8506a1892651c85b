"""Not-modified captures against a plain search for the latest earlier response."""

from __future__ import annotations

import hashlib
import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from estatelake.llm import revisits

SCHEMA = "record_id bigint, url string, captured_at timestamp, status int, headers map<string,string>, body string, range int"
START = datetime(2026, 1, 1)


def test_latest_earlier_response_is_found(spark):
    rng = random.Random(1)
    rows = []
    for i in range(3000):                                         # half of all captures share one URL
        url = "http://hot.example/" if i % 2 else f"http://www.Site{rng.randrange(60)}.example/a/"
        status = rng.choice([200, 304, 304, 503])
        at = START + timedelta(seconds=rng.randrange(900))
        tag = {"ETag": f'"{rng.randrange(2)}"', "Content-Length": str(status), "Date": str(i)}
        rows.append((i, url, at, status, rng.choice([tag, tag, {}]), f"body {i}" if status == 200 else None, 1))
    rows += rows[:50]
    rows += [(5000, None, START, 304, None, None, None), (5001, "http://hot.example", None, 304, {}, None, None),
             (5002, "", START, 304, {}, None, None), (None, None, None, None, None, None, None)]
    found = revisits.resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()

    responses = {}
    for r in rows:
        if r[3] == 200:
            responses.setdefault(r[1], []).append(r)
    expected = []
    for i, url, at, status, headers, *_ in rows:
        if status != 304:
            continue
        earlier = [r for r in responses.get(url, []) if at and r[2] < at]
        if not earlier:
            expected.append((i, "no earlier response", None, None, None))
            continue
        last = max(earlier, key=lambda r: (r[2], r[0]))
        if headers.get("ETag") and headers["ETag"] != last[4].get("ETag"):
            expected.append((i, "validators differ", last[0], None, None))
            continue
        merged = {k.lower(): v for k, v in {**last[4], **{k: v for k, v in headers.items() if k != "Content-Length"}}.items()}
        expected.append((i, "resolved", last[0], sorted(merged.items()), hashlib.sha256(last[5].encode()).hexdigest()))
    got = [(r["record_id"], r["outcome"], r["response_id"], None if r["headers"] is None else sorted(r["headers"].items()), r["body_sha256"])
           for r in found]
    assert sorted(map(str, got)) == sorted(map(str, expected))
    assert len({e[1] for e in expected}) == 3


def test_urls_of_one_page_are_equal(spark):
    same = ["http://www.Example.com/a/?y=2&x=1#top", "https://example.com:443/a?x=1&y=2", "example.com/a?x=1&&y=2"]
    other = ["http://example.com/A?x=1&y=2", "http://example.com:8080/a?x=1&y=2", None, "", "http://"]
    rows = spark.createDataFrame([(u,) for u in same + other], "url string")
    found = [r[0] for r in rows.select(revisits.canonical_url(F.col("url"))).collect()]
    assert found[:3] == ["example.com/a?x=1&y=2"] * 3
    assert found[3:] == ["example.com/A?x=1&y=2", "example.com:8080/a?x=1&y=2", None, None, None]


def test_no_captures(spark):
    assert revisits.resolve_revisits(spark.createDataFrame([], SCHEMA)).count() == 0
