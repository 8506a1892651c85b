"""Price history per listing on small hand-built deliveries, checked against a brute-force reading."""

from __future__ import annotations

from collections import defaultdict

from estatelake.operators.dedup import price_history

COLUMNS = "id INT, price INT, topic STRING, partition INT, offset BIGINT"


def _brute_force(rows):
    by_id = defaultdict(list)
    for listing, price, topic, partition, offset in rows:
        by_id[listing].append(((offset, partition, topic), price))
    out = {}
    for listing, seen in by_id.items():
        seen.sort()
        prices = [p for _, p in seen]
        out[listing] = (len(seen), len(set(prices)), prices[0], prices[-1], min(prices), max(prices),
                        prices[-1] - prices[0])
    return out


def test_matches_brute_force(spark):
    rows = [(1, 300, "t", 0, 5), (1, 280, "t", 0, 9), (1, 300, "t", 1, 2)]   # dropped, then back up
    rows += [(2, 500, "t", 0, 7), (2, 500, "t", 1, 7)]                         # same offset, two partitions
    rows += [(None, 100, "t", 0, 1), (None, 150, "t", 0, 3)]                   # no id: one group
    rows += [(3, 2_000_000_000, "t", 0, 1), (3, -2_000_000_000, "t", 0, 2)]    # change beyond 32 bits
    rows += [(4, 10 + (o % 4), "t", o % 3, o) for o in range(500)]             # one hot listing
    got = {r.id: (r.deliveries, r.prices, r.first_price, r.latest_price, r.min_price, r.max_price,
                  r.price_change)
           for r in price_history(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert got == _brute_force(rows)
    assert got[3][-1] == -4_000_000_000
