"""Pack tokenised documents into as few fixed-length training sequences as possible.

Only the number of pieces of each length matters for the plan, so a small problem stands for any
amount of data: cover the length histogram with configurations (multisets of lengths that fit one
sequence), using as few as possible.  The linear program is solved by multiplicative weights: lengths
that are still uncovered gain price, and a knapsack over those prices yields the next configuration.
Rounding it down leaves few pieces, which are placed best fit first.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from estatelake.llm.common import staged, text_slices

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Each configuration found covers at most this share of a length before prices are renewed.
STEP = 0.25
#: Configurations worth at least this share of the best one are used at the same prices.
NEAR_BEST = 0.9
#: How fast the price of a length falls as it gets covered.
COOLING = 0.2
#: Price of an uncovered length as a power of it: over 1, so long pieces find partners before short ones run out.
LONG_FIRST = 1.2
#: Pieces of a length are numbered in this many independent shards.
SHARDS = 256

#: One way to fill a sequence: ((length, copies), ...).
Configuration = tuple[tuple[int, int], ...]


@lru_cache(maxsize=2)
def load_encoding(rank_file: str) -> tiktoken.Encoding:
    path = rank_file if os.path.isabs(rank_file) else os.path.join(os.environ["TOKENIZER_DIR"], rank_file)
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(t): int(r) for t, r in (line.split() for line in lines if line.strip())}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def tokenised_pieces(documents: DataFrame, rank_file: str, end_id: int, capacity: int) -> DataFrame:
    """doc_id, piece, start, length and CRC-32 of the ids of every piece.

    Each text's ids end with ``end_id``.  Only longer documents are cut, from their end, so the first
    piece takes the odd length.  NULL and empty texts are one piece with the end alone.
    """
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(rank_file)
        for part in text_slices(batches):
            rows = []
            for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                ids = np.array([*encoding.encode_ordinary(text or ""), end_id], dtype="<u4")
                first = (len(ids) - 1) % capacity + 1
                starts = [0, *range(first, len(ids), capacity)]
                rows += [(doc_id, i, a, b - a, zlib.crc32(ids[a:b]))
                         for i, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)]))]
            kinds = [part.schema.field("doc_id").type, pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    rows = documents.select("doc_id", "text")
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, piece int, start bigint, "
                                "length bigint, ids_crc32 bigint")


def best_configurations(prices: np.ndarray, lengths: np.ndarray, capacity: int) -> list[Counter]:
    """Multisets of ``lengths`` within ``capacity`` that are worth most, no two with a length in common.

    One knapsack table, filled by dynamic programming, gives the best completion of every first length.
    """
    worth, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fits = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        worth[room] = worth[room - 1]
        if fits[room]:
            options = worth[room - lengths[:fits[room]]] + prices[:fits[room]]
            best = int(options.argmax())
            if options[best] > worth[room]:
                worth[room], last[room] = options[best], best
    found, used = [], set()
    value = prices + worth[capacity - lengths]
    for first in np.argsort(-value, kind="stable").tolist():
        if first in used or prices[first] <= 0 or value[first] < NEAR_BEST * worth[capacity]:
            continue
        chosen, room = Counter([first]), capacity - int(lengths[first])
        while room > 0:
            if last[room] < 0:
                room -= 1
            else:
                chosen[int(last[room])] += 1
                room -= int(lengths[last[room]])
        if used.isdisjoint(chosen):
            used.update(chosen)
            found.append(chosen)
    return found


def solve_configurations(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> dict[Configuration, float]:
    """Fractional use of configurations that covers every length's count: multiplicative weights."""
    covered, use = np.zeros(len(lengths)), Counter()
    while covered.min() < 1:
        short = np.flatnonzero(covered < 1)                    # covered lengths have no price
        prices = np.exp(-COOLING * covered[short]) * lengths[short] ** LONG_FIRST
        for chosen in best_configurations(prices, lengths[short], capacity):
            at, copies = short[[*chosen]], np.array([*chosen.values()])
            times = STEP * (counts[at] / copies).min()
            covered[at] += copies * times / counts[at]
            use[tuple((int(lengths[i]), int(c)) for i, c in sorted(zip(at, copies)))] += times
    return use


def place_best_fit(pieces: Counter, capacity: int) -> Counter:
    """Place pieces one by one, longest first, each where it leaves least room."""
    open_bins: dict[int, list[Counter]] = {}
    for length in sorted(pieces.elements(), reverse=True):
        room = min((r for r in open_bins if r >= length), default=None)
        if room is None:
            filled, room = Counter(), capacity
        else:
            filled = open_bins[room].pop()
            if not open_bins[room]:
                del open_bins[room]
        filled[length] += 1
        open_bins.setdefault(room - length, []).append(filled)
    return Counter(tuple(sorted(b.items())) for bins in open_bins.values() for b in bins)


def plan_sequences(histogram: dict[int, int], capacity: int) -> Counter:
    """Configuration -> number of sequences that use it; together they hold every piece exactly once."""
    left, plan = Counter({int(k): int(n) for k, n in histogram.items() if n}), Counter()
    while left:
        lengths = np.array(sorted(left))
        counts = np.array([left[int(k)] for k in lengths], dtype=float)
        placed = 0
        if counts.sum() > 2 * len(lengths):
            for configuration, times in sorted(solve_configurations(lengths, counts, capacity).items(),
                                               key=lambda x: (-x[1], x[0])):
                whole = min(int(times), *(left[k] // copies for k, copies in configuration))
                if whole > 0:
                    plan[configuration] += whole
                    placed += whole * sum(copies for _, copies in configuration)
                    left.subtract({k: copies * whole for k, copies in configuration})
            left = +left
        if placed < counts.sum() / 4:
            return plan + place_best_fit(left, capacity)
    return plan


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    Pieces of one length are interchangeable: each gets a number within its length, and the plan maps
    the number to a place.  Numbers are counted per shard and shifted by the shards before, so no task
    holds all pieces of a length.  The plan's size depends on ``capacity`` alone.  Rows repeat as given.
    """
    numbered = staged(pieces.withColumn("_seat", F.monotonically_increasing_id()), "pieces") \
        .withColumn("_shard", F.pmod(F.xxhash64("_seat"), F.lit(SHARDS)).cast("int"))
    shards = numbered.groupBy("length", "_shard").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("length").orderBy("_shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = staged(shards.select("length", "_shard", "_n", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base")),
                    "piece-shards")
    histogram = {r["length"]: r["n"] for r in shards.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    plan = sorted(plan_sequences(histogram, capacity).items())

    slots, sequences, taken = [], 0, Counter()        # (length, first number, copies, first sequence, offset)
    for configuration, times in plan:
        offset = 0
        for length, copies in configuration:
            slots.append((length, taken[length], copies, sequences, offset))
            taken[length] += copies * times
            offset += length * copies
        sequences += times
    table = np.array(sorted(slots), dtype=np.int64).reshape(-1, 5)
    keys = (table[:, 0] << 48) + table[:, 1]

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        sizes, numbers = length.to_numpy(), number.to_numpy()
        slot = table[np.searchsorted(keys, (sizes << 48) + numbers, side="right") - 1]
        index = numbers - slot[:, 1]
        return pd.DataFrame({"sequence_id": slot[:, 3] + index // slot[:, 2],
                             "offset": slot[:, 4] + index % slot[:, 2] * sizes})

    within = F.row_number().over(Window.partitionBy("length", "_shard").orderBy("_seat")) - 1
    placed = (numbered.withColumn("_within", within).join(shards.drop("_n"), ["length", "_shard"])
              .withColumn("_place", place("length", F.col("_base") + F.col("_within"))))
    return placed.select(*pieces.columns, "_place.*")


def pack_documents(documents: DataFrame, rank_file: str, end_id: int, capacity: int = 1024) -> DataFrame:
    """Tokenise every whole text and pack all pieces; one row per piece with its sequence and offset."""
    return pack_pieces(tokenised_pieces(documents, rank_file, end_id, capacity), capacity)
