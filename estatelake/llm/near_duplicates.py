"""Near-duplicate documents by HyperMinHash over five-word shingles.

A document's sketch keeps, per bucket, the smallest shingle hash as a leading-zero count and a few
mantissa bits, 16 bits in all.  Bands of these registers propose pairs, the share of equal registers,
corrected for accidental collisions, estimates their similarity, and the full shingle sets decide.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType

from estatelake.llm.buckets import comparable, map_tiles, shared_buckets, tiled
from estatelake.llm.common import staged, text_slices
from estatelake.llm.graph import connected_components

WORDS_PER_SHINGLE = 5
#: Unless told otherwise, documents are linked when 100 * intersection >= SIMILARITY * union.
SIMILARITY = 85
BUCKETS, MANTISSA_BITS = 256, 10
BANDS = 32

_LOWER = bytes(c + 32 if 0x41 <= c <= 0x5A else c for c in range(256))
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_MIX = np.uint64(0x9E3779B97F4A7C15)


def band_width(percent: int) -> int:
    """Registers per band: two sets that are ``percent`` alike share no band with a chance below 1 in 20,000."""
    return next(w for w in (8, 4, 2, 1) if (1 - (percent / 100) ** w) ** BANDS < 1 / 20_000)


def least_estimate(percent: int) -> float:
    """Pairs estimated below this are not verified: five standard errors under the limit."""
    limit = percent / 100
    return limit - 5 * (limit * (1 - limit) / BUCKETS) ** 0.5


def least_shingles(percent: int) -> int:
    """Smallest set that can be ``percent`` like another one without being equal: n of n + 1 shingles."""
    return -(-percent // (100 - percent))


class _WordHashes(dict):
    """Word -> 64-bit hash, emptied when it grows too large."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 500_000:
            self.clear()
        self[word] = code = xxhash.xxh3_64_intdigest(word)
        return code


_HASHES = _WordHashes()


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * _MIX
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles; a text with fewer words is one shingle."""
    words = _WORD.findall((text or "").encode().translate(_LOWER))
    if not words:
        return np.zeros(0, dtype=np.uint64)
    codes = np.array([_HASHES[w] for w in words], dtype=np.uint64)
    width = min(WORDS_PER_SHINGLE, len(words))
    rolled = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for i in range(width):
        rolled = _mixed(rolled + codes[i:len(words) - width + 1 + i])
    return np.unique(rolled)


def hyper_min_hash(sets: list[np.ndarray]) -> np.ndarray:
    """One row of 16-bit registers per set.

    A hash chooses a bucket with its first bits and competes there with the rest.  Buckets still empty
    are filled by further rounds with fresh hashes of the same shingles, so small sets are compared as
    exactly as large ones.  A set must not be empty.
    """
    values = np.concatenate(sets)
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    registers = np.zeros(len(sets) * BUCKETS, dtype=np.uint16)
    empty = np.ones(len(sets) * BUCKETS, dtype=bool)
    bits = np.uint64(BUCKETS.bit_length() - 1)
    turn, step = 0, int(_MIX)
    while len(values):
        hashed = _mixed(values + np.uint64(turn * step % (1 << 64)))
        place = rows * BUCKETS + (hashed >> (np.uint64(64) - bits)).astype(np.int64)
        free = empty[place]
        place, rest = place[free], (hashed[free] << bits) | np.uint64(1)
        lowest = np.full(len(empty), np.iinfo(np.uint64).max, dtype=np.uint64)
        np.minimum.at(lowest, place, rest)
        filled = np.unique(place)
        low = lowest[filled]
        zeros = 63 - np.minimum(np.log2(low.astype(np.float64)), 63).astype(np.int64)     # leading zeros
        mantissa = (low << np.minimum(zeros + 1, 63).astype(np.uint64)) >> np.uint64(64 - MANTISSA_BITS)
        registers[filled] = ((zeros << MANTISSA_BITS) + mantissa.astype(np.int64) + turn * 40503) & 0xFFFF
        empty[filled] = False
        open_rows = empty.reshape(-1, BUCKETS).any(axis=1)[rows]
        values, rows, turn = values[open_rows], rows[open_rows], turn + 1
    return registers.reshape(-1, BUCKETS)


def estimated_similarity(equal: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity from the number of equal registers, without the accidental ones.

    The smallest of n uniform hashes has density n exp(-n x), and a register is about 0.72 x / 2^bits
    wide at x.  Two unrelated sets then agree with probability 0.72 / 2^bits * ab / (a + b)^2.
    """
    chance = 0.72 / (1 << MANTISSA_BITS) * size_a * size_b / (size_a + size_b) ** 2
    return (equal / BUCKETS - chance) / (1 - chance)


def signatures(documents: DataFrame, percent: int = SIMILARITY) -> DataFrame:
    """doc_id, ``n_shingles``, a ``set_key`` equal for equal sets, and the ``sketch`` of every document.

    Sets too small to be linked to other than equal ones have no sketch.  A document without words gets
    a key of its own.
    """
    least = least_shingles(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            ids, sets = part.column("doc_id"), [shingle_set(t) for t in part.column("text").to_pylist()]
            keys = [hashlib.blake2b(s.tobytes() or f"no words {i}".encode(), digest_size=16).digest()
                    for s, i in zip(sets, ids.to_pylist())]
            sketches: list[bytes | None] = [None] * len(sets)
            if large := [i for i, s in enumerate(sets) if len(s) >= least]:
                for i, row in zip(large, hyper_min_hash([sets[i] for i in large])):
                    sketches[i] = row.tobytes()
            yield pa.record_batch([ids, pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.binary()),
                                   pa.array(sketches, pa.binary())], names=["doc_id", "n_shingles", "set_key", "sketch"])

    rows = documents.select("doc_id", "text")
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_shingles bigint, "
                                "set_key binary, sketch binary")


def band_keys(sketch: str, percent: int) -> Column:
    """One hash per band of registers."""
    width = band_width(percent)

    @F.pandas_udf(ArrayType(LongType()))
    def keys_of(sketches: pd.Series) -> pd.Series:
        registers = np.frombuffer(b"".join(sketches), dtype=np.uint16).reshape(len(sketches), BUCKETS)
        lanes = np.ascontiguousarray(registers[:, :BANDS * width]).view(f"u{min(2 * width, 8)}").astype(np.uint64)
        lanes = lanes.reshape(len(sketches), BANDS, -1)
        keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), lanes.shape[:2])
        for i in range(lanes.shape[2]):
            keys = _mixed(keys + lanes[:, :, i])
        return pd.Series(list(keys.view(np.int64)))

    return keys_of(sketch)


@F.pandas_udf(DoubleType())
def similarity(a: pd.Series, b: pd.Series, size_a: pd.Series, size_b: pd.Series) -> pd.Series:
    """Estimated similarity of pairs of sketches."""
    left, right = (np.frombuffer(b"".join(s), dtype=np.uint16).reshape(-1, BUCKETS) for s in (a, b))
    return pd.Series(estimated_similarity((left == right).sum(axis=1), size_a.to_numpy(float), size_b.to_numpy(float)))


def _registers(group: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(group.column("sketch").to_pylist()), dtype=np.uint16).reshape(-1, BUCKETS)


def _likely_pairs(group: pa.RecordBatch, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a tile's rows from different components whose sketches look alike enough.

    Each pair is left to the first band in which it shares a bucket.
    """
    part, size = group.column("component").to_numpy(), group.column("n_shingles").to_numpy().astype(float)
    registers, band = _registers(group), group.column("band")[0].as_py()
    width, least = band_width(percent), least_estimate(percent)
    left, right = np.nonzero(comparable(group) & (part[:, None] != part[None, :]))
    chosen = []
    for at in range(0, len(left), 20_000):
        a, b = left[at:at + 20_000], right[at:at + 20_000]
        equal = registers[a] == registers[b]
        first = equal[:, :BANDS * width].reshape(len(a), BANDS, width).all(axis=2).argmax(axis=1) == band
        chosen.append(first & (estimated_similarity(equal.sum(axis=1), size[a], size[b]) >= least))
    good = np.concatenate(chosen) if chosen else np.zeros(0, dtype=bool)
    return left[good], right[good]


def _rows_with_likely_pairs(groups: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for group in groups:
        found = np.unique(np.concatenate(_likely_pairs(group, percent)))
        if len(found):
            yield group.take(pa.array(found))


def _joining_links(groups: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Verified links (a, b) that join components within a tile; links inside what is joined add nothing."""
    for group in groups:
        ids, root = group.column("id").to_numpy(), group.column("component").to_numpy().copy()
        sets = [np.array(s, dtype=np.int64) for s in group.column("shingles").to_pylist()]
        links = []
        for a, b in zip(*(side.tolist() for side in _likely_pairs(group, percent))):
            if root[a] != root[b]:
                both = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                if 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                    links.append((ids[a], ids[b]))
                    root[root == root[b]] = root[a]
        if links:
            yield pa.record_batch([pa.array(side, pa.int64()) for side in zip(*links)], names=["a", "b"])


def full_sets(ids: DataFrame, documents: DataFrame) -> DataFrame:
    """doc_id and all ``shingles`` of the documents named in ``ids``."""
    @F.pandas_udf(ArrayType(LongType()))
    def shingles(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: shingle_set(t).view(np.int64))

    wanted = staged(ids.distinct(), "wanted")
    texts = documents.select("doc_id", "text").join(wanted, "doc_id", "left_semi")
    return staged(texts.select("doc_id", shingles("text").alias("shingles")), "shingle-sets")


def verified(pairs: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose full shingle sets are similar enough."""
    sets = full_sets(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), documents)
    side = lambda n: sets.select(F.col("doc_id").alias(n), F.col("shingles").alias(f"{n}_set"))
    both = F.size(F.array_intersect("a_set", "b_set"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .filter(100 * both >= percent * (F.size("a_set") + F.size("b_set") - both)).select("a", "b"))


def links_across(members: DataFrame, component: DataFrame, sketched: DataFrame, documents: DataFrame,
                 percent: int) -> DataFrame:
    """Links between different components that share a bucket.

    Tiles first pick the rows whose sketches look alike across components.  Only those get their full
    sets, and the same tiles verify them, so pairs are never written out.
    """
    placed = members.join(component.withColumnRenamed("node", "id"), "id", "left") \
        .withColumn("component", F.coalesce("component", "id"))
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")) \
        .filter("low < high").select("bucket")
    rows = placed.join(mixed, "bucket").select("bucket", "band", "members", "id", "component").join(sketched, "id")
    tiles = tiled(rows, "id")
    picked = staged(map_tiles(tiles, partial(_rows_with_likely_pairs, percent=percent), tiles.schema), "likely-rows")
    sets = full_sets(picked.select(F.col("id").alias("doc_id")), documents).withColumnRenamed("doc_id", "id")
    return map_tiles(picked.join(sets, "id"), partial(_joining_links, percent=percent), "a bigint, b bigint")


def near_duplicate_groups(documents: DataFrame, percent: int = SIMILARITY) -> DataFrame:
    """Per document: doc_id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their shingle sets are at least ``percent`` alike.  ``component_id`` is the
    smallest doc_id reachable over links, and ``kept`` marks that document.  Texts that are NULL or have
    no words are linked with nothing.  A row without a doc_id has no component and is not kept.

    1. Documents with equal sets become one, whatever their number.
    2. In every band's bucket each member is compared with the smallest one.
    3. Buckets that still hold several components compare members across components, tile by tile, so
       no link between components is missed.
    """
    signed = staged(signatures(documents, percent), "signatures")
    distinct = staged(signed.filter("doc_id IS NOT NULL").groupBy("set_key").agg(
        F.min("doc_id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")),
        "distinct-sets")
    sketched = distinct.filter("sketch IS NOT NULL").select("id", "n_shingles", "sketch")
    bands = sketched.select("id", F.posexplode(band_keys("sketch", percent)).alias("band", "bucket"))
    members = staged(bands.join(shared_buckets(bands, "id"), "bucket"), "band-members")

    side = lambda n: sketched.select(F.col("id").alias(n), F.col("n_shingles").alias(f"{n}_size"), F.col("sketch").alias(f"{n}_sketch"))
    stars = members.filter("id <> centre").select(F.col("id").alias("a"), F.col("centre").alias("b")).distinct()
    likely = (stars.join(side("a"), "a").join(side("b"), "b")
              .filter(similarity("a_sketch", "b_sketch", "a_size", "b_size") >= least_estimate(percent)))
    links = staged(verified(staged(likely.select("a", "b"), "star-pairs"), documents, percent), "star-links")

    component = connected_components(links)
    more = links_across(members, component, sketched, documents, percent)
    component = staged(connected_components(links.union(more)), "components")

    groups = distinct.select("set_key", "id").join(component.withColumnRenamed("node", "id"), "id", "left") \
        .select("set_key", F.coalesce("component", "id").alias("component_id"))
    return (signed.select("doc_id", "n_shingles", "set_key").join(groups, "set_key", "left")
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept")))


def keep_one_of_each(documents: DataFrame, percent: int = SIMILARITY) -> DataFrame:
    """The rows of ``documents`` without near-duplicates: one document of each group stays.

    Of rows that repeat both doc_id and text one stays.  Rows without a doc_id stay as they are.
    """
    groups = near_duplicate_groups(documents, percent)
    gone = staged(groups.filter("NOT kept AND doc_id IS NOT NULL").select("doc_id"), "near-duplicates")
    stay = documents.join(gone, "doc_id", "left_anti").select(*documents.columns)
    repeated = staged(documents.filter("doc_id IS NOT NULL").groupBy("doc_id").count().filter("count > 1").select("doc_id"),
                      "repeated-ids")
    if repeated.isEmpty():
        return stay
    once = stay.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return stay.join(repeated, "doc_id", "left_anti").unionByName(once).select(*documents.columns)
