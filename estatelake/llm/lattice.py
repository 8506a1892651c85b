"""Near-duplicate embeddings: random projections rounded to points of the E8 lattice.

Each table projects the unit vectors to eight dimensions and takes the nearest lattice point as the
cell.  Vectors also probe the neighbouring cell they lie closest to.  Vectors of one label that meet in
a cell are compared by their exact cosine.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelake.llm.buckets import comparable, map_tiles, shared_buckets, tiled
from estatelake.llm.common import staged
from estatelake.llm.graph import connected_components

#: Vectors are linked from this cosine on.
COSINE = 0.93
#: With this scale two vectors at the limit meet in one table with probability 0.47, in eight with 0.99.
TABLES, SCALE = 8, 0.5


def nearest_even_sum(points: np.ndarray) -> np.ndarray:
    """Nearest integer points whose coordinates have an even sum (the lattice D8)."""
    rounded = np.rint(points)
    off = points - rounded
    worst, rows = np.abs(off).argmax(axis=1), np.arange(len(points))
    odd = rounded.sum(axis=1) % 2 != 0
    rounded[rows, worst] += np.where(odd, np.where(off[rows, worst] >= 0, 1, -1), 0)
    return rounded


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """Nearest points of E8, the union of D8 and D8 shifted by one half."""
    whole, half = nearest_even_sum(points), nearest_even_sum(points - 0.5) + 0.5
    nearer = ((points - whole) ** 2).sum(axis=1) <= ((points - half) ** 2).sum(axis=1)
    return np.where(nearer[:, None], whole, half)


def cells(vectors: np.ndarray, seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """Own and probed cell of every unit vector in every table, as 64-bit hashes (equal: nothing to probe).

    Vectors of different widths share no cell.
    """
    own, probed = [], []
    for table in range(TABLES):
        plane = np.random.default_rng([seed, table, vectors.shape[1]]).normal(size=(vectors.shape[1], 8)) * SCALE
        points = vectors @ plane
        centre = nearest_e8(points)
        beyond = nearest_e8(centre + 2 * (points - centre))      # the cell reached by going on outwards
        for cell, into in ((centre, own), (beyond, probed)):
            code = np.full(len(cell), vectors.shape[1] * TABLES + table + 1, dtype=np.uint64)
            for column in (2 * cell).astype(np.int64).view(np.uint64).T:
                code = (code ^ column) * np.uint64(0x9E3779B97F4A7C15)
                code ^= code >> np.uint64(29)
            into.append(code.view(np.int64))
    return np.stack(own, axis=1), np.stack(probed, axis=1)


def hashed_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id, label, ``same`` (equal for equal vectors of a label), the unit vector and its cells.

    Vectors that are NULL, empty, zero or have NULL or non-finite components, and rows without a label,
    get a ``same`` of their own and no cells.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, labels = batch.column("vec_id").to_pylist(), batch.column("label").to_pylist()
            raw = [np.array(v or [], dtype=np.float64) + 0.0 for v in batch.column("embedding").to_pylist()]
            length = [np.sqrt(v @ v) if len(v) and np.isfinite(v).all() else 0.0 for v in raw]
            usable = [i for i in range(len(raw)) if labels[i] is not None and 0 < length[i] < np.inf]
            same = [hashlib.blake2b(f"alone {i}".encode(), digest_size=16).digest() for i in ids]
            unit, own, probed = ([None] * len(raw) for _ in range(3))
            for width in {len(raw[i]) for i in usable}:
                rows = [i for i in usable if len(raw[i]) == width]
                scaled = np.stack([raw[i] / length[i] for i in rows])
                for i, v, a, b in zip(rows, scaled, *cells(scaled)):
                    same[i] = hashlib.blake2b(f"{labels[i]} ".encode() + raw[i].tobytes(), digest_size=16).digest()
                    unit[i], own[i], probed[i] = v.tobytes(), a, b
            longs = pa.list_(pa.int64())
            yield pa.record_batch([batch.column("vec_id"), batch.column("label"), pa.array(same, pa.binary()),
                                   pa.array(unit, pa.binary()), pa.array(own, longs), pa.array(probed, longs)],
                                  names=["vec_id", "label", "same", "unit", "own", "probed"])

    rows = embeddings.select("vec_id", "label", "embedding")
    kind = lambda c: rows.schema[c].dataType.simpleString()
    return rows.mapInArrow(run, f"vec_id {kind('vec_id')}, label {kind('label')}, same binary, unit binary, "
                                "own array<bigint>, probed array<bigint>")


def _first_meeting(own: np.ndarray, probed: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The cell in which each pair is counted: of all cells where they meet, one of the first table's."""
    never = np.iinfo(np.int64).max
    both = np.where(own[a] == own[b], own[a], never)
    crossed = np.minimum(np.where(own[a] == probed[b], own[a], never), np.where(probed[a] == own[b], own[b], never))
    meeting = np.where(both != never, both, crossed)
    return meeting[np.arange(len(a)), (meeting != never).argmax(axis=1)]


def _links_in_tiles(groups: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per row with links: the number of vectors it links to here, and the smallest id it reaches here."""
    for group in groups:
        group = group.take(pc.sort_indices(group.column("id")))
        units = group.column("unit").to_pylist()
        widths, alike = np.array([len(u) for u in units]), np.zeros((len(units), len(units)), dtype=bool)
        for width in np.unique(widths):                     # more than one only where hashes clash
            rows = np.flatnonzero(widths == width)
            vectors = np.frombuffer(b"".join(units[i] for i in rows), dtype=np.float64).reshape(len(rows), -1)
            alike[np.ix_(rows, rows)] = vectors @ vectors.T >= COSINE
        a, b = np.nonzero(comparable(group) & alike)
        own, probed = (np.array(group.column(c).to_pylist(), dtype=np.int64) for c in ("own", "probed"))
        cell = group.column("cell").to_numpy()
        here = np.zeros(len(a), dtype=bool)
        for at in range(0, len(a), 50_000):
            part = slice(at, at + 50_000)
            here[part] = _first_meeting(own, probed, a[part], b[part]) == cell[a[part]]
        a, b = a[here], b[here]
        if not len(a):
            continue
        copies = group.column("copies").to_numpy()
        links = np.bincount(a, copies[b], len(copies)) + np.bincount(b, copies[a], len(copies))
        root, before = np.arange(len(copies)), None
        while before is None or (root != before).any():
            before = root.copy()
            np.minimum.at(root, a, before[b])
            np.minimum.at(root, b, before[a])
            root = root[root]
        ids, rows = group.column("id").to_numpy(), np.flatnonzero(links)
        yield pa.record_batch([pa.array(ids[rows]), pa.array(links[rows].astype(np.int64)), pa.array(ids[root[rows]])],
                              names=["id", "links", "root"])


def near_duplicate_vectors(embeddings: DataFrame) -> DataFrame:
    """Per row: vec_id, ``n_links``, ``component_id`` and ``kept``.

    Vectors of the same label are linked at a cosine of 0.93 or more.  ``component_id`` is the smallest
    vec_id reachable over links.  Equal vectors are compared once for all copies.  Unusable vectors and
    rows without a label are linked with nothing.
    """
    hashed = staged(hashed_vectors(embeddings), "hashed-vectors")
    distinct = staged(hashed.groupBy("same").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "distinct-vectors")
    usable = hashed.filter("unit IS NOT NULL").select("same", F.col("vec_id").alias("id"), "label", "unit", "own", "probed") \
        .join(distinct, ["same", "id"])
    places = F.explode(F.array_distinct(F.concat("own", "probed")))
    spots = usable.select("id", "label", places.alias("cell")).withColumn("bucket", F.xxhash64("label", "cell"))
    met = spots.join(shared_buckets(spots, "id").drop("centre"), "bucket").drop("label")
    rows = met.join(usable.select("id", "copies", "unit", "own", "probed"), "id")
    found = staged(map_tiles(tiled(rows, "id"), _links_in_tiles, "id bigint, links bigint, root bigint"), "vector-links")
    component = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = (distinct.join(links, "id", "left").join(component.withColumnRenamed("node", "id"), "id", "left")
              .select("same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "id").alias("component_id")))
    return (hashed.select("vec_id", "same").join(groups, "same")
            .select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept")))
