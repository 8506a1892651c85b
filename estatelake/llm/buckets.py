"""Pairwise work inside hash buckets, whatever their size.

A bucket is cut into blocks of rows, and each pair of blocks becomes a tile that one task compares.
So a bucket that holds a large share of all rows spreads over many tasks, and no pair is written out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a block.
BLOCK = 512


def shared_buckets(rows: DataFrame, member: str) -> DataFrame:
    """The ``bucket``s with at least two members, with ``members`` and the smallest one as ``centre``."""
    return (rows.groupBy("bucket").agg(F.count("*").alias("members"), F.min(member).alias("centre"))
            .filter("members > 1"))


def tiled(rows: DataFrame, member: str) -> DataFrame:
    """Copy each row (with ``bucket`` and its ``members``) into every tile of its bucket that needs it.

    ``tile`` names the pair of blocks and ``block`` the row's own.  Rows of different blocks meet in one
    tile only, and rows of one block meet in that block's own tile.
    """
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64(F.lit(41), member), F.col("_blocks")).cast("int")
    return (rows.withColumn("_blocks", blocks).withColumn("block", own)
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
            .withColumn("tile", F.least("block", "_other") * F.col("_blocks") + F.greatest("block", "_other"))
            .drop("_blocks", "_other", "members"))


def tile_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of one tile at a time, from a partition sorted by ``bucket`` and ``tile``."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in ("bucket", "tile")])
        cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
        for lo, hi in zip(cuts, cuts[1:]):
            key = keys[0, lo], keys[1, lo]
            if held and key != last:
                yield held[0] if len(held) == 1 else pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                held = []
            held.append(batch.slice(lo, hi - lo))
            last = key
    if held:
        yield held[0] if len(held) == 1 else pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def comparable(group: pa.RecordBatch) -> np.ndarray:
    """For the rows of a tile, which pairs (row, later row) the tile must compare."""
    block = group.column("block").to_numpy()
    later = np.triu(np.ones((len(block), len(block)), dtype=bool), 1)
    same = block[:, None] == block[None, :]
    return later & (same if (block == block[0]).all() else ~same)


def map_tiles(rows: DataFrame, compare, schema: str) -> DataFrame:
    """Run ``compare`` (Arrow batches of whole tiles -> Arrow batches) over tiled rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return compare(tile_groups(batches))

    return rows.repartition("bucket", "tile").sortWithinPartitions("bucket", "tile").mapInArrow(run, schema)
