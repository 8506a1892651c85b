"""Helpers the corpus operators share: staging tables, Arrow slices of texts, grouped streams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.session import scratch_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` once to the cluster's shared work folder and read it back.

    Later steps then neither repeat the work nor lose it with an executor, and Spark knows the
    table's size, so it broadcasts the table only when it is small.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                max_bytes: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into slices of about ``max_bytes`` of text, so memory does not follow row count.

    A single longer text stays whole in a slice of its own.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = batch.column(column)
        sizes = np.asarray(pc.fill_null(pc.binary_length(sizes), 0), dtype=np.int64)
        part = np.cumsum(sizes) // max_bytes
        cuts = np.flatnonzero(np.diff(part)) + 1
        for lo, hi in zip(np.r_[0, cuts], np.r_[cuts, batch.num_rows]):
            yield batch.slice(int(lo), int(hi - lo))


def pack_ascending(values: np.ndarray) -> bytes:
    """Ascending unsigned integers as steps, all their first bytes first: the high ones are mostly zero and compress."""
    steps = np.diff(values, prepend=values.dtype.type(0))
    return np.ascontiguousarray(steps.view(np.uint8).reshape(len(values), values.itemsize).T).tobytes()


def unpack_ascending(packed: bytes, kind: type) -> np.ndarray:
    """The integers of type ``kind`` that :func:`pack_ascending` packed."""
    planes = np.frombuffer(packed, dtype=np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(kind).ravel(), dtype=kind)


def crc_remainder(column: str, modulus: int) -> Column:
    """``crc32`` of the value's text form modulo ``modulus``: a split that depends on the id alone."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % F.lit(modulus)
