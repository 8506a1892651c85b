"""The speed layer: clean each micro-batch of messages and append it to the speed table."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from estatelake import schemas
from estatelake.operators.cleaning import speed_clean
from estatelake.session import run_stamp
from estatelake.sources.lake import (
    SMALL_RUN,
    committed_folds,
    folder_names,
    path_exists,
    run_bytes,
    with_folds,
    write_fold,
)
from estatelake.sources.warehouse import Warehouse, write_warehouse

log = logging.getLogger(__name__)

#: Marks a batch that reached the warehouse; readers skip names with a leading underscore.
_MIRRORED = "_MIRRORED"


def _report(batch_id: int, rows: int) -> None:
    log.info("speed layer batch %d: %d rows", batch_id, rows)


def _committed_attempts(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching ``pattern`` that hold Spark's commit marker, sorted by path."""
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    statuses = path.getFileSystem(sc._jsc.hadoopConfiguration()).globStatus(path) or []
    return sorted(str(status.getPath().getParent().toString()) for status in statuses)


def _stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gave a stream when it made the checkpoint."""
    return json.loads(spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0])["id"]


def speed_batch_writer(target: str, warehouse: Warehouse | None = None, warehouse_table: str = "house_data_speed",
                       on_batch: Callable[[int, int], None] = _report, checkpoint: str | None = None,
                       mirror: Callable[..., None] = write_warehouse) -> Callable[[DataFrame, int], None]:
    """The per-batch sink: stamp ``created_at``, skip empty batches, append, report the count.

    Each attempt at a batch writes its own folder, ``target/batch_id=<id>/attempt=<stamp>``.  A
    batch replayed after a failure finds its committed attempt and is not written twice; an
    attempt that died before Spark committed it is left in place and never read.  Batches count from 0
    again in a new ``checkpoint``, so its stream id becomes part of the folder's name.  Failures are
    raised, which stops the stream.  The optional warehouse mirror is at-least-once: a batch that is not
    marked as mirrored is sent again when it is replayed.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        name = f"{batch_id}-{_stream_id(spark, checkpoint)}" if checkpoint else str(batch_id)
        batch_folder = f"{target.rstrip('/')}/batch_id={name}"
        committed, rows = _committed_attempts(spark, f"{batch_folder}/attempt=*"), None
        if committed:
            folder = committed[0]
        elif batch.isEmpty():
            return
        else:
            folder = f"{batch_folder}/attempt={run_stamp()}"
            stamped = batch.withColumn("created_at", F.current_timestamp())
            seen = Observation(f"speed_batch_{batch_id}")
            stamped.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(folder)
            rows = int(seen.get["rows"])
        if warehouse is not None and not path_exists(spark, f"{folder}/{_MIRRORED}"):
            mirror(spark.read.parquet(folder), warehouse, warehouse_table, "append")
            mark = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, _MIRRORED)
            mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(mark, True).close()
        if rows is not None:
            on_batch(batch_id, rows)
    return write


def run_speed_layer(messages: DataFrame, target: str, checkpoint: str, trigger: str = "5 seconds",
                    available_now: bool = False, warehouse: Warehouse | None = None,
                    on_batch: Callable[[int, int], None] = _report, query_name: str | None = None) -> StreamingQuery:
    """Start the speed layer over a message stream on a processing-time trigger.

    The checkpoint lets a restarted stream resume without losing or repeating messages.
    """
    cleaned = speed_clean(messages)
    writer = (cleaned.writeStream.foreachBatch(speed_batch_writer(target, warehouse, on_batch=on_batch, checkpoint=checkpoint))
              .option("checkpointLocation", checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def _speed_folders(spark: SparkSession, target: str) -> tuple[list[str], dict[str, set[str]]]:
    """What to read of the speed table, below ``target``: the first committed attempt of every batch, or folds.

    Batches that a fold stands for are not looked into again.
    """
    folds = committed_folds(spark, target)
    attempts = {run.split("/")[0]: run for run in sorted(set().union(*folds.values()), reverse=True)}
    fresh = [name for name in folder_names(spark, target) if name.startswith("batch_id=") and name not in attempts]
    for at in range(0, len(fresh), 1000):
        for folder in _committed_attempts(spark, f"{target}/{{{','.join(fresh[at:at + 1000])}}}/attempt=*"):
            batch, attempt = folder.rsplit("/", 2)[1:]
            attempts.setdefault(batch, f"{batch}/{attempt}")
    return with_folds(sorted(attempts.values()), folds), folds


def read_speed_table(spark: SparkSession, target: str, schema: str = schemas.SPEED) -> DataFrame:
    """The speed table's rows: the first committed attempt of every batch.

    Attempts that were never committed are skipped, so a batch whose first try died part-way
    is read once, from its replay.
    """
    target = target.rstrip("/")
    folders, _ = _speed_folders(spark, target)
    if not folders:
        return spark.createDataFrame([], schema)
    paths = [f"{target}/{folder}" for folder in folders]
    return spark.read.schema(schema).parquet(*paths).select(*schemas.columns(schema))


def fold_speed_table(spark: SparkSession, target: str, small: int = SMALL_RUN) -> str | None:
    """Fold the speed table's small batches into few files; return the fold's name, or None with nothing to do.

    Readers see the same rows before, during and after, and batches written meanwhile are kept.  The batches
    stay in place, so a replay of one still finds it and writes nothing.
    """
    target = target.rstrip("/")
    folders, folds = _speed_folders(spark, target)
    sizes = {folder: run_bytes(spark, f"{target}/{folder}") for folder in folders}
    chosen = [folder for folder, size in sizes.items() if size < small]
    if len(chosen) < 2:
        return None
    rows = spark.read.schema(schemas.SPEED).parquet(*[f"{target}/{folder}" for folder in chosen])
    runs = set().union(*[folds.get(folder, {folder}) for folder in chosen])
    return write_fold(rows, target, runs, sum(sizes[folder] for folder in chosen))
