"""Delivery of the fact table to the warehouse, with a record of what has arrived."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from estatelake import schemas
from estatelake.config import LOG_POSITION
from estatelake.plans.layout import Lake
from estatelake.sources.lake import REPLACE, append_table, current_runs, read_or_empty
from estatelake.sources.warehouse import Warehouse, read_warehouse, write_warehouse

FACT_TABLE = "fact_house"


def undelivered(rows: DataFrame, received: DataFrame) -> DataFrame:
    """The ``rows`` whose log position is not among those ``received``."""
    return rows.join(received.select(*LOG_POSITION), list(LOG_POSITION), "left_anti").select(*rows.columns)


def received_positions(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Log positions that the warehouse's fact table holds."""
    return read_warehouse(spark, warehouse, query=f'SELECT "topic", "partition", "offset" FROM "{FACT_TABLE}"')


def deliver_fact(spark: SparkSession, lake: Lake, warehouse: Warehouse, send: Callable[..., None] = write_warehouse,
                 received: Callable[[SparkSession, Warehouse], DataFrame] = received_positions) -> list[str]:
    """Send the warehouse every current fact run that it has not received; return their names.

    A new generation replaces the warehouse's table, later runs are appended.  Each delivery is recorded when
    it begins and when it is done.  One that began but failed may have left some of its rows, so the next
    attempt sends only those at positions that the warehouse lacks: nothing is lost or repeated.
    """
    records = read_or_empty(spark, lake.receipts, schemas.RECEIPT).select("run", "done").distinct().collect()
    done, begun = ({r["run"] for r in records if r["done"] == state} for state in (True, False))
    note = lambda run, state: append_table(
        spark.createDataFrame([(run, state, datetime.now(timezone.utc))], schemas.RECEIPT), lake.receipts)
    pending = [run for run in current_runs(spark, lake.fact) if run not in done]
    for run in pending:
        rows = spark.read.schema(schemas.FACT).parquet(f"{lake.fact}/{run}")
        replaces = run.endswith(f".{REPLACE}")
        if run in begun and not replaces:
            rows = undelivered(rows, received(spark, warehouse))
        note(run, False)
        send(rows, warehouse, FACT_TABLE, "overwrite" if replaces else "append")
        note(run, True)
    return pending
