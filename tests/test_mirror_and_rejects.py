"""What the warehouse receives after failures, and where invalid valuation requests go."""

from __future__ import annotations

import os
import tempfile

import pytest

from estatelake import schemas
from estatelake.operators.valuation import validate_requests
from estatelake.plans.layout import Lake
from estatelake.plans.mirror import deliver_fact
from estatelake.plans.silver import FACT_COLUMNS, run_silver
from estatelake.plans.valuation import value_requests
from estatelake.queries.tables import table
from estatelake.sources.lake import read_table


class StandInWarehouse:
    """Keeps what it is sent; a delivery can be made to break after some of its rows."""

    def __init__(self, spark):
        self.spark, self.rows, self.breaks_after = spark, [], None

    def send(self, rows, _, name, mode) -> None:
        assert name == "fact_house"
        if mode == "overwrite":
            self.rows = []
        self.rows += [tuple(r) for r in rows.collect()][:self.breaks_after]
        if self.breaks_after is not None:
            self.breaks_after = None
            raise OSError("connection lost")

    def deliver(self, spark, lake, _) -> None:
        deliver_fact(spark, lake, self, self.send, lambda s, _: s.createDataFrame(self.rows, schemas.FACT))


def test_a_failed_delivery_is_made_up_for_by_the_next_run(spark, data_root):
    bronze = table(spark, os.path.join(data_root, "sf0.001"), "bronze_records")
    lake, stand_in = Lake(tempfile.mkdtemp(prefix="mirror-")), StandInWarehouse(spark)
    run = lambda rows, **more: run_silver(spark, lake, rows, warehouse=stand_in, deliver=stand_in.deliver, **more)
    run(bronze.where("offset < 20"))
    assert stand_in.rows
    stand_in.breaks_after = 5
    with pytest.raises(OSError):
        run(bronze.where("offset < 40"))
    run(bronze.where("offset < 40"))                                  # no new rows, but some were not delivered
    stored = lambda: sorted(map(tuple, read_table(spark, lake.fact, schemas.FACT).select(*FACT_COLUMNS).collect()), key=str)
    assert sorted(stand_in.rows, key=str) == stored()
    stand_in.breaks_after = 3
    with pytest.raises(OSError):
        run(bronze, mode="overwrite")
    run(bronze)
    assert sorted(stand_in.rows, key=str) == stored()


def test_every_invalid_request_is_kept_with_its_failed_rules(spark, data_root):
    requests = table(spark, os.path.join(data_root, "sf0.001"), "valuation_requests")
    lake = Lake(tempfile.mkdtemp(prefix="rejects-"))
    valued = value_requests(spark, requests, log_path=lake.valuations, rejects_path=lake.rejected_requests)
    rejected = {r["request_id"]: r["failed"] for r in read_table(spark, lake.rejected_requests).collect()}
    checked = validate_requests(requests).collect()
    assert rejected == {r["request_id"]: r["failed"] for r in checked if not r["valid"]} and rejected
    assert {r["request_id"] for r in valued.collect()} == {r["request_id"] for r in checked if r["valid"]}
