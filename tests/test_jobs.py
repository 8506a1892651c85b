"""The jobs from the command line, and the reads that a warehouse would answer."""

from __future__ import annotations

import os
import tempfile

import pytest

from estatelake.jobs import arguments
from estatelake.queries.tables import table
from estatelake.sources.lake import current_paths, read_table
from estatelake.sources.warehouse import Warehouse, read_warehouse, warehouse_marks


def test_flags_come_before_the_environment(monkeypatch):
    monkeypatch.setenv("LAKE_ROOT", "/lake")
    monkeypatch.setenv("MODEL_NUM_TREES", "7")
    args = arguments().parse_args(["train", "--max-depth", "3"])
    assert (args.lake, args.num_trees, args.max_depth) == ("/lake", 7, 3)
    assert arguments().parse_args(["train", "--lake", "/other", "--num-trees", "9"]).num_trees == 9
    monkeypatch.delenv("LAKE_ROOT")
    with pytest.raises(SystemExit):
        arguments().parse_args(["gold"])


class Reader:
    """Records the options that a JDBC read would be given."""

    def __init__(self):
        self.read, self.asked = self, {}

    def format(self, name):
        self.asked["format"] = name
        return self

    def options(self, **values):
        self.asked |= values
        return self

    def option(self, key, value):
        self.asked[key] = value
        return self

    def load(self):
        return self.asked


def test_reads_are_computed_and_split_by_the_database():
    warehouse = Warehouse("jdbc:x:y", user="reader")
    marks = warehouse_marks(Reader(), warehouse, "sales.fact_house")
    assert marks["query"].startswith("SELECT") and 'FROM "sales"."fact_house" GROUP BY' in marks["query"] and "dbtable" not in marks
    split = read_warehouse(Reader(), warehouse, table="t", partition_column="offset", lower_bound=0, upper_bound=90, num_partitions=3)
    assert {k: split[k] for k in ("dbtable", "partitionColumn", "lowerBound", "upperBound", "numPartitions", "user")} == {
        "dbtable": '"t"', "partitionColumn": "offset", "lowerBound": "0", "upperBound": "90", "numPartitions": "3", "user": "reader"}
