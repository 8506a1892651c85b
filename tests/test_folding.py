"""Folding small runs and batches: readers see the same rows, whatever happens beside it."""

from __future__ import annotations

import tempfile

import pytest

from estatelake import schemas
from estatelake.operators.cleaning import speed_clean
from estatelake.sources import lake
from estatelake.streaming.speed import fold_speed_table, read_speed_table, speed_batch_writer

SCHEMA = "id INT, name STRING"


def numbers(spark, *ids):
    return spark.createDataFrame([(i, None if i % 3 else str(i)) for i in ids], SCHEMA).coalesce(1)


def ids_of(spark, path) -> list[int]:
    return sorted(r["id"] for r in lake.read_table(spark, path, SCHEMA).collect())


def test_many_small_runs_become_few_files_with_the_same_rows(spark):
    path = tempfile.mkdtemp(prefix="fold-")
    lake.replace_table(numbers(spark, 0), path)                       # an older generation
    lake.replace_table(numbers(spark, 1, 1), path)
    for i in range(2, 8):
        lake.append_table(numbers(spark, i, 7), path)
    before = ids_of(spark, path)
    assert len(lake.current_paths(spark, path)) == 7
    fold = lake.fold_runs(spark, path, SCHEMA)
    assert lake.current_paths(spark, path) == [f"{path}/{fold}"]
    assert ids_of(spark, path) == before
    assert lake.fold_runs(spark, path, SCHEMA) is None                # again: nothing to do
    lake.append_table(numbers(spark, 9), path)
    second = lake.fold_runs(spark, path, SCHEMA)                      # takes in the first fold
    assert lake.current_paths(spark, path) == [f"{path}/{second}"] and ids_of(spark, path) == [*before, 9]
    lake.replace_table(numbers(spark, 5), path)
    assert ids_of(spark, path) == [5]                                 # a new generation hides the folds


def test_runs_written_during_the_fold_are_kept(spark, monkeypatch):
    path = tempfile.mkdtemp(prefix="fold-beside-")
    early = lake.run_stamp()                                          # a writer that starts first and commits last
    for i in range(3):
        lake.append_table(numbers(spark, i), path)
    write_fold = lake.write_fold

    def slow(*args):
        lake.append_table(numbers(spark, 10), path)
        lake.append_table(numbers(spark, 11), path, early)
        return write_fold(*args)

    monkeypatch.setattr(lake, "write_fold", slow)
    lake.fold_runs(spark, path, SCHEMA)
    assert ids_of(spark, path) == [0, 1, 2, 10, 11]


def test_a_backfill_during_the_fold_wins(spark, monkeypatch):
    path = tempfile.mkdtemp(prefix="fold-backfill-")
    for i in range(3):
        lake.append_table(numbers(spark, i), path)
    write_fold = lake.write_fold
    monkeypatch.setattr(lake, "write_fold", lambda *args: (lake.replace_table(numbers(spark, 20), path), write_fold(*args)))
    lake.fold_runs(spark, path, SCHEMA)
    assert ids_of(spark, path) == [20]


def test_a_failed_fold_changes_nothing(spark):
    path = tempfile.mkdtemp(prefix="fold-fails-")
    for i in range(3):
        lake.append_table(numbers(spark, i), path)
    rows = lake.read_table(spark, path, SCHEMA).selectExpr("id", "assert_true(id < 2, 'made to fail') AS name")
    with pytest.raises(Exception, match="made to fail"):
        lake.write_fold(rows, path, set(lake.current_runs(spark, path)), 100)
    assert ids_of(spark, path) == [0, 1, 2] and len(lake.current_paths(spark, path)) == 3


def test_speed_batches_fold_and_replays_repeat_nothing(spark):
    target = tempfile.mkdtemp(prefix="fold-speed-")
    write = speed_batch_writer(target)
    batch = lambda i: speed_clean(spark.createDataFrame(
        [(None, b'{"id": %d, "price": 1.5}' % i, "t", 0, i, None, 0)] * 2, schemas.MESSAGE))
    for i in range(5):
        write(batch(i), i)
    before = sorted(map(tuple, read_speed_table(spark, target).collect()), key=str)
    assert fold_speed_table(spark, target) and fold_speed_table(spark, target) is None
    assert sorted(map(tuple, read_speed_table(spark, target).collect()), key=str) == before
    write(batch(3), 3)                                                # a replay
    assert read_speed_table(spark, target).count() == 10
    write(batch(5), 5)
    assert read_speed_table(spark, target).count() == 12
