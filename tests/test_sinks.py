"""Test file sinks, batch and keyed tables, row counting and scratch files."""

from pathlib import Path

import pytest

from meterworks.counting import RowCounter
from meterworks.errors import MissingInputError, OutputConflictError
from meterworks.scratch import new_scratch_path, scratch_scope, stash
from meterworks.sinks.batches import BatchTable, KeyedTable
from meterworks.sinks.files import replace_table
from tests.builders import get_file_mtimes, collect_sorted_rows, table, trips


def test_replace_table_removes_all_previous_files(spark, tmp_path):
    assert replace_table(spark.range(9), str(tmp_path)) == 9
    previous_mtimes = get_file_mtimes(tmp_path)
    assert replace_table(spark.range(0), str(tmp_path)) == 0
    assert not previous_mtimes.keys() & get_file_mtimes(tmp_path).keys()


def test_row_counter_recounts_only_if_observation_times_out(spark):
    counter = RowCounter(spark.range(4))
    assert counter.result(recount=lambda: -1, patience_seconds=0.1) == -1
    counter.frame.collect()
    assert counter.result(recount=lambda: -1) == 4


def test_replace_table_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "thesis.txt").write_text("the only copy")
    for path in (tmp_path, tmp_path / "thesis.txt"):
        with pytest.raises(OutputConflictError, match="thesis.txt"):
            replace_table(spark.range(1), str(path))
    assert (tmp_path / "thesis.txt").read_text() == "the only copy"


def test_replace_table_does_not_overwrite_its_own_input(spark, tmp_path):
    path = f"{tmp_path}/the trips"
    replace_table(spark.range(3), path)
    with pytest.raises(OutputConflictError, match="holds the input"):
        replace_table(spark.read.parquet(path).where("id > 0"), path)
    assert spark.read.parquet(path).count() == 3


def test_scratch_files_use_checkpoint_dir_and_scope_deletes_only_its_own_files(spark):
    def get_input_paths(materialized):
        return [
            Path(uri.removeprefix("file://")) for uri in materialized.frame.inputFiles()
        ]

    assert new_scratch_path(spark, "any").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    outer_files = get_input_paths(stash(spark.range(3)))
    with scratch_scope(spark):
        scoped_files = get_input_paths(stash(spark.range(3)))
        assert scoped_files and all(file.exists() for file in scoped_files)
    assert all(file.exists() for file in outer_files)
    assert not any(file.exists() for file in scoped_files)


def test_uncommitted_batches_are_ignored_and_committed_batches_are_immutable(
    spark, tmp_path
):
    batch_table = BatchTable(spark, str(tmp_path))
    with pytest.raises(MissingInputError):
        batch_table.read()
    assert [
        batch_table.add(batch_id, table(spark, value=[value]))
        for batch_id, value in ((1, 1), (1, 9), (2, 9))
    ] == [1, 0, 1]
    (tmp_path / "batch=2" / "_SUCCESS").unlink()
    assert collect_sorted_rows(batch_table.read()) == [(1, 1)]
    batch_table.add(2, table(spark, value=[2]))
    assert collect_sorted_rows(batch_table.read()) == [(1, 1), (2, 2)]


def test_keyed_table_returns_latest_row_per_key_before_and_after_snapshot(
    spark, tmp_path
):
    keyed_table = KeyedTable(spark, str(tmp_path), ["key"], snapshot_every=3)
    expected = {"a": 0, "b": 0, "c": 0}
    keyed_table.create(table(spark, key=list(expected), value=[0, 0, 0]))
    for version, keys in enumerate(["ad", "ab", "e", "ae"], start=1):
        keyed_table.add(
            version, table(spark, key=list(keys), value=[version] * len(keys))
        )
        expected |= dict.fromkeys(keys, version)
        assert collect_sorted_rows(keyed_table.read()) == sorted(expected.items())
    assert (tmp_path / "snapshots" / "version=3").exists()


def test_keyed_table_supports_deletes_reinserts_and_time_travel(spark, tmp_path):
    keyed_table = KeyedTable(
        spark, f"{tmp_path}/the keeper's table", ["key"], snapshot_every=2
    )
    keyed_table.create(table(spark, key=["a", "b"], value=[0, 0]))
    keyed_table.add(
        1, table(spark, key=["c"], value=[1]), removed=table(spark, key=["a"])
    )
    keyed_table.add(
        2, table(spark, key=["a"], value=[2]), removed=table(spark, key=["b", "c"])
    )
    assert [collect_sorted_rows(keyed_table.read(version)) for version in range(3)] == [
        [("a", 0), ("b", 0)],
        [("b", 0), ("c", 1)],
        [("a", 2)],
    ]
    assert not spark.catalog.listTables()
