"""Test the table store and scratch tables."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tests.support import values
from touchline.errors import (
    ConcurrentModificationError,
    MissingTableError,
    TouchlineError,
)
from touchline.plans.concurrency import run_concurrently
from touchline.plans.lineage import materialize, shared_folder, temporary_scratch
from touchline.sources.store import TableStore


def read_numbers(store: TableStore, partitions=None) -> list[int]:
    return [number for (number,) in values(store.read("numbers", partitions))]


def reopen_store(store: TableStore) -> TableStore:
    return TableStore(store.spark, store.location)


def to_local_path(uri: str) -> Path:
    return Path(urlparse(uri).path)


@pytest.fixture
def filled(spark, store) -> TableStore:
    with store.transaction():
        store.create("numbers", spark.range(0).schema, partition_by="int(id % 3)")
        assert store.append("numbers", spark.range(6)) == 6
    return store


def test_failed_transaction_rolls_back(spark, filled):
    with pytest.raises(ZeroDivisionError), filled.transaction():
        filled.append("numbers", spark.range(6, 9))
        filled.append("others", spark.range(1))
        filled.set_mark("progress", 1)
        assert read_numbers(filled) == list(range(9)) and read_numbers(
            reopen_store(filled)
        ) == list(range(6))
        raise ZeroDivisionError
    for store in (filled, reopen_store(filled)):
        assert (store.tables(), read_numbers(store), store.mark("progress")) == (
            ["numbers"],
            list(range(6)),
            None,
        )


def test_partition_overwrite_preserves_other_partitions_and_reader_snapshots(
    spark, filled
):
    snapshot_df = filled.read("numbers")
    unchanged_folders = filled.folders("numbers", [0])
    with filled.transaction():
        filled.replace("numbers", spark.range(7, 8), [1, 2])
    assert read_numbers(reopen_store(filled)) == [0, 3, 7] and read_numbers(
        filled, [1]
    ) == [7]
    assert filled.folders("numbers", [0]) == unchanged_folders
    assert snapshot_df.count() == 6


def test_writes_require_transaction(filled):
    with pytest.raises(RuntimeError):
        filled.drop("numbers")


def test_missing_table_error_includes_table_name(filled):
    with pytest.raises(MissingTableError, match="letters"):
        filled.read("letters")


def test_store_is_readable_after_move(spark, filled, tmp_path):
    new_path = to_local_path(filled.location).rename(tmp_path / "new place")
    assert read_numbers(TableStore(spark, str(new_path))) == list(range(6))


def test_stale_writer_raises_concurrent_modification_error(filled):
    stale_store = reopen_store(filled)
    with filled.transaction():
        filled.set_mark("writer", "first")
    with pytest.raises(ConcurrentModificationError), stale_store.transaction():
        stale_store.set_mark("writer", "second")
    assert reopen_store(filled).mark("writer") == "first"


def test_scratch_tables_use_shared_folder_and_temporary_tables_are_deleted(spark):
    persistent_path = to_local_path(materialize(spark.range(3)).inputFiles()[0])
    with temporary_scratch(spark):
        results = run_concurrently(spark, {"rows": lambda: materialize(spark.range(3))})
        temporary_path = to_local_path(results["rows"].inputFiles()[0])
        assert temporary_path.exists()
    assert persistent_path.exists() and not temporary_path.exists()
    assert persistent_path.is_relative_to(to_local_path(shared_folder(spark)))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(TouchlineError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
