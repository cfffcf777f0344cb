"""Tests for versioned tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from unittest import mock
from urllib.parse import urlparse

import pytest

from tarmac.schema import FLIGHTS_SCHEMA
from tarmac.sources import scratch, versioned
from tarmac.sources.filesystem import Location, ManagedFolder
from tarmac.sources.tables import stream_table
from tarmac.sources.versioned import VersionedTable
from tarmac.streaming.results import read_current_result, start_monthly_delay
from tests.builders import day, make_flight, make_df
from tests.comparing import assert_rows_equal
from tests.faults import failing


@pytest.fixture
def table(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "fl_date")
    table.create_if_missing(FLIGHTS_SCHEMA)
    return table


def create_flights_df(spark, *days_and_delays):
    return make_df(
        spark,
        [make_flight(fl_date=day(n), dep_delay=delay) for n, delay in days_and_delays],
    )


def read_sorted_delays(table):
    return sorted(row.dep_delay for row in table.read().collect())


def test_replace_days_overwrites_or_clears_only_target_partitions(spark, table):
    table.replace(create_flights_df(spark, (0, 1), (1, 2), (2, 3)))
    original_files = table.read([day(0)]).inputFiles()
    table.replace_days(create_flights_df(spark, (1, 20)), [day(1), day(2)])
    assert read_sorted_delays(table) == [1, 20] and table.days() == {day(0), day(1)}
    assert table.read([day(0)]).inputFiles() == original_files


def test_uncommitted_update_is_not_visible(spark, tmp_path, table):
    table.replace(create_flights_df(spark, (0, 1)), batch_id=0)
    with failing(Location, "move_to"), pytest.raises(OSError):
        table.replace(create_flights_df(spark, (0, 2)), batch_id=1)
    reopened_table = VersionedTable(spark, str(tmp_path), "fl_date")
    assert read_sorted_delays(reopened_table) == [1]
    assert reopened_table.has_batch(0) and not reopened_table.has_batch(1)


def test_appends_are_compacted_and_only_stale_dirs_from_current_run_are_deleted(
    spark, tmp_path, table, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_LOOSE_APPENDS", 2)
    table.append(create_flights_df(spark, (0, 0)))
    (previous_run_dir,) = tmp_path.glob("data/*")
    reopened_table = VersionedTable(spark, str(tmp_path), "fl_date")
    for delay in range(1, 7):
        reopened_table.append(create_flights_df(spark, (0, delay)))
    assert (
        read_sorted_delays(table) == list(range(7))
        and len(table.read().inputFiles()) == 3
    )
    assert table.unused_folders() == [f"file:{previous_run_dir}"]


def test_conflicting_write_fails_without_overwriting_concurrent_commit(
    spark, tmp_path, table
):
    concurrent_writer = VersionedTable(spark, str(tmp_path), "fl_date")
    original_write = table._write

    def write_with_conflict(*args):
        concurrent_writer.append(create_flights_df(spark, (0, 1)))
        return original_write(*args)

    with mock.patch.object(table, "_write", write_with_conflict), pytest.raises(
        FileExistsError
    ):
        table.append(create_flights_df(spark, (0, 2)))
    assert read_sorted_delays(table) == [1]


def test_managed_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ManagedFolder(spark, str(tmp_path))


def test_materialized_writes_to_checkpoint_dir_and_cleans_up_on_exit(spark):
    with scratch.materialized(spark.range(3)) as materialized_df:
        file_uri = materialized_df.inputFiles()[0]
        assert Location(spark, scratch.get_checkpoint_dir(spark)).contains(
            Location(spark, file_uri)
        )
        assert materialized_df.count() == 3
    assert not Path(urlparse(file_uri).path).exists()


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_streaming_partitioned_table_includes_partition_column(spark, tmp_path):
    create_flights_df(spark, (0, 5)).write.partitionBy("month").parquet(
        str(tmp_path / "flights.parquet")
    )
    result_dir = str(tmp_path / "result")
    flights = stream_table(spark, str(tmp_path), "flights")
    start_monthly_delay(flights, result_dir).awaitTermination()
    assert_rows_equal(
        read_current_result(spark, result_dir), [(1, "AA", 1, 5, 5, 5, 0)]
    )
