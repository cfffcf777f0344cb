"""Tests for exactly-once incremental file loading, including recovery from an interrupted run."""

from pathlib import Path

import pytest

from tarmac.plans import incremental
from tarmac.sources.filesystem import Location
from tests.builders import HEADER, make_raw_line, write_files
from tests.comparing import assert_rows_equal
from tests.faults import failing


@pytest.fixture
def table(tmp_path):
    return str(tmp_path / "table")


def write_input_file(tmp_path, file_name, *delays, month="1"):
    lines = [make_raw_line(month=month, dep_delay=str(delay)) for delay in delays]
    return write_files(tmp_path / "in", {file_name: [HEADER, *lines]})


def test_each_run_loads_only_new_files(spark, tmp_path, table):
    input_dir = write_input_file(tmp_path, "jan.csv", 1, 1)
    assert incremental.load_new_files(spark, input_dir, table) == 1
    write_input_file(tmp_path, "feb [2] 50%.csv", 5, month="2")
    write_input_file(tmp_path, "empty.csv")
    assert incremental.load_new_files(spark, input_dir, table) == 2
    assert incremental.load_new_files(spark, input_dir, table) == 0

    assert_rows_equal(
        incremental.control_totals(spark, table),
        [("jan.csv", 1, 2, 2), ("feb [2] 50%.csv", 2, 1, 5), ("empty.csv", 2, 0, None)],
    )
    month_partitions = sorted(
        path.name for path in Path(table).glob("flights/*/month=*")
    )
    assert month_partitions == ["month=1", "month=2"]


def test_loads_files_with_same_name_from_different_directories(spark, tmp_path, table):
    for year in (2024, 2025):
        write_files(
            tmp_path / f"in/{year}",
            {"01.csv": [HEADER, make_raw_line(dep_delay=str(year))]},
        )
        assert incremental.load_new_files(spark, f"{tmp_path}/in/*", table) == 1
    assert incremental.load_new_files(spark, f"{tmp_path}/in/*", table) == 0
    expected = [("01.csv", 1, 1, 2024), ("01.csv", 2, 1, 2025)]
    assert_rows_equal(incremental.control_totals(spark, table), expected)


def test_moved_file_raises_instead_of_reloading(spark, tmp_path, table):
    incremental.load_new_files(spark, write_input_file(tmp_path, "jan.csv", 1), table)
    with pytest.raises(ValueError, match="jan.csv"):
        incremental.load_new_files(
            spark, write_input_file(tmp_path / "elsewhere", "jan.csv", 1), table
        )


def test_loaded_file_is_not_read_again(spark, tmp_path, table):
    input_dir = write_input_file(tmp_path, "jan.csv", 1)
    incremental.load_new_files(spark, input_dir, table)
    write_files(Path(input_dir), {"jan.csv": ["another,header"]})
    write_input_file(tmp_path, "feb.csv", 2)
    incremental.load_new_files(spark, input_dir, table)
    assert_rows_equal(
        incremental.read_loaded_flights(spark, table).select("dep_delay"), [[1], [2]]
    )


def test_batch_interrupted_before_manifest_commit_is_reprocessed(
    spark, tmp_path, table
):
    input_dir = write_input_file(tmp_path, "jan.csv", 1)
    incremental.load_new_files(spark, input_dir, table)
    write_input_file(tmp_path, "feb.csv", 2)
    with failing(Location, "write_text"), pytest.raises(OSError):
        incremental.load_new_files(spark, input_dir, table)
    assert_rows_equal(incremental.control_totals(spark, table), [("jan.csv", 1, 1, 1)])
    assert incremental.read_loaded_flights(spark, table).count() == 1

    write_input_file(tmp_path, "mar.csv", 3)
    assert incremental.load_new_files(spark, input_dir, table) == 2
    assert_rows_equal(
        incremental.read_loaded_flights(spark, table).select("dep_delay"),
        [[1], [2], [3]],
    )
