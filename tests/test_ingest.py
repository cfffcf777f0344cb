"""Tests for the output files and input validation of the raw file ingestion jobs.

The malformed lines are synthetic test data.
"""

from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from tarmac.plans import cleaning, ingest
from tarmac.schema import LINES_SCHEMA, TABLE_SCHEMAS
from tarmac.sources import curated, raw_files
from tarmac.sources.line_archive import archive_folder, restore_folder
from tarmac.streaming.downloads import read_ingested_flights, start_file_ingest
from tests.builders import (
    HEADER,
    make_df,
    list_part_files,
    make_raw_line,
    read_part_lines,
    write_files,
)
from tests.comparing import assert_rows_equal

MONTH_CSV_LINES = [make_raw_line(dep_delay=str(n)) for n in range(160)]
REVERSED_COLUMN_LINES = [
    ",".join(reversed(line.split(",")))
    for line in (HEADER, make_raw_line(dep_delay="9"))
]


@pytest.fixture
def downloads(tmp_path):
    return write_files(
        tmp_path / "in", {"a.csv": [HEADER, *MONTH_CSV_LINES], "b.txt": ["x", "y"]}
    )


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")


def test_parquet_ingest_writes_sixteen_balanced_files_and_overwrites_on_rerun(
    spark, downloads, output
):
    ingest.ingest_by_name(spark, downloads, output)
    assert [pq.read_metadata(part).num_rows for part in list_part_files(output)] == [
        10
    ] * 16
    assert ingest.ingest_by_name(spark, downloads, output, n_files=3).count() == 160
    assert len(list_part_files(output)) == 3


def test_file_count_scales_with_input_size_only_in_auto_mode(
    spark, downloads, output, monkeypatch
):
    n_bytes = sum(path.stat().st_size for path in Path(downloads).iterdir())
    monkeypatch.setattr(curated, "INPUT_BYTES_PER_FILE", n_bytes / 39.5)
    ingest.ingest_by_name(spark, downloads, output)
    assert len(list_part_files(output)) == 16
    ingest.ingest_by_name(spark, downloads, output, "auto")
    assert len(list_part_files(output)) == 40


def test_readers_skip_only_blank_and_header_lines(spark, tmp_path, output):
    quoted_header = ",".join(f'"{name}"' for name in HEADER.split(","))
    noncharacter_line = make_raw_line(origin_city_name="a\uffffb", dep_delay="7")
    lines = [
        HEADER,
        "\t",
        " ",
        quoted_header,
        HEADER,
        noncharacter_line,
        make_raw_line() + "\0",
    ]
    input_dir = write_files(tmp_path / "in", {"a.csv": lines})
    assert_rows_equal(
        raw_files.read_records(spark, input_dir).select(
            "year", "dep_delay", "late_aircraft_delay"
        ),
        [
            ("\t", None, None),
            ("YEAR", "DEP_DELAY", "LATE_AIRCRAFT_DELAY"),
            (None, "7", None),
            (None, None, "\0"),
        ],
    )
    assert ingest.ingest_by_name(spark, input_dir, f"{output}/name", 1).count() == 4
    assert (
        ingest.ingest_by_position(spark, input_dir, f"{output}/position", 1).count()
        == 3
    )
    assert_rows_equal(
        curated.read_short_lines(spark, f"{output}/position"), [("\t", 1)]
    )
    start_file_ingest(spark, input_dir, f"{output}/stream").awaitTermination()
    assert read_ingested_flights(spark, f"{output}/stream").count() == 4
    validated = cleaning.validate_folder(spark, input_dir, f"{output}/checked")
    assert_rows_equal(validated.clean.select("dep_delay"), [[7]])
    assert_rows_equal(validated.quarantine.select("line_no"), [[2], [4], [7]])


@pytest.mark.parametrize(
    "read", [raw_files.read_records, raw_files.list_files, archive_folder]
)
def test_rejects_csv_files_that_spark_treats_as_hidden(spark, downloads, read):
    write_files(Path(downloads), {"_202502.csv": [HEADER, make_raw_line()]})
    with pytest.raises(ValueError, match="_202502.csv"):
        read(spark, downloads)


def test_headers_are_case_insensitive_and_positional_ingest_ignores_names(
    spark, downloads, output
):
    write_files(
        Path(downloads),
        {"c.csv": [HEADER.lower(), make_raw_line(), HEADER.lower(), HEADER]},
    )
    assert raw_files.read_records(spark, downloads).count() == 162
    write_files(
        Path(downloads),
        {"d.csv": [HEADER.replace("NAS_", "AIRSPACE_"), make_raw_line()]},
    )
    assert ingest.ingest_by_position(spark, downloads, output).count() == 163


def test_jobs_do_not_cache_full_input(spark, downloads, output):
    with mock.patch.object(type(spark.range(0)), "persist", side_effect=AssertionError):
        ingest.ingest_by_position(spark, downloads, f"{output}/text", 1)
        ingest.convert_text_store(spark, downloads, f"{output}/table", 1)
        cleaning.validate_folder(spark, downloads, f"{output}/checked")


@pytest.mark.parametrize("mixed_headers", [False, True])
def test_rejects_header_missing_required_column(spark, tmp_path, output, mixed_headers):
    input_dir = write_files(
        tmp_path / "in", {"a.csv": [HEADER.replace("NAS_", "X_"), make_raw_line()]}
    )
    with pytest.raises(ValueError, match="lacks nas_delay"):
        ingest.ingest_by_name(spark, input_dir, output, mixed_headers=mixed_headers)


def test_header_mismatch_fails_unless_mixed_headers_is_enabled(
    spark, downloads, output
):
    write_files(Path(downloads), {"c.csv": REVERSED_COLUMN_LINES})
    with pytest.raises(ValueError, match="headers differ"):
        raw_files.read_records(spark, downloads).count()
    stored_df = ingest.ingest_by_name(spark, downloads, output, 1, mixed_headers=True)
    assert stored_df.filter("dep_delay = 9").count() == 2


def test_accepts_header_with_bom_and_trailing_comma(spark, tmp_path, output):
    bom_header = "\N{BYTE ORDER MARK}" + HEADER
    lines = [
        bom_header,
        make_raw_line(dep_delay="1"),
        HEADER,
        make_raw_line(dep_delay="2"),
    ]
    input_dir = write_files(
        tmp_path / "in", {"a.csv": [f"{line},\r" for line in lines]}
    )
    assert_rows_equal(
        ingest.ingest_by_name(spark, input_dir, output, 1).select("dep_delay"),
        [[1], [2]],
    )


def test_strict_mode_failure_preserves_existing_store(spark, downloads, output):
    ingest.ingest_by_name(spark, downloads, output, 2, strict=True)
    write_files(Path(downloads), {"c.csv": [HEADER, make_raw_line(dep_delay="abc")]})
    with pytest.raises(Exception, match="Malformed dep_delay"):
        ingest.ingest_by_name(spark, downloads, output, 2, strict=True)
    assert spark.read.parquet(output).count() == 160


def test_rejects_output_dir_containing_input(spark, downloads, tmp_path):
    with pytest.raises(ValueError, match="separate folders"):
        ingest.ingest_by_name(spark, downloads, str(tmp_path))
    assert Path(downloads, "a.csv").exists()


def test_input_without_csv_files_produces_empty_store(spark, tmp_path, output):
    input_dir = write_files(tmp_path / "in", {"notes.txt": ["nothing yet"]})
    assert ingest.ingest_by_position(spark, input_dir, output).count() == 0


def test_positional_ingest_drops_headers_and_quarantines_short_lines(
    spark, tmp_path, output
):
    renamed_header = ",".join(f"c{n}" for n in range(27))
    valid_line = make_raw_line(
        op_unique_carrier="DL ", origin_city_name='"A, B"', dep_delay="-4.00"
    )
    short_line = valid_line[:-1]
    input_dir = write_files(
        tmp_path / "in",
        {
            "a.csv": [
                renamed_header,
                valid_line,
                short_line,
                renamed_header,
                short_line,
                " ",
            ]
        },
    )
    ingest.ingest_by_position(spark, input_dir, output)
    assert read_part_lines(output) == ["1,DL ,-4.0,,0.0,0.0,,,,,"]
    assert_rows_equal(curated.read_short_lines(spark, output), [(short_line, 2)])


def test_replacing_text_store_requires_overwrite(spark, downloads, output):
    ingest.ingest_by_position(spark, downloads, output)
    assert [len(part.read_text().splitlines()) for part in list_part_files(output)] == [
        10
    ] * 16
    with pytest.raises(FileExistsError):
        ingest.ingest_by_position(spark, downloads, output)
    assert (
        ingest.ingest_by_position(spark, downloads, output, 2, overwrite=True).count()
        == 160
    )


@pytest.mark.parametrize(
    ("line", "error"),
    [("2025,1", "Short line: 2025,1"), (make_raw_line(month="Feb"), "Malformed month")],
)
def test_strict_positional_ingest_fails_on_malformed_lines(
    spark, tmp_path, output, line, error
):
    input_dir = write_files(tmp_path / "in", {"a.csv": [HEADER, make_raw_line(), line]})
    with pytest.raises(Exception, match=error):
        ingest.ingest_by_position(spark, input_dir, output, strict=True)


def test_conversion_stores_or_quarantines_every_line(spark, tmp_path, output):
    lines = ["1,AA,1,2,0,0,,,,,"] * 32 + ["", "1,AA", ""]
    text_store = write_files(tmp_path / "in", {"part-0": lines})
    stored_df = ingest.convert_text_store(spark, text_store, output)
    assert stored_df.count() == 32 and len(list_part_files(output)) == 16
    assert_rows_equal(curated.read_short_lines(spark, output), [("", 2), ("1,AA", 1)])


def test_export_preserves_values_and_rejects_existing_output(spark, output):
    rows = [{"month": " 03", "op_unique_carrier": 'a"b'}, {}]
    df = make_df(spark, rows, TABLE_SCHEMAS["curated_strings"])
    ingest.export_text(df, output)
    with pytest.raises(Exception, match="already exists"):
        ingest.export_text(df, output)
    ingest.export_text(df, output, overwrite=True)
    assert sorted(read_part_lines(output)) == [' 03,a"b,,,,,,,,,', ",,,,,,,,,,"]


def test_validation_splits_clean_and_quarantined_rows_and_overwrites_on_rerun(
    spark, tmp_path, output
):
    invalid_lines = [
        make_raw_line(month="13", arr_delay="inf"),
        "2025,1",
        make_raw_line(diverted="2"),
    ]
    input_dir = write_files(
        tmp_path / "in",
        {"a.csv": [HEADER, make_raw_line(dep_delay="5"), "", *invalid_lines]},
    )
    cleaning.validate_folder(spark, input_dir, output)
    validated = cleaning.validate_folder(spark, input_dir, output)
    assert_rows_equal(validated.clean.select("month", "dep_delay"), [(1, 5)])
    assert_rows_equal(
        validated.quarantine,
        [
            ("a.csv", 4, "malformed_number", "arr_delay", invalid_lines[0]),
            ("a.csv", 5, "short_line", None, invalid_lines[1]),
            ("a.csv", 6, "out_of_range", "diverted", invalid_lines[2]),
        ],
    )


def test_line_numbers_are_consecutive_across_file_splits(spark, configure, downloads):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    expected = [
        ("a.csv", n, line) for n, line in enumerate([HEADER, *MONTH_CSV_LINES], start=1)
    ]
    assert_rows_equal(
        archive_folder(spark, downloads),
        [*expected, ("b.txt", 1, "x"), ("b.txt", 2, "y")],
    )


def test_archive_round_trip_preserves_files(spark, downloads, output):
    restore_folder(archive_folder(spark, downloads), output)
    restored_files = {
        path.name: path.read_bytes() for path in Path(output).glob("*/[!.]*")
    }
    assert restored_files == {
        path.name: path.read_bytes() for path in Path(downloads).iterdir()
    }


def test_restore_splits_large_file_into_volumes_with_headers(spark, output):
    rows = [
        {"file_name": "a.csv", "line_no": line_no, "line": line}
        for line_no, line in enumerate([HEADER, *MONTH_CSV_LINES], start=70)
    ]
    path_glob = restore_folder(
        make_df(spark, rows, LINES_SCHEMA), output, lines_per_volume=50
    )
    first_lines = [
        path.read_text().splitlines()[0] for path in Path(output).glob("*/a.csv")
    ]
    assert first_lines == [HEADER] * 4
    records_df = raw_files.read_records(spark, path_glob).select(
        "file_name", "dep_delay"
    )
    assert_rows_equal(records_df, [("a.csv", str(n)) for n in range(160)])


def test_archive_merges_volumes_into_original_file(spark, output):
    rows = [
        {"file_name": "a.csv", "line_no": n, "line": f"line {n}"} for n in range(1, 25)
    ]
    path_glob = restore_folder(
        make_df(spark, rows, LINES_SCHEMA), output, 2, repeat_header=False
    )
    assert_rows_equal(
        archive_folder(spark, path_glob), [list(row.values()) for row in rows]
    )


def test_readers_drop_only_header_across_file_splits(spark, configure, downloads):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    expected = [[str(n)] for n in range(160)]
    assert_rows_equal(
        raw_files.read_records(spark, downloads).select("dep_delay"), expected
    )
    assert_rows_equal(
        raw_files.read_aligned(spark, downloads, ["dep_delay"]).drop("file_name"),
        expected,
    )
