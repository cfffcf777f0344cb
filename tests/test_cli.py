"""Tests for the CLI, run in the shared test SparkSession."""

import pytest

from tarmac.cli import main
from tarmac.plans.corrections import FlightStore
from tarmac.schema import TABLE_SCHEMAS
from tarmac.streaming.downloads import read_ingested_flights
from tarmac.streaming.feed import read_flight_records
from tests.builders import (
    HEADER,
    make_correction,
    make_flight,
    message,
    make_raw_line,
    read_part_lines,
    write_files,
    write_parquet,
)

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def downloads(tmp_path):
    lines = [
        make_raw_line(dep_delay="3"),
        make_raw_line(op_unique_carrier="UA", month="13", dep_delay="5"),
    ]
    return write_files(tmp_path / "in", {"a.csv": [HEADER, *lines]})


def test_run_and_report_accept_format_population_and_carrier_options(
    downloads, tmp_path
):
    options = [
        "--format",
        "text",
        "--population",
        "operated",
        "--files",
        "1",
        "--carriers",
        "UA",
    ]
    main(["run", downloads, str(tmp_path / "out"), *options])
    assert read_part_lines(tmp_path / "out/monthly_delay") == ["UA,13,5.0,5.0,5.0,0.0"]

    report_dirs = [str(tmp_path / "out"), str(tmp_path / "charts")]
    main(["report", *report_dirs, "--population", "operated", "--carriers", "UA"])
    assert read_part_lines(tmp_path / "charts/monthly_trend") == [
        "metric,op_unique_carrier,month,point_no,value",
        "cancellation_rate,UA,13,1,0.0",
        "dep_delay_mean,UA,13,1,5.0",
    ]


def test_ingest_convert_and_publish_run_end_to_end(downloads, tmp_path, capsys):
    text_dir, table_dir, results_dir = (
        str(tmp_path / name) for name in ("text", "table", "results")
    )
    main(["ingest", downloads, text_dir, "--format", "text", "--files", "1"])
    main(["convert", text_dir, table_dir, "--files", "1", "--strict"])
    main(["publish", table_dir, results_dir, "--top", "1"])
    assert "2 flight rows" in capsys.readouterr().out
    assert len(read_part_lines(f"{results_dir}/carrier_ranking")) == 2


def test_run_matches_individual_steps_for_codes_with_commas_and_quotes(tmp_path):
    codes = ['"Q,2"', '"Q""3"']
    lines = [
        make_raw_line(op_unique_carrier=code, arr_delay=str(n))
        for n, code in enumerate(codes)
    ]
    input_dir = write_files(tmp_path / "in", {"a.csv": [HEADER, *lines]})
    run_dir, text_dir, table_dir = (
        str(tmp_path / name) for name in ("run", "text", "table")
    )
    main(["run", input_dir, run_dir, "--format", "text", "--files", "auto"])
    main(["ingest", input_dir, text_dir, "--format", "text", "--files", "1"])
    main(["publish", text_dir, f"{text_dir}_results", "--format", "text"])
    main(["convert", text_dir, table_dir, "--files", "1"])
    main(["publish", table_dir, f"{table_dir}_results"])
    for results_dir in (run_dir, f"{text_dir}_results", f"{table_dir}_results"):
        ranking = read_part_lines(f"{results_dir}/carrier_ranking")
        assert ranking[1:] == ['"Q""3",1,1.0,,,,,', '"Q,2",1,0.0,,,,,']


def test_validate_load_and_watch(spark, downloads, tmp_path, capsys):
    for command in ("validate", "load", "watch"):
        main([command, downloads, str(tmp_path / command)])
    stdout = capsys.readouterr().out
    assert "out_of_range" in stdout and "1 new files" in stdout
    assert read_ingested_flights(spark, str(tmp_path / "watch")).count() == 2


def test_correct_and_follow_write_output_tables(spark, tmp_path):
    tables = {
        "flights": [make_flight(dep_delay=1)],
        "flight_corrections": [make_correction(1, 0, "upsert", dep_delay=2)],
        "flight_messages": [message(1, "departed")],
    }
    for name, rows in tables.items():
        write_parquet(tmp_path / "data" / f"{name}.parquet", rows, TABLE_SCHEMAS[name])
    data_dir, store_dir, records_dir = (
        str(tmp_path / name) for name in ("data", "store", "records")
    )
    main(["correct", data_dir, store_dir])
    main(["follow", data_dir, records_dir, "--table", "flight-records"])
    assert FlightStore(spark, store_dir).read().first().dep_delay == 2
    assert read_flight_records(spark, records_dir).first().status == "en_route"


def test_lists_queries_and_writes_query_output(spark, sample_dir, tmp_path, capsys):
    main(["list"])
    assert "head_rows: A repeatable preview" in capsys.readouterr().out
    main(["query", "head_rows", sample_dir, "--output", str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out")).count() == 5
