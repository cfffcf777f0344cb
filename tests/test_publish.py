"""Tests for output files, reruns and retries in the publishing jobs and end-to-end pipeline."""

from dataclasses import replace
from unittest import mock

import pytest

from tarmac.functions.measures import OPERATED, REPORTED
from tarmac.operators import charts
from tarmac.plans import end_to_end, publish
from tarmac.plans.publish import OPERATED_EDITION
from tarmac.schema import CURATED_COLUMNS, build_string_schema
from tarmac.sources import curated
from tarmac.sources.curated import StoreFormat
from tarmac.sources.results import read_result_inferred
from tarmac.sources.scratch import cached
from tests.builders import (
    HEADER,
    make_flight,
    make_df,
    list_part_files,
    make_raw_line,
    read_part_lines,
    write_files,
    write_parquet,
)
from tests.comparing import assert_rows_equal, to_tuples
from tests.faults import failing


@pytest.fixture
def flights(spark):
    rows = [
        make_flight(dep_delay=4, arr_delay=1),
        make_flight(op_unique_carrier="DL", month=2, cancelled=1),
    ]
    return make_df(spark, [*rows, make_flight(op_unique_carrier="UA", arr_delay=9)])


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def downloads(tmp_path):
    lines = [make_raw_line(dep_delay=delay) for delay in ("9.00", "100.00", "-1.00")]
    return write_files(tmp_path / "in", {"a.csv": [HEADER, *lines]})


def is_cache_empty(spark):
    return spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_reported_edition_writes_header_and_overwrites_output(flights, output):
    publish.publish_monthly_delay(flights.limit(1), output)
    publish.publish_monthly_delay(flights, output)
    assert read_part_lines(output) == [
        "month,op_unique_carrier,dep_delay_mean,dep_delay_min,dep_delay_max,cancellation_rate",
        "1,AA,4.0,4.0,4.0,0.0",
        "2,DL,,,,100.0",
    ]


def test_operated_edition_writes_carrier_first_and_requires_explicit_overwrite(
    flights, output
):
    publish.publish_monthly_delay(flights.limit(1), output, OPERATED_EDITION)
    with pytest.raises(Exception, match="already exists"):
        publish.publish_monthly_delay(flights, output, OPERATED_EDITION)
    publish.publish_monthly_delay(
        flights, output, replace(OPERATED_EDITION, overwrite=True)
    )
    assert len(list_part_files(output)) == 1
    assert read_part_lines(output) == [
        "AA,1,4.0,4.0,4.0,0.0",
        "DL,2,0.0,Infinity,-Infinity,100.0",
    ]


def test_ranking_is_sorted_by_mean_delay_descending(flights, output):
    publish.publish_carrier_ranking(flights, output)
    assert [line[:2] for line in read_part_lines(output)[1:]] == ["UA", "AA", "DL"]


@pytest.mark.parametrize(
    "codes", [["07", "9F", "1E5"], ["DL ", "", 'a,"b', "two\nlines"]]
)
def test_reload_with_schema_inference_preserves_carrier_codes(spark, output, codes):
    rows = [
        make_flight(op_unique_carrier=code, arr_delay=-n)
        for n, code in enumerate(codes, start=1)
    ]
    publish.publish_carrier_ranking(make_df(spark, rows), output)
    reloaded_df = read_result_inferred(spark, output)
    expected = [(n, code, -n) for n, code in enumerate(codes, start=1)]
    assert_rows_equal(charts.delay_ranking(reloaded_df), expected)
    assert set(
        to_tuples(charts.cause_breakdown(reloaded_df).select("mean", "stack_end"))
    ) == {(None, 0)}


def test_uppercase_string_columns_are_aggregated_as_numbers(spark, tmp_path, output):
    rows = [
        {"MONTH": "1", "OP_UNIQUE_CARRIER": "AA", "DEP_DELAY": d}
        for d in ("9", "100", "-1")
    ]
    write_parquet(
        tmp_path / "in/a.parquet",
        rows,
        build_string_schema(map(str.upper, CURATED_COLUMNS)),
    )
    published = publish.process_table(spark, str(tmp_path / "in"), output)
    assert_rows_equal(published.monthly, [(1, "AA", 36, -1, 100, None)])
    assert published.n_rows == 3 and is_cache_empty(spark)


def test_text_job_quarantines_short_lines_and_rejects_existing_output(
    spark, tmp_path, output
):
    store_dir = write_files(
        tmp_path / "in", {"part-0": ["1,AA,5,,0,0,,,,,", "1,AA,7", "1,AA,7"]}
    )
    published = publish.process_text_store(spark, store_dir, output)
    assert_rows_equal(published.monthly, [(1, "AA", 5, 5, 5, 0)])
    assert_rows_equal(curated.read_short_lines(spark, output), [("1,AA,7", 2)])
    assert published.n_rows == 1
    assert len(list_part_files(f"{output}/{publish.RANKING_FOLDER}")) == 1
    with pytest.raises(FileExistsError):
        publish.process_text_store(spark, store_dir, output)
    with pytest.raises(Exception, match="Short line"):
        publish.process_text_store(
            spark, store_dir, str(tmp_path / "strict"), strict=True
        )
    assert is_cache_empty(spark)


def test_only_aggregates_of_valid_lines_are_shuffled_to_single_partition(
    spark, tmp_path, output
):
    lines = ["1,AA,5,,0,0,,,,,", *[f"1,AA,{n}" for n in range(100)]]
    store_dir = write_files(tmp_path / "in", {"part-0": lines})
    row_counts = []
    plans = []

    def cached_spy(totals_df):
        row_counts.append(totals_df.count())
        plans.append(totals_df._jdf.queryExecution().executedPlan().toString())
        return cached(totals_df)

    with mock.patch.object(publish, "cached", cached_spy):
        published = publish.process_text_store(spark, store_dir, output)
    assert row_counts == [1] and "Exchange SinglePartition" in plans[0]
    assert published.n_rows + curated.read_short_lines(spark, output).count() == len(
        lines
    )


@pytest.mark.parametrize(
    ("store_format", "population"),
    [(StoreFormat.PARQUET, OPERATED), (StoreFormat.TEXT, REPORTED)],
)
def test_pipeline_is_idempotent_across_formats_and_populations(
    spark, downloads, output, store_format, population
):
    for _ in range(2):
        published = end_to_end.run_end_to_end(
            spark, downloads, output, store_format, population, 2
        )
        assert_rows_equal(published.monthly, [(1, "AA", 36, -1, 100, 0)])
    assert len(list_part_files(f"{output}/{end_to_end.STORE_FOLDER}")) == 2


def test_failed_stage_is_retried_without_rerunning_ingest(spark, downloads, output):
    ingest_patch = mock.patch.object(
        end_to_end, "ingest_by_name", wraps=end_to_end.ingest_by_name
    )
    with ingest_patch as ingest_spy, failing(
        publish.results, "write_result", calls=(2,)
    ):
        published = end_to_end.run_end_to_end(
            spark, downloads, output, retry_wait_seconds=0
        )
    assert ingest_spy.call_count == 1 and published.n_rows == 3


def test_nothing_is_published_if_ingest_fails_twice(spark, downloads, tmp_path, output):
    with failing(end_to_end, "ingest_by_name", calls=(1, 2)), pytest.raises(OSError):
        end_to_end.run_end_to_end(spark, downloads, output, retry_wait_seconds=0)
    assert not (tmp_path / "out").exists()
