"""Tests that streaming jobs match batch results despite out-of-order input and restarts."""

from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tarmac.plans.corrections import FlightStore
from tarmac.queries import live
from tarmac.schema import CORRECTIONS_SCHEMA, FLIGHTS_SCHEMA, MESSAGES_SCHEMA
from tarmac.sources.tables import read_flights, stream_table
from tarmac.sources.versioned import VersionedTable
from tarmac.streaming import corrections, downloads, feed, results
from tarmac.streaming.running import CHECKPOINT_FOLDER
from tests.awkward_tables import write_edge_case_tables
from tests.builders import (
    DAY,
    HEADER,
    at,
    make_correction,
    make_flight,
    message,
    make_raw_line,
    write_files,
    write_parquet,
)
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.faults import failing

N_BATCHES = 3

JOBS = {
    "monthly": (
        "flights",
        results.start_monthly_delay,
        results.read_current_result,
        live.STREAM_MONTHLY_DELAY_SQL,
    ),
    "ranking": (
        "flights",
        results.start_carrier_ranking,
        results.read_current_result,
        live.STREAM_CARRIER_RANKING_SQL,
    ),
    "archive": (
        "flight_messages",
        feed.start_archive,
        lambda spark, path: feed.read_archive(spark, path).select(
            *MESSAGES_SCHEMA.names
        ),
        "SELECT DISTINCT * FROM flight_messages",
    ),
    "records": (
        "flight_messages",
        feed.start_flight_records,
        feed.read_flight_records,
        live.STREAM_ASSEMBLE_FLIGHTS_SQL,
    ),
    "windows": (
        "flight_messages",
        feed.start_delay_windows,
        feed.read_delay_windows,
        live.STREAM_AIRPORT_DELAY_WINDOWS_SQL,
    ),
    "sessions": (
        "flight_messages",
        feed.start_disruption_sessions,
        feed.read_disruption_sessions,
        live.STREAM_DISRUPTION_SESSIONS_SQL,
    ),
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Split each edge-case table into files round-robin to spread duplicates across batches."""
    source_dir = tmp_path_factory.mktemp("whole")
    split_dir = tmp_path_factory.mktemp("dealt")
    write_edge_case_tables(source_dir, seed=1)
    for path in source_dir.iterdir():
        table = pq.read_table(path)
        (split_dir / path.name).mkdir()
        for n in range(N_BATCHES):
            batch_mask = [row_index % N_BATCHES == n for row_index in range(len(table))]
            pq.write_table(
                table.filter(batch_mask), split_dir / path.name / f"{n}.parquet"
            )
    return str(split_dir)


def delete_last_checkpoint_commit(output_dir):
    """Delete the last checkpoint commit to simulate a crash right after a batch is written."""
    last_commit = max((output_dir / CHECKPOINT_FOLDER / "commits").glob("[0-9]*"))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink()


@pytest.mark.parametrize("job", JOBS)
def test_stream_recovers_from_failures_during_and_after_batch(
    spark, data_dir, tmp_path, job
):
    table_name, start_stream, read_output, reference_sql = JOBS[job]

    def run_stream():
        source = stream_table(spark, data_dir, table_name, max_files_per_batch=1)
        start_stream(source, str(tmp_path)).awaitTermination()

    with failing(VersionedTable, "_write", calls=(2,)), pytest.raises(
        StreamingQueryException
    ):
        run_stream()
    run_stream()
    delete_last_checkpoint_commit(tmp_path)
    run_stream()
    assert_matches_sql(read_output(spark, str(tmp_path)), reference_sql, data_dir)


def test_corrections_recover_from_failures_during_and_after_batch(
    spark, data_dir, tmp_path
):
    store = FlightStore(spark, str(tmp_path))
    store.create_if_missing(read_flights(spark, data_dir))
    source = stream_table(spark, data_dir, "flight_corrections", max_files_per_batch=1)
    start_stream = partial(corrections.start_corrections, source, store)
    with failing(VersionedTable, "_write", calls=(2,)), pytest.raises(
        StreamingQueryException
    ):
        start_stream().awaitTermination()
    start_stream().awaitTermination()
    delete_last_checkpoint_commit(tmp_path)
    start_stream().awaitTermination()

    assert_matches_sql(store.read(), live.STREAM_APPLY_CORRECTIONS_SQL, data_dir)
    assert not store.unmerged()
    rejected_sql = """
        SELECT DISTINCT * FROM flight_corrections
        WHERE coalesce(change_type, '') NOT IN ('upsert', 'delete')
    """
    assert_matches_sql(store.read_rejected(), rejected_sql, data_dir)


def test_single_correction_is_merged_into_table_by_end_of_batch(
    spark, sample_dir, tmp_path
):
    store = FlightStore(spark, str(tmp_path / "store"))
    store.create_if_missing(
        read_flights(spark, sample_dir).withColumn("fl_date", F.lit(DAY))
    )
    correction_rows = [make_correction(7, 0, "upsert", dep_delay=12)]
    write_parquet(
        tmp_path / "flight_corrections.parquet", correction_rows, CORRECTIONS_SCHEMA
    )
    source = stream_table(spark, str(tmp_path), "flight_corrections")
    corrections.start_corrections(source, store).awaitTermination()
    stored_df = VersionedTable(spark, f"{store.path}/flights", "fl_date").read()
    assert_rows_equal(stored_df.filter("correction_id = 7").select("dep_delay"), [[12]])


def get_shuffle_write_records(spark):
    """Return shuffle write record counts by stage ID for the 60 most recent stages."""
    spark_context = spark.sparkContext._jsc.sc()
    spark_context.listenerBus().waitUntilEmpty()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    recent_stages = (
        spark_context.statusStore()
        .stageList(None, False, False, no_quantiles, None)
        .take(60)
    )
    stages = map(recent_stages.apply, range(recent_stages.size()))
    return {stage.stageId(): stage.shuffleWriteRecords() for stage in stages}


@pytest.mark.parametrize("job", ["archive", "records", "windows", "sessions"])
def test_small_batch_does_not_shuffle_or_rewrite_large_partition(
    spark, configure, tmp_path, job
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    _, start_stream, _, _ = JOBS[job]

    def run_batch(file_name, message_ids):
        rows = [
            message(n, "departed", op_carrier_fl_num=n, delay_minutes=30)
            for n in message_ids
        ]
        write_parquet(
            tmp_path / "flight_messages.parquet" / file_name, rows, MESSAGES_SCHEMA
        )
        source = stream_table(spark, str(tmp_path), "flight_messages")
        start_stream(source, str(tmp_path / "out")).awaitTermination()
        return set((tmp_path / "out").rglob("*.parquet")), get_shuffle_write_records(
            spark
        )

    files_before, stages_before = run_batch("large", range(5_000))
    files_after, stages_after = run_batch("small", range(4_998, 5_003))
    assert (
        0
        < sum(pq.read_metadata(file).num_rows for file in files_after - files_before)
        < 20
    )
    assert (
        0
        < sum(
            n_rows
            for stage_id, n_rows in stages_after.items()
            if stage_id > max(stages_before)
        )
        < 100
    )


def test_file_ingest_fails_on_header_mismatch(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {"a.csv": [HEADER.replace("NAS_", "X_"), make_raw_line()]}
    )
    with pytest.raises(StreamingQueryException, match="headers differ"):
        downloads.start_file_ingest(
            spark, input_dir, str(tmp_path / "table")
        ).awaitTermination()


def test_files_are_ingested_exactly_once_across_restarts(spark, tmp_path):
    table_dir = tmp_path / "table"

    def ingest_files(delay_by_file):
        lines_by_file = {
            name: [HEADER, make_raw_line(dep_delay=delay), HEADER]
            for name, delay in delay_by_file.items()
        }
        input_dir = write_files(tmp_path / "in", lines_by_file)
        downloads.start_file_ingest(spark, input_dir, str(table_dir)).awaitTermination()

    write_files(tmp_path / "in" / "older", {"z.csv": [HEADER, make_raw_line()]})
    ingest_files({"b.csv": "1", "b.csv.bak": "9"})
    delete_last_checkpoint_commit(table_dir)
    ingest_files({"a.csv": "2", "a [copy].csv": "3"})
    stored_df = downloads.read_ingested_flights(spark, str(table_dir)).select(
        "file_name", "dep_delay"
    )
    assert_rows_equal(stored_df, [("b.csv", 1), ("a.csv", 2), ("a [copy].csv", 3)])


def test_ranking_includes_earlier_flights_once_carrier_exceeds_threshold(
    spark, tmp_path
):
    def run_batch(file_name, rows):
        write_parquet(tmp_path / "flights.parquet" / file_name, rows, FLIGHTS_SCHEMA)
        source = stream_table(spark, str(tmp_path), "flights")
        result_dir = str(tmp_path / "out")
        results.start_carrier_ranking(source, result_dir).awaitTermination()
        return results.read_current_result(spark, result_dir).select(
            "n_flights", "arr_delay_mean"
        )

    assert_rows_equal(
        run_batch("first", [make_flight(arr_delay=1, weather_delay=0)] * 500), []
    )
    assert_rows_equal(run_batch("second", [make_flight(arr_delay=502)]), [(501, 2)])


def test_late_event_merges_two_sessions_across_midnight(spark, tmp_path):
    def run_batch(file_name, rows):
        write_parquet(
            tmp_path / "flight_messages.parquet" / file_name, rows, MESSAGES_SCHEMA
        )
        source = stream_table(spark, str(tmp_path), "flight_messages")
        table_dir = tmp_path / "out"
        feed.start_disruption_sessions(source, str(table_dir)).awaitTermination()
        return feed.read_disruption_sessions(spark, str(table_dir)).drop("origin")

    first_event = message(1, "cancelled", 700)
    last_event = message(2, "departed", 760, delay_minutes=20)
    separate_sessions = [(at(700), at(700), 1, 1, 0), (at(760), at(760), 1, 0, 20)]
    merged_sessions = [(at(700), at(760), 3, 2, 20)]
    assert_rows_equal(run_batch("first", [first_event, last_event]), separate_sessions)
    assert_rows_equal(
        run_batch("second", [message(3, "cancelled", 730), last_event]), merged_sessions
    )
    assert_rows_equal(
        run_batch("third", [message(4, "arrived"), first_event]), merged_sessions
    )


def test_stream_with_trigger_interval_keeps_running_and_preserves_session_config(
    spark, configure, tmp_path
):
    configure({"spark.sql.shuffle.partitions": "7"})
    input_dir = tmp_path / "flights.parquet"
    result_dir = str(tmp_path / "out")
    input_dir.mkdir()
    source = stream_table(spark, str(tmp_path), "flights")
    query = results.start_monthly_delay(
        source, result_dir, trigger_interval="100 milliseconds"
    )
    try:
        assert spark.conf.get("spark.sql.shuffle.partitions") == "7"
        for n_rows in (1, 2):
            write_parquet(tmp_path / "incoming", [make_flight()], FLIGHTS_SCHEMA)
            (tmp_path / "incoming").rename(input_dir / str(n_rows))
            query.processAllAvailable()
            assert (
                results.read_current_result(spark, result_dir).first().n_rows == n_rows
            )
    finally:
        query.stop()


def test_rejects_existing_table_with_missing_checkpoint(spark, data_dir, tmp_path):
    VersionedTable(spark, str(tmp_path)).replace(spark.range(1), batch_id=5)
    with pytest.raises(FileNotFoundError, match=CHECKPOINT_FOLDER):
        feed.start_archive(
            stream_table(spark, data_dir, "flight_messages"), str(tmp_path)
        )
