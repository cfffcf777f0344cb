"""Tests for merging corrections into the flight store and restating the monthly delay aggregates."""

import pytest
from pyspark.sql import functions as F

from tarmac.operators import corrections as changes
from tarmac.plans import corrections as jobs
from tarmac.schema import CORRECTIONS_SCHEMA
from tarmac.sources.filesystem import Location
from tests.builders import make_correction, day, make_flight, make_df
from tests.comparing import assert_rows_equal
from tests.faults import failing

FLIGHTS = [
    make_flight(dep_delay=1),
    make_flight(dep_delay=2),
    make_flight(op_carrier_fl_num=2, dep_delay=90),
    make_flight(fl_date=day(30), month=2, dep_delay=4),
    make_flight(fl_date=day(30), month=2, dep_delay=4),
]
FILED = [
    make_correction(7, 1, "upsert", dep_delay=10),
    make_correction(8, 1, "upsert", dep_delay=11),
    make_correction(9, 0, "delete"),
    make_correction(3, 0, "delete", op_carrier_fl_num=2),
    make_correction(4, 0, "upsert", fl_date=day(60), month=3, dep_delay=5),
    make_correction(5, 9, "UPSERT", dep_delay=99),
    make_correction(6, 9, None, dep_delay=99),
]
EXPECTED_CORRECTED_ROWS = [(11, 8), (5, 4), (4, None), (4, None)]
EXPECTED_EFFECTS = [("AA", 7, 2, 2, 1, 1, 1, 0)]


@pytest.fixture
def store(spark, tmp_path):
    store = jobs.FlightStore(spark, str(tmp_path))
    store.create_if_missing(make_df(spark, FLIGHTS))
    return store


def read_delays_and_correction_ids(store):
    return store.read().select("dep_delay", "correction_id")


def test_merge_is_idempotent_and_skips_unaffected_partitions(spark, store):
    (unaffected_file,) = [
        file for file in store.read().inputFiles() if str(day(30)) in file
    ]
    for correction_rows in (FILED, FILED[::-1]):
        jobs.merge_corrections(
            store, make_df(spark, correction_rows, CORRECTIONS_SCHEMA)
        )
        assert_rows_equal(
            read_delays_and_correction_ids(store), EXPECTED_CORRECTED_ROWS
        )
    assert unaffected_file in store.read().inputFiles() and not store.unmerged()
    assert_rows_equal(store.read_rejected().select("correction_id"), [[5], [6]])


def test_merge_rewrites_only_files_containing_corrected_flight(
    spark, configure, tmp_path
):
    configure({"spark.sql.files.maxRecordsPerFile": "10"})
    rows = [make_flight(op_carrier_fl_num=n % 99, dep_delay=0) for n in range(100)]
    store = jobs.FlightStore(spark, str(tmp_path))
    store.create_if_missing(make_df(spark, rows).coalesce(1))
    for flight_number, n_rewritten in ((0, 2), (50, 1), (500, 0)):
        files_before = set(store.read().inputFiles())
        correction_rows = [
            make_correction(
                flight_number, 0, "upsert", op_carrier_fl_num=flight_number, dep_delay=1
            )
        ]
        jobs.merge_corrections(
            store, make_df(spark, correction_rows, CORRECTIONS_SCHEMA)
        )
        assert len(files_before - set(store.read().inputFiles())) == n_rewritten
    assert_rows_equal(
        read_delays_and_correction_ids(store),
        [(1, 0), (1, 50), (1, 500), *[(0, None)] * 97],
    )


def test_stale_upsert_does_not_restore_deleted_flight(spark, store):
    jobs.merge_corrections(
        store, make_df(spark, [make_correction(1, 5, "delete")], CORRECTIONS_SCHEMA)
    )
    jobs.merge_corrections(
        store, make_df(spark, [make_correction(2, 4, "upsert")], CORRECTIONS_SCHEMA)
    )
    assert_rows_equal(
        read_delays_and_correction_ids(store), [(90, None), (4, None), (4, None)]
    )


def test_interrupted_merge_leaves_table_readable_and_completes_on_restart(spark, store):
    with failing(Location, "move_to"), pytest.raises(OSError):
        jobs.merge_corrections(store, make_df(spark, FILED, CORRECTIONS_SCHEMA))
    restarted_store = jobs.FlightStore(spark, store.path)
    assert_rows_equal(
        read_delays_and_correction_ids(restarted_store), EXPECTED_CORRECTED_ROWS
    )
    assert restarted_store.unmerged() == [1]

    restarted_store.create_if_missing(make_df(spark, FLIGHTS))
    restarted_store.merge()
    assert_rows_equal(
        read_delays_and_correction_ids(restarted_store), EXPECTED_CORRECTED_ROWS
    )
    assert not restarted_store.unmerged()


def test_dry_run_matches_flight_numbers_across_integer_types(spark):
    flights_df = make_df(spark, FLIGHTS)
    int_key_df = flights_df.withColumn(
        "op_carrier_fl_num", flights_df.op_carrier_fl_num.cast("int")
    )
    assert_rows_equal(
        changes.summarize_merge_effects(
            make_df(spark, FILED, CORRECTIONS_SCHEMA), int_key_df
        ),
        EXPECTED_EFFECTS,
    )


def test_dry_run_is_exact_despite_key_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *cols: F.hash(*cols) % 1)
    flights_df = make_df(
        spark, [*FLIGHTS, make_flight(fl_date=day(60), month=3, op_carrier_fl_num=9)]
    )
    assert_rows_equal(
        changes.summarize_merge_effects(
            make_df(spark, FILED, CORRECTIONS_SCHEMA), flights_df
        ),
        EXPECTED_EFFECTS,
    )


def test_dry_run_without_corrections_is_empty(spark):
    assert_rows_equal(
        changes.summarize_merge_effects(
            make_df(spark, [], CORRECTIONS_SCHEMA), make_df(spark, FLIGHTS)
        ),
        [],
    )


def test_restatement_recomputes_min_and_max_and_is_idempotent(spark, tmp_path):
    flights_df = make_df(spark, FLIGHTS)
    corrections_df = make_df(
        spark,
        [*FILED, make_correction(10, 0, "delete", fl_date=day(30))],
        CORRECTIONS_SCHEMA,
    )
    jobs.write_monthly_delay(flights_df, str(tmp_path))
    for _ in range(2):
        assert_rows_equal(
            jobs.restate_monthly_delay(flights_df, corrections_df, str(tmp_path)),
            [
                (1, "AA", 1, 11, 11, 11, 0, 3, 31, 0),
                (2, "AA", 0, None, None, None, None, 2, 4, 0),
                (3, "AA", 1, 5, 5, 5, 0, 0, None, None),
            ],
        )
