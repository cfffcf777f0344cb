"""Tests for the physical plan properties that keep queries efficient on large tables."""

import re

import pytest
from pyspark.sql import functions as F

from tarmac.functions.measures import POPULATIONS
from tarmac.operators import corrections, curation, delays, lookup, messages, quality
from tarmac.queries.catalog import all_queries
from tarmac.schema import (
    CORRECTIONS_SCHEMA,
    FLIGHT_KEY,
    FLIGHTS_SCHEMA,
    MESSAGES_SCHEMA,
)
from tarmac.sources import raw_files
from tarmac.sources.scratch import materialize
from tarmac.sources.tables import read_flights, read_table
from tarmac.sources.versioned import VersionedTable
from tests.builders import (
    HEADER,
    make_correction,
    day,
    make_flight,
    make_df,
    message,
    write_files,
)
from tests.comparing import assert_rows_equal

# The JVM does not JIT-compile methods larger than this, and interpreting them is several times slower.
JIT_METHOD_LIMIT_BYTES = 8000

SINGLE_SCAN_QUERIES = """
    airborne_recovery airport_delay_ranking airport_disruption_spells approx_delay_percentiles
    approx_distinct_aircraft approx_frequent_late_routes arrival_delay_histogram audit_flight_rules
    cancellation_reasons carrier_delay_confidence carrier_scorecard cause_shares
    chronically_late_flights compare_monthly_populations compare_ranking_populations
    correction_effects daily_delay_trend delay_chains delay_change_split delay_rollup delay_totals
    departure_congestion hourly_delay_percentiles inbound_delay_effect monthly_carrier_ranking
    reconcile_messages root_cause_minutes route_adjusted_delay status_counts turnaround_slack
    unmatched_codes worst_routes_per_carrier
""".split()

# Make Spark treat a few megabytes like terabytes of data: too large to broadcast, and skewed.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
}


def get_executed_plan(df):
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def get_max_group_count(df):
    """Execute ``df`` and return the largest output row count of any aggregate node in its plan."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    counts = []
    while nodes:
        node = nodes.pop()
        if node.nodeName().endswith("Aggregate"):
            counts.append(node.metrics().apply("numOutputRows").value())
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes.extend(node.children().apply(i) for i in range(node.children().size()))
    return max(counts)


@pytest.fixture
def flights(spark, sample_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    return read_flights(spark, sample_dir)


@pytest.fixture
def one_flight_is_a_third(spark):
    columns = {
        field.name: F.lit(make_flight().get(field.name)).cast(field.dataType)
        for field in FLIGHTS_SCHEMA
    }
    columns["op_carrier_fl_num"] = F.when(F.col("id") % 3 == 0, 0).otherwise(
        F.col("id")
    )
    columns["dep_delay"] = F.hash("id").cast("double")
    return materialize(
        spark.range(60_000, numPartitions=8).withColumns(columns).drop("id")
    )


@pytest.mark.parametrize("population", POPULATIONS.values(), ids=POPULATIONS)
def test_monthly_delay_pushes_down_filter_prunes_columns_and_shuffles_once(
    flights, population
):
    plan = get_executed_plan(delays.monthly_delay(flights, population))
    assert "PushedFilters: [In(op_unique_carrier, [AA,DL])]" in plan
    assert (
        "struct<month:int,op_unique_carrier:string,dep_delay:double,cancelled:double>"
        in plan
    )
    assert plan.count("Exchange") == 1


@pytest.mark.parametrize("population", POPULATIONS.values(), ids=POPULATIONS)
def test_ranking_shuffles_once_without_full_sort(flights, population):
    plan = get_executed_plan(delays.carrier_ranking(flights, population))
    assert (
        plan.count("Exchange") == 1
        and "TakeOrderedAndProject" in plan
        and "Sort " not in plan
    )


@pytest.mark.parametrize("name", SINGLE_SCAN_QUERIES)
@pytest.mark.usefixtures("flights")
def test_query_scans_flights_once_and_partially_aggregates_before_shuffle(
    spark, sample_dir, name
):
    plan_above_scan, _ = get_executed_plan(
        all_queries()[name](spark, sample_dir)
    ).split("/flights.parquet")
    assert "partial_" in plan_above_scan.rpartition("Exchange")[2]
    assert not re.search("Cartesian|NestedLoop|Python|Pandas", plan_above_scan)


def test_parsing_codegen_stays_below_jit_method_limit(spark, sample_dir, tmp_path):
    records = raw_files.read_records(spark, write_files(tmp_path, {"a.csv": [HEADER]}))
    untyped_dfs = [
        curation.project_by_name(records),
        curation.project_by_position(records),
        curation.parse_curated_lines(read_table(spark, sample_dir, "curated_lines")),
    ]
    with_malformed_df = curation.cast_and_list_malformed(
        read_table(spark, sample_dir, "curated_strings")
    )
    validated_df = quality.with_validation_columns(
        read_table(spark, sample_dir, "ontime_lines")
    )
    typed_dfs = [
        curation.cast_measures(df, strict)
        for df in untyped_dfs
        for strict in (False, True)
    ]
    for df in [*typed_dfs, with_malformed_df, validated_df]:
        stages = df._jdf.queryExecution().debug().codegenToSeq()
        method_sizes = [
            stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())
        ]
        assert max(method_sizes) < JIT_METHOD_LIMIT_BYTES


def test_overlay_corrections_uses_skew_join_for_hot_key(
    configure, one_flight_is_a_third
):
    configure(LARGE_DATA_CONF)
    with_provenance_df = corrections.add_provenance_columns(one_flight_is_a_third)
    deletes_df = with_provenance_df.withColumn("change_type", F.lit("delete"))
    corrected_df = corrections.overlay_corrections(
        with_provenance_df, materialize(corrections.get_latest_corrections(deletes_df))
    )
    assert len(corrected_df.collect()) == 40_001
    assert "skew=true" in get_executed_plan(corrected_df)


def test_dry_run_aggregates_only_corrected_flights(spark, one_flight_is_a_third):
    correction_rows = [
        make_correction(1, 0, "upsert", op_carrier_fl_num=0),
        make_correction(2, 0, "delete", op_carrier_fl_num=1),
        make_correction(3, 0, "upsert", op_carrier_fl_num=3),
        make_correction(4, 0, "delete", op_carrier_fl_num=1, origin="aaa"),
    ]
    effects_df = corrections.summarize_merge_effects(
        make_df(spark, correction_rows, CORRECTIONS_SCHEMA), one_flight_is_a_third
    )
    assert_rows_equal(effects_df, [("AA", 4, 0, 0, 1, 1, 1, 1)])
    assert get_max_group_count(effects_df) < 20


def test_reconciliation_aggregates_only_flights_in_feed(spark, one_flight_is_a_third):
    feed = [
        message(flight_number, "arrived", op_carrier_fl_num=flight_number)
        for flight_number in (0, 1, 3)
    ]
    reconciled_df = messages.reconcile_arrivals(
        make_df(spark, feed, MESSAGES_SCHEMA), one_flight_is_a_third
    )
    assert_rows_equal(
        reconciled_df.select("op_carrier_fl_num", "n_records"),
        [(0, 20_000), (1, 1), (3, 0)],
    )
    assert get_max_group_count(reconciled_df) < 20


def test_prefilter_above_broadcast_limit_uses_shuffled_hash_join_with_skew_handling(
    spark, configure, monkeypatch, one_flight_is_a_third
):
    configure(LARGE_DATA_CONF)
    monkeypatch.setattr(lookup, "MAX_BROADCAST_KEYS", 2)
    keys_df = make_df(
        spark,
        [
            make_flight(op_carrier_fl_num=flight_number)
            for flight_number in (0, 0, 1, 3)
        ],
    )
    candidates_df = lookup.prefilter_flights_by_keys(one_flight_is_a_third, keys_df)
    counts_df = candidates_df.groupBy(*FLIGHT_KEY).agg(
        F.count("dep_delay").alias("n_rows")
    )
    assert sorted(row.n_rows for row in counts_df.collect()) == [1, 20_000]
    plan = get_executed_plan(counts_df)
    assert "ShuffledHashJoin(skew=true)" in plan and not re.search(
        "Sort |Broadcast", plan
    )


def test_deduplicate_uses_skew_joins_and_reuses_exchange(
    configure, one_flight_is_a_third
):
    configure(LARGE_DATA_CONF)
    deduplicated_df = quality.deduplicate(one_flight_is_a_third)
    assert max(row.n_copies for row in deduplicated_df.collect()) == 20_000
    plan = get_executed_plan(deduplicated_df)
    assert plan.count("skew=true") == 2 and "ReusedExchange [month" in plan


def test_large_date_partition_is_written_by_multiple_tasks(
    spark, configure, tmp_path, one_flight_is_a_third
):
    configure(LARGE_DATA_CONF)
    table = VersionedTable(spark, str(tmp_path), "fl_date")
    table.replace(one_flight_is_a_third)
    assert len(table.read([day(0)]).inputFiles()) > 1
