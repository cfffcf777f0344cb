"""Delay propagation within a rotation: the legs that one aircraft flies in one day.

A rotation has at most one leg per minute of the day. Once records are deduplicated into legs
(using map-side partial aggregation), window partitions and collected lists are bounded at 1,440
rows, even if a placeholder tail number covers a third of all flights.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tarmac.functions.arithmetic import bin_start, alias_columns, percent, ratio, sum_of
from tarmac.functions.clock import scheduled_minute
from tarmac.functions.status import cause_minutes, is_completed, is_late
from tarmac.schema import CARRIER, CAUSES, ROUTE

ROTATION_KEY = ("tail_num", "fl_date")
LEG_KEY = (*ROTATION_KEY, "crs_dep_time")

_PROPAGATED_CAUSE = "late_aircraft_delay"
_DIRECT_CAUSES = {
    c.replace("_delay", "_minutes"): c for c in CAUSES if c != _PROPAGATED_CAUSE
}
_UNTRACED_COLUMN = "untraced_minutes"
_ROOT_CAUSES = (*_DIRECT_CAUSES, _UNTRACED_COLUMN)


def build_legs(flights: DataFrame, *columns: str) -> DataFrame:
    """Return one row per completed leg of a known aircraft, with the maximum of each column."""
    has_leg_key = F.col("tail_num").isNotNull() & F.col("crs_dep_time").isNotNull()
    completed = flights.filter(has_leg_key & is_completed())
    return completed.groupBy(*LEG_KEY).agg(
        *[F.max(name).alias(name) for name in columns]
    )


def _rotation_window() -> WindowSpec:
    return Window.partitionBy(*ROTATION_KEY).orderBy("crs_dep_time")


def inbound_delay_effect(flights: DataFrame) -> DataFrame:
    """Aggregate departure delay per carrier and 15-minute bin of inbound arrival delay."""
    turnarounds = (
        build_legs(flights, CARRIER, "dep_delay", "arr_delay")
        .withColumn("inbound_delay", F.lag("arr_delay").over(_rotation_window()))
        .filter(F.col("dep_delay").isNotNull() & F.col("inbound_delay").isNotNull())
    )
    delay_bin = bin_start(F.col("inbound_delay"), width=15, lowest=0, highest=180)
    return turnarounds.groupBy(CARRIER, delay_bin.alias("inbound_band")).agg(
        F.count("*").alias("n_legs"),
        F.avg("inbound_delay").alias("inbound_delay_mean"),
        F.avg("dep_delay").alias("dep_delay_mean"),
        percent(F.count_if(is_late("dep_delay")), F.count("*")).alias("late_pct"),
    )


def turnaround_slack(flights: DataFrame) -> DataFrame:
    """Measure how well scheduled ground time absorbs inbound delay, per carrier.

    A turnaround is a leg that departs from the previous leg's destination. ``ground_band`` is its
    scheduled ground time in 15-minute bins, and ``absorbed_pct`` is the percentage of turnarounds
    with a late inbound flight that still departed on time.
    """
    arrival_minute = scheduled_minute() + F.col("crs_elapsed_time")
    arrival = F.struct("dest", "arr_delay", arrival_minute.alias("minute"))
    turnarounds = (
        build_legs(
            flights, CARRIER, *ROUTE, "dep_delay", "arr_delay", "crs_elapsed_time"
        )
        .withColumn("inbound", F.lag(arrival).over(_rotation_window()))
        .withColumn("ground_minutes", scheduled_minute() - F.col("inbound.minute"))
        .filter(F.col("inbound.dest") == F.col("origin"))
        .dropna(subset=["ground_minutes", "dep_delay"])
    )
    ground_time_bin = bin_start(
        F.col("ground_minutes"), width=15, lowest=0, highest=180
    )
    is_inbound_late = is_late("inbound.arr_delay")
    n_absorbed = F.count_if(is_inbound_late & ~is_late("dep_delay"))
    return turnarounds.groupBy(CARRIER, ground_time_bin.alias("ground_band")).agg(
        F.count("*").alias("n_turns"),
        F.avg("dep_delay").alias("dep_delay_mean"),
        F.count_if(is_inbound_late).alias("n_inbound_late"),
        percent(n_absorbed, F.count_if(is_inbound_late)).alias("absorbed_pct"),
    )


def delay_chains(flights: DataFrame) -> DataFrame:
    """Return the root leg of each late-aircraft delay chain and the delay propagated downstream."""
    has_predecessor = F.row_number().over(_rotation_window()) > 1
    inherits_delay = F.col("inherits")
    is_root = ~F.col("inherits")
    root_leg = F.when(is_root, F.struct("crs_dep_time", "origin", "arr_delay"))
    downstream_legs = (
        build_legs(flights, "origin", "dest", "arr_delay", _PROPAGATED_CAUSE)
        .withColumn(
            "inherits", has_predecessor & (cause_minutes(_PROPAGATED_CAUSE) > 0)
        )
        .withColumn("root", F.last(root_leg, ignorenulls=True).over(_rotation_window()))
        .filter(inherits_delay)
        .withColumnRenamed("crs_dep_time", "follows_at")
        .select(*ROTATION_KEY, "root.*", "follows_at", "dest", _PROPAGATED_CAUSE)
    )
    return downstream_legs.groupBy(*LEG_KEY, "origin", "arr_delay").agg(
        F.count("*").cast("int").alias("n_followers"),
        F.sum(_PROPAGATED_CAUSE).alias("inherited_minutes"),
        F.max_by("dest", "follows_at").alias("last_dest"),
    )


def root_cause_minutes(flights: DataFrame) -> DataFrame:
    """Sum delay minutes per carrier, attributing late-aircraft delay to its root causes.

    A leg's late-aircraft minutes are allocated in proportion to the previous leg's causes, after
    that leg's own late-aircraft minutes have been attributed. Minutes with no upstream delay to
    explain them remain ``untraced``. The total number of minutes is preserved.
    """
    total = sum_of(map(cause_minutes, CAUSES))
    leg_minutes = build_legs(flights, CARRIER, *CAUSES).select(
        *LEG_KEY,
        CARRIER,
        *alias_columns(
            {name: cause_minutes(cause) for name, cause in _DIRECT_CAUSES.items()}
        ),
        cause_minutes(_PROPAGATED_CAUSE).alias("inherited"),
        F.lag(total, default=0.0).over(_rotation_window()).alias("previous_total"),
        total.alias("total"),
    )
    # Before tracing, a leg holds its own minutes and ``carried``, the multiplier applied to the
    # previous leg's attributed minutes. On-time legs propagate no delay and need no tracing.
    leg = F.struct(
        "crs_dep_time",
        CARRIER,
        F.zeroifnull(ratio("inherited", "previous_total")).alias("carried"),
        *_DIRECT_CAUSES,
        F.when(F.col("previous_total") > 0, 0.0)
        .otherwise(F.col("inherited"))
        .alias(_UNTRACED_COLUMN),
    )
    # Keep an on-time leg only when the carrier changes, so every carrier appears in the output.
    is_new_carrier = ~F.col(CARRIER).eqNullSafe(F.lag(CARRIER).over(_rotation_window()))
    rotations = (
        leg_minutes.withColumn("matters", (F.col("total") > 0) | is_new_carrier)
        .filter("matters")
        .groupBy(*ROTATION_KEY)
        .agg(F.sort_array(F.collect_list(leg)).alias("legs"))
    )
    first_leg = F.slice("legs", 1, 1)
    later_legs = F.slice("legs", 2, F.size("legs"))
    traced = F.aggregate(later_legs, first_leg, _trace_next_leg)
    return (
        rotations.select(F.inline(traced))
        .groupBy(CARRIER)
        .agg(*[F.sum(name).alias(name) for name in _ROOT_CAUSES])
    )


def _trace_next_leg(traced: Column, leg: Column) -> Column:
    previous_leg = F.element_at(traced, -1)
    traced_leg = leg
    for name in _ROOT_CAUSES:
        traced_leg = traced_leg.withField(
            name, leg[name] + leg["carried"] * previous_leg[name]
        )
    return F.concat(traced, F.array(traced_leg))
