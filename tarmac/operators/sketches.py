"""Approximate aggregations using fixed-size, mergeable sketches, for very large flight histories.

Each runs in a single pass, and its shuffle size does not grow with the number of flights.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.status import has_arrival, is_completed, is_late
from tarmac.schema import CARRIER, ROUTE, build_string_schema


def delay_percentiles(
    flights: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.0002,
) -> DataFrame:
    """Estimate arrival delay percentiles per carrier and month, and per carrier (null month).

    Each estimate is an observed delay whose relative rank error is at most ``rank_error``.
    """
    estimates = F.percentile_approx(
        "arr_delay", [p / 100 for p in percentiles], round(1 / rank_error)
    )
    return (
        flights.filter(has_arrival())
        .groupingSets([(CARRIER, "month"), (CARRIER,)], CARRIER, "month")
        .agg(F.count("*").alias("n_flights"), estimates.alias("estimates"))
        .withColumns(
            {f"p{p}": F.col("estimates")[i] for i, p in enumerate(percentiles)}
        )
        .drop("estimates")
    )


def distinct_aircraft(flights: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate distinct aircraft counts, total and delayed, per origin and month.

    The monthly HyperLogLog sketches are merged into per-origin rollup rows (null month), so an
    aircraft seen in several months counts once. 14-bit precision gives a standard error of 0.8%.
    """
    # Hash the tail number because the sketch would otherwise ignore empty strings.
    tail_hash = F.when(F.col("tail_num").isNotNull(), F.xxhash64("tail_num"))
    monthly_sketches = flights.groupBy("origin", "month").agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg(tail_hash, precision_bits).alias("seen"),
        F.hll_sketch_agg(F.when(is_late("dep_delay"), tail_hash), precision_bits).alias(
            "delayed"
        ),
    )
    return monthly_sketches.groupingSets(
        [("origin", "month"), ("origin",)], "origin", "month"
    ).agg(
        F.sum("n_rows").alias("n_rows"),
        _estimate_cardinality(F.hll_union_agg("seen")).alias("n_aircraft"),
        _estimate_cardinality(F.hll_union_agg("delayed")).alias("n_delayed_aircraft"),
    )


def _estimate_cardinality(sketch: Column) -> Column:
    # An unmerged sketch's estimate depends on insertion order. Union the sketch with itself so
    # the estimate depends only on the set of values.
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def frequent_late_routes(flights: DataFrame, support: float = 0.002) -> DataFrame:
    """Find routes whose fraction of all late arrivals exceeds ``support``, with estimated counts.

    Every such route is returned, and none below ``support / 2``. A frequent-items sketch with ``m``
    counters has an error of at most ``3.5 / m`` of the total, so sizing it for an error under
    ``support / 4`` makes ``0.75 * support`` a safe cutoff.
    """
    n_counters = math.ceil(16 / support)
    # Upper bound on the number of routes with a frequency of at least ``support / 2``.
    max_routes = math.ceil(2 / support)
    route_json = F.to_json(F.struct(*ROUTE))
    sketch = F.call_function(
        "approx_top_k", route_json, F.lit(max_routes), F.lit(n_counters)
    )
    return (
        flights.filter(is_completed() & is_late("arr_delay"))
        .agg(sketch.alias("routes"), F.count("*").alias("n_late_total"))
        .select(F.inline("routes"), "n_late_total")
        .filter(F.col("count") >= F.col("n_late_total") * (0.75 * support))
        .withColumn("route", F.from_json("item", build_string_schema(ROUTE)))
        .select("route.*", F.col("count").alias("n_late"), "n_late_total")
    )
