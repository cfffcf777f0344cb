"""Delay metrics and the two flight populations they can be computed over.

``REPORTED`` uses every value as reported by the carriers: flags are summed as is and delays count
regardless of flight status. ``OPERATED`` counts a departure delay only if the flight was not
cancelled, and an arrival delay or delay cause only if it was completed.

Metrics are computed in two steps. *Totals* are partial aggregates (sums, counts, min and max) that
can be merged across groups and batches; *metrics* are the means and rates derived from them.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.functions.arithmetic import guarded_ratio, percent, ratio
from tarmac.functions.status import (
    has_delay_causes,
    is_cancelled,
    is_completed,
    is_diverted,
)
from tarmac.schema import CAUSES

Totals = Mapping[str, Column]

ARRIVAL_SUMS = tuple(f"{delay}_sum" for delay in ("arr_delay", *CAUSES))
_ADDITIVE_TOTALS = (
    "n_rows",
    "cancellations",
    "diversions",
    "n_dep_delays",
    "dep_delay_sum",
    "n_attributed",
    *ARRIVAL_SUMS,
)


@dataclass(frozen=True)
class Population:
    """Defines which flights the metrics cover and how the metrics are presented.

    Attributes:
        name: Label for this population in the results.
        flown_only: Exclude values that are inconsistent with the flight's status.
        min_flights: Minimum flight count for a carrier to be ranked, or ``None`` for no minimum.
        fill_empty: Fill empty metrics with 0 (means) or infinities (min and max) instead of null.
    """

    name: str
    flown_only: bool
    min_flights: int | None = None
    fill_empty: bool = False


REPORTED = Population("reported", flown_only=False)
# Require over 500 completed flights so that a few bad days cannot rank a carrier first.
OPERATED = Population("operated", flown_only=True, min_flights=501, fill_empty=True)
POPULATIONS = {population.name: population for population in (REPORTED, OPERATED)}


def flight_totals(population: Population) -> dict[str, Column]:
    """Build the aggregate expressions over flight rows that the metrics are derived from."""
    if population.flown_only:
        cancellations = F.count_if(is_cancelled())
        diversions = F.count_if(is_diverted())
        dep_delay = F.when(~is_cancelled(), F.col("dep_delay"))
        arr_delay = F.when(is_completed(), F.col("arr_delay"))
        has_causes = has_delay_causes()
        causes = {cause: F.when(has_causes, F.col(cause)) for cause in CAUSES}
    else:
        cancellations = F.sum("cancelled")
        diversions = F.sum("diverted")
        dep_delay = F.col("dep_delay")
        arr_delay = F.col("arr_delay")
        has_causes = F.col("late_aircraft_delay").isNotNull()
        causes = {cause: F.col(cause) for cause in CAUSES}
    return {
        "n_rows": F.count("*"),
        "cancellations": cancellations,
        "diversions": diversions,
        "n_dep_delays": F.count(dep_delay),
        "dep_delay_sum": F.sum(dep_delay),
        "dep_delay_min": F.min(dep_delay),
        "dep_delay_max": F.max(dep_delay),
        "n_attributed": F.count_if(has_causes),
        "arr_delay_sum": F.sum(arr_delay),
        **{f"{cause}_sum": F.sum(minutes) for cause, minutes in causes.items()},
    }


def merged_totals() -> dict[str, Column]:
    """Build aggregate expressions that roll up totals to a coarser grain."""
    return {
        **{name: F.sum(name) for name in _ADDITIVE_TOTALS},
        "dep_delay_min": F.min("dep_delay_min"),
        "dep_delay_max": F.max("dep_delay_max"),
    }


def net_flights(totals: Totals) -> Column:
    """Return the row count minus cancellations and diversions, truncated to an integer."""
    return (totals["n_rows"] - totals["cancellations"] - totals["diversions"]).try_cast(
        "bigint"
    )


def departure_metrics(totals: Totals, fill_empty: bool = False) -> dict[str, Column]:
    """Compute the mean, minimum and maximum departure delay and the cancellation percentage."""
    divide = guarded_ratio if fill_empty else ratio
    min_delay = totals["dep_delay_min"]
    max_delay = totals["dep_delay_max"]
    if fill_empty:
        min_delay = F.coalesce(min_delay, F.lit(math.inf))
        max_delay = F.coalesce(max_delay, F.lit(-math.inf))
    return {
        "dep_delay_mean": divide(totals["dep_delay_sum"], totals["n_dep_delays"]),
        "dep_delay_min": min_delay,
        "dep_delay_max": max_delay,
        "cancellation_rate": percent(totals["cancellations"], totals["n_rows"]),
    }


def arrival_metrics(totals: Totals, fill_empty: bool = False) -> dict[str, Column]:
    """Compute the flight count, mean arrival delay and mean delay minutes per cause.

    Causes are reported only for late arrivals, so their means cover only flights with cause data
    and do not sum to the mean arrival delay. With ``fill_empty``, a group with no such flights
    gets 0 for all six means.
    """
    n_flights = net_flights(totals)
    n_attributed = totals["n_attributed"]
    means = {
        "arr_delay_mean": ratio(totals["arr_delay_sum"], n_flights),
        **{
            f"{cause}_mean": ratio(totals[f"{cause}_sum"], n_attributed)
            for cause in CAUSES
        },
    }
    if fill_empty:
        has_causes = n_attributed > 0
        means = {
            name: F.when(has_causes, mean).otherwise(0.0)
            for name, mean in means.items()
        }
    return {"n_flights": n_flights, **means}
