"""Chart data for the report, in the long format that plotting tools expect.

The inputs are the published results, which may have been reloaded from text files. An all-null
column is then inferred as a string, so metrics are cast explicitly here.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.arithmetic import sum_of
from tarmac.operators.delays import (
    DEFAULT_TOP_K,
    DEFAULT_CARRIERS,
    of_carriers,
    ranking_order,
)
from tarmac.operators.ordering import top_k_with_row_number
from tarmac.schema import CARRIER, CAUSE_MEANS

TREND_METRICS = ("dep_delay_mean", "cancellation_rate")


def monthly_trend(
    monthly: DataFrame,
    carriers: Sequence[str] | None = DEFAULT_CARRIERS,
    metrics: Sequence[str] = TREND_METRICS,
) -> DataFrame:
    """Unpivot to one series per metric and carrier, with points numbered by ascending month."""
    month = F.col("month").cast("int")
    carrier_window = Window.partitionBy(CARRIER).orderBy(month.asc_nulls_last())
    points = of_carriers(monthly, carriers).select(
        CARRIER,
        month.alias("month"),
        F.row_number().over(carrier_window).alias("point_no"),
        *[F.col(metric).cast("double") for metric in metrics],
    )
    id_cols = [CARRIER, "month", "point_no"]
    return points.unpivot(id_cols, list(metrics), "metric", "value").select(
        "metric", *id_cols, "value"
    )


def _rank_carriers(ranking: DataFrame, mean_cols: Sequence[str], k: int) -> DataFrame:
    metrics = ranking.select(
        CARRIER, *[F.col(name).cast("double") for name in mean_cols]
    )
    return top_k_with_row_number(metrics, ranking_order(), k)


def delay_ranking(ranking: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return bar chart data: the ``rank`` and mean arrival delay of the top ``k`` carriers."""
    return _rank_carriers(ranking, ["arr_delay_mean"], k)


def cause_breakdown(ranking: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return stacked bar data per carrier: each cause's ``mean`` minutes and the running total."""
    segments = [
        F.struct(
            F.lit(mean_col).alias("cause"),
            F.lit(position).alias("cause_order"),
            F.col(mean_col).alias("mean"),
            sum_of(map(F.zeroifnull, CAUSE_MEANS[:position])).alias("stack_end"),
        )
        for position, mean_col in enumerate(CAUSE_MEANS, start=1)
    ]
    top_carriers = _rank_carriers(ranking, ["arr_delay_mean", *CAUSE_MEANS], k)
    return top_carriers.select("rank", CARRIER, F.inline(F.array(*segments)))
