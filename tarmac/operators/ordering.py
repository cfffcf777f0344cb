"""Deterministic ranking, top-k selection and window helpers for consecutive rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.schema import FLIGHT_KEY

PREVIEW_COLUMNS = (*FLIGHT_KEY, "dep_delay", "arr_delay")


def descending_order(metric: str, *tie_breakers: str) -> list[Column]:
    """Order by ``metric`` descending, then tie breakers ascending, all with nulls last."""
    return [F.desc_nulls_last(metric), *map(F.asc_nulls_last, tie_breakers)]


def top_k(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """Return the top ``k`` rows. Each task keeps its local top ``k``, avoiding a full sort."""
    return df.orderBy(*order_by).limit(k)


def top_k_with_row_number(
    df: DataFrame, order_by: Sequence[Column], k: int, position: str = "rank"
) -> DataFrame:
    """Return ``top_k`` with a leading 1-based row number column named by ``position``."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return top_k(df, order_by, k).select(row_number.alias(position), "*")


def top_k_per_group(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their ``rank``.

    Spark applies the limit before and after the shuffle, so even the largest group shuffles at
    most ``k`` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def consecutive_run_id(position: Column, partition_by: Sequence[str]) -> Column:
    """Return an ID for each run of distinct, consecutive positions in a group (gaps and islands)."""
    return position - F.row_number().over(
        Window.partitionBy(*partition_by).orderBy(position)
    )


def previous_month_value(column: str, partition_by: Sequence[str]) -> Column:
    """Return the group's value for the calendar month before ``month_start``, or null if absent."""
    window = Window.partitionBy(*partition_by).orderBy("month_start")
    is_consecutive = F.lag("month_start").over(window) == F.add_months(
        "month_start", -1
    )
    return F.when(is_consecutive, F.lag(column).over(window))


def preview(
    df: DataFrame, n: int = 5, columns: Sequence[str] = PREVIEW_COLUMNS
) -> DataFrame:
    """Return the first ``n`` rows sorted by ``columns``, so storage order does not affect them."""
    order_by = [F.asc_nulls_last(name) for name in columns]
    return top_k_with_row_number(df.select(*columns), order_by, n, position="row_no")
