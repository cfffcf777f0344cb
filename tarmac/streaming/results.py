"""Update the published monthly delay and carrier ranking results as flight records arrive.

Both are streaming aggregations whose state is one row of totals per carrier, or per carrier and
month, regardless of input volume. A late record simply updates its group's row.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tarmac.functions.measures import OPERATED, REPORTED, Population
from tarmac.operators import delays
from tarmac.operators.ordering import top_k_with_row_number
from tarmac.sources.versioned import VersionedTable
from tarmac.streaming.running import open_table, start_foreach_batch

# Spark creates one state store per shuffle partition, fixed at first start, and writes to each in
# every batch. A cluster's thousands of partitions would be wasteful for a few dozen rows.
STATE_PARTITIONS = 4


def start_monthly_delay(
    flights: DataFrame,
    result_dir: str,
    trigger_interval: str | None = None,
    population: Population = REPORTED,
    carriers: Sequence[str] | None = delays.DEFAULT_CARRIERS,
) -> StreamingQuery:
    """Maintain the monthly delay result in ``result_dir``, including ``n_rows`` per group."""
    monthly = delays.monthly_delay(flights, population, carriers, with_row_count=True)
    return _start_complete_mode_query(
        monthly, lambda df: df, result_dir, trigger_interval
    )


def start_carrier_ranking(
    flights: DataFrame,
    result_dir: str,
    trigger_interval: str | None = None,
    population: Population = OPERATED,
    k: int = delays.DEFAULT_TOP_K,
) -> StreamingQuery:
    """Maintain the numbered top-k carrier ranking in ``result_dir``.

    State covers all carriers, so a carrier that reaches the population's minimum flight count is
    ranked with its earlier flights included.
    """

    def rank_carriers(metrics: DataFrame) -> DataFrame:
        candidates = delays.filter_by_min_flights(metrics, population.min_flights)
        return top_k_with_row_number(candidates, delays.ranking_order(), k)

    carrier_metrics = delays.carrier_delay(flights, population)
    return _start_complete_mode_query(
        carrier_metrics, rank_carriers, result_dir, trigger_interval
    )


def read_current_result(spark: SparkSession, result_dir: str) -> DataFrame:
    """Read the result as of the last committed batch."""
    return VersionedTable(spark, result_dir).read()


def _start_complete_mode_query(
    aggregates: DataFrame,
    finalize_fn: Callable[[DataFrame], DataFrame],
    result_dir: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    spark = aggregates.sparkSession
    table = open_table(spark, result_dir, finalize_fn(aggregates).schema)

    # Each batch contains the full state, so the overwrite is idempotent. Do not skip a replayed
    # batch: Spark commits a batch's state only when the batch is consumed.
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table.replace(finalize_fn(batch), batch_id)

    with _override_shuffle_partitions(spark, STATE_PARTITIONS):
        return start_foreach_batch(
            aggregates, write_batch, result_dir, trigger_interval, "complete"
        )


@contextmanager
def _override_shuffle_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    """Temporarily set the shuffle partition count, which a query copies when it starts."""
    conf_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, count)
    try:
        yield
    finally:
        spark.conf.set(conf_key, original_value)
