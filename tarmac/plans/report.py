"""Reporting job that builds chart tables from the published results."""

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import charts
from tarmac.plans.publish import REPORTED_EDITION, Edition, reload_results
from tarmac.sources.results import write_result


def write_chart_tables(
    spark: SparkSession,
    results_dir: str,
    output_dir: str,
    publish_config: Edition = REPORTED_EDITION,
) -> dict[str, DataFrame]:
    """Write one CSV per chart under ``output_dir`` in plot order and return the tables by name."""
    monthly, ranking = reload_results(spark, results_dir, publish_config)
    trend = charts.monthly_trend(monthly, publish_config.carriers)
    causes = charts.cause_breakdown(ranking, publish_config.ranking_length)
    tables = {
        "monthly_trend": trend.orderBy("metric", "op_unique_carrier", "point_no"),
        "delay_ranking": charts.delay_ranking(
            ranking, publish_config.ranking_length
        ).orderBy("rank"),
        "cause_breakdown": causes.orderBy("rank", "cause_order"),
    }
    for name, table in tables.items():
        write_result(table, f"{output_dir}/{name}")
    return tables
