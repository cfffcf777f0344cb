"""Jobs that publish the monthly delay result and the carrier ranking as CSV.

Each population uses the file layout that its consumers expect. Reported results have a header and
overwrite existing output. Operated results have no header, put the carrier column first, and fail
on existing output unless overwrite is enabled.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarmac.functions.measures import OPERATED, REPORTED, Population
from tarmac.functions.text import empty_to_null
from tarmac.operators import curation, delays
from tarmac.plans.ingest import read_text_store
from tarmac.schema import (
    CARRIER,
    CARRIER_MONTH,
    MONTHLY_RESULT_SCHEMA,
    RANKING_RESULT_SCHEMA,
)
from tarmac.sources import curated, results
from tarmac.sources.filesystem import require_absent, require_disjoint_paths
from tarmac.sources.scratch import cached

MONTHLY_FOLDER = "monthly_delay"
RANKING_FOLDER = "carrier_ranking"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Edition:
    """Settings for the content and format of published results.

    Attributes:
        population: Which flights the metrics cover.
        carriers: Carriers to include in the monthly result, or ``None`` for all.
        ranking_length: Number of carriers in the ranking.
        overwrite: Whether to overwrite existing output; ``None`` uses the layout's default.
    """

    population: Population = REPORTED
    carriers: Sequence[str] | None = delays.DEFAULT_CARRIERS
    ranking_length: int = delays.DEFAULT_TOP_K
    overwrite: bool | None = None

    @property
    def has_header(self) -> bool:
        """Whether the files include a header row."""
        return not self.population.flown_only

    @property
    def replaces_output(self) -> bool:
        """Whether to overwrite existing output instead of failing."""
        return self.has_header if self.overwrite is None else self.overwrite


REPORTED_EDITION = Edition(REPORTED)
OPERATED_EDITION = Edition(OPERATED)


@dataclass(frozen=True)
class Published:
    """The monthly result and ranking as read back from storage, plus the input row count."""

    monthly: DataFrame
    ranking: DataFrame
    n_rows: int

    def combined(self) -> DataFrame:
        """Union both results, labelled by a ``result`` column, with nulls for missing columns."""
        monthly = self.monthly.select(F.lit("monthly").alias("result"), "*")
        ranking = self.ranking.select(F.lit("ranking").alias("result"), "*")
        return monthly.unionByName(ranking, allowMissingColumns=True)


def _output_schema(schema: StructType, edition: Edition) -> StructType:
    if edition.has_header:
        return schema
    return StructType(sorted(schema, key=lambda field: field.name != CARRIER))


def _read(
    spark: SparkSession, path: str, schema: StructType, edition: Edition
) -> DataFrame:
    stored = results.read_result(
        spark, path, _output_schema(schema, edition), edition.has_header
    )
    return stored.select(*schema.names)


def _write(result: DataFrame, path: str, edition: Edition) -> DataFrame:
    """Write a result in the configured layout and return the stored rows."""
    output_df = result.select(*_output_schema(result.schema, edition).names)
    results.write_result(output_df, path, edition.has_header, edition.replaces_output)
    return _read(result.sparkSession, path, result.schema, edition)


def publish_monthly_delay(
    flights: DataFrame, output_dir: str, edition: Edition = REPORTED_EDITION
) -> DataFrame:
    """Write the monthly result as one CSV file in ``output_dir`` and return the stored rows."""
    monthly = delays.monthly_delay(flights, edition.population, edition.carriers)
    return _write(delays.sort_by_carrier_and_month(monthly), output_dir, edition)


def publish_carrier_ranking(
    flights: DataFrame, output_dir: str, edition: Edition = REPORTED_EDITION
) -> DataFrame:
    """Write the ranking as one CSV file, highest mean delay first, and return the stored rows."""
    ranking = delays.carrier_ranking(
        flights, edition.population, edition.ranking_length
    )
    return _write(ranking, output_dir, edition)


def publish_results(
    flights: DataFrame, output_dir: str, edition: Edition = REPORTED_EDITION
) -> Published:
    """Write both results under ``output_dir`` from a single scan of the flights.

    The scan aggregates totals per month and carrier. Only these totals are cached; they are reused
    for both results and the row count, then unpersisted.
    """
    _validate_output_dir(flights.sparkSession, output_dir, edition)
    per_carrier_month = delays.aggregate_totals(
        flights, CARRIER_MONTH, edition.population
    )
    with cached(per_carrier_month.repartition(1)) as totals:
        return _publish_totals(totals, output_dir, edition)


def process_table(
    spark: SparkSession,
    table_dir: str,
    output_dir: str,
    edition: Edition = REPORTED_EDITION,
    *,
    strict: bool = False,
) -> Published:
    """Publish both results from a curated Parquet table with typed or all-string columns."""
    _validate_input_dir(spark, table_dir, output_dir)
    table = spark.read.parquet(table_dir).withColumn(
        CARRIER, empty_to_null(F.col(CARRIER))
    )
    return publish_results(curation.cast_measures(table, strict), output_dir, edition)


def process_text_store(
    spark: SparkSession,
    store_dir: str,
    output_dir: str,
    edition: Edition = OPERATED_EDITION,
    *,
    strict: bool = False,
) -> Published:
    """Publish both results from a headerless text store (see ``ingest.read_text_store``).

    The flights are loaded once for both results. Short lines are quarantined in a separate scan
    that skips field splitting (see ``curated.read_short_lines``). With ``strict``, short lines and
    malformed numbers fail the job.
    """
    _validate_input_dir(spark, store_dir, output_dir)
    _validate_output_dir(spark, output_dir, edition)
    raw_flights = read_text_store(spark, store_dir)
    if strict:
        raw_flights = curation.fail_on_short_lines(raw_flights)
    curated.write_short_lines(curation.count_short_lines(raw_flights), output_dir)
    flights = curation.cast_measures(curation.drop_short_lines(raw_flights), strict)
    return publish_results(flights, output_dir, edition)


def reload_results(
    spark: SparkSession, output_dir: str, edition: Edition = REPORTED_EDITION
) -> tuple[DataFrame, DataFrame]:
    """Read the monthly result and ranking previously published under ``output_dir``."""
    monthly_path, ranking_path = _result_paths(output_dir)
    return (
        _read(spark, monthly_path, MONTHLY_RESULT_SCHEMA, edition),
        _read(spark, ranking_path, RANKING_RESULT_SCHEMA, edition),
    )


def _result_paths(output_dir: str) -> tuple[str, str]:
    return f"{output_dir}/{MONTHLY_FOLDER}", f"{output_dir}/{RANKING_FOLDER}"


def _validate_input_dir(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    for path in _result_paths(output_dir):
        require_disjoint_paths(spark, input_dir, path)


def _validate_output_dir(
    spark: SparkSession, output_dir: str, edition: Edition
) -> None:
    if not edition.replaces_output:
        require_absent(spark, *_result_paths(output_dir))


def _publish_totals(totals: DataFrame, output_dir: str, edition: Edition) -> Published:
    n_rows = totals.agg(F.sum("n_rows")).first()[0] or 0
    _log.info("Loaded %d flight rows", n_rows)
    population = edition.population
    monthly = delays.monthly_metrics(
        delays.of_carriers(totals, edition.carriers), population
    )
    per_carrier = delays.carrier_metrics(
        delays.merge_totals(totals, [CARRIER]), population
    )
    ranking = delays.top_delayed_carriers(
        per_carrier, population, edition.ranking_length
    )
    monthly_path, ranking_path = _result_paths(output_dir)
    return Published(
        monthly=_write(
            delays.sort_by_carrier_and_month(monthly), monthly_path, edition
        ),
        ranking=_write(ranking, ranking_path, edition),
        n_rows=n_rows,
    )
