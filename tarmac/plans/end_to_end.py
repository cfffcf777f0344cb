"""End-to-end pipeline: ingest the raw monthly files, then publish both results from the store."""

import logging
import time
from collections.abc import Callable, Sequence
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tarmac.functions.measures import REPORTED, Population
from tarmac.operators.delays import DEFAULT_TOP_K, DEFAULT_CARRIERS
from tarmac.plans.ingest import ingest_by_name, ingest_by_position
from tarmac.plans.publish import Edition, Published, publish_results
from tarmac.sources.curated import DEFAULT_FILE_COUNT, FileCount, StoreFormat

STORE_FOLDER = "curated"

_log = logging.getLogger(__name__)
_Outcome = TypeVar("_Outcome")


def run_end_to_end(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    store_format: StoreFormat = StoreFormat.PARQUET,
    population: Population = REPORTED,
    n_files: FileCount = DEFAULT_FILE_COUNT,
    *,
    carriers: Sequence[str] | None = DEFAULT_CARRIERS,
    ranking_length: int = DEFAULT_TOP_K,
    strict: bool = False,
    retries: int = 1,
    retry_wait_seconds: float = 30.0,
) -> Published:
    """Write the curated store, monthly result and carrier ranking under ``output_dir``.

    Input columns are matched by header name for a Parquet store and by position for a text store.
    Both formats support either ``population``. The store has ``n_files`` files, or one per GiB of
    input with "auto".

    The results are computed only after the ingest succeeds. Stages are retried independently, so
    a completed ingest is not repeated. Each stage overwrites its output, so restarting after a
    failure produces the same rows as an uninterrupted run.
    """
    store_dir = f"{output_dir}/{STORE_FOLDER}"
    publish_config = Edition(population, carriers, ranking_length, overwrite=True)

    def ingest() -> DataFrame:
        if StoreFormat(store_format) is StoreFormat.PARQUET:
            return ingest_by_name(spark, input_dir, store_dir, n_files, strict=strict)
        return ingest_by_position(
            spark, input_dir, store_dir, n_files, strict=strict, overwrite=True
        )

    flights = _run_stage_with_retries(ingest, retries, retry_wait_seconds)

    def publish() -> Published:
        return publish_results(flights, output_dir, publish_config)

    return _run_stage_with_retries(publish, retries, retry_wait_seconds)


def _run_stage_with_retries(
    stage: Callable[[], _Outcome], retries: int, wait_seconds: float
) -> _Outcome:
    """Run a stage, retrying on Spark or storage errors. Invalid arguments fail immediately."""
    for _ in range(retries):
        try:
            return _run_timed(stage)
        except (Py4JJavaError, PySparkException, OSError):
            _log.warning(
                "Stage %s failed and will be retried", stage.__name__, exc_info=True
            )
            time.sleep(wait_seconds)
    return _run_timed(stage)


def _run_timed(stage: Callable[[], _Outcome]) -> _Outcome:
    start_time = time.monotonic()
    result = stage()
    _log.info("Stage %s took %.1f s", stage.__name__, time.monotonic() - start_time)
    return result
