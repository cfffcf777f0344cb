"""Merge carrier corrections (upserts and deletes) into previously reported flights.

For each flight key, the most recently filed correction applies, with ties broken by the highest id.
This is independent of delivery order and duplicates, so the merge is idempotent and gives the same
result however the corrections are batched.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.operators.lookup import prefilter_flights_by_keys
from tarmac.schema import CARRIER, CORRECTIONS_SCHEMA, FLIGHT_KEY, FLIGHTS_SCHEMA

UPSERT, DELETE = "upsert", "delete"

# Columns identifying the correction that produced a row. All are null on uncorrected rows.
PROVENANCE = ("correction_id", "filed_at", "change_type")
_TRACKED_COLUMNS = (*FLIGHTS_SCHEMA.names, *PROVENANCE)


def _is_accepted() -> Column:
    return F.col("change_type").isNotNull() & F.col("change_type").isin(UPSERT, DELETE)


def filter_accepted(corrections: DataFrame) -> DataFrame:
    """Return corrections whose type is exactly ``upsert`` or ``delete``, without their remarks."""
    return corrections.filter(_is_accepted()).select(*_TRACKED_COLUMNS)


def filter_rejected(corrections: DataFrame) -> DataFrame:
    """Return corrections with a null or unsupported change type."""
    return corrections.filter(~_is_accepted())


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest accepted correction for each flight key."""
    payload = F.struct(*[name for name in _TRACKED_COLUMNS if name not in FLIGHT_KEY])
    latest = F.max_by(payload, F.struct("filed_at", "correction_id")).alias("latest")
    per_flight = filter_accepted(corrections).groupBy(*FLIGHT_KEY).agg(latest)
    return per_flight.select(*FLIGHT_KEY, "latest.*").select(*_TRACKED_COLUMNS)


def add_provenance_columns(flights: DataFrame) -> DataFrame:
    """Add null ``PROVENANCE`` columns to uncorrected flights."""
    nulls = [
        F.lit(None).cast(CORRECTIONS_SCHEMA[name].dataType).alias(name)
        for name in PROVENANCE
    ]
    return flights.select(*FLIGHTS_SCHEMA.names, *nulls)


def standing_after(target: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the latest correction per flight key across ``target`` and the new ``corrections``."""
    return get_latest_corrections(
        filter_accepted(target).unionByName(filter_accepted(corrections))
    )


def overlay_corrections(target: DataFrame, latest_corrections: DataFrame) -> DataFrame:
    """Merge the latest corrections into ``target``, replacing all rows with a matching key.

    The corrections must include those already in ``target`` (see ``standing_after``). Deletes are
    kept as tombstones, so that an older, late-arriving upsert cannot restore the flight.
    """
    uncorrected = target.filter(F.col("change_type").isNull())
    unchanged = uncorrected.join(latest_corrections, list(FLIGHT_KEY), "left_anti")
    return unchanged.select(*_TRACKED_COLUMNS).unionByName(latest_corrections)


def drop_tombstones(df: DataFrame) -> DataFrame:
    """Drop tombstone rows and select the flight columns and ``correction_id``."""
    active = df.filter(~F.col("change_type").eqNullSafe(DELETE))
    return active.select(*FLIGHTS_SCHEMA.names, "correction_id")


def summarize_merge_effects(corrections: DataFrame, flights: DataFrame) -> DataFrame:
    """Dry-run the merge and count each carrier's corrections by outcome.

    Each correction is counted once: as rejected, as superseded by another for the same flight, or
    by its effect. A delete with no matching flight is a no-op, counted in ``n_void``.
    """
    join_keys = list(FLIGHT_KEY)
    precedence = F.when(_is_accepted(), F.struct("filed_at", "correction_id"))
    per_flight = (
        corrections.select(*join_keys, *PROVENANCE)
        .distinct()
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("n_filed"),
            F.count_if(_is_accepted()).alias("n_accepted"),
            F.max_by("change_type", precedence).alias("standing"),
        )
    )
    flight_counts = (
        prefilter_flights_by_keys(flights, corrections).groupBy(*join_keys).count()
    )
    is_matched = F.col("count").isNotNull()
    is_upsert = F.col("standing") == UPSERT
    is_delete = F.col("standing") == DELETE
    return (
        per_flight.join(flight_counts, join_keys, "left")
        .groupBy(CARRIER)
        .agg(
            F.sum("n_filed").alias("n_filed"),
            (F.sum("n_filed") - F.sum("n_accepted")).alias("n_rejected"),
            (F.sum("n_accepted") - F.count("standing")).alias("n_superseded"),
            F.count_if(is_upsert & is_matched).alias("n_updates"),
            F.count_if(is_upsert & ~is_matched).alias("n_inserts"),
            F.count_if(is_delete & is_matched).alias("n_deletes"),
            F.count_if(is_delete & ~is_matched).alias("n_void"),
        )
    )
