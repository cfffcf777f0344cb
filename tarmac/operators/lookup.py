"""Prefilter flights by another table's keys before any per-flight processing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.schema import FLIGHT_KEY, FLIGHTS_SCHEMA
from tarmac.sources.scratch import materialize
from tarmac.sources.versioned import collect_distinct_dates

# Above this many keys, use a shuffle hash join instead of broadcasting them to every executor.
MAX_BROADCAST_KEYS = 1_000_000


def _flight_key_hash() -> Column:
    # Cast first, because equal values only hash the same if their data types match.
    return F.xxhash64(
        *[F.col(name).cast(FLIGHTS_SCHEMA[name].dataType) for name in FLIGHT_KEY]
    )


def prefilter_flights_by_keys(flights: DataFrame, keys: DataFrame) -> DataFrame:
    """Return all flights whose key appears in ``keys``, with rare false positives.

    Flights are the streamed side of a semi join on the key hash and are neither grouped nor sorted,
    so join memory depends only on the number of keys. Hash collisions can produce false positives,
    which the caller's join on the full key then removes.
    """
    hashes = materialize(keys.select(_flight_key_hash().alias("key_hash")).distinct())
    join_hint = "broadcast" if hashes.count() <= MAX_BROADCAST_KEYS else "shuffle_hash"
    date_filtered = flights.filter(
        F.col("fl_date").isin(collect_distinct_dates(keys, "fl_date"))
    )
    return date_filtered.join(
        hashes.hint(join_hint), _flight_key_hash() == hashes.key_hash, "left_semi"
    )
