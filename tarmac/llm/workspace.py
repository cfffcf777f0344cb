"""Intermediate tables materialized to shared storage so that they survive executor loss."""

from contextlib import ExitStack

from pyspark.sql import DataFrame

from tarmac.sources.scratch import materialize, materialized

# Broadcast join threshold for materialized tables. Larger tables are shuffled.
BROADCAST_BYTES = 8 << 20


class Workspace(ExitStack):
    """Context manager that holds a job's intermediate tables and deletes them on exit."""

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize the DataFrame once and return the stored copy."""
        return self.enter_context(materialized(df))

    def lookup(self, df: DataFrame) -> DataFrame:
        """Materialize a join's right side. Broadcast it if small, or allow skew join splitting."""
        return self.enter_context(materialized(df, BROADCAST_BYTES))


def persistent_lookup(df: DataFrame) -> DataFrame:
    """Materialize a table like ``Workspace.lookup``, for joins evaluated after the job returns."""
    return materialize(df, BROADCAST_BYTES)
