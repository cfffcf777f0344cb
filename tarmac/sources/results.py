"""Published results: small aggregated tables, each stored as a single CSV file in a directory."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tarmac.schema import CARRIER
from tarmac.sources.csv_dialect import READ_OPTIONS, WRITE_OPTIONS
from tarmac.sources.tables import save_mode


def write_result(
    result: DataFrame, path: str, header: bool = True, overwrite: bool = True
) -> None:
    """Write an aggregated result as a single file, preserving row order.

    Only the final stage, which has one row per group, runs as a single task.
    """
    writer = result.coalesce(1).write.mode(save_mode(overwrite))
    writer.options(header=header, **WRITE_OPTIONS).csv(path)


def _csv_reader(spark: SparkSession, header: bool) -> DataFrameReader:
    return spark.read.options(header=header, multiLine=True, **READ_OPTIONS)


def read_result(
    spark: SparkSession, path: str, schema: StructType, header: bool = True
) -> DataFrame:
    """Read a stored result, applying ``schema`` by position and failing on malformed records."""
    return _csv_reader(spark, header).csv(path, schema=schema, mode="FAILFAST")


def read_result_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored result that has a header, inferring its schema.

    The carrier column is always a string, because inference would read codes such as ``07`` or
    ``9F`` as the numbers 7 and 9.0.
    """
    inferred_schema = _csv_reader(spark, header=True).csv(path, inferSchema=True).schema
    fields = [
        StructField(CARRIER, StringType()) if field.name.lower() == CARRIER else field
        for field in inferred_schema
    ]
    return read_result(spark, path, StructType(fields))
