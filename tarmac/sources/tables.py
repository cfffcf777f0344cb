"""Parquet I/O, mainly for the named tables in a data directory (see ``schema.TABLE_SCHEMAS``)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tarmac.schema import TABLE_SCHEMAS
from tarmac.sources.filesystem import Location

# Cap the micro-batch size so that a failure while processing a backlog loses little work.
MAX_FILES_PER_BATCH = 10_000


def save_mode(overwrite: bool) -> str:
    """Return the Spark save mode that either overwrites existing output or fails on it."""
    return "overwrite" if overwrite else "errorifexists"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table, which may be a file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table with an explicit schema, so no files are opened for schema inference."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the table of reported flights."""
    return read_table(spark, data_dir, "flights")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Read the named table as a file stream that processes each file once, as it arrives."""
    path = table_path(data_dir, name)
    location = Location(spark, path)
    if not location.exists():
        raise FileNotFoundError(path)
    if not location.is_folder():
        # The file source requires a directory or a glob, so match a single file with a glob.
        path = table_path(data_dir, "{" + name + "}")
    return (
        file_stream(spark, max_files_per_batch)
        .schema(TABLE_SCHEMAS[name])
        .parquet(path)
    )


def file_stream(spark: SparkSession, max_files_per_batch: int) -> DataStreamReader:
    """Return a stream reader that picks up every new file regardless of modification time.

    Copied files keep their modification time, and by default Spark skips files over a week old.
    """
    return spark.readStream.options(
        maxFilesPerTrigger=max_files_per_batch, maxFileAge="36500d"
    )


def read_folders(
    spark: SparkSession, base_path: str, folders: Sequence[str], schema: StructType
) -> DataFrame:
    """Read the given partition directories, or return an empty DataFrame if none are given."""
    if not folders:
        null_cols = [
            F.lit(None).cast(field.dataType).alias(field.name) for field in schema
        ]
        return spark.range(1).select(*null_cols).limit(0)
    reader = spark.read.schema(schema).option("basePath", base_path)
    return reader.parquet(*[f"{base_path}/{folder}" for folder in folders]).select(
        *schema.names
    )


def write_and_reload(
    df: DataFrame, path: str, overwrite: bool = False, **options: str
) -> DataFrame:
    """Write a DataFrame as Parquet and read it back."""
    df.write.options(**options).parquet(path, mode=save_mode(overwrite))
    return df.sparkSession.read.schema(df.schema).parquet(path)
