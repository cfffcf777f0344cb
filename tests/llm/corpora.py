"""Small synthetic corpora and the edge-case rows that every operator must handle."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.builders import make_df

_SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu wa xe yo zi".split()


def random_words(rng: Random, n_words: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=3)) for _ in range(n_words)]


def random_text(rng: Random, n_words: int) -> str:
    return " ".join(random_words(rng, n_words))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "ÉCOLE École école\N{NO-BREAK SPACE}naïve 日本語 🙂 nul\0byte",
    "x" * 100_000,
    random_text(Random(99), 120_000),
]
# The edge-case texts, a duplicate row, two texts sharing an ID, and a row with a null ID.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, start=9000),
    *[(9100, "the very same row comes here twice")] * 2,
    (9101, "first text under a shared id"),
    (9101, "and quite another one below it"),
    (None, "nobody knows where this came from"),
]


def table(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    return make_df(spark, [dict(zip(schema.names, row)) for row in rows], schema)


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], *extra_cols: str
) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame, adding a literal column for each of ``extra_cols``."""
    docs = table(spark, rows, "doc_id long, text string")
    return docs.select("*", *[F.lit("extra").alias(name) for name in extra_cols])
