"""Process raw documents into packed training sequences, writing each stage's output to Parquet."""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import (
    decontamination,
    line_templates,
    near_duplicates,
    packing,
    quality,
)
from tarmac.llm.queries import quality_model, read_corpus_table
from tarmac.llm.tokens import read_tokenizer
from tarmac.llm.words import ALPHANUMERIC
from tarmac.session import build_session
from tarmac.sources.scratch import scratch_path
from tarmac.sources.tables import write_and_reload

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Preserve lines shared by near-duplicates so that the next stage can still detect them.
# Removal is only deferred: that stage strips these lines from the documents it retains.
BOILERPLATE = line_templates.Settings(max_resemblance=0.5)


def _refresh_changed_docs(docs: DataFrame, is_changed: Column) -> DataFrame:
    """Recompute ``n_chars`` for changed documents, dropping those left with no words."""
    n_chars = F.when(is_changed, F.length("text")).otherwise(F.col("n_chars"))
    retained_docs = docs.filter(~is_changed | F.col("text").rlike(ALPHANUMERIC))
    return retained_docs.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality classifier."""
    classified = quality.classify_quality(docs, quality_model(spark, sf_dir))
    return classified.filter(F.col("predicted") == 1).select(*DOCUMENT_COLUMNS)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring template lines from all but the first document that contains them."""
    cleaned = line_templates.drop_recurring_lines(docs, BOILERPLATE)
    return _refresh_changed_docs(cleaned, F.size("dropped_lines") > 0)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (five-word shingle similarity >= 0.8).

    Then remove the recurring lines that the previous stage preserved for near-duplicate detection.
    """
    deduplicated = near_duplicates.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))
    materialized = write_and_reload(deduplicated, scratch_path(spark, "unique"))
    return _refresh_changed_docs(
        line_templates.drop_recurring_lines(materialized), F.size("dropped_lines") > 0
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove benchmark passages from the documents."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    cleaned = decontamination.remove_contamination(docs, benchmark)
    return _refresh_changed_docs(cleaned, F.col("n_removed") > 0)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into 1024-token sequences, returning one row per piece with its IDs."""
    return packing.explode_pieces(packing.pack_documents(docs, read_tokenizer()))


STAGES = [
    ("quality", filter_quality),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage writes to a subdirectory of ``output_dir`` named after it, which must not exist yet.
    Without ``output_dir``, outputs stay in the shared scratch directory until the application ends.

    Null text is treated as empty, and nulls in other columns pass through. Repeated rows are
    deduplicated. Columns outside the ``documents`` schema are dropped, and empty input produces
    empty output.
    """
    base_dir = output_dir or scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_and_reload(stage(spark, docs, sf_dir), f"{base_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="the folder of documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="the folder to write each stage's result to")
    args = parser.parse_args()
    run(build_session(), args.data_dir, args.output_dir)


if __name__ == "__main__":
    main()
