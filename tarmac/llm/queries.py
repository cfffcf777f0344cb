"""Queries that run the corpus operators on a data directory with production parameters.

Where a query can be expressed in SQL, the reference SQL is defined next to it for tests to run in
DuckDB.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import (
    decontamination,
    html_extraction,
    licenses,
    line_templates,
    near_duplicates,
    neighbours,
    packing,
    pseudo_likelihood,
    quality,
    warc,
)
from tarmac.llm.tokens import read_tokenizer
from tarmac.sources.scratch import scratch_path
from tarmac.sources.tables import table_path

_LOWERCASE_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out as the classifier's test set."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Train the quality classifier on the labelled documents, excluding the held-out set."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return quality.train_quality_model(
        read_corpus_table(spark, data_dir, "documents"), labels
    )


def pseudo_likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a masked language model trained on the whole corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = pseudo_likelihood.score_documents(
        docs, pseudo_likelihood.train_masked_model(docs)
    )
    return scored.select("doc_id", "n_tokens", "log_likelihood", "perplexity")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted class and held-out flag."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = quality.classify_quality(docs, quality_model(spark, data_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


BENCHMARK_OVERLAP_SQL = f"""
WITH docs AS (SELECT row_number() OVER () AS n, doc_id, {_WORDS_SQL} AS words FROM documents),
windows AS (
    SELECT item_id::VARCHAR AS item, least(len(words), 10) AS size,
           unnest([words[i:i + 9] FOR i IN range(1, greatest(len(words) - 8, 2))]) AS phrase
    FROM (SELECT item_id, {_WORDS_SQL} AS words FROM benchmark) WHERE len(words) > 0
),
runs AS (
    SELECT n, unnest(range(1, len(words) + 1)) AS first,
           unnest([words[i:i + size - 1] FOR i IN range(1, len(words) + 1)]) AS phrase
    FROM docs, (SELECT DISTINCT size FROM windows)
),
hits AS (
    SELECT n, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM (SELECT n, item, unnest(range(first, first + size)) AS word
          FROM runs JOIN windows USING (phrase))
    GROUP BY n
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       items IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (n)
"""


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize benchmark contamination per document: overlapping words and matched items."""
    contamination = decontamination.find_contamination(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        decontamination.count_span_words("spans").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 1024-token sequences and return the position of each piece."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return packing.explode_pieces(packing.pack_documents(docs, read_tokenizer())).drop(
        "ids"
    )


NEAR_DUPLICATE_CLASSES_SQL = rf"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct([array_to_string(words[i:i + 4], ' ')
                                  FOR i IN range(1, greatest(len(words) - 3, 2))
                                  IF len(words) > 0]) AS shingles
    FROM (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words
          FROM documents)
),
members AS (SELECT DISTINCT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
reach (doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT reach.doc_id, other FROM reach JOIN links ON reached = links.doc_id
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(reached) AS component_id FROM reach GROUP BY ALL) USING (doc_id)
"""


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's class of near duplicates at a similarity of 0.85, and whether it is kept."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return near_duplicates.near_duplicate_classes(
        docs, near_duplicates.Settings(percent=85)
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    texts = html_extraction.extract_main_text(
        read_corpus_table(spark, data_dir, "pages")
    )
    return texts.select("page_id", "url", "text", "n_chars")


LICENSE_PHRASES_SQL = f"""
SELECT doc_id, len(words) AS n_words, len(places) AS n_base, list_min(places) AS first_word,
       list_max(places) AS last_word,
       coalesce(array_to_string(list_sort(list_distinct(labels)), ','), '') AS base_labels
FROM (SELECT doc_id, words, labels, [i - 1 FOR label, i IN labels IF label IS NOT NULL] AS places
      FROM (SELECT *, [CASE WHEN words[i:i + 1] = ['cc', 'by'] THEN 'cc-by'
                            WHEN words[i:i + 2] = ['general', 'public', 'license'] THEN 'gpl'
                            WHEN words[i:i + 2] = ['all', 'rights', 'reserved'] THEN 'reserved'
                       END FOR i IN range(1, len(words) + 1)] AS labels
            FROM (SELECT doc_id, {_WORDS_SQL} AS words FROM documents)))
"""


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses mentioned in each document and the positions of the matching phrases."""
    return licenses.scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def without_recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines matching recurring templates from each document and report the dropped lines."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = line_templates.drop_recurring_lines(docs)
    return cleaned.withColumn("n_dropped", F.size("dropped_lines"))


ARCHIVED_PAYLOADS_SQL = """
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
       if(first < page_id, 'revisit', 'response') AS record_type,
       if(first < page_id, first, NULL) AS refers_to
FROM (SELECT *, min(page_id) FILTER (strlen(payload) >= 100) OVER (PARTITION BY payload) AS first
      FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages))
"""


def archived_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through WARC and return each record's type, payload size and digest."""
    archive_dir = scratch_path(spark, "warc")
    index = warc.write_archives(
        read_corpus_table(spark, data_dir, "pages"), archive_dir
    )
    return warc.payload_manifest(warc.read_records(index, archive_dir))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 10 nearest neighbours of each ``vec_id`` divisible by 100."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % 100 == 0)
    ).neighbours
