"""Tests for the corpus queries on the sample tables, against SQL or Python reference results."""

import html
import re
import zlib

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from tarmac.llm import queries
from tarmac.llm.tokens import read_tokenizer
from tests.comparing import assert_rows_equal, to_tuples, run_sql
from tests.llm.test_neighbours import compute_recall


def sample(sample_dir, table_name):
    return pd.read_parquet(f"{sample_dir}/{table_name}.parquet")


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.near_duplicate_classes, queries.NEAR_DUPLICATE_CLASSES_SQL),
        (queries.benchmark_overlap, queries.BENCHMARK_OVERLAP_SQL),
        (queries.license_labels, queries.LICENSE_PHRASES_SQL),
        (queries.archived_payloads, queries.ARCHIVED_PAYLOADS_SQL),
    ],
    ids=[
        "near duplicates",
        "benchmark overlap",
        "license phrases",
        "archived payloads",
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    expected = run_sql(statement, sample_dir)
    result_df = query(spark, sample_dir).select(*expected.column_names)
    assert result_df.limit(0).toArrow().schema.types == expected.schema.types
    assert_rows_equal(result_df, to_tuples(expected))


def test_low_quality_text_has_higher_perplexity(spark, sample_dir):
    scores = queries.pseudo_likelihood_scores(spark, sample_dir).toPandas()
    median_perplexity = (
        scores.merge(sample(sample_dir, "labels"))
        .groupby("quality")
        .perplexity.median()
    )
    assert (
        len(scores) == len(sample(sample_dir, "documents"))
        and median_perplexity[0] > median_perplexity[1]
    )


def test_predicts_held_out_labels(spark, sample_dir):
    scores = queries.quality_scores(spark, sample_dir).toPandas()
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in scores.doc_id
    ]
    held_out = scores[scores.held_out].merge(sample(sample_dir, "labels"))
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() >= 0.95


def test_main_text_matches_article_element(spark, sample_dir):
    expected = []
    for page in sample(sample_dir, "pages").itertuples():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = [
            html.unescape(re.sub("<.*?>", "", part)) for part in article.split("<p>")
        ]
        text = "\n\n".join(" ".join(block.split()) for block in blocks if block.strip())
        expected.append((page.page_id, page.url, text, len(text)))
    assert_rows_equal(queries.main_texts(spark, sample_dir), expected)


def test_packed_piece_checksums_match_token_ids(spark, sample_dir):
    docs = sample(sample_dir, "documents")
    encodings = Tokenizer.from_str(read_tokenizer()).encode_batch(
        list(docs.text), False, False
    )
    token_ids = {
        doc_id: np.array([*encoding.ids, 0], "<u4")
        for doc_id, encoding in zip(docs.doc_id, encodings)
    }
    pieces = queries.packed_pieces(spark, sample_dir).toPandas()
    for piece in pieces.itertuples():
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )
    assert pieces.groupby("doc_id").length.sum().to_dict() == {
        doc_id: len(token_ids[doc_id]) for doc_id in token_ids
    }
    assert pieces.length.sum() > 0.99 * 1024 * pieces.sequence_id.nunique()


def test_most_common_line_remains_in_one_distinct_text(spark, sample_dir):
    def count_texts_per_line(texts):
        return texts.drop_duplicates().str.split("\n").map(set).explode().value_counts()

    most_common_line = count_texts_per_line(sample(sample_dir, "documents").text).index[
        0
    ]
    assert (
        count_texts_per_line(
            queries.without_recurring_lines(spark, sample_dir).toPandas().text
        )[most_common_line]
        == 1
    )


def test_nearest_neighbour_recall_is_at_least_90_percent(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    vectors = np.stack(
        sample(data_dir, "embeddings").sort_values("vec_id").embedding
    ).astype(float)
    neighbours = to_tuples(queries.nearest_embeddings(spark, data_dir))
    assert compute_recall(neighbours, vectors, range(0, len(vectors), 100)) >= 0.9
