"""End-to-end pipeline tests on a synthetic corpus with known cases for each stage."""

from random import Random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    random_words,
    random_text,
    table,
)

FOOTER = "Subscribe to our letter for more of these fine stories every week"
BENCHMARK_QUESTION = random_text(Random(-1), 15)
JUNK = range(200, 260)
NEAR_COPIES = range(300, 310)
LEAKY = 401
ONLY_LEAK = 402


def write_input_tables(spark, data_dir, rows, labels):
    docs_df = create_documents_df(
        spark, rows, "source", "score", "predicted", "n_removed", "dropped_lines"
    )
    metadata_columns = {
        "lang": F.lit(None).cast("string"),
        "n_chars": F.length("text").cast("long"),
    }
    tables = {
        "documents": docs_df.withColumns(metadata_columns),
        "labels": table(spark, labels, "doc_id long, quality int"),
        "benchmark": table(
            spark, [(1, BENCHMARK_QUESTION)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


@pytest.fixture(scope="module")
def corpus():
    rng = Random(0)
    texts = {n: random_text(rng, 80) + f"\n{FOOTER}" * (n >= 50) for n in range(60)}
    texts |= {n: "!! ".join(random_words(rng, 50)).upper() for n in JUNK}
    texts |= {n: f"{texts[0]}\n{random_text(rng, 2)}" for n in NEAR_COPIES}
    return texts | {
        LEAKY: f"all that is before {BENCHMARK_QUESTION} and after",
        ONLY_LEAK: BENCHMARK_QUESTION,
    }


@pytest.fixture(scope="module")
def results(spark, corpus, tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("corpus")
    labels = [(n, int(n not in JUNK)) for n in corpus]
    data_dir = write_input_tables(
        spark, tmp_dir, [*corpus.items(), *EDGE_CASE_ROWS], labels
    )
    corpus_pipeline.run(spark, data_dir, f"{data_dir}/out")
    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    return {name: spark.read.parquet(f"{data_dir}/out/{name}") for name in stage_names}


def test_each_stage_removes_only_expected_content(corpus, results):
    def collect_texts(stage):
        rows = results[stage].filter("doc_id < 9000").collect()
        assert results[stage].columns == list(corpus_pipeline.DOCUMENT_COLUMNS)
        assert all(row.n_chars == len(row.text) for row in rows)
        return {row.doc_id: row.text for row in rows}

    expected = {n: text for n, text in corpus.items() if n not in JUNK}
    assert collect_texts("quality") == expected
    expected |= {n: corpus[n].removesuffix(f"\n{FOOTER}") for n in range(51, 60)}
    assert collect_texts("line_dedup") == expected
    expected = {n: text for n, text in expected.items() if n not in NEAR_COPIES}
    assert collect_texts("near_dedup") == expected
    del expected[ONLY_LEAK]
    assert collect_texts("decontamination") == expected | {
        LEAKY: "all that is before  and after"
    }


def test_remaining_documents_are_packed_exactly_once(results):
    first_pieces_df = results["packing"].filter("start = 0").select("doc_id")
    assert_rows_equal(
        first_pieces_df, results["decontamination"].select("doc_id").collect()
    )
    assert first_pieces_df.filter("doc_id = 9100").count() == 1


@pytest.mark.parametrize("stage", ["line_dedup", "near_dedup", "decontamination"])
def test_cleaning_stages_preserve_null_and_empty_texts(spark, tmp_path, stage):
    rows = [(1, None), (2, None), (3, ""), (None, " ")]
    data_dir = write_input_tables(spark, tmp_path, rows, [])
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    result_df = dict(corpus_pipeline.STAGES)[stage](spark, docs_df, data_dir)
    assert_rows_equal(result_df.select("doc_id", "text"), rows)


def test_deduplicates_shared_passages_below_near_duplicate_threshold(spark, tmp_path):
    rng, rows, expected = Random(0), [], []
    for n in range(0, 15, 3):
        passage = random_text(rng, 140)
        first_suffix = random_text(rng, 25)
        second_suffix = random_text(rng, 25)
        original = f"{passage}\n{first_suffix}"
        rows += [
            (n, original),
            (n + 1, f"{passage}\n{second_suffix}"),
            (n + 2, f"{original} too"),
        ]
        expected += [
            (n, original, len(original)),
            (n + 1, second_suffix, len(second_suffix)),
        ]
    data_dir = write_input_tables(spark, tmp_path, rows, [])
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for stage in ("line_dedup", "near_dedup"):
        docs_df = dict(corpus_pipeline.STAGES)[stage](spark, docs_df, data_dir)
    assert_rows_equal(docs_df.select("doc_id", "text", "n_chars"), expected)


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    assert_rows_equal(
        corpus_pipeline.run(spark, write_input_tables(spark, tmp_path, [], [])), []
    )
