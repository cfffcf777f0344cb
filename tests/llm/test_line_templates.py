"""Test recurring line templates on synthetic pages and against a reference implementation."""

import re
from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pytest

from tarmac.llm.line_templates import (
    Settings,
    drop_recurring_lines,
    find_recurring_templates,
)
from tests.comparing import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, random_text


def extract_fields(line):
    tokens = [
        "0" if re.search("[0-9]", token) else token for token in line.lower().split()
    ]
    group_key = (len(tokens), *tokens[:2])
    tail = tokens[2:]
    positions = range(len(tail) or len(tokens[:1]))
    return [(group_key, pos, tuple(tail[pos : pos + 1])) for pos in positions]


def iter_passages(lines, templates):
    nonblank_indices = [i for i, line in enumerate(lines) if line.split()]
    for start, end in combinations(range(len(nonblank_indices) + 1), 2):
        passage = tuple(templates[i] for i in nonblank_indices[start:end])
        if all(passage):
            yield passage, nonblank_indices[start:end]


def remove_boilerplate_reference(rows, settings):
    parsed_docs = [
        [extract_fields(line) for line in text.split("\n")] for _, text in rows
    ]
    field_counts = Counter(
        field for lines in parsed_docs for fields in lines for field in fields
    )

    def count_tokens(fields):
        (_, *prefix), *_ = fields[0]
        return len(prefix) + sum(len(tokens) for *_, tokens in fields)

    def infer_template(fields):
        for support in sorted(
            {field_counts[field] for field in fields} - {1}, reverse=True
        ):
            frequent_fields = [
                field for field in fields if field_counts[field] >= support
            ]
            if count_tokens(frequent_fields) >= settings.similarity * count_tokens(
                fields
            ):
                return tuple(
                    field
                    for field in fields
                    if field_counts[field] >= max(2, support / 2)
                )
        return ()

    templates = [list(map(infer_template, lines)) for lines in parsed_docs]
    rows_by_passage = defaultdict(list)
    runs = [
        list(iter_passages(text.split("\n"), doc_templates))
        for (_, text), doc_templates in zip(rows, templates)
    ]
    for row, doc_runs in zip(rows, runs):
        for passage, _ in doc_runs:
            rows_by_passage[passage].append(row)

    def should_drop(passage, text):
        n_distinct_texts = len({text for _, text in rows_by_passage[passage]})
        is_common = (n_distinct_texts - 1) * sum(
            map(count_tokens, passage)
        ) >= settings.min_repeated_tokens
        return (
            n_distinct_texts >= settings.min_documents
            and is_common
            and text != min(rows_by_passage[passage])[1]
        )

    for (doc_id, text), doc_templates, doc_runs in zip(rows, templates, runs):
        dropped_indices = sorted(
            {i for passage, run in doc_runs if should_drop(passage, text) for i in run}
        )
        retained_lines = [
            line for i, line in enumerate(text.split("\n")) if i not in dropped_indices
        ]
        yield doc_id, "\n".join(retained_lines), len(doc_templates), dropped_indices


@pytest.mark.parametrize("block_tokens", [100, 100_000])
def test_dropped_lines_match_reference_implementation(spark, configure, block_tokens):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = Random(0)
    settings = Settings(
        min_documents=3, min_repeated_tokens=20, block_tokens=block_tokens
    )

    def generate_line():
        tokens = rng.choices(["a", "A", "b", "c", "7", "x9"], [8, 8, 2, 1, 1, 1], k=12)
        return " ".join(tokens[: rng.choice([0, 2, 3, 5, 6, 12])])

    rows = [
        (n, "\n".join(generate_line() for _ in range(rng.randint(1, 6))))
        for n in range(150)
    ]
    rows += [(200, rows[0][1]), rows[1]]
    expected = list(remove_boilerplate_reference(rows, settings))
    assert 20 < sum(bool(dropped_indices) for *_, dropped_indices in expected) < 140
    assert_rows_equal(
        drop_recurring_lines(create_documents_df(spark, rows), settings), expected
    )


def test_masks_variable_fields_and_preserves_content(spark):
    rng, rows, expected = Random(0), [], []
    for n in range(30):
        content = [
            f"Posted by {random_text(rng, 6)}",
            "",
            "Summary",
            f"  {random_text(rng, 40)} \r",
        ]
        byline = (
            f"Posted by {random_text(rng, 1)} in {random_text(rng, 1)} on {n + 1} May"
        )
        rows.append((n, "\n".join([byline, *content, f"Page {n} of 30"])))
        expected.append((n, "\n".join(content), 6, [0, 5]))
    cleaned_df = drop_recurring_lines(
        create_documents_df(spark, rows), Settings(keep_first=False)
    )
    assert_rows_equal(cleaned_df, expected)
    assert_rows_equal(
        find_recurring_templates(create_documents_df(spark, rows)),
        [
            ("posted by <*> in <*> on <number> may", 30),
            ("page <number> of <number>", 30),
        ],
    )


def test_keeps_passage_in_first_document_and_preserves_edge_case_rows(spark):
    passage = random_text(Random(0), 60)
    rows = [
        (None, passage),
        (2, f"two\n{passage}"),
        *[(1, f"{passage}\n{passage}")] * 2,
    ]
    unchanged_rows = [
        *EDGE_CASE_ROWS,
        *rows[2:],
        *((n, random_text(Random(1), 70)) for n in range(10, 20)),
    ]
    docs_df = create_documents_df(
        spark, rows[:2] + unchanged_rows, "lines", "n_lines", "text_key"
    )
    cleaned_df = drop_recurring_lines(docs_df).select(
        "doc_id", "text", "lines", "dropped_lines"
    )
    expected = [(None, "", "extra", [0]), (2, "two", "extra", [1])]
    assert_rows_equal(
        cleaned_df, [*expected, *((*row, "extra", []) for row in unchanged_rows)]
    )


def test_drops_repeated_short_lines_when_contiguous_but_not_when_scattered(spark):
    rng = Random(0)
    contiguous, scattered = (
        [random_text(rng, n) for n in (3, 44, 15, 13, 26, 4)] for _ in range(2)
    )
    texts = [contiguous, [random_text(rng, 9), *contiguous[:2], "", *contiguous[2:]]]
    texts += [
        scattered,
        [part for line in scattered for part in (line, random_text(rng, 9))],
    ]
    cleaned_df = drop_recurring_lines(
        create_documents_df(spark, enumerate(map("\n".join, texts)))
    )
    expected = [(0, []), (1, [1, 2, 4, 5, 6, 7]), (2, []), (3, [])]
    assert_rows_equal(cleaned_df.select("doc_id", "dropped_lines"), expected)


def test_drops_one_and_two_token_lines_when_frequent(spark):
    rng, rows = Random(0), []
    for n in range(51):
        short_lines = [
            "Advertisement",
            "Read more",
            f"Page {n}",
            "Summary" if n < 50 else "Outlook",
        ]
        rows.append(
            (n, "\n".join(f"{line}\n{random_text(rng, 9)}" for line in short_lines))
        )
    docs_df = create_documents_df(spark, rows)
    expected = [(n, [0, 2, 4] if n else []) for n in range(51)]
    assert_rows_equal(
        drop_recurring_lines(docs_df).select("doc_id", "dropped_lines"), expected
    )
    expected_templates = ["advertisement", "read more", "page <number>"]
    assert_rows_equal(
        find_recurring_templates(docs_df),
        [(template, 51) for template in expected_templates],
    )


def test_masks_only_variable_tokens_in_long_lines(spark):
    rng = Random(0)
    template = random_text(rng, 200).lower().split()
    template[3::4] = ["<*>"] * 50
    variants = (
        [random_text(rng, 1) if word == "<*>" else word for word in template]
        for _ in range(9)
    )
    docs_df = create_documents_df(spark, enumerate(map(" ".join, variants)))
    expected = [(n, [0] if n else []) for n in range(9)]
    assert_rows_equal(
        drop_recurring_lines(docs_df).select("doc_id", "dropped_lines"), expected
    )
    assert_rows_equal(find_recurring_templates(docs_df), [(" ".join(template), 9)])


def test_max_resemblance_preserves_near_duplicate_bodies_but_drops_footer(spark):
    rng = Random(0)
    shared_text = random_text(rng, 200)
    footer = random_text(rng, 10)
    bodies = [
        f"{shared_text}\n{random_text(rng, 4)}" if n < 12 else random_text(rng, 99)
        for n in range(36)
    ]
    rows = [(n, f"{body}\n{footer}") for n, body in enumerate(bodies)] + EDGE_CASE_ROWS
    cleaned_df = drop_recurring_lines(
        create_documents_df(spark, rows), Settings(max_resemblance=0.5)
    )
    assert_rows_equal(
        cleaned_df.select("doc_id", "text"),
        [rows[0], *enumerate(bodies[1:], 1), *EDGE_CASE_ROWS],
    )


def test_empty_corpus_returns_no_rows(spark):
    assert_rows_equal(drop_recurring_lines(create_documents_df(spark, [])), [])
