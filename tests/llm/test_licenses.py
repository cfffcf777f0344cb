"""Test license scanning and check the block-template similarity join against brute force."""

from random import Random

import pytest

from tarmac.llm.licenses import match_templates, scan_licenses
from tests.comparing import assert_rows_equal
from tests.llm.corpora import create_documents_df, random_text


@pytest.mark.parametrize("percent", [40, 75, 100])
def test_candidate_filters_preserve_all_matches(spark, percent):
    rng = Random(percent)
    tokens = [f"t{n}" for n in range(25)]

    def sample_tokens(max_tokens):
        return rng.choices(
            tokens, [1 / n for n in range(1, 26)], k=rng.randint(1, max_tokens)
        )

    templates = [sample_tokens(12) for _ in range(15)] + [[]]
    documents = [[sample_tokens(30) for _ in range(3)] for _ in range(40)]
    expected = [
        (
            doc_id,
            block_no,
            template_id,
            f"L{template_id}",
            len({*block} & {*template}) / len({*template}),
        )
        for doc_id, blocks in enumerate(documents)
        for block_no, block in enumerate(blocks)
        for template_id, template in enumerate(templates)
        if template and 100 * len({*block} & {*template}) >= percent * len({*template})
    ]
    docs_df = create_documents_df(
        spark, enumerate("\n\n".join(map(" ".join, blocks)) for blocks in documents)
    )
    labelled_templates = [
        (f"L{template_id}", " ".join(template))
        for template_id, template in enumerate(templates)
    ]
    assert_rows_equal(match_templates(docs_df, labelled_templates, percent), expected)


def test_detects_phrases_and_notices_and_handles_edge_cases(spark):
    # The notices are synthetic; this one is line-wrapped and omits "modification".
    wrapped_notice = """# Redistribution and use in source and binary forms, with or without
        # changes, are permitted provided that the following conditions are met:"""
    no_match = (0, None, None, "", "", 0)
    cases = [
        (
            1,
            "CC-BY. x All\nRIGHTS.\n\nreserved cc by",
            (8, 3, 0, 6, *["cc-by,reserved"] * 2, 1),
        ),
        (2, "Licensed under CC BY-NC 4.0.", (7, 1, 2, 2, "cc-by", "cc-by,cc-by-nc", 1)),
        (3, wrapped_notice, (21, 0, None, None, "", "bsd", 18 / 19)),
        (4, "acc by, cc bye, ccé by, public general license", (9, *no_match)),
        (5, "Released under the moon.\nMIT has a license.", (8, *no_match)),
        (5, "Released under the MIT License.", (5, 0, None, None, "", "mit", 1)),
        *[(6, "general public license", (3, 1, 0, 0, "gpl", "gpl", 1))] * 2,
        (
            7,
            random_text(Random(0), 50_000) + " cc by",
            (50_002, 1, 50_000, 50_000, *["cc-by"] * 2, 1),
        ),
        (8, "", (0, *no_match)),
        (None, None, (0, *no_match)),
    ]
    docs_df = create_documents_df(
        spark, [case[:2] for case in cases], "row", "labels", "blocks"
    )
    assert_rows_equal(
        scan_licenses(docs_df), [(doc_id, *expected) for doc_id, _, expected in cases]
    )


def test_handles_empty_corpus_or_empty_patterns(spark):
    assert_rows_equal(scan_licenses(create_documents_df(spark, [])), [])
    result_df = scan_licenses(
        create_documents_df(spark, [(1, "cc by")]), phrases={}, templates=[]
    )
    assert_rows_equal(result_df, [(1, 2, 0, None, None, "", "", 0)])
