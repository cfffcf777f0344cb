"""Detect license notices in documents using only built-in Spark SQL functions.

Key phrases are matched word for word. Full notices are matched with an exact set-similarity join:
a text block matches a template if it contains enough of the template's distinct words, which
tolerates differences in line breaks, names and years, as well as minor rewording.
"""

import json
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.workspace import persistent_lookup
from tarmac.sources.scratch import materialize

# Phrases that identify a license anywhere in a document, mapped to their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Pairs of license label and standard notice text.
TEMPLATES = (
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    (
        "apache-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the"
        " License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    (
        "cc-by",
        "This work is licensed under a Creative Commons Attribution International License",
    ),
    ("cc-by-nc", "Licensed under CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-sa", "Licensed under CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc0", "CC0 1.0 Universal Public Domain Dedication"),
    ("gpl", "This work is licensed under the GNU General Public License"),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms"
        " of the GNU General Public License as published by the Free Software Foundation",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ),
    ("lgpl", "GNU Lesser General Public License"),
    ("mit", "Released under the MIT License"),
    ("mit", "Licensed under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files, to deal in the Software without restriction",
    ),
    (
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

# Matches a blank line or a newline after a sentence end. A wrapped sentence stays in one block.
BLOCK_BREAK = r"\n(?:(?<=[.!?]\r?\n)|[ \t\r]*\n)"

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_TEMPLATES_SCHEMA = (
    "array<struct<template: int, label: string, needed: int, wanted: array<string>>>"
)


def _tokenize(phrase: str) -> list[str]:
    return re.findall(_WORD_PATTERN, phrase.lower())


def _string_array_literal(values: Iterable[str]) -> Column:
    return F.array_remove(F.split(F.lit(" ".join(values)), " "), "")


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, binding it to a lambda variable so it is evaluated only once."""
    return F.transform(F.array(value), func)[0]


def _find_phrase_positions(
    words: Column, present_tokens: Column, phrase: list[str]
) -> Column:
    """Return the zero-based word positions at which the phrase starts."""

    def matches_at(position: Column) -> Column:
        return reduce(
            and_, (F.get(words, position + i) == word for i, word in enumerate(phrase))
        )

    has_all_tokens = reduce(
        and_, (F.array_contains(present_tokens, word) for word in phrase)
    )
    starts = F.filter(F.sequence(F.lit(0), F.size(words) - 1), matches_at)
    return F.when(has_all_tokens, starts).otherwise(F.array())


def _scan_texts(
    docs_df: DataFrame, phrases: list[list[str]], vocabulary: set[str]
) -> DataFrame:
    """Scan the texts in a single pass. Each result has a ``row`` id, ``n_words``, ``places`` (the
    positions of each phrase) and ``blocks`` (the distinct vocabulary tokens in each block).
    """

    def summarize_blocks(blocks: Column) -> Column:
        def filter_to_vocabulary(words: Column) -> Column:
            return F.array_distinct(F.filter(words, lambda word: word.isin(vocabulary)))

        def build_summary(doc: Column) -> Column:
            positions = [
                _find_phrase_positions(doc.words, F.flatten(doc.sets), phrase)
                for phrase in phrases
            ]
            return F.struct(
                F.size(doc.words).alias("n_words"),
                F.array(*positions).cast("array<array<int>>").alias("places"),
                doc.sets.alias("blocks"),
            )

        words = F.flatten(blocks).alias("words")
        token_sets = F.transform(blocks, filter_to_vocabulary).alias("sets")
        return _evaluate_once(F.struct(words, token_sets), build_summary)

    block_texts = F.split(F.lower(F.coalesce("text", F.lit(""))), BLOCK_BREAK)
    blocks = F.transform(
        block_texts, lambda text: F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)
    )
    scanned_df = docs_df.select(
        "doc_id", F.inline(F.array(_evaluate_once(blocks, summarize_blocks)))
    )
    return materialize(scanned_df.withColumn("row", F.monotonically_increasing_id()))


def _join_templates(
    scanned_df: DataFrame, templates: Sequence[tuple[str, str]], min_percent: int
) -> DataFrame:
    blocks_df = scanned_df.select(
        "row", "doc_id", F.posexplode("blocks").alias("block_no", "tokens")
    )
    token_counts = dict(
        blocks_df.select(F.explode("tokens")).groupBy("col").count().collect()
    )
    token_sets = [set(_tokenize(text)) for _, text in templates]
    token_order = sorted(
        set().union(*token_sets), key=lambda token: (token_counts.get(token, 0), token)
    )

    entries, prefix_tokens = [], set()
    for template_id, ((label, _), tokens) in enumerate(zip(templates, token_sets)):
        sorted_tokens = [token for token in token_order if token in tokens]
        min_overlap = max(1, -(-min_percent * len(sorted_tokens) // 100))
        entries.append(
            {
                "template": template_id,
                "label": label,
                "needed": min_overlap,
                "wanted": sorted_tokens,
            }
        )
        prefix_tokens.update(sorted_tokens[: len(sorted_tokens) - min_overlap + 1])
    global_min_overlap = min((entry["needed"] for entry in entries), default=1)

    # Prefix filter: a matching block and template must share a token in their rarest-first prefixes.
    template_rows = F.inline(F.from_json(F.lit(json.dumps(entries)), _TEMPLATES_SCHEMA))
    prefix = F.posexplode(F.slice("wanted", 1, F.size("wanted") - F.col("needed") + 1))
    index_df = (
        scanned_df.sparkSession.range(1)
        .select(template_rows)
        .select("*", prefix.alias("place", "token"))
    )
    candidates_df = blocks_df.filter(
        F.exists("tokens", lambda token: token.isin(prefix_tokens))
    )
    ordered_df = candidates_df.withColumn(
        "tokens", F.array_intersect(_string_array_literal(token_order), "tokens")
    )
    block_size = F.size("tokens")
    min_overlap = F.col("needed")
    block_prefix = F.slice(
        "tokens", 1, F.greatest(block_size - global_min_overlap + 1, F.lit(0))
    )
    probes_df = ordered_df.select(
        "*", F.posexplode(block_prefix).alias("position", "token")
    )
    pairs_df = probes_df.join(F.broadcast(index_df), "token")

    max_overlap = F.least(
        block_size - F.col("position"), F.size("wanted") - F.col("place")
    )
    length_filter = block_size >= min_overlap
    positional_filter = max_overlap >= min_overlap
    shared_tokens = F.array_intersect("wanted", "tokens")
    # A pair can join on several tokens; deduplicate by keeping only the rarest shared one.
    is_match = (F.size(shared_tokens) >= min_overlap) & (
        F.get(shared_tokens, 0) == F.col("token")
    )
    containment = (F.size(shared_tokens) / F.size("wanted")).alias("containment")
    matches_df = pairs_df.filter(length_filter & positional_filter & is_match)
    return matches_df.select(
        "row", "doc_id", "block_no", "template", "label", containment
    )


def _distinct_tokens(texts: Iterable[str]) -> set[str]:
    return {token for text in texts for token in _tokenize(text)}


def match_templates(
    docs_df: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_percent: int = 90,
) -> DataFrame:
    """Match blocks to templates when they contain at least ``min_percent`` of the distinct words.

    Returns ``doc_id``, ``block_no``, ``template`` (its index), ``label`` and ``containment`` for
    every matching pair. Rows are matched independently, and a template with no words never matches.
    The templates are held in memory, and their prefix index is broadcast.
    """
    scanned_df = _scan_texts(
        docs_df, [], _distinct_tokens(text for _, text in templates)
    )
    return _join_templates(scanned_df, templates, min_percent).drop("row")


def _format_labels(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")


def scan_licenses(
    docs_df: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_percent: int = 90,
) -> DataFrame:
    """Detect licenses in each row's full ``text``, tokenized into lowercase alphanumeric words.

    Returns ``doc_id``, ``n_words``, ``n_base`` (the number of phrase matches), ``first_word`` and
    ``last_word`` (the first and last phrase match positions), ``base_labels`` (phrase labels),
    ``labels`` (phrase and template labels) and ``score`` (1 if a phrase matches, otherwise the
    highest containment among matching templates, or 0 if nothing matches).

    Null text is treated as empty: no words, no matches and "" for labels. Each row is scored
    independently, even if ids are null or duplicated. Other columns are ignored.
    """
    valid_phrases = {
        phrase: label for phrase, label in phrases.items() if _tokenize(phrase)
    }
    vocabulary = _distinct_tokens([*valid_phrases, *(text for _, text in templates)])
    scanned_df = _scan_texts(docs_df, list(map(_tokenize, valid_phrases)), vocabulary)
    matches_by_row = _join_templates(scanned_df, templates, min_percent).groupBy("row")
    matches_df = matches_by_row.agg(
        F.collect_set("label").alias("matched"), F.max("containment").alias("best")
    )

    phrase_labels = F.array(*map(F.lit, valid_phrases.values())).cast("array<string>")
    base_labels = F.zip_with(
        phrase_labels,
        "places",
        lambda label, positions: F.when(F.size(positions) > 0, label),
    )
    positions = F.flatten("places").cast("array<long>")
    return scanned_df.join(persistent_lookup(matches_df), "row", "left").select(
        "doc_id",
        F.col("n_words").cast("long"),
        F.size(positions).cast("long").alias("n_base"),
        F.array_min(positions).alias("first_word"),
        F.array_max(positions).alias("last_word"),
        _format_labels(base_labels).alias("base_labels"),
        _format_labels(F.concat(base_labels, F.coalesce("matched", F.array()))).alias(
            "labels"
        ),
        F.when(F.size(positions) > 0, 1.0)
        .otherwise(F.coalesce("best", F.lit(0.0)))
        .alias("score"),
    )
