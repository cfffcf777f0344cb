"""Remove boilerplate lines using template mining.

Lines are parsed like log messages, using a fixed-depth parse tree. The first level is the token
count and the next levels are the leading tokens; tokens containing a digit are masked as numbers.
Each (token, position) pair is a field, regardless of line length. Within a leaf, fields that
frequently co-occur form a template's fixed text and the rest are its variables:

    Posted by Ann in Sports on 2 May
    Posted by Bob in Travel on 17 May      ->      posted by <*> in <*> on <number> may

Templates are derived from field frequencies rather than by processing a leaf sequentially in a
single task, so they are independent of row order and there is no limit on leaf size.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm import tasks
from tarmac.llm.minhash import compute_signatures
from tarmac.llm.words import (
    NON_SPACE,
    Words,
    expand_runs,
    hash64,
    lengths_to_offsets,
    run_sums,
)
from tarmac.llm.workspace import Workspace, persistent_lookup

_ROW_KEY = ["doc_id", "text_key", "text_sketch"]
# ``position`` is the line's index among the non-blank lines of its text.
_LINE_FIELDS = {
    **dict.fromkeys(_ROW_KEY, pa.int64()),
    "line_no": pa.int32(),
    "position": pa.int32(),
}
_LINES_SCHEMA = pa.schema(
    {**_LINE_FIELDS, "leaf": pa.int64(), "fields": pa.list_(pa.int64())}
)
_COUNTS_SCHEMA = pa.schema({"block": pa.int64(), "field": pa.int64(), "n": pa.int64()})
_TEMPLATES_SCHEMA = pa.schema(
    {
        **_LINE_FIELDS,
        "template": pa.int64(),
        "fixed_tokens": pa.int64(),
        "variable_places": pa.list_(pa.int32()),
    }
)
_PASSAGES_SCHEMA = pa.schema(
    {
        **dict.fromkeys(_ROW_KEY, pa.int64()),
        "passage": pa.int64(),
        "fixed_tokens": pa.int64(),
        "line_nos": pa.list_(pa.int32()),
    }
)
_SKETCH_BITS, _SHINGLE_WORDS = 64, 5
_SLICE_LINES = 2048


@dataclass(frozen=True)
class Settings:
    """Line parsing options and thresholds for recurring templates.

    At least a ``similarity`` fraction of a template's tokens must be fixed, including at least one
    beyond the ``leading_tokens``; shorter lines are their own template. A template is recurring if
    it appears in ``min_documents`` distinct texts and its repeats total ``min_repeated_tokens``
    fixed tokens, so a long passage needs only two texts while a short phrase must be common. The
    same thresholds apply to any sequence of templates on consecutive non-blank lines, so a passage
    is detected regardless of how many lines it spans.
    """

    leading_tokens: int = 2
    similarity: float = 0.6
    min_documents: int = 2
    min_repeated_tokens: int = 50
    # Keep each recurring template in the text with the smallest id, so that no content is lost.
    keep_first: bool = True
    # If set, keep a template when the mean similarity of the texts containing it exceeds this value.
    # Such texts are near-duplicates, which are better dropped whole than stripped of shared lines.
    max_resemblance: float | None = None
    # Leaves with more tokens than this are counted across multiple tasks. Does not affect results.
    block_tokens: int = 1 << 16


def _compute_text_sketches(
    words: Words, tokens: np.ndarray, settings: Settings
) -> np.ndarray:
    """Return a sketch of 64 one-bit MinHashes per text, or zeros if ``max_resemblance`` is unset."""
    sketches = np.zeros(len(words.counts), np.int64)
    if settings.max_resemblance is not None:
        shingles, text_indices = words.ngrams(tokens, _SHINGLE_WORDS)
        non_empty = np.flatnonzero(words.counts)
        signatures = compute_signatures(
            shingles, np.searchsorted(text_indices, non_empty), _SKETCH_BITS
        )
        sketches[non_empty] = np.packbits(signatures & 1).view(np.int64)
    return sketches


def _mean_jaccard_similarity() -> Column:
    """Estimate a group's mean pairwise Jaccard similarity from bit counts, avoiding a self-join.

    Two sketches agree on a bit with probability (1 + similarity) / 2.
    """
    n = F.count("*").cast("double")
    bit_counts = [
        F.sum(F.bit_get("text_sketch", F.lit(bit))) for bit in range(_SKETCH_BITS)
    ]
    sum_squares = F.aggregate(
        F.array(*bit_counts), F.lit(0.0), lambda acc, k: acc + (2 * k - n) ** 2
    )
    return F.try_divide(sum_squares / _SKETCH_BITS - n, n * (n - 1))


def _parse_lines(settings: Settings, batches: tasks.Batches) -> Iterator[tasks.Columns]:
    """Parse each non-blank line into fields, each a hash of its leaf, token and token position."""
    for batch in tasks.slice_batches(batches, "text"):
        words = Words(batch["text"].to_pylist())
        tokens = words.hashes()
        sketches = _compute_text_sketches(words, tokens, settings)
        digit_offsets = np.flatnonzero(words.data - ord("0") < 10)
        tokens[np.searchsorted(words.starts, digit_offsets, "right") - 1] = 0

        # ``Words`` inserts a newline before every text and after the last one.
        newlines = np.flatnonzero(words.data == ord("\n"))
        offsets = np.searchsorted(words.starts, newlines)
        positional_hashes = hash64(tokens, expand_runs(np.diff(offsets))[1])
        line_indices = np.flatnonzero(np.diff(offsets))
        text_indices = words.owners[offsets[line_indices]]
        line_numbers = (
            line_indices
            - np.searchsorted(newlines, words.text_starts - 1)[text_indices]
        )

        starts = offsets[line_indices]
        lengths = np.diff(offsets)[line_indices]
        prefix_ends = starts + np.minimum(lengths, settings.leading_tokens)
        leaves = hash64(run_sums(positional_hashes, starts, prefix_ends), lengths)
        fields = hash64(np.repeat(leaves, lengths) + positional_hashes).view(np.int64)
        yield (
            batch["doc_id"].take(text_indices),
            batch["text_key"].take(text_indices),
            sketches[text_indices],
            line_numbers,
            np.arange(len(line_indices)) - np.searchsorted(text_indices, text_indices),
            leaves.view(np.int64),
            pa.ListArray.from_arrays(lengths_to_offsets(lengths), fields),
        )


def _extract_templates(
    lines: pa.RecordBatch, field_counts: np.ndarray, settings: Settings
) -> tasks.Columns:
    """Return the lines that match a template, given ``field_counts`` for their flattened fields.

    A line's support is the highest frequency reached by the required number of its fields. Fields
    at least half that frequent are fixed, so a variable stays variable even if some values repeat.
    """
    lengths = lines["fields"].value_lengths().to_numpy()
    (line_indices, token_positions), offsets = expand_runs(lengths), lengths_to_offsets(
        lengths
    )
    min_fixed = np.maximum(
        np.ceil(settings.similarity * lengths), settings.leading_tokens + 1
    )
    sorted_counts = field_counts[np.lexsort((field_counts, line_indices))]
    support = sorted_counts[
        offsets[1:] - np.minimum(min_fixed.astype(np.int64), lengths)
    ]
    is_fixed = field_counts >= np.maximum(support / 2, 2)[line_indices]
    fixed_hashes = lines["fields"].flatten().to_numpy().view(np.uint64) * is_fixed
    variable_counts = np.bincount(line_indices[~is_fixed], minlength=len(lengths))
    matched = np.flatnonzero(support > 1)
    return (
        *(lines[name].take(matched) for name in _LINE_FIELDS),
        run_sums(fixed_hashes, offsets[matched], offsets[matched + 1]).view(np.int64),
        (lengths - variable_counts)[matched],
        pa.ListArray.from_arrays(
            lengths_to_offsets(variable_counts), token_positions[~is_fixed]
        ).take(matched),
    )


def _extract_small_leaf_templates(
    settings: Settings, batches: tasks.Batches
) -> Iterator[tasks.Columns]:
    """Extract templates from one partition, which must hold complete leaves and be sorted by leaf."""

    def count_and_extract(lines: pa.RecordBatch) -> tasks.Columns:
        field_codes = lines["fields"].flatten().dictionary_encode().indices.to_numpy()
        return _extract_templates(
            lines, np.bincount(field_codes)[field_codes], settings
        )

    pending = []
    for batch in filter(len, batches):
        lines = pa.concat_batches([*pending, batch])
        leaves = lines["leaf"].to_numpy()
        last_leaf_start = np.searchsorted(leaves, leaves[-1])
        pending = [lines.slice(last_leaf_start)]
        if last_leaf_start:
            yield count_and_extract(lines.slice(0, last_leaf_start))
    yield from map(count_and_extract, pending)


def _extract_large_leaf_templates(
    lines: DataFrame, settings: Settings, workspace: Workspace
) -> DataFrame:
    """Extract templates from large leaves by salting each leaf into ``blocks`` blocks.

    Fields are counted per block, and the global totals are sent back to each block as an extra row.
    """

    def count_fields(block: pa.RecordBatch) -> Iterator[tasks.Columns]:
        fields, counts = np.unique(
            block["fields"].flatten().to_numpy(), return_counts=True
        )
        yield np.full(len(fields), block["block"][0].as_py()), fields, counts

    def extract_block_templates(block: pa.RecordBatch) -> Iterator[tasks.Columns]:
        block_lines = block.filter(block["shared"].is_null())
        totals = block["shared"].flatten()
        indices = pc.index_in(block_lines["fields"].flatten(), totals.field("field"))
        yield _extract_templates(
            block_lines,
            totals.field("n").take(indices).fill_null(1).to_numpy(),
            settings,
        )

    salt = F.pmod(F.xxhash64(F.monotonically_increasing_id()), "blocks")
    salted = workspace.store(
        lines.select(*_LINE_FIELDS, "fields", F.xxhash64("leaf", salt).alias("block"))
    )
    counts = tasks.map_groups(
        salted.select("block", "fields"), ["block"], count_fields, _COUNTS_SCHEMA
    )
    counts = workspace.store(counts)
    field_totals = (
        counts.groupBy("field").agg(F.sum("n").alias("n")).filter(F.col("n") > 1)
    )
    repeated_fields = counts.drop("n").join(workspace.lookup(field_totals), "field")
    totals_by_block = repeated_fields.groupBy("block").agg(
        F.collect_list(F.struct("field", "n")).alias("shared")
    )
    rows = salted.unionByName(totals_by_block, allowMissingColumns=True)
    return tasks.map_groups(rows, ["block"], extract_block_templates, _TEMPLATES_SCHEMA)


def _assign_templates(
    docs: DataFrame, settings: Settings, workspace: Workspace
) -> DataFrame:
    """Return the lines that match a ``template``, with its ``fixed_tokens`` and ``variable_places``."""
    # The fields are larger than the source texts, so recompute them on each use instead of persisting.
    texts = tasks.select_keyed_texts(docs)
    no_sketch_settings = replace(settings, max_resemblance=None)
    by_leaf = tasks.map_partitions(
        texts, partial(_parse_lines, no_sketch_settings), _LINES_SCHEMA
    ).groupBy("leaf")
    block_counts = by_leaf.agg(
        F.ceil(F.sum(F.size("fields")) / settings.block_tokens).alias("blocks")
    )
    lines = tasks.map_partitions(texts, partial(_parse_lines, settings), _LINES_SCHEMA)
    with Workspace() as parse_workspace:
        large_leaves = parse_workspace.lookup(block_counts.filter(F.col("blocks") > 1))
        small_leaf_lines = (
            lines.join(large_leaves, "leaf", "anti")
            .repartition("leaf")
            .sortWithinPartitions("leaf")
        )
        templated = tasks.map_partitions(
            small_leaf_lines,
            partial(_extract_small_leaf_templates, settings),
            _TEMPLATES_SCHEMA,
        )
        if not large_leaves.isEmpty():
            templated = templated.union(
                _extract_large_leaf_templates(
                    lines.join(large_leaves, "leaf"), settings, parse_workspace
                )
            )
        return workspace.store(templated)


def _slice_line_batches(batches: tasks.Batches) -> tasks.Batches:
    """Split batches at row boundaries to limit the ``lines`` expanded into passages at once."""
    for batch in batches:
        line_offsets = lengths_to_offsets(batch["lines"].value_lengths().to_numpy())[
            :-1
        ]
        slice_starts = np.flatnonzero(
            np.diff(line_offsets // _SLICE_LINES, prepend=-1)
        ).tolist()
        for start, end in zip(slice_starts, [*slice_starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def _extract_passages(
    settings: Settings, batches: tasks.Batches
) -> Iterator[tasks.Columns]:
    """Yield each row's passages: template sequences over one or more consecutive ``lines``.

    A passage is extended in either direction until it reaches ``min_repeated_tokens``. Longer ones
    need not be counted: if one recurs, so do the threshold-sized passages that cover it.
    """
    for batch in _slice_line_batches(batches):
        lines, row_indices = (
            batch["lines"].flatten(),
            expand_runs(batch["lines"].value_lengths().to_numpy())[0],
        )
        positions = lines.field("position").to_numpy()
        line_indices = np.arange(len(lines))
        templates = lines.field("template").to_numpy()
        is_segment_start = (np.diff(row_indices, prepend=-1) != 0) | (
            np.diff(positions, prepend=0) != 1
        )
        segment_ids = np.cumsum(is_segment_start)
        token_offsets = lengths_to_offsets(lines.field("fixed_tokens").to_numpy())
        threshold_ends = np.searchsorted(
            token_offsets, token_offsets + settings.min_repeated_tokens
        )
        max_ends = np.maximum(threshold_ends[:-1], threshold_ends[1:] - 1)
        max_ends = np.clip(
            max_ends,
            line_indices + 1,
            np.searchsorted(segment_ids, segment_ids, "right"),
        )

        starts, extra_lines = expand_runs(max_ends - line_indices)
        passage_indices, relative_positions = expand_runs(extra_lines + 1)
        member_indices = starts[passage_indices] + relative_positions
        offsets = lengths_to_offsets(extra_lines + 1)
        yield (
            *(batch[name].take(row_indices[starts]) for name in _ROW_KEY),
            run_sums(
                hash64(templates[member_indices], relative_positions),
                offsets[:-1],
                offsets[1:],
            ).view(np.int64),
            token_offsets[starts + extra_lines + 1] - token_offsets[starts],
            pa.ListArray.from_arrays(
                offsets, lines.field("line_no").take(member_indices)
            ),
        )


def _find_recurring_lines(
    templated: DataFrame, settings: Settings, workspace: Workspace
) -> DataFrame:
    """Return one row per line and recurring passage containing it, with the passage's ``first_text``."""
    line = F.struct("position", "line_no", "template", "fixed_tokens")
    doc_lines = templated.groupBy(*_ROW_KEY).agg(
        F.sort_array(F.collect_set(line)).alias("lines")
    )
    passages = workspace.store(
        tasks.map_partitions(
            doc_lines, partial(_extract_passages, settings), _PASSAGES_SCHEMA
        )
    )
    recurring = passages.join(
        workspace.lookup(_find_recurring_passages(passages, settings)), "passage"
    )
    return recurring.select(
        "doc_id", "text_key", "first_text", F.explode("line_nos").alias("line_no")
    )


def _find_recurring_passages(passages: DataFrame, settings: Settings) -> DataFrame:
    passage_key = ["passage", "fixed_tokens"]
    passage_texts = passages.groupBy(*passage_key, "text_key", "text_sketch").agg(
        F.min("doc_id").alias("id")
    )
    first_text = F.min(F.struct(F.col("id").isNull(), "id", "text_key"))[
        "text_key"
    ].alias("first_text")
    text_count = F.count("*")
    repeated_tokens = (text_count - 1) * F.col("fixed_tokens")
    is_recurring = (text_count >= settings.min_documents) & (
        repeated_tokens >= settings.min_repeated_tokens
    )
    if settings.max_resemblance is not None:
        is_recurring &= (
            F.zeroifnull(_mean_jaccard_similarity()) <= settings.max_resemblance
        )
    passage_stats = passage_texts.groupBy(*passage_key).agg(
        first_text, is_recurring.alias("recurs")
    )
    return passage_stats.filter("recurs").select("passage", "first_text")


def find_recurring_templates(
    docs: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Return each ``template`` that ``drop_recurring_lines`` would drop, as text, with its ``texts`` count."""
    with Workspace() as workspace:
        example = F.min(F.struct("text_key", "doc_id", "line_no", "variable_places"))
        templated = _assign_templates(docs, settings, workspace)
        recurring = _find_recurring_lines(templated, settings, workspace)
        by_template = templated.join(
            recurring, ["text_key", "line_no"], "semi"
        ).groupBy("template")
        template_stats = by_template.agg(
            example.alias("example"), F.count_distinct("text_key").alias("texts")
        )
        examples = persistent_lookup(template_stats.select("texts", "example.*"))
    texts = docs.select("doc_id", "text")
    line = F.lower(F.split("text", "\n")[F.col("line_no")])
    example_docs = texts.join(examples, tasks.doc_join_condition(texts, examples))
    example_docs = example_docs.withColumn(
        "tokens", F.regexp_extract_all(line, F.lit(f"{NON_SPACE}+"), 0)
    )

    def format_token(token: Column, index: Column) -> Column:
        is_variable = F.array_contains("variable_places", index)
        return (
            F.when(is_variable, "<*>")
            .when(token.rlike("[0-9]"), "<number>")
            .otherwise(token)
        )

    return example_docs.select(
        F.array_join(F.transform("tokens", format_token), " ").alias("template"),
        "texts",
    )


def drop_recurring_lines(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Remove lines matching recurring templates from ``text``, leaving other lines unchanged.

    Adds ``n_lines`` (the original count) and ``dropped_lines`` (zero-based). Rows are kept even if
    all their lines are removed. Identical texts count as one document and get the same result, so
    duplicate texts, duplicate rows and repeats within a text do not make a line recurring. A null
    text stays null and has zero lines. Null ids sort last when choosing the first text.
    """
    with Workspace() as workspace:
        recurring = _find_recurring_lines(
            _assign_templates(docs, settings, workspace), settings, workspace
        )
        if settings.keep_first:
            recurring = recurring.filter(F.col("text_key") != F.col("first_text"))
        by_doc = recurring.groupBy("doc_id", "text_key")
        lines_to_drop = persistent_lookup(
            by_doc.agg(F.sort_array(F.collect_set("line_no")).alias("lines"))
        )
    dropped_line_nos = F.coalesce(lines_to_drop["lines"], F.array())

    def rebuild_text(lines: Column) -> Column:
        retained_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), dropped_line_nos
        )
        return F.array_join(
            F.transform(retained_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    lines = F.split(docs["text"], "\n")
    # Bind the array to a lambda variable so the text is split once, not once per retained line.
    cleaned_text = F.transform(F.array(lines), rebuild_text)[0]
    output_columns = {
        "text": F.when(lines_to_drop["lines"].isNull(), docs["text"]).otherwise(
            cleaned_text
        ),
        "n_lines": F.coalesce(F.array_size(lines), F.lit(0)),
        "dropped_lines": dropped_line_nos,
    }
    aliased_columns = [column.alias(name) for name, column in output_columns.items()]
    joined = docs.join(
        lines_to_drop, tasks.doc_join_condition(docs, lines_to_drop), "left"
    )
    return joined.select(*tasks.columns_except(docs, output_columns), *aliased_columns)
