"""Extract the main text of web pages by classifying each text block with a decision tree.

The features are the word count and link density of a block and its two neighbours, plus the
block's markup context. Pages are processed within their input partition, without a shuffle.
"""

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm import decision_tree, tasks
from tarmac.llm.html_blocks import FEATURES, block_features, extract_text_blocks
from tarmac.llm.html_samples import ARTICLE_WORD, generate_sample_pages
from tarmac.llm.words import lengths_to_offsets

_BLOCK = pa.struct({"text": pa.string()} | dict.fromkeys(FEATURES, pa.float64()))
_BLOCKS_SCHEMA = pa.schema({"blocks": pa.list_(_BLOCK)})
_TEXTS_SCHEMA = pa.schema({"text": pa.string(), "n_chars": pa.int64()})
_MAX_DEPTH, _MIN_LEAF = 10, 3


def extract_page_blocks(pages_df: DataFrame) -> DataFrame:
    """Return one row per block for labelling: ``page_id``, ``block_no``, ``text`` and features."""

    def featurize_batch(html_batch: list[bytes]) -> tasks.Columns:
        rows_per_page = []
        for html in html_batch:
            blocks = extract_text_blocks(html.decode(errors="replace"))
            features = block_features(blocks).tolist()
            rows_per_page.append(
                [(block.text, *row) for block, row in zip(blocks, features)]
            )
        return [rows_per_page]

    blocks = F.posexplode(
        tasks.derive_struct("html", featurize_batch, _BLOCKS_SCHEMA)["blocks"]
    )
    blocks_df = pages_df.select("page_id", blocks.alias("block_no", "block"))
    return blocks_df.select("page_id", "block_no", "block.*")


def train_block_tree(
    labelled_df: DataFrame, max_blocks: int = 50_000
) -> decision_tree.Tree:
    """Fit a tree to ``extract_page_blocks`` rows labelled with a boolean ``is_main`` column.

    Null labels are dropped. Larger inputs are sampled to the ``max_blocks`` lowest-hash rows.
    """
    non_null_df = labelled_df.filter(F.col("is_main").isNotNull())
    sample_df = non_null_df.orderBy(F.xxhash64("page_id", "block_no")).limit(max_blocks)
    table = sample_df.select(*FEATURES, "is_main").toArrow()
    features = np.column_stack([table[name].to_numpy() for name in FEATURES])
    return decision_tree.fit_tree(
        features, table["is_main"].to_numpy(), _MAX_DEPTH, _MIN_LEAF
    )


def default_block_tree() -> decision_tree.Tree:
    """Fit a tree to the library's built-in labelled sample pages."""
    pages = [extract_text_blocks(html) for html in generate_sample_pages()]
    labels = np.array(
        [ARTICLE_WORD in block.text for blocks in pages for block in blocks]
    )
    features = np.concatenate([block_features(blocks) for blocks in pages])
    return decision_tree.fit_tree(features, labels, _MAX_DEPTH, _MIN_LEAF)


def extract_main_text(
    pages_df: DataFrame, tree: decision_tree.Tree | None = None
) -> DataFrame:
    """Add ``text`` (the main content blocks of ``html``, joined by blank lines) and ``n_chars``.

    Each row is parsed in full and independently, so duplicate rows get the same text. Malformed
    HTML is parsed on a best-effort basis. A null or empty page, or one with no article, yields "".
    """
    tree = default_block_tree() if tree is None else tree

    def extract_batch(html_batch: list[bytes]) -> tasks.Columns:
        pages = [
            extract_text_blocks(html.decode(errors="replace")) for html in html_batch
        ]
        predictions = decision_tree.predict(
            tree, np.concatenate(list(map(block_features, pages)))
        )
        page_masks = np.split(
            predictions, lengths_to_offsets(list(map(len, pages)))[1:-1]
        )
        texts = [
            "\n\n".join(block.text for block in compress(blocks, is_main))
            for blocks, is_main in zip(pages, page_masks)
        ]
        return texts, list(map(len, texts))

    return tasks.with_struct_fields(
        pages_df,
        tasks.derive_struct("html", extract_batch, _TEXTS_SCHEMA),
        _TEXTS_SCHEMA,
    )
