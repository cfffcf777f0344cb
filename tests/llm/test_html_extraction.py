"""Test main-text extraction on synthetic pages outside the decision tree's training set."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.llm import decision_tree, html_extraction
from tarmac.llm.html_blocks import block_features, extract_text_blocks
from tarmac.llm.html_samples import ARTICLE_WORD, generate_sample_pages
from tests.comparing import assert_rows_equal
from tests.llm.corpora import random_text, table

FIRST, SECOND, CHATTER = (random_text(Random(seed), 45) for seed in range(3))
NAV_LINKS_HTML = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(5)) + "</ul>"
)
ARTICLE_HTML = (
    f"<h1>The title</h1><p>{FIRST}</p><p>Yes.</p><h2>Next</h2><p>{SECOND}</p>"
)
TEXT = f"The title\n\n{FIRST}\n\nYes.\n\nNext\n\n{SECOND}"

LAYOUTS = {
    "elements": f"""<header><h1>Site</h1><p>{CHATTER}</p></header><nav>{NAV_LINKS_HTML}</nav>
        <main><article>{ARTICLE_HTML}<footer>Filed under news</footer></article>
        <section id="comments"><article><p>{CHATTER}</p></article></section></main>
        <aside><p>{CHATTER}</p></aside><footer>{CHATTER}</footer>""",
    "named divs": f"""<div class="cookieBanner"><p>{CHATTER}</p></div><div id="menu">{NAV_LINKS_HTML}</div>
        <div class="page has-sidebar"><div class="entry-content">{ARTICLE_HTML}
        <div class="ad-slot">{CHATTER}</div></div><div class="sidebar"><p>{CHATTER}</div></div>""",
    "bare divs": f"""<div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div><h3>More</h3>{NAV_LINKS_HTML}</div>
        <div><a href="/a">Imprint</a> | <a href="/b">Privacy</a></div><div>© 2025 Site</div>""",
    "meaningless names": f"""<div class="c1"><h1>Site</h1><p>{CHATTER}</p></div>
        <div class="c2"><div class="c3">{ARTICLE_HTML}</div><div class="c4"><p>{CHATTER}</div></div>""",
    "title apart from the body": f"""{NAV_LINKS_HTML}<div><div>{ARTICLE_HTML.replace("</h1>", "</h1></div><div>")}
        </div></div><p>{CHATTER}""",
    "sections and a byline": f"""<article><section><h1>The title</h1><a href="/ann">Ann</a>
        <p>{FIRST}<p>Yes.</section><section><h2>Next</h2><p>{SECOND}</section></article>""",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>Last changed today</table>",
    "strays": f"""<div><p>{CHATTER}</p></div><article>{ARTICLE_HTML}{NAV_LINKS_HTML}
        <form><label>Your mail</label><button>Send</button></form></article><p>{CHATTER}""",
    "titled post": f"""<div class="main-header"><h2>Site</h2></div><div class="post">
        <div class="post-header">{ARTICLE_HTML.replace("</h1>", "</h1></div>")}</div>""",
    "one large form": f'<form id="page"><nav>{NAV_LINKS_HTML}</nav><article>{ARTICLE_HTML}</article></form>',
    "misleading wrapper": f"""<div class="content-sidebar-wrap"><article class="post comments-open">
        {ARTICLE_HTML}</article><div class="sidebar"><p>{CHATTER}</p></div></div>""",
}


@pytest.fixture(scope="module")
def tree():
    return html_extraction.default_block_tree()


def create_pages_df(spark, rows):
    return table(spark, rows, "page_id long, html string")


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(tree, layout):
    blocks = extract_text_blocks(LAYOUTS[layout])
    predictions = decision_tree.predict(tree, block_features(blocks))
    assert (
        "\n\n".join(
            block.text for block, is_main in zip(blocks, predictions) if is_main
        )
        == TEXT
    )


def test_block_classification_accuracy_on_held_out_pages(tree):
    parsed_pages = [
        extract_text_blocks(html)
        for html in generate_sample_pages(700)[len(generate_sample_pages()) :]
    ]
    labels = [ARTICLE_WORD in block.text for blocks in parsed_pages for block in blocks]
    predictions = decision_tree.predict(
        tree, np.concatenate(list(map(block_features, parsed_pages)))
    )
    assert (predictions == labels).mean() > 0.98


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<p>a &amp;amp; &lt;b&gt; &#233;&#x41;&nbsp;z", ["a &amp; <b> éA z"]),
        (
            "<P>un<B>bro</B>ken\n\t line<BR/>break<p>next",
            ["unbroken line break", "next"],
        ),
        (
            "<script>w('</p>')</script><style>p{}</style><!-- <p>no --><title>t</title>a",
            ["a"],
        ),
        ('<p title="a > b">1 < 2</p></div></span>tail', ["1 < 2", "tail"]),
        ('<p hidden>no<p style="display: none">no<p>a <svg><g>no</g></svg>b', ["a b"]),
        ('<p>a <a href="/" hidden>no</a>b<svg/> c', ["a b c"]),
        ('a<p class="never closed', ["a"]),
        ("a<!-- never closed <p>b", ["a"]),
        ("a<script>never closed <p>b", ["a"]),
    ],
)
def test_parses_markup_leniently(html, texts):
    assert [block.text for block in extract_text_blocks(html)] == texts


@pytest.mark.parametrize(
    "unit", ["<div>", "<b>", "</p>", "<a x='", "<", "<!--", "<script ", "<p "]
)
def test_parses_long_malformed_markup_in_single_pass(unit):
    assert extract_text_blocks("<p>start</p>" + unit * 50_000)[0].text == "start"


def test_handles_edge_case_rows_and_column_name_collisions(spark, tree):
    long_html = f"<article>{f'<p>{FIRST}' * 3000}"
    rows = [
        (1, None),
        (2, ""),
        (3, NAV_LINKS_HTML),
        *[(4, "<article>é🙂")] * 2,
        (None, ARTICLE_HTML),
        (5, long_html),
    ]
    expected_texts = ["", "", "", "é🙂", "é🙂", TEXT, "\n\n".join([FIRST] * 3000)]
    pages_df = create_pages_df(spark, rows).withColumns(
        {"text": F.lit(0), "N_CHARS": F.lit("")}
    )
    extracted_df = html_extraction.extract_main_text(pages_df, tree).drop("html")
    assert_rows_equal(
        extracted_df,
        [(row[0], text, len(text)) for row, text in zip(rows, expected_texts)],
    )
    assert_rows_equal(
        html_extraction.extract_main_text(create_pages_df(spark, []), tree), []
    )


def test_trains_tree_on_custom_labelled_blocks(spark):
    blocks_df = html_extraction.extract_page_blocks(
        create_pages_df(spark, enumerate(generate_sample_pages(10)))
    )
    labelled_df = blocks_df.withColumn("is_main", F.col("link_density") == 1)
    tree = html_extraction.train_block_tree(labelled_df)
    extracted_df = html_extraction.extract_main_text(
        create_pages_df(spark, [(1, LAYOUTS["table"])]), tree
    )
    assert extracted_df.first().text == "\n\n".join(f"Section {n}" for n in range(5))
    assert html_extraction.train_block_tree(labelled_df.limit(0)) is True


def test_decodes_numeric_character_references_of_any_length():
    [block] = extract_text_blocks(f"&#{'0' * 5000}65; &#{'9' * 5000}; &#1114109;")
    assert block.text == "A \N{REPLACEMENT CHARACTER} \U0010fffd"
