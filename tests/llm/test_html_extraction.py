"""Tests for HTML block segmentation and main text extraction. All pages are synthetic."""

import html
import re

import numpy as np
import pytest

from evenkeel.llm import queries
from evenkeel.llm.decision_tree import fit_tree
from evenkeel.llm.html_blocks import extract_blocks
from evenkeel.llm.html_extraction import (
    example_pages,
    extract_main_text,
    train_block_tree,
)
from tests.llm.support import stored_rows
from tests.support import assert_same_rows, frame, collect_rows

LONG_PARAGRAPH = "This sentence has enough plain words in it to be taken for a paragraph of an article by anyone."
NAV_MENU_HTML = '<a href="/">Home</a> <a href="/news">News</a>'


@pytest.fixture(scope="module")
def tree(spark):
    return train_block_tree(example_pages(spark))


def extract_texts(spark, tree, pages):
    extracted_df = extract_main_text(
        frame(spark, enumerate(pages), "page_id int, html string"), tree
    )
    return [
        text for _, text in sorted(collect_rows(extracted_df.select("page_id", "text")))
    ]


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("<p> a \n\t b&nbsp;c </p>", ["a b c"]),
        ("<P>un<B>bro</B>ken<p>next", ["unbroken", "next"]),
        ("a<br>b<br> <br/>c", ["a b", "c"]),
        (
            "&lt;p&gt; &amp;amp; &#233;&#xe9; &unknown; 1 < 2",
            ["<p> &amp; éé &unknown; 1 < 2"],
        ),
        (
            'a<script>var t="</p><p>no";</script>b<!-- <p>no -->c<style>p{}</style>',
            ["abc"],
        ),
        ('<p title="a > b" data-x=it\'s>text</p>', ["text"]),
        ("</div></p>stray<p>cut <a href='x", ["stray", "cut"]),
        ("kept<script>never closed<p>no", ["kept"]),
        ("<svg/>after&#" + "9" * 5000 + ";", ["after�"]),
        ("<div>" * 50_000 + "deep" + "</span></b></td>" * 50_000, ["deep"]),
    ],
    ids=range(10),
)
def test_extracts_blocks_from_edge_case_markup(page, texts):
    assert [block.text for block in extract_blocks(page)] == texts


def test_link_density_is_fraction_of_block_inside_links():
    assert [
        (block.words, block.link_density)
        for block in extract_blocks("<a href=x>ab cd</a> ef gh")
    ] == [(4, 0.5)]


def test_removes_boilerplate_from_unseen_layouts(spark, tree):
    pages = [
        f"<header>Site</header><nav>{NAV_MENU_HTML}</nav><article><h1>Title</h1><p>{LONG_PARAGRAPH}<p>Yes.<div class='adBox'>{LONG_PARAGRAPH}</div>"
        f"<section class='comments'><article><p>{LONG_PARAGRAPH}</article></section></article><footer>{LONG_PARAGRAPH}</footer>",
        f"<div id=top>{NAV_MENU_HTML}</div><div class='entry-content has-sidebar'><h2>Title</h2><p>{LONG_PARAGRAPH}</p><p>Yes.</p></div>"
        f"<div><p>{LONG_PARAGRAPH} Unrelated.</p></div><form><p>{LONG_PARAGRAPH}</p></form>",
        f"<div>{NAV_MENU_HTML}</div><h1>Title</h1><div>{LONG_PARAGRAPH}</div><div>Yes.</div><div>{LONG_PARAGRAPH}</div><div>{NAV_MENU_HTML}</div><p>© Us",
    ]
    assert extract_texts(spark, tree, pages) == [
        f"Title\n{LONG_PARAGRAPH}\nYes."
    ] * 2 + [f"Title\n{LONG_PARAGRAPH}\nYes.\n{LONG_PARAGRAPH}"]


def test_handles_null_empty_duplicate_and_very_long_pages(spark, tree):
    pages = [
        None,
        "",
        "<html></html>",
        f"<nav>{NAV_MENU_HTML}</nav>",
        *["<article>" + f"<p>{LONG_PARAGRAPH}" * 20_000] * 2,
    ]
    assert (
        extract_texts(spark, tree, pages)
        == [""] * 4 + ["\n".join([LONG_PARAGRAPH] * 20_000)] * 2
    )


def test_main_texts_query_matches_reference(spark, data_dir):
    def extract_article(page):
        blocks = re.split(
            "<p>", re.search("<article>(.*?)(</article>|$)", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    pages = stored_rows(data_dir, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert_same_rows(queries.main_texts(spark, data_dir), expected)


def test_training_labels_determine_extracted_blocks(spark):
    page = f"<p>{LONG_PARAGRAPH}</p><p>{NAV_MENU_HTML}</p>"
    links_only_df = frame(
        spark, [(page * 3, "Home News"), (None, None)], "html string, main_text string"
    )
    assert extract_texts(spark, train_block_tree(links_only_df), [page]) == [
        "Home News"
    ]


def test_tree_keeps_all_blocks_without_training_data():
    assert fit_tree({"words": np.array([])}, np.array([], bool)) is True
