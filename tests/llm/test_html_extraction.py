"""Tests for HTML main-text extraction. All pages are synthetic and none appears in the labelled training table."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import assert_rows, create_df, rows_of
from trophylake.llm.decision_tree import predict, fit_tree
from trophylake.llm.frames import read_table
from trophylake.llm.html_blocks import extract_text_blocks
from trophylake.llm.html_extraction import (
    load_labelled_pages,
    extract_main_text,
    train_block_classifier,
    with_main_text,
)
from trophylake.llm.queries import extract_main_texts

TREE = train_block_classifier(load_labelled_pages())
FIRST = generate_text(1, 40)
SECOND = generate_text(2, 25)
NOISE = generate_text(3, 45)
BODY = f"<h1>Title</h1><p>{FIRST}</p><p>Yes.</p><p>{SECOND}</p>"
ARTICLE = f"Title\n\n{FIRST}\n\nYes.\n\n{SECOND}"
MENU = "<ul><li><a href=/a>One</a><li><a href=/b>Two more</a></ul>"


@pytest.mark.parametrize(
    "page",
    [
        f"<header>{NOISE}</header><nav>{MENU}</nav><article>{BODY}</article><footer>{NOISE}</footer>",
        f"<div class='cookieBar'>{NOISE}</div><main>{BODY}<div id=comments><p>{NOISE}</div></main><aside>{NOISE}",
        f"{MENU}<div>{BODY}</div>{MENU}<p>All rights reserved</p>",
        f"<body class='has-sidebar'><div id='content'>{BODY}<form>{NOISE}</form></div><div>{NOISE}</div>",
        f"<div class='with-sidebar'>{MENU}{BODY}<div class='sidebar'>{NOISE}</div></div>",
        f"<div class='layout-sidebar'><article>{BODY}</article></div><div>{NOISE} {NOISE}</div>",
        f"<article class='post has-comments'>{BODY}<section class='comments'><article>{NOISE}</article></section>",
        f"<main><div class='post-date'><a href=/may>May</a></div>{BODY}<p hidden>{NOISE}</p></main>",
        f"<article>{BODY}<script>x = '</p><p>{NOISE}'</script><!-- <p>{NOISE} --><button>Like</button>",
    ],
    ids=range(9),
)
def test_extracts_article_from_unseen_layouts(page):
    assert extract_main_text(page, TREE) == ARTICLE


def test_block_extraction_decodes_entities_and_collapses_whitespace():
    page = (
        "<title>x</title><P title='a>b'> 1 &lt; 2\n&amp;amp;<b>bo</b>ld<br>3 < 4&#33;"
    )
    page += "<div>&nbsp;</div><a href=/>a</a> b"
    assert [block[:3] for block in extract_text_blocks(page)] == [
        ("1 < 2 &amp;bold 3 < 4!", 7, 0),
        ("a b", 2, 0.5),
    ]


@given(
    st.lists(
        st.sampled_from(
            [
                "<",
                ">",
                "</",
                "p",
                "a ",
                "'",
                "=",
                "<!--",
                "<script>",
                "&#",
                "9" * 5000,
                "<![x",
            ]
        )
    )
)
@settings(deadline=None, database=None)
def test_malformed_html_does_not_raise(fragments):
    assert isinstance(extract_main_text("".join(fragments), TREE), str)


def test_decision_tree_fits_training_labels():
    features = np.array([[x, y] for x in range(4) for y in range(4)], float)
    labels = (features[:, 0] > 1) != (features[:, 1] > 2)
    assert [
        predict(fit_tree(features, labels, 4), row) for row in features
    ] == labels.tolist()
    links_only_tree = train_block_classifier(
        [(f"{MENU}<div>{FIRST}", "One\n\nTwo more")] * 2
    )
    assert (
        extract_main_text(f"<div><a href=/>Three</a><div>{SECOND}", links_only_tree)
        == "Three"
    )


def test_handles_edge_case_rows_without_dropping_them(spark):
    large_page = f"<article>{'<div>' * 20_000}{'<p>Again.' * 20_000}"
    pages = {
        None: "",
        "": "",
        "<script>": "",
        "Just text, and no tag.": "Just text, and no tag.",
        BODY: ARTICLE,
    }
    pages[large_page] = "\n\n".join(["Again."] * 20_000)
    df = with_conflicting_columns(
        create_df(spark, "html string", [[page] for page in [*pages, BODY]]), "text"
    )
    assert_rows(with_main_text(df), [*pages.items(), (BODY, ARTICLE)])
    assert_rows(with_main_text(df.limit(0)), [])


def test_extracted_text_matches_article_element(spark, medium_landing):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    pages = rows_of(read_table(spark, medium_landing, "pages"))
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert_rows(extract_main_texts(spark, medium_landing), expected)
