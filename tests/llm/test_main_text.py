"""Tests for main text extraction, using synthetic HTML pages."""

from __future__ import annotations

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from seismark.llm.main_text import (
    extract_main_text,
    select_main_text,
    split_into_regions,
)
from seismark.llm.markup import strip_markup
from tests.llm.corpus import pages, collect_sorted_rows

FIRST_PARAGRAPH = ("The tremor was felt across the valley. " * 6).strip()
SECOND_PARAGRAPH = ("Nobody was hurt. " * 9).strip()
ARTICLE_HTML = (
    f"<h1>Quake</h1><p>{FIRST_PARAGRAPH}</p><p>Short.</p><ul><li>An item</li></ul>"
)
ARTICLE_HTML += f"<p>{SECOND_PARAGRAPH}</p><p>End.</p>"
EXPECTED_TEXT = (
    f"Quake\n\n{FIRST_PARAGRAPH}\n\nShort.\n\nAn item\n\n{SECOND_PARAGRAPH}\n\nEnd."
)
MENU_HTML = "<ul>" + "<li><a href='/x'>A section of the site</a></li>" * 12 + "</ul>"
COMMENT_TEXT = "What a story, thanks for writing it up. " * 20
HTML_FRAGMENTS = [
    *"<>/='\"&# a",
    "<p>",
    "</p>",
    "<li>",
    "<td",
    "<tr>",
    "<div>",
    "<!--",
    "<main>",
]


def extracted(html):
    return select_main_text(strip_markup(html).lines)


@pytest.mark.parametrize(
    "html",
    [
        f"<header>Site</header><nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}</article><footer>{COMMENT_TEXT}</footer>",
        f"<main><article>{ARTICLE_HTML}<article>{COMMENT_TEXT}</article></article><p>{COMMENT_TEXT}</main>",
        f"<div class='cookie-notice'>{COMMENT_TEXT}</div><div>{ARTICLE_HTML}</div><div id=userComments>{COMMENT_TEXT}",
        f"<body class=sidebar><div class='page has-sidebar'>{ARTICLE_HTML}<aside>{COMMENT_TEXT}</aside></div>",
        f"<form><div role=main>{ARTICLE_HTML}{MENU_HTML}<p hidden>Secret</p></div><label>Mail</label></form>",
        f"<div><p>We use cookies.</div>{MENU_HTML}<div>{ARTICLE_HTML}</div><div><p>Imprint and contact</div>",
        f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<td><p>Buy now, only today!</table>",
        f"<article><p>A teaser.</article><article>{ARTICLE_HTML}</article><article><p>Another.</article>",
        ARTICLE_HTML.replace(
            "<p>End", f"<div class=ad><div><p>{COMMENT_TEXT}</div></div><p>End"
        ),
        f"<article>{ARTICLE_HTML.replace('<h1>Quake</h1>', '<header><h1>Quake</h1>By me</header>')}",
        f"<div>{ARTICLE_HTML}</div><article><p>Read this next</article>",
        # In these cases, only the layout distinguishes the article from the boilerplate.
        f"<div class=a>We use cookies.</div><div class=b>{ARTICLE_HTML}</div><div><p>{COMMENT_TEXT[:300]}",
        f"<div><p>Hello</div><div>{ARTICLE_HTML.replace('<p>End', MENU_HTML + '<p>End')}</div><div>Bye</div>",
        f"<div>{ARTICLE_HTML.replace('<p>', '<div class=z><p>').replace('</p>', '</div>')}</div><div>Bye",
        "<div>"
        + ARTICLE_HTML.replace("p>", "div>")
        + "</div><div><p>Imprint and contact</div>",
        "<div>" + ARTICLE_HTML.replace("</h1>", "</h1></div><div>") + "</div>",
    ],
)
def test_extracts_only_article_text(html):
    assert extracted(html) == EXPECTED_TEXT


@pytest.mark.parametrize(
    "html",
    [
        f"<div class=content-sidebar-wrap><article>{ARTICLE_HTML}</article></div>",
        f"<div class=content-sidebar-wrap><article>{ARTICLE_HTML}</article><div class=sidebar>{COMMENT_TEXT}",
        f"<div id=nav-push><div class=share-area><article>{ARTICLE_HTML}<div class=ad>{COMMENT_TEXT}</article>",
        f"<div class=sidebar-left><article>{ARTICLE_HTML}</article><div id=comments><article>{COMMENT_TEXT}",
        f"<div class=sidebar-left><article>{ARTICLE_HTML}</article></div><div><p>{COMMENT_TEXT}</div>",
        f"<article class='post comments-enabled'>{ARTICLE_HTML}</article>",
        f"<div class=content-sidebar-wrap><div>{ARTICLE_HTML}</div><div class=sidebar>{COMMENT_TEXT}</div></div>",
    ],
)
def test_keeps_article_inside_wrapper_with_boilerplate_class_or_id(html):
    assert extracted(html) == EXPECTED_TEXT


@pytest.mark.parametrize("tag", ["article", "div"])
def test_keeps_wrapped_text_without_title(tag):
    assert (
        extracted(
            f"<div class=sidebar-wrap><{tag}><p>{FIRST_PARAGRAPH}</{tag}></div><div>Bye"
        )
        == FIRST_PARAGRAPH
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            f"<div><p>{FIRST_PARAGRAPH}</div><div class=comments><article>{COMMENT_TEXT}</article></div>",
            FIRST_PARAGRAPH,
        ),
        (
            f"<div><p>{FIRST_PARAGRAPH}</div><div class=sidebar>"
            + f"<article>{SECOND_PARAGRAPH}</article>" * 5,
            FIRST_PARAGRAPH,
        ),
        (
            f"<article>{ARTICLE_HTML}</article><div class=sidebar><article>{COMMENT_TEXT * 9}</article>",
            EXPECTED_TEXT,
        ),
        (f"<div class=sidebar hidden><article>{ARTICLE_HTML}</article></div>", ""),
        (f"<div class=cookie-notice><p>{COMMENT_TEXT}</div>", ""),
    ],
)
def test_excludes_non_article_text_marked_as_boilerplate(html, text):
    assert extracted(html) == text


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<P>a&amp;b &lt;i&gt; &#233;&#x41;&nbsp;\n\t c<b>d</B>e", "a&b <i> éA cde"),
        (
            "<title>T</title><script>var t='</p><p>no'</script><style>p{}</style><p>yes",
            "yes",
        ),
        (
            "<!DOCTYPE html><!-- <p>no --><p title='a>b'>1 < 2</p><!-- never closed <p>no",
            "1 < 2",
        ),
        ("<p><b>one<br><p>two<br>three<br> <br>four", "one\n\ntwo three\n\nfour"),
        (
            "<article><p><a href=x>All a link</a></p><p>more</article>",
            "All a link\n\nmore",
        ),
        ("<p class=ad>Buy<p>text</p></div></span><svg/><p>on", "text\n\non"),
        (f"<nav>{MENU_HTML}</nav><footer>Imprint</footer>", ""),
        ("<p>&#" + "9" * 5000 + ";", "\ufffd"),
        ("plain text", "plain text"),
        ("<b><article><p>one</b> two<p>three</article>", "one two\n\nthree"),
        ("<pre>x = 1 <span class=comment># one</span></pre>", "x = 1 # one"),
    ],
)
def test_html_parsing_matches_browser_behavior(html, text):
    assert extracted(html) == text


def test_regions_span_from_rise_to_drop_in_text_density():
    lengths = [20, 0, 0, 0, 5, 60, 0, 60, 0, 0, 3, 0, 0, 0, 99, 0, 0, 0, 100]
    assert list(split_into_regions(lengths, window=3, surge=100)) == [
        (slice(0, 1), 20, False),
        (slice(4, 11), 128, True),
        (slice(14, 15), 99, False),
        (slice(18, 19), 100, True),
    ]
    assert [
        region.surged for region in split_into_regions([4, 0, 0, 0, 9], 3, surge=100)
    ] == [False, True]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_markup_yields_whitespace_normalized_blocks(fragments):
    text = extracted("".join(fragments))
    assert all(block == " ".join(block.split()) for block in text.split("\n\n"))


@pytest.mark.parametrize(
    "fragment", ["<div>x", "<a ", "<a b='", "<!--", "<script ", "</b>", "<b></i>"]
)
def test_pathological_markup_is_parsed_in_linear_time(fragment):
    start_time = time.process_time()
    extracted(fragment * 100_000)
    assert time.process_time() - start_time < 10


def test_returns_one_row_per_page_with_non_null_id(spark):
    rows = [
        (1, "u", f"<html lang=en>{ARTICLE_HTML}"),
        (2, None, None),
        (3, "v", "<p>word" * 100_000),
    ]
    assert collect_sorted_rows(
        extract_main_text(pages(spark, [*rows, rows[1], (None, "w", "no id")]))
    ) == [
        (1, "u", EXPECTED_TEXT, "en"),
        (2, None, "", None),
        (2, None, "", None),
        (3, "v", "\n\n".join(["word"] * 100_000), None),
    ]
    assert extract_main_text(pages(spark, [])).collect() == []
