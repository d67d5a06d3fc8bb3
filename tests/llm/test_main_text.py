"""Test main text extraction on synthetic HTML pages."""

import pytest

from docketry.llm.main_text import (
    extract_main_text,
    main_text,
    find_content_bounds,
    window_sums,
)
from tests.llm.texts import prose, table

PARAGRAPHS = [prose(1, 60), "A short one.", prose(2, 80)]
BODY = "".join(f"<p>{paragraph}</p>\n" for paragraph in PARAGRAPHS)
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{i}">Section {i}</a></li>' for i in range(30))
    + "</ul>"
)


@pytest.mark.parametrize(
    "page",
    [
        f"<header>Site</header><nav>{MENU}</nav><article>{BODY}</article><aside>{prose(3, 90)}</aside>",
        f"<div>{MENU}</div><div>{BODY}</div><div>All rights reserved</div>",
        f"<style>p {{}}</style><script>x = '<p>{prose(4, 90)}'</script>{BODY}<!-- {prose(5, 90)} -->",
        f'<main>{BODY}<form><label>Mail</label></form><div class="comments"><p>{prose(6, 90)}</p></div></main>',
        BODY.replace("</p>", ""),
    ],
    ids=["declared", "undeclared", "scripts", "comments", "unclosed"],
)
def test_extracts_article_without_boilerplate(page):
    assert main_text(page) == "\n\n".join(PARAGRAPHS)


def test_decodes_html_entities_once_and_collapses_whitespace():
    assert (
        main_text("<p>\n Caf&eacute; \t&amp;lt; <b>bo</b>ld &#x1F600; </p>")
        == "Café &lt; bold 😀"
    )


def test_finds_content_bounds_from_window_sums():
    sums = window_sums([9, 0, 0, 0, 20, 300, 5, 200, 0, 0, 0, 9])
    assert sums == [9, 0, 20, 320, 325, 505, 205, 200, 0, 9, 9, 9]
    assert find_content_bounds(sums) == (4, 8)


def test_returns_one_row_per_input_row(spark):
    long_text = prose("long", 50_000)
    cases = [
        (1, None, ""),
        (None, "", ""),
        (2, "<p>😀", "😀"),
        (2, "<p>😀", "😀"),
        (3, "<div>" * 3_000 + long_text, long_text),
    ]
    schema = "page_id long, url string, html string, text string, n_chars string"
    pages_df = table(
        spark, [(page_id, None, html, "x", "x") for page_id, html, _ in cases], schema
    )
    assert extract_main_text(pages_df).collect() == [
        (page_id, None, text, len(text)) for page_id, _, text in cases
    ]
    assert extract_main_text(table(spark, [], schema)).isEmpty()
