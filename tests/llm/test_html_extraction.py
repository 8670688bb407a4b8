"""Test main text extraction on synthetic HTML pages with a variety of layouts."""

from __future__ import annotations

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from hexgrowth.llm.html_extraction import (
    composite_density,
    extract_main_text,
    main_text,
)
from hexgrowth.llm.queries import main_texts
from tests.llm.made_up import collect_sorted, generate_text, with_conflicting_columns
from tests.made_up import make_df

PAGES_SCHEMA = "page_id bigint, url string, html string"
TEXT_BLOCKS = [
    "The title",
    generate_text(1, 60),
    "Short.",
    generate_text(2, 45),
    generate_text(3, 80),
]
PARAGRAPHS_HTML = "".join(f"<p>{block}</p>" for block in TEXT_BLOCKS[1:])
ARTICLE_HTML = f"<h1>{TEXT_BLOCKS[0]}</h1>{PARAGRAPHS_HTML}"
H2_ARTICLE_HTML = ARTICLE_HTML.replace("h1>", "h2>")
NAV_LINKS_HTML = "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(8))
COMMENTS_HTML = "".join(
    f"<div><b>Reader {n}</b><p>{generate_text(n, 150)}</p></div>" for n in range(10, 16)
)
HTML_FRAGMENTS = '< > </ <p <div> </div> <a href=x> <li> <td> <h1> <!-- --> <script> " = & &# é x'.split()

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1><nav>{NAV_LINKS_HTML}</nav></header><main><article>{ARTICLE_HTML}</article></main><footer>x",
    "nameless": f"<div><ul>{NAV_LINKS_HTML}</ul></div><div><div>{ARTICLE_HTML}</div><div><h3>More</h3>{NAV_LINKS_HTML}</div></div>"
    "<div>© Us</div>",
    "table": f"<table><tr><td><ul>{NAV_LINKS_HTML}</ul><td>{ARTICLE_HTML}<tr><td><a href=/a>About</a> | Terms</table>",
    "title apart": f"<ul>{NAV_LINKS_HTML}</ul><div><h1>{TEXT_BLOCKS[0]}</h1><div>{PARAGRAPHS_HTML}</div></div>",
    "divisions": f"<ul>{NAV_LINKS_HTML}</ul><div>{''.join(f'<div>{block}</div>' for block in TEXT_BLOCKS)}</div>",
    "line breaks": f"<ul>{NAV_LINKS_HTML}</ul><div>{'<br><br>'.join(TEXT_BLOCKS)}</div><div>Small print</div>",
    "no end tags": f"<ul><li><a href=/>Home<li><a href=/b>More</ul><div>{ARTICLE_HTML.replace('</p>', '')}",
    "long comments": f"<div class=post>{ARTICLE_HTML}</div><div id=userComments>{COMMENTS_HTML}</div>",
    "headed comments": f"<div>{ARTICLE_HTML}</div><section><h2>6 Comments</h2>{COMMENTS_HTML}</section>",
    "nameless comments": f"<ul>{NAV_LINKS_HTML}</ul><div>{ARTICLE_HTML}</div><div>{COMMENTS_HTML}</div>",
    "sections": f"<div><h1>{TEXT_BLOCKS[0]}</h1>{''.join(f'<section><p>{block}</section>' for block in TEXT_BLOCKS[1:])}</div>",
    "outweighed wrapper": f"<div class=no-sidebar>{ARTICLE_HTML}</div><div class=comments>{COMMENTS_HTML}</div>",
    "wrapped": f"<form><div class='page with-sidebar'><div>{ARTICLE_HTML}</div>"
    f"<div class=sidebar>{generate_text(4, 70)}</div></div></form>",
    "interrupted": f"<div class=cookie-notice>{generate_text(5, 90)}</div><div>"
    + ARTICLE_HTML.replace(
        "<p>Short",
        f"<div class=ad>Buy</div><ul>{NAV_LINKS_HTML}</ul><p hidden>no</p><form>Mail</form><p>Short",
    ),
    "nameless advert": ARTICLE_HTML.replace(
        "<p>Short", "<div><a href=/buy>Buy this now</a></div><p>Short"
    ),
    "in two parts": f"<ul>{NAV_LINKS_HTML}</ul><div>"
    + ARTICLE_HTML.replace(
        f"<p>{TEXT_BLOCKS[4]}",
        f"</div><ul>{NAV_LINKS_HTML}</ul><div><p>{TEXT_BLOCKS[4]}",
    ),
    "scripts": f"<title>T</title><script>let s='</p><p>no'</script><!-- <p>no</p> -->"
    f"<div>{ARTICLE_HTML}<style>p{{}}</style></div>",
    "wrapped, minor title": f"<form><div class='page with-sidebar'><div>{H2_ARTICLE_HTML}</div>"
    f"<div class=sidebar>{generate_text(4, 70)}</div></div></form>",
    "wordy form": f"<div>{ARTICLE_HTML}</div><form><h2>Terms</h2><p>{generate_text(6, 300)}<p>{generate_text(7, 300)}</form>",
    "topics as classes": f"<ul>{NAV_LINKS_HTML}</ul><div class='post category-social tag-cookies has-comments'>{H2_ARTICLE_HTML}",
    "joined names": f"<div>{ARTICLE_HTML}<ins class=adslot>Buy</ins><div id=sharebar>Tell a friend</div>"
    f"<ol class=commentlist><li>{generate_text(6, 40)}</ol><div class=sitefooter>Small print</div></div>",
    "harmless names": "<div>"
    + ARTICLE_HTML.replace(
        "<p>", "<p class='lead commentary address shadow navy inside'>"
    ),
    "title in a header": f"<div class=post><header><h1>{TEXT_BLOCKS[0]}</h1></header><div>{PARAGRAPHS_HTML}</div></div>",
    "title in a box": f"<ul>{NAV_LINKS_HTML}</ul><div class=entry-header><h2>{TEXT_BLOCKS[0]}</h2></div><div>{PARAGRAPHS_HTML}</div>",
    "site name": f"<h1>Site</h1><nav>{NAV_LINKS_HTML}</nav><article>{ARTICLE_HTML}</article>",
    "site name in a box": f"<div><h1>Site</h1></div><nav>{NAV_LINKS_HTML}</nav><div>{H2_ARTICLE_HTML}</div>",
    "labelled boxes": f"<div>{ARTICLE_HTML}<div><h4>Advertisement</h4><p>{generate_text(6, 30)}</div>"
    f"<section><h3>Related stories</h3><p>{generate_text(7, 30)}</section></div>",
    "long imprint": f"<div>{ARTICLE_HTML}</div><div><p>&copy; {generate_text(6, 400)}</div>",
    "picture credit": f"<h1>{TEXT_BLOCKS[0]}</h1><div><div>© A photographer</div>{PARAGRAPHS_HTML}</div>",
    "trailing comments": f"<div>{ARTICLE_HTML}<h3>2 comments</h3><p>{generate_text(6, 90)}<div>{generate_text(7, 90)}</div></div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert main_text(LAYOUTS[layout]).split("\n") == TEXT_BLOCKS


def test_article_section_titled_comments_is_not_treated_as_boilerplate():
    page = f"<div>{ARTICLE_HTML}<h2>Comments</h2><p>They begin with a hash.<h2>Loops</h2><p>They repeat.</div>"
    assert main_text(page).split("\n") == [
        *TEXT_BLOCKS,
        "Comments",
        "They begin with a hash.",
        "Loops",
        "They repeat.",
    ]


def test_normalizes_html_entities_whitespace_and_inline_markup():
    page = '<P title="a>b">  Fish &amp;\n chips&nbsp;&#x1F600; <a href=x>in</a>side'
    page += " 1 < 2 &lt;b&gt;<ul><li>One<li>Two</ul>"
    assert main_text(page) == "Fish & chips 😀 inside 1 < 2 <b>\nOne\nTwo"


def test_links_and_tags_lower_composite_density():
    assert (
        composite_density(500, 5, 0, 0, 0.2)
        > composite_density(500, 5, 250, 2, 0.2)
        > 0
    )
    assert composite_density(500, 5, 0, 0, 0.2) > composite_density(500, 50, 0, 0, 0.2)
    assert composite_density(500, 5, 500, 5, 0.2) == 0


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_markup_yields_trimmed_non_empty_blocks(fragments):
    text = main_text("".join(fragments))
    assert not text or all(
        block and block == block.strip() for block in text.split("\n")
    )


@pytest.mark.parametrize(
    "piece",
    ["<div>", "<b><li>", "</i>", "<!--", "<a b='", "<", "<script ", "&#" + "9" * 50],
)
def test_large_malformed_pages_do_not_hang_the_parser(piece):
    assert main_text(f"<p>Text &#{'9' * 5000};</p>" + piece * 50_000).startswith(
        "Text �"
    )


def test_extract_main_text_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (None, None, None),
        (1, "u", ""),
        (2, "v", "<p>é😀"),
        (2, "v", "<p>é😀"),
        (3, None, f"<nav>{NAV_LINKS_HTML}</nav>"),
    ]
    expected = [
        (None, None, "", 0),
        (1, "u", "", 0),
        (2, "v", "é😀", 2),
        (2, "v", "é😀", 2),
        (3, None, "", 0),
    ]
    assert collect_sorted(
        extract_main_text(with_conflicting_columns(make_df(spark, PAGES_SCHEMA, rows)))
    ) == collect_sorted(expected)
    assert extract_main_text(make_df(spark, PAGES_SCHEMA, [])).collect() == []


def test_extracts_sample_articles_with_and_without_semantic_tags(spark, sample_folder):
    def extract_article_text(page: str) -> str:
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = {
        row["page_id"]: row["html"]
        for row in pq.read_table(f"{sample_folder}/pages.parquet").to_pylist()
    }
    expected = {page_id: extract_article_text(page) for page_id, page in pages.items()}
    assert {
        row.page_id: row.text for row in main_texts(spark, sample_folder).collect()
    } == expected
    assert {
        page_id: main_text(re.sub("(article|nav)>", "div>", page))
        for page_id, page in pages.items()
    } == expected
