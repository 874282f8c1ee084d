import html
import random
import re

import numpy as np
import pytest

from dwellmark.llm import queries
from dwellmark.llm.html_text import (
    extract_main_text,
    gaussian_smooth,
    two_means_threshold,
)
from tests.llm.corpus import prose, read_stored_rows, with_conflicting_columns
from tests.support import assert_rows, collect_sorted_rows

# Synthetic pages, several of them intentionally malformed.
ONE = prose(1, 60)
TWO = prose(2, 45)
THREE = prose(3, 80)
ASIDE = prose(4, 25)
BODY = f"<h1>A title</h1><p>{ONE}</p><p>Short.</p><h2>Part</h2><p>{TWO}</p><ul><li>x<li>y</ul><p>{THREE}</p><p>End.</p>"
ARTICLE = "\n".join(["A title", ONE, "Short.", "Part", TWO, "x", "y", THREE, "End."])
LINKS = (
    "<ul>"
    + "".join(
        f'<li><a href="/{number}">Section {number}</a></li>' for number in range(8)
    )
    + "</ul>"
)
REPLIES = "".join(
    f'<div><div><a href="/u">user</a> <span>today</span></div><div><p>{prose(seed, 30)}</p></div></div>'
    for seed in range(4)
)
LAYOUTS = {
    "semantic": (
        f"<header><h1>Site</h1>{LINKS}</header><main><article>{BODY}</article></main><aside><p>{ASIDE}</p></aside>"
    ),
    "named divisions": (
        f'<div id="cookieNotice"><p>{ASIDE}</p></div><div class="post has-comments">{BODY}</div>'
        f'<div class="comments"><article><p>{prose(5, 900)}</p></article></div><div class="site-footer">{ASIDE}</div>'
    ),
    "nameless divisions": (
        f"<div>{LINKS}</div><div><div>{BODY}</div><div>{LINKS}<p>{ASIDE}</p></div></div><div>{REPLIES}</div>"
    ),
    "nameless notice in the main element": f"<main><div>{BODY}</div><div><p>{ASIDE}</p></div></main>",
    "longer nameless reply": f"<div><div>{BODY}</div></div>{LINKS}<div><div><p>{prose(6, 300)}</p></div></div>",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<td>Buy now<tr><td>All rights reserved</table>",
    "flat": f'<a href="/">Home</a> <a href="/a">About</a>{BODY}<div><a href="/t">Terms</a></div>',
    "one form around all": f'<form action="/"><div class="menu">{LINKS}</div><div>{BODY}</div></form>',
    "wrapper named like a sidebar": f'<div class="sidebar-layout"><main>{BODY}</main><aside>{ASIDE}</aside></div>',
    "insertions": "<article>{}</article>".format(
        BODY.replace(
            "<h2>",
            f'<div class="ad-slot">{ASIDE}</div><script>if (a < b) write("</p>")</script><!-- <p>old</p> -->'
            f"<form><p>{ASIDE}</p><button>Go</button></form><p hidden>x</p><svg><text>x</text></svg>{LINKS}<h2>",
        )
    ),
    "title in a header": f"<article><header>{BODY.replace('</h1>', '</h1></header>')}<footer>Tags</footer>",
    "sections": f"<div>{LINKS}</div><div><section>{BODY.replace('<h2>', '</section><section><h2>')}</section></div>",
}
OPENING = BODY[: BODY.index("<h2>")]
REST = BODY[BODY.index("<h2>") :]
ADVERT = f'<div class="ad">{ASIDE}</div>'
LAYOUTS |= {
    "split over nameless divisions": f"<main><div>{OPENING}</div>{ADVERT}<div>{REST}</div></main>",
    "split into lead and body": f'<div>{LINKS}</div><div class="lead">{OPENING}</div><div class="body">{REST}</div>',
    "split at different depths": f"<div><div>{OPENING}</div></div>{ADVERT}<div><div><div>{REST}</div></div></div>",
    "split by links": f"<main><div>{OPENING}</div>{LINKS}<div><div>{REST}</div></div></main>",
    "split before replies": f"<main><div>{OPENING}</div><div>{REST}</div><div>{REPLIES}</div></main>",
    "split over article elements": f"<article>{OPENING}</article>{LINKS}<div><article>{REST}</article></div>",
    "continued after the article element": f"<article>{OPENING}</article>{ADVERT}<div>{REST}</div>",
}
SMALL_PAGES = {
    None: "",
    "": "",
    "just words": "just words",
    f"<nav>{LINKS}</nav><footer>{ASIDE}</footer>": "",
    "<title>t</title><p> a&amp;b \n\t&lt;i&gt;&nbsp;&#233;&#x1F600; <b>bo</b>ld<br>next": "a&b <i> é😀 bold\nnext",
    '<article><p>See <a href="/x">this</a> too.<p><a href="/y">Only a link</a>': "See this too.\nOnly a link",
    "<p>1 < 2 <![if x]><![broken[>ok</p><p>cut <a hre": "1 < 2 ok\ncut",
    "<p>seen<!-- never closed <p>unseen</p>": "seen",
    f"<p>&#{'0' * 5000}65;&#{'9' * 5000};": "A\ufffd",
}


def extracted(spark, pages) -> dict:
    pages_df = with_conflicting_columns(
        spark.createDataFrame(
            [(page, "mine") for page in pages], "html string, text string"
        )
    )
    result = collect_sorted_rows(extract_main_text(pages_df), "html", "text")
    assert len(result) == len(pages)
    return dict(result)


@pytest.fixture(scope="module")
def texts(spark):
    return extracted(spark, [*LAYOUTS.values(), *SMALL_PAGES, *SMALL_PAGES])


def test_query_extracts_one_line_per_article_block(spark, medium_dir):
    expected = []
    for page_id, url, page in read_stored_rows(
        medium_dir, "pages", "page_id", "url", "html"
    ):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows(
        queries.extract_page_texts(spark, medium_dir),
        expected,
        "page_id",
        "url",
        "text",
        "n_chars",
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(texts, layout):
    assert texts[LAYOUTS[layout]] == ARTICLE


def test_handles_small_and_malformed_pages(texts):
    assert {page: texts[page] for page in SMALL_PAGES} == SMALL_PAGES


def test_handles_long_deeply_nested_and_fuzzed_pages(spark):
    rng = random.Random(0)
    fragments = re.findall("<[^>]*>|[^<]{1,20}", "".join(LAYOUTS.values()))
    long_page = f"<p>{ONE}</p>" * 8000
    nested_page = "<div><blockquote><b>" * 10_000 + ONE
    unclosed_page = f"<p>{ONE}</p>" + "<a " * 100_000
    actual = extracted(
        spark,
        [
            long_page,
            nested_page,
            unclosed_page,
            *("".join(rng.choices(fragments, k=40)) for _ in range(1500)),
        ],
    )
    assert (actual[long_page], actual[nested_page], actual[unclosed_page]) == (
        "\n".join([ONE] * 8000),
        ONE,
        ONE,
    )


def test_smoothing_clusters_short_line_with_adjacent_long_lines():
    ratios = gaussian_smooth(np.array([0, 1, 0, 0, 0, 6, 6, 1, 6, 6, 0, 0]), sigma=1)
    assert np.flatnonzero(ratios >= two_means_threshold(ratios)).tolist() == [
        5,
        6,
        7,
        8,
        9,
    ]


def test_empty_input_returns_no_texts(spark):
    assert extracted(spark, []) == {}
