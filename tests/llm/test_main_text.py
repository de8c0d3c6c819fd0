"""Tests for main text extraction on synthetic HTML pages with various layouts."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from snapgrid.llm.main_text import LineBlockExtractor, extract_main_text
from tests.compare import assert_same_rows
from tests.llm.corpus import edited, random_words, table

extract = LineBlockExtractor().extract

ONE, TWO, ASIDE = (edited(random_words(seed, 60)) for seed in range(3))
BODY = f"<h1>Title</h1><p>Short.</p><p>{ONE}</p><p>A</p><p>B</p><p>C</p><p>{TWO}<p>End."
ARTICLE = f"Title Short. {ONE} A B C {TWO} End."
LINKS = "".join(f'<li><a href="/{word}">{word}</a>' for word in random_words(9, 8))

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav><ul>{LINKS}</ul></nav><div>{ASIDE}</div>
        <main><article>{BODY}</article><section id="comments"><article><p>{ASIDE * 5}</article>
        </section></main><aside><p>{ASIDE}</p></aside><footer>{ASIDE}</footer>""",
    "named": f"""<div class="page with-sidebar"><div class="cookieNotice">{ASIDE}</div>
        <div id="content">{BODY}</div><div role="complementary">{ASIDE}</div>
        <div class="user-comments"><div><p>{ASIDE * 4}</p></div></div></div>""",
    "anonymous": f"""<div><ul>{LINKS}</ul></div><div>We use cookies.</div><div>{BODY}</div>
        <div><h3>Elsewhere</h3><p>{ASIDE}</p></div><div>&copy; Someone</div>""",
    "table": f"<table><tr><td><p>Weather<p>Sunny<td>{BODY}<td><p>Buy now<p>Cheap</table>",
    "wrapped in a form": f"<form><div>{BODY}</div><button>Send</button></form>",
    "interrupted": BODY.replace(
        "<p>B",
        f'<div class="ad">{ASIDE}</div><form>Join<input></form><ul>{LINKS}</ul><p>B',
    ),
    "sectioned": f"""<article><header><h1>Title</h1></header><div><div><p>Short.<p>{ONE}</div></div>
        <div><p>A<p>B</div><div><p>C<p>{TWO}</div><div>End.</div><footer>Tags</footer>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("between_tags", ["", "\n\n\n\n"])
def test_removes_boilerplate(layout, between_tags):
    head = '<head><title>T</title><style>p{}</style><script>var a="</p><p>x";</script></head>'
    html = f"<!DOCTYPE html><html>{head}<body><!-- <p>no</p> -->{LAYOUTS[layout]}"
    assert extract(html.replace("><", f">{between_tags}<")) == ARTICLE


@pytest.mark.parametrize(
    "page",
    [
        "<main>{first}{second}{third}</main>{other}",
        "{other}<div>{first}{second}{third}</div>{other}",
        "<section>{first}{second}{third}</section>{other}",
        "<div><div>{first}</div><div><div>{second}</div></div>{third}</div>{other}",
        "<div>{first}<div>{second}{third}</div></div>{other}",
        "{other}{first}<div>{second}{third}</div>{other}",
        "{other}{first}{second}{other}",
    ],
)
def test_keeps_shorter_sections_without_article_element(page):
    long_text = edited(random_words(5, 200))
    html = page.format(
        first=f"<div><h1>Title</h1><p>{ONE}</p></div>",
        second=f"<div><h2>More</h2><p>{long_text}</p></div>",
        third=f"<div><h2>Last</h2><p>{TWO}</p></div>",
        other=f"<div><h3>Elsewhere</h3><p>{ASIDE}</p></div>",
    )
    ending = f" Last {TWO}" if "{third}" in page else ""
    assert extract(f"<body>{html}</body>") == f"Title {ONE} More {long_text}{ending}"


@pytest.mark.parametrize(
    "html, text",
    [
        (
            "<p>a&amp;lt;b &#233;&#xe9;&eacute; &lt;p&gt; AT&T &#;",
            "a&lt;b ééé <p> AT&T &#;",
        ),
        ("<P>in<B>line</B> and<br>broken\n\t text </P>", "inline and broken text"),
        (
            '<p title="a>b">1 < 2 <a href=x/>is</a> true<span hidden>no</span>',
            "1 < 2 is true",
        ),
        (
            f'<div class="ad">{ASIDE}</div><article><p>Hi.</article><div>{ASIDE}</div>',
            "Hi.",
        ),
        ("no markup", "no markup"),
        ("<nav>only a menu</nav><script>never closed", ""),
        (f"<p>&#{'9' * 5000};&#{'0' * 5000}65;", "\ufffdA"),
        ("<article>one</article><article>two</article>", "one two"),
    ],
    ids=range(8),
)
def test_decodes_entities_and_normalizes_whitespace_like_a_browser(html, text):
    assert extract(html) == text


def test_text_spans_run_from_density_rise_to_density_drop():
    lengths = [
        30,
        0,
        0,
        0,
        9,
        0,
        5,
        5,
        5,
        200,
        0,
        0,
        150,
        5,
        5,
        5,
        0,
        9,
        0,
        0,
        0,
        130,
        0,
        0,
        0,
        40,
    ]
    actual = [
        [n for n in lengths[span] if n]
        for span in LineBlockExtractor().stretches(lengths)
    ]
    assert actual == [[5, 5, 5, 200, 150, 5, 5, 5], [130]]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(
            "<p>|</p>|<div>|</div>|<a>|</a>|<nav>|<b id=ad>|x|<|>| ".split("|")
        )
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = extract("".join(fragments))
    assert text == " ".join(text.split())


@pytest.mark.parametrize(
    "piece", ["<div>x", "<", "<a ", '<a b="', "<!--", "<b>x</i>", "<p a=1 "]
)
def test_parses_malformed_markup_in_linear_time(piece):
    start_time = time.process_time()
    extract(piece * 50_000)
    assert time.process_time() - start_time < 10


def test_returns_one_row_per_page_for_null_duplicate_and_long_inputs(spark):
    schema = "page_id long, url string, html string"
    rows = [
        (1, None, None),
        (2, "u", ""),
        *[(None, "u", "<p>😀")] * 2,
        (3, "u", BODY * 2000),
    ]
    texts = ["", "", "😀", "😀", " ".join([ARTICLE] * 2000)]
    expected = [(*row[:2], text, len(text)) for row, text in zip(rows, texts)]
    assert_same_rows(extract_main_text(table(spark, rows, schema)), expected)
    assert extract_main_text(table(spark, [], schema)).isEmpty()
