"""Tests for main-text extraction on synthetic HTML pages and the sample dataset."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm.html_blocks import split_blocks
from tallyhouse.llm.html_text import extract_main_text, select_main_blocks
from tallyhouse.llm.queries import page_texts
from tests.llm.corpus import sample_rows
from tests.support import assert_same_rows, sample_dir, create_df

ONE = " ".join(["The river runs to the sea, and it is wide at the mouth."] * 5)
SECOND_PARAGRAPH = " ".join(["A boat was seen in the bay by one of the keepers."] * 5)
MEDIUM_PARAGRAPH = (
    "This is a note of some length that is in between the short and the long ones."
)
MENU = "<ul><li><a href='/'>Home</a><li><a href='/news'>News</a></ul>"
# The keywords, advert and copyright notice are synthetic test data.
KEYWORDS = " ".join(["shoes boots socks"] * 40)
ADVERT = " ".join(["Buy cheap watches now! Best prices, free shipping!"] * 3)
COPYRIGHT_NOTICE = "© 2020 Someone. All rights reserved."
RUSSIAN = " ".join(["Река течёт к морю, и у самого устья она широка."] * 5)


def extract_main_lines(page):
    return [block.text for block in select_main_blocks(split_blocks(page))]


def test_removes_boilerplate_and_keeps_short_article_blocks():
    page = f"""<!DOCTYPE html><html><head><title>Site</title><style>p {{}}</style>
        <script>if (a < b) write("</p><p>{ONE}")</script></head><body class="has-sidebar">
        <header><h1>Site</h1>{MENU}</header><div id="cookieNotice">{SECOND_PARAGRAPH}</div>
        <main><article><header><h1><a href="/x">The headline</a></h1><p>By Someone</p></header>
        <p>{ONE}<div class="ad top">{SECOND_PARAGRAPH}</div><p>Yes.<div class="promo">Buy</div>
        <p hidden>Unseen</p><p>Fish &amp; chips&nbsp; &#x3c;b&gt;<br>cost <b>l</b>ittle
        {MENU}<form><label>Mail</label><button>Send</button></form><!-- <p>Gone</p> -->
        <blockquote title="a > b">The end.</blockquote></article>
        <section class="comments"><article><p>{SECOND_PARAGRAPH}</p></article></section></main>
        <aside>{SECOND_PARAGRAPH}</aside><p>{SECOND_PARAGRAPH}</p><footer>{ONE}</footer>"""
    expected = ["The headline", ONE, "Yes.", "Fish & chips <b> cost little", "The end."]
    assert extract_main_lines(page) == expected


@pytest.mark.parametrize(
    "page, expected",
    [
        (
            f"<p>{ONE}<div><p>Between.</div><p>{SECOND_PARAGRAPH}",
            [ONE, "Between.", SECOND_PARAGRAPH],
        ),
        (f"{MENU}<p>Between.{MENU}<p>{ONE}", [ONE]),
        (
            f"{MENU}<h2>Heading</h2><div><p>{ONE}<p>Last.</div><p>Stray",
            ["Heading", ONE, "Last."],
        ),
        (
            f"<p>{ONE}<p>{MEDIUM_PARAGRAPH}{MENU}<p>{MEDIUM_PARAGRAPH}{MENU}",
            [ONE, MEDIUM_PARAGRAPH],
        ),
        (f"<p>{ONE}<p>{'shoes boots socks ' * 6}<p>© 2020 Someone", [ONE]),
        (f"<p>{ONE}<p><a href='/'>{SECOND_PARAGRAPH}</a>", [ONE]),
        (
            f"<article>Teaser</article>{MENU}<div><p>{ONE}<br> <br>{SECOND_PARAGRAPH}</div>",
            [ONE, SECOND_PARAGRAPH],
        ),
        (
            f"<div class='page-with-sidebar'><p>{ONE}<div class='sidebar'>{SECOND_PARAGRAPH}",
            [ONE],
        ),
        (f"<form><main><p>{ONE}</main></form>", [ONE]),
        (f"{MENU}<p>{'漢字' * 150}", ["漢字" * 150]),
    ],
)
def test_ambiguous_blocks_are_classified_by_adjacent_blocks(page, expected):
    assert extract_main_lines(page) == expected


@pytest.mark.parametrize("tag", ["article", "main"])
@pytest.mark.parametrize(
    "filler", [KEYWORDS, ADVERT, COPYRIGHT_NOTICE], ids=["keywords", "advert", "notice"]
)
def test_drops_blocks_without_stop_words_inside_content_tags(tag, filler):
    assert extract_main_lines(
        f"<{tag}><p>{ONE}<p>{filler}<p>{SECOND_PARAGRAPH}<p>{filler}</{tag}>"
    ) == [ONE, SECOND_PARAGRAPH]


@pytest.mark.parametrize(
    "body, expected",
    [
        (f"<p>{RUSSIAN}<p>{ONE}<p>{RUSSIAN}", [RUSSIAN, ONE, RUSSIAN]),
        (
            f"<p>{ONE}<blockquote><p>{RUSSIAN}</blockquote><p>{SECOND_PARAGRAPH}",
            [ONE, RUSSIAN, SECOND_PARAGRAPH],
        ),
        (f"<p>{ONE}<pre>{KEYWORDS}</pre>", [ONE, KEYWORDS]),
        (f"<p>{ONE}<p>The © is a sign.", [ONE, "The © is a sign."]),
        (f"<h1>{MEDIUM_PARAGRAPH}</h1><p>{KEYWORDS}", [MEDIUM_PARAGRAPH, KEYWORDS]),
    ],
    ids=["language", "quotation", "code", "sign", "whole body"],
)
def test_keeps_article_text_that_resembles_boilerplate(body, expected):
    assert extract_main_lines(f"<article>{body}</article>") == expected


def test_keeps_prose_outside_article_if_adjacent_or_very_long():
    article = f"<article><p>{ONE}</article>"
    assert extract_main_lines(
        f"{article}<p>{SECOND_PARAGRAPH}{MENU}<p>{SECOND_PARAGRAPH}"
    ) == [ONE, SECOND_PARAGRAPH]
    assert extract_main_lines(
        f"{article}<p>{MEDIUM_PARAGRAPH}{MENU}<p>{SECOND_PARAGRAPH} {SECOND_PARAGRAPH}"
    ) == [ONE, f"{SECOND_PARAGRAPH} {SECOND_PARAGRAPH}"]


@pytest.mark.parametrize(
    "junk", ["<", "<a ", '<a b="', "<!--", "<div>", "</p>", "<script>", "9"]
)
def test_parses_long_malformed_markup_in_linear_time(junk):
    assert (
        extract_main_lines(f"<article><p>{ONE}</p></article>&#" + junk * 50_000)[0]
        == ONE
    )


@given(
    st.lists(
        st.sampled_from([*'<>/&;"= a', "<p", "</p>", "<b>", "<article>", "<br>", "&#1"])
    )
)
def test_arbitrary_markup_yields_trimmed_single_lines(parts):
    assert all(
        line and line == " ".join(line.split())
        for line in extract_main_lines("".join(parts))
    )


def test_returns_text_for_every_edge_case_row(spark):
    schema = "page_id bigint, url string, html string, text string"
    rows = [(1, None, None), (None, "u", ""), *[(2, "u", "<article>é😀</article>")] * 2]
    actual_df = extract_main_text(
        create_df(spark, schema, [(*row, "clash") for row in rows])
    )
    expected = [(1, None, "", 0), (None, "u", "", 0), *[(2, "u", "é😀", 2)] * 2]
    assert_same_rows(actual_df.select("page_id", "url", "text", "n_chars"), expected)
    assert extract_main_text(create_df(spark, schema, [])).count() == 0


def test_extracts_exact_article_text_from_sample_pages(spark):
    def extract_article_text(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        block_words = (
            html.unescape(re.sub("<[^>]*>", " ", block)).split() for block in blocks
        )
        return "\n".join(" ".join(words) for words in block_words if words)

    assert_same_rows(
        page_texts(spark, sample_dir("sf0.01")).select("page_id", "text"),
        [
            (row["page_id"], extract_article_text(row["html"]))
            for row in sample_rows("sf0.01", "pages")
        ],
    )
