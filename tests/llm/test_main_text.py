"""Tests for main-text extraction. The pages and their reader comments are synthetic."""

from __future__ import annotations

import html
import re
from itertools import product, takewhile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tableferry.llm import jobs
from tableferry.llm.html_blocks import split_blocks
from tableferry.llm.main_text import (
    AMBIGUOUS,
    BAD,
    GOOD,
    NEAR_GOOD,
    BlockRules,
    extract_main_text,
)
from tests.helpers import assert_rows_equal, table
from tests.llm.corpora import prose, read_stored_rows

FIRST, SECOND, OTHER = (" ".join(prose(seed, 70).split()) for seed in range(3))
MEDIUM_SENTENCE = "This is a sentence of the sort that is neither short nor long, and it reads like prose."
KEYWORDS = "cheap flights hotels cars cruises deals offers coupons vouchers discounts bargains tickets"
MENU = "<div><a href='/'>Home</a> | <a href='/news'>News</a></div>"


def extract_blocks(page):
    return BlockRules().main_text(page).split("\n\n")


def test_first_pass_classifies_by_length_link_density_and_stop_words():
    page = "".join(
        f"<div>{text}</div>"
        for text in (
            FIRST,
            MEDIUM_SENTENCE,
            KEYWORDS,
            "Short.",
            f"<a href=x>{FIRST}</a>",
        )
    )
    assert [BlockRules().label(block) for block in split_blocks(page)] == [
        GOOD,
        NEAR_GOOD,
        BAD,
        AMBIGUOUS,
        BAD,
    ]


def test_short_blocks_inherit_neighbour_labels_without_markup_hints():
    page = f"""{MENU}<div>Sign in</div>{MENU}<h2>A title</h2>
        <div><p>Opening.<p>{FIRST}<p>Between.<p>{SECOND}<p>Closing.</div><div>Shielded.</div><div>{MEDIUM_SENTENCE}</div>
        <div>Follow us</div><div>{KEYWORDS}</div><div>{MEDIUM_SENTENCE}</div>{MENU}<div>© 2020</div>"""
    assert extract_blocks(page) == [
        "A title",
        "Opening.",
        FIRST,
        "Between.",
        SECOND,
        "Closing.",
        "Shielded.",
        MEDIUM_SENTENCE,
    ]


@pytest.mark.parametrize("layout", ["{}", "<article>{}</article>"])
@pytest.mark.parametrize(
    "switched_off",
    [
        {"low_stop_density": 0, "high_stop_density": 0},
        {"short_length": 0, "long_length": 0},
        {"max_link_density": 1, "max_article_link_density": 1},
    ],
    ids=["stop words", "length", "links"],
)
def test_disabling_any_heuristic_changes_output(layout, switched_off):
    teaser = f"<div><a href=/next>{OTHER}</a></div>"
    page = layout.format(
        f"<div><p>{FIRST}<p>{SECOND}</div><div>{KEYWORDS}</div><div>To the top</div>{teaser}"
    )
    assert extract_blocks(page) == [FIRST, SECOND]
    assert BlockRules(**switched_off).main_text(page) != BlockRules().main_text(page)


def test_two_pass_classification_matches_brute_force_neighbour_scan():
    texts = {
        GOOD: FIRST,
        NEAR_GOOD: MEDIUM_SENTENCE,
        AMBIGUOUS: "Short.",
        BAD: KEYWORDS,
    }

    def is_main_text(labels, index):
        scans = [[*labels[index::step], BAD] for step in (-1, 1)]
        undecided = [
            list(takewhile(lambda label: label not in (GOOD, BAD), scan))
            for scan in scans
        ]
        boundaries = [scan[len(skipped)] for scan, skipped in zip(scans, undecided)]
        return GOOD in boundaries and all(
            label == GOOD or NEAR_GOOD in skipped
            for label, skipped in zip(boundaries, undecided)
        )

    for labels in (labels for labels in product(texts, repeat=5) if GOOD in labels):
        blocks = [f"{texts[label]} {index}" for index, label in enumerate(labels)]
        page = "".join(f"<div><div>{block}</div></div>" for block in blocks)
        assert extract_blocks(page) == [
            block for index, block in enumerate(blocks) if is_main_text(labels, index)
        ]


@pytest.mark.parametrize(
    "title", ["<h1>Title</h1>", "<header><h1>Title</h1></header>", "<h2>Title</h2>"]
)
@pytest.mark.parametrize(
    "layout",
    [
        '<article class="post comments-open">{}</article>',
        '<div class="content-sidebar-wrap"><div class="entry-content">{}</div><div class=sidebar>{other}</div></div>',
        '<div class="layout sidebar-right"><div id="content">{}</div></div>',
        '<div class="content-sidebar-wrap"><article>{}</article></div><div>© 2020</div>',
        '<div class="menu-closed"><form><div class="page-header-fixed"><div id="main">{}</div></div></form></div>',
    ],
)
def test_ignores_boilerplate_hints_on_article_container(layout, title):
    comments = "<div id=comments>" + f"<article><p>{OTHER}</article>" * 9 + "</div>"
    page = f"{MENU}<div class=cookie>{OTHER}</div>" + layout.format(
        f"{title}<p>{FIRST}<p>Short.</p>", other=OTHER
    )
    assert (
        extract_blocks(page)
        == extract_blocks(page + comments)
        == ["Title", FIRST, "Short."]
    )


@pytest.mark.parametrize(
    "wrapper",
    ["form", "div class='sidebar-layout'", "article class='comments-allowed'"],
)
def test_ignores_boilerplate_hints_on_page_wrapper(wrapper):
    page = f"<{wrapper}>{MENU}<div><h1>Title</h1><p>{FIRST}<p>{SECOND}</div>{MENU}<footer>{OTHER}</footer>"
    assert extract_blocks(page) == ["Title", FIRST, SECOND]


@pytest.mark.parametrize("name", ["discussion", "related-work"])
def test_keeps_article_section_with_boilerplate_like_id(name):
    page = f"<article><h1>Title</h1><p>{FIRST}</p><section id={name}><h2>More</h2>{{}}</section></article>"
    assert extract_blocks(page.format(f"<p>{SECOND}<p>Short.")) == [
        "Title",
        FIRST,
        "More",
        SECOND,
        "Short.",
    ]
    assert extract_blocks(page.format(f"<div><b>A reader</b><p>{OTHER}</div>")) == [
        "Title",
        FIRST,
    ]


def test_removes_inline_advert_unless_part_of_sentence():
    advert = '<span class="advert">Buy <b>now</b></span>'
    assert extract_blocks(
        f"<article><p>{FIRST}</p> {advert} <p>It said: {advert}."
    ) == [FIRST, "It said: Buy now."]


def test_removes_boilerplate_that_resembles_prose():
    page = f"""<html><head><title>{OTHER}</title><style>p {{}}</style><script>let t = "</p>{OTHER}";</script>
        <body class="has-sidebar"><header><p>{OTHER}</header><div id="cookieNotice">{OTHER}</div><form><main>
        <article class="tag-social"><header><h1><a href=/>Title</a></h1><p>By someone</header>
        <p>{FIRST}<div class="ad-slot"><p>{OTHER}</div><p class=notice>{OTHER}<p>Short <button>Like</button>one.
        <h2 id="related-work">Related work</h2><pre>{KEYWORDS}</pre><p hidden>{OTHER}<p>{SECOND}<!-- {OTHER} -->
        <h3>More</h3><ul><li><a href=/1>One</a><li>or<li><a href=/2>Two</a></ul><form><p>{OTHER}</form></article>
        <section class="comments"><article><p>{OTHER}</article></section></main></form>
        <aside>{OTHER}</aside><div>{OTHER}</div><footer>{OTHER}"""
    assert extract_blocks(page) == [
        "Title",
        FIRST,
        "Short one.",
        "Related work",
        KEYWORDS,
        SECOND,
    ]


def test_uses_article_inside_boilerplate_only_as_fallback():
    unclosed_nav = f"<nav>{MENU}<article><p>{FIRST}</article><div id=comments><article>{OTHER}</article></div>"
    assert extract_blocks(unclosed_nav) == [FIRST]
    assert extract_blocks(f"<p>{SECOND}</p>{unclosed_nav}") == [SECOND]


@pytest.mark.parametrize("cell", ["div", "td"])
def test_removes_prose_outside_titled_container_without_markup_hints(cell):
    page = f"""<div class=x1><p>{OTHER}</div>{MENU}
        <{cell} class=x2><div><h1>Title</h1></div><div><p>Opening.<p>{FIRST}<p>{SECOND}</div><ul><li>Last</ul></{cell}>
        <{cell} class=x3><h3>About us</h3><p>{MEDIUM_SENTENCE}</{cell}><div class=x4>© 2020</div>"""
    assert extract_blocks(page) == ["Title", "Opening.", FIRST, SECOND, "Last"]
    assert extract_blocks(
        f"Sign in{MENU}<{cell}><h1>Title</h1><p>{MEDIUM_SENTENCE}</{cell}>{MENU}© 2020"
    ) == ["Title", MEDIUM_SENTENCE]


def test_does_not_truncate_article_to_lead_or_first_section():
    lead = f"{MENU}<div><div><h1>Title</h1><p>{MEDIUM_SENTENCE}</div><div><p>{FIRST}</div></div>{MENU}"
    assert extract_blocks(lead) == ["Title", MEDIUM_SENTENCE, FIRST]
    sections = f"{MENU}<div><section><h1>Title</h1><p>{FIRST}</section><section><p>{MEDIUM_SENTENCE}</section></div>{MENU}"
    assert extract_blocks(sections) == ["Title", FIRST, MEDIUM_SENTENCE]


def test_site_name_above_menu_is_not_used_as_title():
    page = f"<div><div><h1>Site</h1>Since 1999</div>{MENU}<div><h2>Title</h2><p>{FIRST}</div>{MENU}</div>© 2020"
    assert extract_blocks(page) == ["Title", FIRST]


def test_removes_teasers_and_replies_around_titled_article():
    page = f"""<main><div>{OTHER}</div><article><h1>Title</h1><p>{FIRST}</p><article><p>{OTHER}</article></article>
        <article><h2>Read next</h2><p>{OTHER}</article></main>"""
    assert extract_blocks(page) == ["Title", FIRST]
    assert extract_blocks(
        f"<main><article><h1>Title</h1></article><p>{FIRST}</main>"
    ) == ["Title", FIRST]


@pytest.mark.parametrize(
    "heading",
    ["Comments", "12 responses", "Kommentare (2)", "Leave a reply", "Comentarios:"],
)
@pytest.mark.parametrize(
    "layout",
    [
        "<article>{}{}</article>",
        "<div>{}</div><div>{}</div>",
        "{}<section>{}</section>",
    ],
)
def test_detects_reader_comments_by_heading(heading, layout):
    comments = f"<h3>{heading}</h3>" + f"<div><b>A reader</b><p>{OTHER}</div>" * 3
    assert extract_blocks(layout.format(f"<h1>Title</h1><p>{FIRST}</p>", comments)) == [
        "Title",
        FIRST,
    ]


def test_keeps_section_about_comments_and_text_after_reader_comments():
    plain = f"<article><p>{FIRST}<h2>Comments</h2><p>{SECOND}</article>"
    sections = f"<article><section><p>{FIRST}</section><section><h2>Comments</h2><p>{SECOND}</section></article>"
    assert (
        extract_blocks(plain) == extract_blocks(sections) == [FIRST, "Comments", SECOND]
    )
    assert extract_blocks(
        f"<article><p>{FIRST}<div><h3>1 comment</h3><p>{OTHER}</div><p>{SECOND}"
    ) == [FIRST, SECOND]
    assert FIRST in extract_blocks(
        f"<article><h1>Title</h1><h4>3 comments</h4><div><p>{FIRST}</div></article>"
    )


def test_handles_html_entities_whitespace_and_line_breaks():
    page = (
        "\ufeff<p> a&nbsp;&amp;amp;\n\tb&#x1F600;<b>c</b>&lt;p&gt;<br>d<br> <br>e &#"
        + "9" * 5000
        + "; 1 < 2"
    )
    assert extract_blocks(page) == ["a &amp; b😀c<p> d", "e \ufffd 1 < 2"]


def test_ignores_truncated_markup():
    for suffix in ("<a href='x", "</b", "<!-- <p>note", "<![if x", "<a " * 50_000):
        assert extract_blocks(f"<![if old]><p>Text{suffix}") == ["Text"]


HTML_FRAGMENTS = "< > </ <! <![ <? & &# <p> </p> <a href=x> </a> <div> </div> <li> <tr> <td> <br> <hr> <svg> <svg/> </svg>"


@settings(max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [
                *HTML_FRAGMENTS.split(),
                "<article>",
                "<nav>",
                "<h1>",
                "<h2>",
                " ",
                MEDIUM_SENTENCE,
                FIRST,
                MENU,
            ]
        )
    )
)
def test_arbitrary_markup_yields_trimmed_blocks(fragments):
    text = BlockRules().main_text("".join(fragments))
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n\n")
    )


def test_preserves_rows_for_edge_case_pages(spark):
    long_page = "<article>" + f"<div><b>{FIRST}" * 5000
    rows = [
        (1, None, "old"),
        (2, "", None),
        (None, "<p>Hi", "old"),
        (None, "<p>Hi", "old"),
        (3, long_page, "old"),
    ]
    pages_df = table(spark, "page_id bigint, html string, text string", *rows)
    expected = [
        (1, ""),
        (2, ""),
        (None, "Hi"),
        (None, "Hi"),
        (3, "\n\n".join([FIRST] * 5000)),
    ]
    assert_rows_equal(extract_main_text(pages_df), expected)
    assert extract_main_text(pages_df.limit(0)).count() == 0


def test_job_extracts_article_from_each_page(spark, data_root):
    expected = []
    for page_id, url, page in read_stored_rows(
        data_root / "sf0.1", "pages", "page_id", "url", "html"
    ):
        parts = re.split(
            "<p>|<h1>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        blocks = [
            " ".join(html.unescape(re.sub("<[^>]*>", "", part)).split())
            for part in parts
        ]
        text = "\n\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(jobs.html_extraction(spark, str(data_root / "sf0.1")), expected)
