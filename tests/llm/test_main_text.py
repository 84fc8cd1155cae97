"""Tests for main text extraction. All pages are synthetic."""

from __future__ import annotations

import random
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfloom.llm.html_hints import ClassKeywords
from shelfloom.llm.main_text import extract_page_text, extract_main_text
from tests.llm.corpus import generate_words, table
from tests.support import assert_same_rows


def generate_sentences(seed: int, count: int) -> str:
    rng = random.Random(seed)
    return " ".join(" ".join(generate_words(rng, 5)) + punct for punct in ",." * count)


TITLE = "A headline"
A = generate_sentences(1, 5)
B = "Short."
C = generate_sentences(2, 4)
OTHER = generate_sentences(3, 1)
REMARK = generate_sentences(4, 3)
NAV_LINKS = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(9))
BODY = f"<p>{A}</p><p>{B}</p><p>{C}</p>"

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav><ul>{NAV_LINKS}</ul></nav><main><article>
        <header><h1>{TITLE}</h1></header>{BODY}<footer>{OTHER}</footer></article>
        <aside><p>{REMARK}</p></aside><form><p>{OTHER}</p></form></main><footer>{OTHER}</footer>""",
    "classes": f"""<div class="page has-sidebar"><div id="cookie-notice">{OTHER}</div>
        <div class="post"><h1>{TITLE}</h1><div class="entry-content"><p>{A}</p>
        <div class="ad">{OTHER}</div><p>{B}</p><p>{C}</p></div></div>
        <div id="comments">{f'<article><p>{REMARK}</p></article>' * 9}</div></div>""",
    "meaningless classes": f"""<div class="a"><ul>{NAV_LINKS}</ul></div><div class="b">{OTHER}</div>
        <div class="w"><div class="c"><h1>{TITLE}</h1>{BODY}</div>
        <div class="d"><h3>More</h3><p>{OTHER}</p><ul>{NAV_LINKS}</ul></div>
        <div class="e">{f'<div class="f"><b>name</b><p>{REMARK}</p></div>' * 6}</div></div>""",
    "numbered classes": f"""<div class="c1"><p>{OTHER}</p></div><div class="c2"><h1>{TITLE}</h1>
        {BODY}</div><div class="c3"><p>{OTHER}</p></div>""",
    "no classes": f"""<div><ul>{NAV_LINKS}</ul></div><div><div><h1>{TITLE}</h1>{BODY}</div>
        <div><p>{OTHER}</p></div></div><div>{OTHER}</div>""",
    "table": f"""<table><tr><td><ul>{NAV_LINKS}</ul><td><h1>{TITLE}</h1>{A}<br><br>{B}<br>{C}
        <td>{OTHER}<tr><td>{OTHER}</table>""",
    "boxes as paragraphs": f"""<div class="x">{OTHER}</div><div class="y"><h2>{TITLE}</h2>
        <div class="z">{A}</div><div class="z">{B}</div><div class="z">{C}</div></div>""",
    "sections and lists": f"""<article><h1>{TITLE}</h1><section><p>{A}</p></section>
        <section><ul><li>{B}</ul></section><blockquote>{C}</blockquote>
        <ul>{NAV_LINKS}</ul></article>""",
    "one form, unclosed tags": f"""<FORM><DIV class=menu>{OTHER}</DIV><DIV><H1>{TITLE}</H1>
        <P><B>{A}<BR><P>{B}<P>{C}<p hidden>{OTHER}</DIV>""",
    "long site name": f"""<div><div id="masthead"><h1>{OTHER}</h1></div><div><p>{OTHER}</div>
        <div class="post has-comments"><h1>{TITLE}</h1>{BODY}</div>
        <div class="comments">{REMARK * 9}</div></div>""",
    "form without a headline": f"<form><div><h2>{TITLE}</h2>{BODY}</div><div>{OTHER}</div></form>",
    "bare": f"<h1>{TITLE}</h1>{BODY}<div>{OTHER}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = f'<head><title>{OTHER}</title><script>x = "</p><p>{OTHER}"</script><style>p{{}}</style>'
    page = (
        f"<!DOCTYPE html><html>{head}</head><body><!-- <p>{OTHER} -->{LAYOUTS[layout]}"
    )
    assert extract_page_text(page).split("\n") == [TITLE, A, B, C]


# The excluded layouts have boilerplate in or next to the article that only its class or ID identifies.
@pytest.mark.parametrize(
    "layout", sorted(LAYOUTS.keys() - {"classes", "long site name"})
)
def test_ratio_heuristics_extract_article_without_class_keywords(layout):
    assert extract_page_text(LAYOUTS[layout], words=ClassKeywords()).split("\n") == [
        TITLE,
        A,
        B,
        C,
    ]


# Each template has placeholders for a headline and a body.
ARTICLE_TEMPLATES = [
    "<article><h1>{}</h1>{}</article>",
    '<article class="post tag-social-media"><h2>{}</h2>{}</article>',
    '<div class="content-with-sidebar"><h2>{}</h2>{}</div>',
    '<article><h1>{}</h1><div class="entry-content has-share-buttons">{}</div></article>',
    '<div class="content-sidebar-wrap"><article><h2>{}</h2>{}</article></div>',
    '<article><header><h2>{}</h2></header><div class="k1"><div class="k2">{}</div></div></article>',
    '<main><div class="hero"><h1>{}</h1></div><div class="rich-text">{}</div></main>',
    '<div class="k3"><h2 class="section-header">{}</h2>{}</div>',
    '<div class="k4"><h1>{}</h1></div><div class="builder-widget-container">{}</div>',
]
CONTENT_TEMPLATES = [
    '<section id="related-work"><p>{}</p></section>',
    '<h2 id="side-effects">{}</h2>',
    '<h2 id="comments">{}</h2>',
    '<div class="wp-block-group"><p>{}</p></div>',
    '<div class="highlight"><pre>{}</pre></div>',
    "<table><tr><td><p>{}</p></td></tr></table>",
    '<div class="scroll"><table><thead><tr class="header"><th>{}</table></div>',
    '<pre><code><span class="hljs-comment">{}</span></code></pre>',
    '<pre><button>Copy</button><span class="token comment">{}</span></pre>',
    '<div class="side-by-side"><div><div><div><div><div><p>{}</div></div></div></div></div></div>',
    "<figure><img src=x><figcaption>{}</figcaption></figure>",
    "<blockquote><footer>{}</footer></blockquote>",
    "<details><summary>{}</summary></details>",
    "<ol><li><div><p>{}</p></div></ol>",
]
INLINE_BOILERPLATE = [
    f'<div class="ad">{OTHER}</div>',
    f'<div class="ad-leaderboard"><p>{REMARK}</p></div>',
    f'<div class="share-buttons">Share this:<ul>{NAV_LINKS}</ul></div>',
    f'<p class="newsletter-pitch">{OTHER}</p>',
    f'<section id="comments"><h2>Comments</h2>{f"<article><p>{A}</p></article>" * 4}</section>',
    f"<aside><p>{REMARK}</p></aside>",
    f"<form><p>{OTHER}</p></form>",
]
PAGE_BOILERPLATE = [
    f'<div class="q1"><ul>{NAV_LINKS}</ul></div>',
    f'<div class="q2"><h3>More</h3><p>{OTHER}</p><ul>{NAV_LINKS}</ul></div>',
    f'<div id="cookie-banner">{REMARK}</div>',
    f'<div class="sidebar"><p>{A}</p><p>{C}</p></div>',
    *INLINE_BOILERPLATE,
]


@pytest.mark.parametrize("frame", ARTICLE_TEMPLATES)
def test_preserves_content_blocks_at_any_position(frame):
    for content_template in CONTENT_TEMPLATES:
        for position in range(3):
            lines = [A, C]
            markup = [f"<p>{A}</p>", f"<p>{C}</p>"]
            lines.insert(position, "x = 1")
            markup.insert(position, content_template.format("x = 1"))
            page = (
                PAGE_BOILERPLATE[0]
                + frame.format(TITLE, "".join(markup))
                + PAGE_BOILERPLATE[1]
            )
            assert extract_page_text(page).split("\n") == [
                TITLE,
                *lines,
            ], content_template


def test_extracts_article_from_random_pages():
    rng, failed_pages = random.Random(5), []
    for _ in range(1000):
        lines = [
            generate_sentences(rng.random(), rng.randint(3, 8))
            for _ in range(rng.randint(2, 6))
        ]
        blocks = [(line, f"<p>{line}</p>") for line in lines]
        blocks += [
            (f"Part {n}", rng.choice(CONTENT_TEMPLATES).format(f"Part {n}"))
            for n in range(3)
        ]
        blocks += [
            ("", boilerplate) for boilerplate in rng.sample(INLINE_BOILERPLATE, 2)
        ]
        rng.shuffle(blocks)
        lines, markup = zip(*blocks)
        before, after = ("".join(rng.sample(PAGE_BOILERPLATE, 3)) for _ in range(2))
        page = (
            before
            + rng.choice(ARTICLE_TEMPLATES).format(TITLE, "".join(markup))
            + after
        )
        failed_pages += [page] * (
            extract_page_text(page).split("\n") != [TITLE, *filter(None, lines)]
        )
    assert len(failed_pages) <= 10, failed_pages[0]


def test_keeps_blocks_between_content_in_document_order():
    code = '<div class="highlight"><pre>x = 1</pre></div>'
    split_article = (
        f'<div class="t1"><p>{A}</p></div>{code}<div class="t2"><p>{C}</p></div>{code}'
    )
    assert extract_page_text(split_article, words=ClassKeywords()).split("\n") == [
        A,
        "x = 1",
        C,
    ]
    article_with_links = (
        f"<div><p>{A}</p><ul>{NAV_LINKS}</ul><p>{C}</p><ul>{NAV_LINKS}</ul></div>"
    )
    assert extract_page_text(article_with_links).split("\n") == [
        A,
        *(f"Section {n}" for n in range(9)),
        C,
    ]


def test_long_text_outweighs_boilerplate_class_penalty():
    assert (
        extract_page_text(f'<p>Hi</p><div class="sidebar">{BODY * 9}</div>').count(A)
        == 9
    )
    assert (
        extract_page_text(f'<div class="sidebar">{OTHER}</div><article></article>')
        == ""
    )


def test_entities_are_decoded_once_and_inline_markup_adds_no_whitespace():
    page = """<p title="a>b"> 1 < 2 &amp;amp; caf&eacute;&#x21;&nbsp;\n un<b>bro</b>ken,
        <a href=/x>linked</a> &lt;p&gt;<span class="ad">Buy!</span> </p>"""
    assert extract_page_text(page) == "1 < 2 &amp; café! unbroken, linked <p>"


def test_prefers_one_word_article_over_long_boilerplate():
    assert (
        extract_page_text(
            f"<div class=ad>{A}</div><article><p>Hi</article><footer>{C}</footer>"
        )
        == "Hi"
    )
    assert (
        extract_page_text(f"<nav>{A}</nav><ul>{NAV_LINKS}</ul><footer>{C}</footer>")
        == ""
    )


@pytest.mark.parametrize(
    "unit",
    [
        "<div>x",
        "<a b='",
        "<!--",
        "<",
        "&#1",
        "<b></i>",
        "<ul><li>",
        "<td><b>",
        "<script></",
        "9",
    ],
)
def test_pathological_html_is_processed_in_linear_time(unit):
    start_time = time.process_time()
    extract_page_text("<li><td>&#" + unit * 30_000)
    assert time.process_time() - start_time < 10


HTML_FRAGMENTS = [
    *"<>/=\"' \nx.",
    *"p div td li a h1 nav &amp; <p> </div> <!--".split(),
]


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
@settings(deadline=None)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = extract_page_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_extract_main_text_handles_null_empty_duplicate_and_long_pages(spark):
    rows = [(1, None), (2, ""), (3, BODY), (3, BODY), (None, BODY * 5000)]
    pages = table(spark, rows, "page_id long, html string")
    text = f"{A}\n{B}\n{C}"
    expected = [
        (1, ""),
        (2, ""),
        (3, text),
        (3, text),
        (None, "\n".join([text] * 5000)),
    ]
    assert_same_rows(pages.select("page_id", extract_main_text("html")), expected)
    assert pages.limit(0).select(extract_main_text("html")).count() == 0
