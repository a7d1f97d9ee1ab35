"""Test that extraction returns the full article without boilerplate. All pages are synthetic."""

import html
import re
import time

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows_of
from tillworth.llm.extraction import extract_main_text, extract_article_text
from tillworth.llm.queries import page_texts

FIRST, SECOND = (" ".join(generate_text(seed, 90).split()) for seed in (1, 2))
BODY = f"<h1>The title</h1><p>{FIRST}</p><p>Yes.</p><p>{SECOND}</p><p>End.</p>"
ARTICLE = f"The title {FIRST} Yes. {SECOND} End."
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(6))
    + "</ul>"
)
NOISE = generate_text(3, 150)


def test_query_extracts_article_from_every_sample_page(spark, sample_dir):
    expected = []
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        article_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(page_texts(spark, sample_dir), expected)


def test_handles_null_empty_and_duplicate_pages(spark, odd_corpus, empty_corpus):
    expected = [(1, None, "", 0), (1, "a", "", 0), *[(None, "b", "one", 3)] * 2]
    assert_same_rows(page_texts(spark, odd_corpus), expected)
    assert page_texts(spark, empty_corpus).collect() == []


def test_output_overwrites_columns_with_same_name(spark):
    pages = with_conflicting_columns(
        create_documents_df(spark, ["<p>é🙂"], "html"), "text", "N_CHARS"
    )
    result = extract_main_text(pages)
    assert rows_of(result.select("text", "n_chars", "`with.dot`")) == [
        ("é🙂", 2, "theirs")
    ]


@pytest.mark.parametrize(
    "furniture",
    [
        f"<nav>{LINKS}</nav>",
        f"<header><h1>The site</h1><p>{NOISE}</p></header>",
        f"<footer><div><p>{NOISE}</div></footer>",
        f"<aside><article><p>{NOISE}</p></article></aside>",
        f'<div class="box cookieNotice">{NOISE}</div>',
        f"<div id=ad-slot-1><div>{NOISE}</div></div>",
        f'<section id="comments"><article><p>{NOISE}</p></article></section>',
        f'<form><p>{NOISE}</p><input value="a>b"><button>Send</button></form>',
        f'<script>let text = "<p>{NOISE}</p>";</script><STYLE>p {{}}</STYLE>',
        f"<!-- <p>{NOISE}</p> -->",
        f'<div style="display: none"><p>{NOISE}</p></div>',
        f'<div role="complementary">{NOISE}</div>',
    ],
)
@pytest.mark.parametrize("box", ["article", "div"])
def test_removes_boilerplate_even_when_longer_than_article(furniture, box):
    assert (
        extract_article_text(f"<body>{furniture}<{box}>{BODY}</{box}>{furniture}")
        == ARTICLE
    )


@pytest.mark.parametrize("between_tags", ["", "\n", "\n\n\n\n  "])
@pytest.mark.parametrize("box", ["div", "td"])
def test_text_density_finds_article_without_semantic_markup(box, between_tags):
    blocks = [
        LINKS,
        "<p>This site uses cookies.</p>",
        BODY,
        "<p>Nice!</p><p>Thanks.</p>",
        LINKS,
    ]
    page = "".join(f"<{box}>{block}</{box}>" for block in blocks) + "<p>Imprint</p>"
    assert extract_article_text(page.replace("><", f">{between_tags}<")) == ARTICLE


def test_excludes_long_comments_without_semantic_markup():
    comments = f"<div class=c3ad4><b>Reader</b><p>{NOISE}</p></div>" * 3
    assert (
        extract_article_text(
            f"<div class=x1ad>{BODY}</div><div class=x2>{comments}</div>"
        )
        == ARTICLE
    )


@pytest.mark.parametrize(
    "heading", ["Comments (3)", "<b>12</b> comments", "Related articles"]
)
@pytest.mark.parametrize("box", ["div", "section"])
def test_detects_boilerplate_section_by_heading(box, heading):
    page = (
        f"<main><div>{BODY}</div><{box}><h3>{heading}</h3><p>{NOISE}</p></{box}></main>"
    )
    assert extract_article_text(page) == ARTICLE


@pytest.mark.parametrize(
    "inner, text",
    [
        ('<p>One<h2 id="related-work">Related work</h2><p>Two', "One Related work Two"),
        ('<pre>x = 1 <span class="token comment"># why</span></pre>', "x = 1 # why"),
        (
            "<h2><a href=x>Title</a></h2><p>One<p><a href=y>Source</a>",
            "Title One Source",
        ),
        ("<div><h1>Comments</h1><p>One</div>", "Comments One"),
        ("<div><p>One<h2>Comments</h2><p>Two</div>", "One Comments Two"),
        (
            "<section><h2>Comments on style</h2><p>One</section>",
            "Comments on style One",
        ),
    ],
)
def test_keeps_article_text_that_resembles_boilerplate(inner, text):
    assert extract_article_text(f"<article>{inner}</article>") == text


def test_decodes_numeric_character_references_of_any_length():
    zeros = "0" * 5000
    assert (
        extract_article_text(f"<p>&#{zeros}65; &#1{zeros}; &#{zeros};")
        == "A \ufffd \ufffd"
    )


def test_extracts_article_split_across_containers():
    wrapped = BODY.replace("<p>", "<div><p>").replace("</p>", "</p></div>")
    assert (
        extract_article_text(f"<div>{LINKS}</div><div>{wrapped}</div><p>Imprint")
        == ARTICLE
    )
    sections = "".join(
        f"<div class=s><h2>Part</h2><p>{text}</div>" for text in (FIRST, "A", SECOND)
    )
    assert extract_article_text(sections) == f"Part {FIRST} Part A Part {SECOND}"


def test_keeps_all_dense_text_blocks_and_drops_links_between_them():
    page = (
        f"<div><h1>The title</h1></div><div><p>{FIRST}</p>{LINKS}<p>{SECOND}</p></div>"
    )
    assert extract_article_text(page) == f"The title {FIRST} {SECOND}"


@pytest.mark.parametrize(
    "inner, text",
    [
        (
            f"<p>{FIRST} {SECOND}</p>{LINKS}<p>The end.</p>",
            f"{FIRST} {SECOND} The end.",
        ),
        (f"<p>The lead.</p>{LINKS}<p>{FIRST}</p>", f"The lead. {FIRST}"),
        (
            f"<div>{BODY}</div>{LINKS}<div><p>One{LINKS}<p>Two</div>",
            f"{ARTICLE} One Two",
        ),
    ],
    ids=["closing", "lead", "nested"],
)
def test_keeps_short_text_separated_by_links_only_inside_article(inner, text):
    assert (
        extract_article_text(
            f"<div><p>Welcome</p><article>{inner}</article><p>Imprint</p></div>"
        )
        == text
    )


@pytest.mark.parametrize(
    "wrapper", ["form", 'div class="sidebar-left"', 'div class="has-ads"']
)
def test_article_wrapper_is_not_treated_as_boilerplate(wrapper):
    assert extract_article_text(f"<{wrapper}><nav>{LINKS}</nav>{BODY}") == ARTICLE


@pytest.mark.parametrize(
    "inner, text",
    [
        ("<p>a &amp;amp; b &lt;p&gt; &#233;&#x1F642;&nbsp;c", "a &amp; b <p> é🙂 c"),
        (
            "<p>un<b>bro</b>ken <i>in</i> <a href=x>line</a><br>next",
            "unbroken in line next",
        ),
        ("<p>\n  1 < 2\tand 3 > 2  </p>", "1 < 2 and 3 > 2"),
        (
            "<header><h1>Title</h1></header><p>One<div class=ad>Buy</div><p>Two",
            "Title One Two",
        ),
        (
            "<ul><li class=ad>Buy<li>One<li>Two</ul><table><tr><td>a<td>b</table>",
            "One Two a b",
        ),
        (
            "<p>One <span class=share>Share</span>two</div></span> three",
            "One two three",
        ),
        ('<p>Cut off <a href="/some', "Cut off"),
        ("", ""),
    ],
)
def test_decodes_entities_and_normalizes_whitespace(inner, text):
    assert (
        extract_article_text(
            f'<title>Tab</title><div class="ad">Buy now</div><article>{inner}'
        )
        == text
    )


@pytest.mark.parametrize(
    "piece", ["<div>", "</b>", "<b><p>x", '<a x="', "<!--", "<script>", "<"]
)
def test_parses_pathological_markup_in_linear_time(piece):
    start_time = time.process_time()
    extract_article_text(piece * 50_000)
    assert time.process_time() - start_time < 5


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from([*"<>/='\"& x\n", "<p>", "<div>", "</div>", "<a href>", "<h1>"])
    )
)
def test_handles_malformed_markup(fragments):
    text = extract_article_text("".join(fragments))
    assert text == " ".join(text.split())
