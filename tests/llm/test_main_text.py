"""Tests for main text extraction with and without semantic markup. The pages built here are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm import jobs
from riskloom.llm.main_text import DEFAULT_RULES, extract_main_text
from tests.llm.corpus import generate_prose, read_pandas_table
from tests.support import make_df, collect_sorted

ONE = generate_prose(1, 60)
TWO = generate_prose(2, 60)
OTHER = generate_prose(3, 40)
NAV_LINKS = '<div><a href="/">Home</a> | <a href="/news">News</a></div>'
KEYWORDS = " ".join(f"keyword{i}" for i in range(20))

PAGE_CASES = {
    "short blocks follow their neighbours": (
        f"<div>Site</div>{NAV_LINKS}<h2>Title</h2><div>{ONE}</div><div>Aha</div><div>{TWO}</div>{NAV_LINKS}<div>2025</div>",
        ["Title", ONE, "Aha", TWO],
    ),
    "text without stop words is bad": (
        f"<p>{KEYWORDS}<p>Tags<p>{ONE}<p>{generate_prose(4, 16)}{NAV_LINKS}",
        [ONE, generate_prose(4, 16)],
    ),
    "a likely block between bad ones goes": (
        f"<p>{ONE}</p>{NAV_LINKS}<p>{generate_prose(4, 16)}</p>{NAV_LINKS}",
        [ONE],
    ),
    "a brief page keeps its one paragraph": (
        f"{NAV_LINKS}<p>{generate_prose(4, 16)}</p>",
        [generate_prose(4, 16)],
    ),
    "named furniture goes however well it reads": (
        f'<div id="cookieNotice">{OTHER}</div><p>{ONE}</p><div class="all-comments"><article><p>{OTHER}</article></div>'
        f"<aside>{OTHER}</aside><form><p>{OTHER}</form><footer>{OTHER}",
        [ONE],
    ),
    "an article keeps all of its own": (
        f"<header><h1>Site</h1></header><p>{OTHER}</p><article><header><h1>Title</h1>By me</header><p>{KEYWORDS}"
        f'<div class="ad">{OTHER}</div><ul><li>one<li>two</ul>{NAV_LINKS}<p>End<footer>Share</footer></article>',
        ["Title", KEYWORDS, "one", "two", "End"],
    ),
    "wrappers are not furniture": (
        f'<body class="sidebar"><form><div class="content-sidebar"><h1>Title</h1><p>{ONE}</p></div></form>',
        ["Title", ONE],
    ),
    "a teaser is not the article": (
        f"<div>{ONE}</div>{NAV_LINKS}<article>Read this too</article>",
        [ONE],
    ),
    "references, spaces and breaks": (
        "<main><p> a&amp;b&#x1F642;&nbsp;\n<b>c</b>d<br>e<br> <br>&lt;p&gt; &bogus;</main>",
        ["a&b🙂 cd e", "<p> &bogus;"],
    ),
    "unread content": (
        '<title>T</title><article>a<script>x="</p>"</script><!-- c --><style>p{}</style><![odd]>b'
        '<span hidden>h</span><noscript><p>n</p></noscript><p style="display: none">h<p>c',
        ["ab", "c"],
    ),
    "only furniture": (f"<nav>{NAV_LINKS}</nav><p>Login", []),
    "deep nesting": ("<div><b>" * 20_000 + ONE, [ONE]),
}


@pytest.mark.parametrize("name", PAGE_CASES)
def test_extracts_expected_blocks(name):
    page, expected_blocks = PAGE_CASES[name]
    assert DEFAULT_RULES.main_text(page) == "\n\n".join(expected_blocks)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/&#![]-=' 9",
                "p",
                "li",
                "a href",
                "article",
                "br",
                "script",
                "CDATA",
                ONE,
            ]
        )
    )
)
def test_normalizes_whitespace_in_malformed_html(fragments):
    blocks = DEFAULT_RULES.main_text("".join(fragments)).split("\n\n")
    assert blocks == [" ".join(block.split()) for block in blocks]


def test_handles_edge_case_rows(spark):
    long_page = f"<p>{ONE} é</p>" * 4000
    rows = [
        (1, None, "x"),
        (2, "", None),
        (3, long_page, "x"),
        (3, long_page, "x"),
        (None, f"&#{'9' * 5000};", "x"),
    ]
    pages_df = make_df(spark, "page_id bigint, html string, text string", rows)
    text = "\n\n".join([f"{ONE} é"] * 4000)
    expected = [
        (None, "", 0),
        (1, "", 0),
        (2, "", 0),
        (3, text, len(text)),
        (3, text, len(text)),
    ]
    assert (
        collect_sorted(extract_main_text(pages_df), "page_id", "text", "n_chars")
        == expected
    )
    assert extract_main_text(pages_df.limit(0)).count() == 0


def test_job_extracts_full_article_from_every_page(spark, data_dir):
    def extract_article_text(page: str | None) -> str:
        article_html = "".join(re.findall(r"(?s)<article>(.*)</article>", page or ""))
        blocks = (
            html.unescape(re.sub(r"<[^>]*>", "", block)).split()
            for block in re.split(r"</?(?:p|h1)>", article_html)
        )
        return "\n\n".join(" ".join(words) for words in blocks if words)

    pages_pdf = read_pandas_table(data_dir, "pages")
    texts = map(extract_article_text, pages_pdf["html"])
    expected = sorted(
        (page_id, url, text, len(text))
        for page_id, url, text in zip(pages_pdf["page_id"], pages_pdf["url"], texts)
    )
    assert collect_sorted(jobs.page_texts(spark, data_dir)) == expected
