"""Tests for main text extraction from HTML. All pages, including the malformed ones, are synthetic."""

from __future__ import annotations

import re
from html import unescape

import pyarrow.parquet as pq
import pytest

from hemicycle.llm.extraction import extract_text, learn_host_paths
from hemicycle.llm.markup import ParsedPage
from hemicycle.llm.queries import main_text
from hemicycle.sources.tables import literal_table
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import rows

PAGES_SCHEMA = "page_id int, url string, html string"


@pytest.mark.parametrize(
    "html, blocks",
    [
        (
            "<P>a <B>b</b>c&amp;&#233;&lt;i&gt;\n\t d<br/>e<p>1 < 2",
            ["a bc&é<i> d", "e", "1 < 2"],
        ),
        ('<script>"</p>x"</script><!-- <p>y --><p title="a>b">z<style>p{}', ["z"]),
        (
            '<p class="ad">buy<p>news <span class="share">it</span><button>ok</button></p></i></div>',
            ["news"],
        ),
        (
            "<nav>a</nav><header>b</header><aside>c</aside><form><p>d</form><div hidden>e</div><footer>f",
            [],
        ),
        (
            "<ul><li><a>Home</a><li>a fact with a <a>link</a></ul><p><a>source</a>",
            ["a fact with a link", "source"],
        ),
        (
            "<article><header><h1>Title</h1></header><p>x<div id='comments'><article>y",
            ["Title", "x"],
        ),
        (
            '<form><div class="sidebar-layout"><main class="has-ads"><p>x</main></div></form>',
            ["x"],
        ),
        ("<b><p>one</b> sentence</p>", ["one sentence"]),
    ],
)
def test_parses_html_into_text_blocks(html, blocks):
    assert ParsedPage(html).blocks == blocks


def test_extracts_exact_article_text_from_sample(spark, sample_dir):
    def extract_article(html: str) -> str:
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(unescape(part).split()) for part in parts))
        )

    pages = pq.read_table(f"{sample_dir}/pages.parquet").sort_by("page_id").to_pylist()
    expected = [
        (page["page_id"], page["url"], text := extract_article(page["html"]), len(text))
        for page in pages
    ]
    assert rows(main_text(spark, sample_dir).drop("path")) == expected


def test_host_path_overrides_page_path_when_boilerplate_is_longer_than_article(
    spark, at_any_size
):
    def make_page(page_id: int, num_words: int) -> str:
        article = f'<h1>No. {page_id}</h1><div class="c-100{page_id} x"><p>{generate_text(page_id, num_words)}</p></div>'
        return f'<div class="w">{article}</div><div class="y"><p>{generate_text(-page_id - 9, 40)}</p></div>'

    data = [
        (n, f"https://{'WWW.' * (n % 2)}news.example:8{n}/a", make_page(n, 90))
        for n in range(3)
    ]
    data += [(3, "http://me@news.example?b", make_page(3, 5))] * 5 + [
        (4, "https://other.example/", make_page(3, 5))
    ]
    data += [
        (
            5,
            "https://news.example/about",
            "<div><p>Another template</p></div><div>x</div>",
        )
    ]
    pages_df = literal_table(spark, data, PAGES_SCHEMA)
    assert rows(learn_host_paths(pages_df)) == [
        ("news.example", "page>div.w>div.c-#.x", 3)
    ]
    texts = dict(rows(extract_text(pages_df), "page_id", "text"))
    assert [texts[n] for n in (3, 4, 5)] == [
        f"No. 3\n{generate_text(3, 5)}",
        generate_text(-12, 40),
        "Another template",
    ]


def test_considers_all_host_templates_and_selects_match_with_most_votes(
    spark, at_any_size
):
    def make_page(*articles: tuple[int, str]) -> str:
        parts = "".join(
            f'<div class="t{template}"><p>{article}</p></div>'
            for template, article in articles
        )
        return f'{parts}<div class="y"><p>{generate_text(999, 40)}</p></div>'

    short_pages = [make_page((template, f"Brief {template}")) for template in range(20)]
    short_pages += [
        make_page((1, "Fewer votes"), (9, "Most votes")),
        make_page((3, "Sorts last"), (2, "Sorts first")),
    ]
    long_pages = [
        make_page((template, generate_text(n, 90)))
        for n, template in enumerate([*range(20), *range(20), 9])
    ]
    pages_df = literal_table(
        spark,
        [
            (n, "https://news.example/", html)
            for n, html in enumerate(short_pages + long_pages)
        ],
        PAGES_SCHEMA,
    )
    expected = [
        *(f"Brief {template}" for template in range(20)),
        "Most votes",
        "Sorts first",
    ]
    for host_paths_df in (None, learn_host_paths(pages_df)):
        assert [
            text
            for _, text in rows(
                extract_text(pages_df, host_paths_df), "page_id", "text"
            )
        ][:22] == expected


def test_extracts_text_from_layouts_without_semantic_class_names(spark):
    body = f"<p>{generate_text(1, 60)}</p>"
    boilerplate = f"<p>{generate_text(2, 12)}</p>"
    layouts = {
        f'<div class="col-4">{boilerplate}</div><div class="col-8"><h1>T</h1>{body}</div>': [
            "T",
            "B",
        ],
        f"<table><tr><td>{boilerplate}<td><h1>T</h1>{body}<tr><td>{boilerplate}</table>": [
            "T",
            "B",
        ],
        f'<div><h1>T</h1><div class="lead">L</div><div class="b">{body}</div><div>{boilerplate}</div></div>': [
            "T",
            "L",
            "B",
        ],
        f'<h1>Site</h1><div class="content sidebar-left"><h1>T</h1><h2 class="header">L</h2>{body}': [
            "T",
            "L",
            "B",
        ],
        f'<div class="part">{body}</div><div class="z">{boilerplate}</div><div class="part">L</div>': [
            "B",
            "L",
        ],
        f"<article>{boilerplate}</article><article><h1>T</h1><section>{body}</section><p>L</article>": [
            "T",
            "B",
            "L",
        ],
    }
    actual = rows(
        extract_text(
            literal_table(
                spark, [(n, None, html) for n, html in enumerate(layouts)], PAGES_SCHEMA
            )
        )
    )
    assert [
        text.replace(generate_text(1, 60), "B").split("\n") for _, _, text, _ in actual
    ] == list(layouts.values())


def test_handles_malformed_long_and_duplicate_pages(spark):
    data = [
        (0, None, None),
        (1, "", ""),
        (2, "?", "bare text"),
        (2, "?", "bare text"),
        (3, None, "<nav>menu"),
    ]
    data += [
        (4, "//h", "<div>" * 20_000 + "deep"),
        (5, "//h", "<p>line" * 30_000 + '<a href="' + "x" * 100_000),
    ]
    data += [(None, None, "<div class=a>one</div><div class=b>two</div>")]
    pages_df = with_conflicting_columns(
        literal_table(spark, data, PAGES_SCHEMA), "host", "paths", "outline", "text"
    )
    expected = [
        "",
        "",
        "bare text",
        "bare text",
        "",
        "deep",
        "\n".join(["line"] * 30_000),
        "two",
    ]
    assert [
        row[1:] for row in rows(extract_text(pages_df), "page_id", "text", "host")
    ] == [(t, "host") for t in expected]
    assert rows(extract_text(pages_df.limit(0))) == []
