"""Tests for main text extraction from HTML. All pages are synthetic."""

import html
import re

import pytest

from tests.llm.corpus import prose
from tests.results import collect_unordered, collect_by_key
from vacancylake.llm import queries
from vacancylake.llm.page_lines import FURNITURE, extract_page_lines
from vacancylake.llm.page_text import extract_main_text, find_url_neighbours
from vacancylake.session import create_literal_df


def make_pages_df(spark, rows):
    schema = (
        "page_id long, url string, html string, text string, lines string, host string"
    )
    return create_literal_df(
        spark, [(*row, "clash", "clash", "clash") for row in rows], schema
    )


def make_article_lines(seed):
    return [
        f"Story {seed}",
        " ".join(prose(seed, 30)),
        " ".join(prose(-seed, 20)) + ".",
    ]


def make_non_semantic_page(lines, section="News", extra=""):
    """Build a page whose markup does not distinguish boilerplate from main content."""
    headline, *paragraphs = lines
    body = "".join(f"<p>{paragraph}" for paragraph in paragraphs)
    return (
        f"<div>The Example Times</div><div><h1>{headline}</h1><p>Filed under {section}</p>{body}"
        f"<p>Thanks for reading</div><div><p>{extra}</div><p>Printed on recycled pixels"
    )


def test_extracts_article_blocks_from_sample_pages(spark, sample_dir):
    def extract_article(page):
        blocks = re.split(
            r"</?(?:p|h1|br)>",
            re.search(r"(?s)<article>(.*)</article>", page)[1].replace("<b>", ""),
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    html_by_id = collect_by_key(
        queries.read_corpus_table(spark, sample_dir, "pages"), "page_id", "html"
    )
    texts = collect_by_key(
        queries.page_texts(spark, sample_dir), "page_id", "text", "n_chars"
    )
    assert texts == {
        page_id: (extract_article(page), len(extract_article(page)))
        for page_id, page in html_by_id.items()
    }


def test_removes_lines_shared_with_nearest_page(either_spark):
    long_article = ["Long", *(f"line {index}" for index in range(20_000))]
    rows = [
        (
            1,
            "https://a.example/news/1",
            make_non_semantic_page(make_article_lines(1), extra="Buy one hat"),
        ),
        (
            2,
            "http://A.example:80/news/2#top",
            make_non_semantic_page(make_article_lines(2), extra="Buy two hats"),
        ),
        (
            3,
            "https://a.example/sport/1",
            make_non_semantic_page(make_article_lines(3), "Sport"),
        ),
        (4, "https://a.example/sport/2", make_non_semantic_page(long_article, "Sport")),
        (5, "https://b.example/x", "<p>The same on both</p>"),
        (6, "https://b.example/x?ref=feed", "<p>The same on both</p>"),
        (
            7,
            "https://c.example/1",
            "<article><p>Quoted line<p>One</p><div>Print this page</div></article>",
        ),
        (
            8,
            "https://c.example/2",
            "<article><p>Quoted line<p>Two more</p><div>Print this page</div></article>",
        ),
        (
            8,
            "https://c.example/2",
            "<article><p>Quoted line<p>Two more</p><div>Print this page</div></article>",
        ),
        (9, None, "<p>The Example Times"),
        (10, "https://a.example/news/1b", None),
        (11, "not a url", ""),
        (
            12,
            "https://e.example/1",
            "<p>Weather: fog<main><p>First piece<p>Support our work</main>",
        ),
        (
            13,
            "https://e.example/2",
            "<p>Weather: sun<main><p>Second piece<p>Support our work</main>",
        ),
        (
            14,
            "https://f.example/",
            "<table><tr><td>Hats<td><h2>Old style</h2>The first line<br>Next<tr><td>Visits: 9",
        ),
        (None, "https://d.example/", "bare &amp; plain"),
    ]
    assert collect_unordered(
        extract_main_text(make_pages_df(either_spark, rows)), "page_id", "text"
    ) == {
        **{(seed, "\n".join(make_article_lines(seed))): 1 for seed in (1, 2, 3)},
        (4, "\n".join(long_article)): 1,
        (5, "The same on both"): 1,
        (6, "The same on both"): 1,
        (7, "Quoted line\nOne"): 1,
        (8, "Quoted line\nTwo more"): 2,
        (9, "The Example Times"): 1,
        (10, ""): 1,
        (11, ""): 1,
        (12, "First piece"): 1,
        (13, "Second piece"): 1,
        (14, "Old style\nThe first line\nNext"): 1,
        (None, "bare & plain"): 1,
    }


def test_pairs_pages_of_large_host_across_partitions(spark):
    rows = [
        (page_id, f"https://big.example/{page_id:04}", "") for page_id in range(500)
    ]
    pairs = collect_unordered(
        find_url_neighbours(
            make_pages_df(spark, [*rows, (900, "https://small.example/", "")])
        ),
        "page_id",
        "neighbour_id",
    )
    assert pairs == {
        pair: 1
        for page_id in range(499)
        for pair in ((page_id, page_id + 1), (page_id + 1, page_id))
    }


def test_empty_input_produces_no_rows(spark):
    assert extract_main_text(make_pages_df(spark, [])).count() == 0


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p>a <b>b</b>c\n d&nbsp;&lt;e&#33;<br>f", ["a bc d <e!", "f"]),
        (
            "<title>t</title><script>'</p>x'</script><style>p{}</style><!-- c --><p hidden>h<p>seen",
            ["seen"],
        ),
        (
            "<header>h</header><nav>n</nav><p>body</p><aside>a</aside><form>f</form><footer>f",
            ["body"],
        ),
        (
            "<div class='cookie-notice'>c</div><div id=comments><article>c</article></div><p>body",
            ["body"],
        ),
        ("<body class=sidebar><div class=has-sidebar><p>body</div>", ["body"]),
        (
            "<p>outside<article><header><h1>head</h1></header><ul><li>one<li>two</ul></article>",
            ["head", "one", "two"],
        ),
        (
            "<div><a href=/>Home</a> <a href=/a>About</a></div><p>See <a href=/b>this</a> now",
            ["See this now"],
        ),
        (
            "<form><nav>menu</nav><article><h1>head</h1>body</article>advert</form>",
            ["head", "body"],
        ),
        (
            "<article><p>body</p><section><article>comment</article></section></article>",
            ["body"],
        ),
        (
            "<main><div class=post><p>the whole body</p></div><div>reply</div></main>",
            ["the whole body"],
        ),
        ("<![broken <p>x</p></div></span><p>after<", ["x", "after<"]),
        ("<div>" * 5_000 + "deep", ["deep"]),
    ],
    ids=lambda value: str(value)[:20],
)
def test_separates_content_from_boilerplate_using_markup(page, expected):
    assert [
        line.text for line in extract_page_lines(page) if line.role != FURNITURE
    ] == expected
