"""All sites and pages in these tests are synthetic."""

import re
from collections import Counter
from html import unescape

import pyarrow.parquet as pq
import pytest

from airprox.llm import queries, templates
from airprox.llm.html_tree import Page
from tests.llm.corpus import random_text, with_conflicting_columns
from tests.support import NO_BROADCAST_CONF, settings


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("plain &amp; simple", "plain & simple"),
        ("<P>a\n  b<b>c</b> &lt;p&gt; &#233;&nbsp;<p>d<br>e", "a bc <p> é\nd\ne"),
        (
            "<script>x = '</p><p>no'</script><style>p{}</style><!-- <p>no</p> --><p title='a>b'>1 < 2</p>",
            "1 < 2",
        ),
        (
            "<header>no</header><div>no</div><article><header><h1>T</h1></header><p>a<aside>no</aside>b</article>",
            "T\na\nb",
        ),
        (
            "<main><p>a <span class='ad-slot'>no</span>b<form><label>no</form></main>",
            "a b",
        ),
        ("<main><p>a<div id=comments><article>no</article></div></main>", "a"),
        (
            "<form><div class='with-sidebar'><main>a</main><div class=sidebar>no</div></div></form>",
            "a",
        ),
        (
            "<ul><li><a href=/>no</a><li><a href=/a>no</a></ul>"
            "<p hidden>no<p class=read>see <a href=/>this</a>",
            "see this",
        ),
        ("<article>a</article>no<article>b</article>", "a\nb"),
        ("<table><tr><td class=nav>no<td>a<tr><td>b</table></div></b>", "a\nb"),
        ("<p>cut off <a href='x", "cut off"),
        pytest.param(
            "<div>" * 20_000 + "deep" + "<" * 20_000, "deep" + "<" * 20_000, id="deep"
        ),
    ],
)
def test_extracts_main_text_from_single_page(html, text):
    assert templates.TemplateThresholds().main_text(Page(html), {}) == text


def run_extraction(spark, rows):
    pages = with_conflicting_columns(
        spark.createDataFrame(rows, "url string, html string, expected string")
    )
    actual = templates.with_main_text(pages).collect()
    assert Counter(row[:3] for row in actual) == Counter(rows)
    assert all(row.host == row.template == "mine" for row in actual)
    return actual


@pytest.mark.parametrize("plan", [{}, NO_BROADCAST_CONF], ids=["broadcast", "shuffled"])
def test_removes_only_boilerplate_frequent_within_a_host(spark, plan):
    slogan = "Fresh news every day"
    call_to_action = "Tell a friend"
    quote = "A much quoted line"

    def make_div_page(body):
        return f"<div><div><b>{slogan}</b></div><div><p>{body}</p></div></div>"

    def make_article_page(lines):
        return (
            "<article>"
            + "".join(f"<p>{line}</p>" for line in [*lines, call_to_action])
            + "</article>"
        )

    articles = [[random_text(i, 9), *[quote] * (i % 2)] for i in range(10)]
    rows = [
        *(
            (
                f"https://user@A.test:80/{i}",
                make_div_page(random_text(i, 9)),
                random_text(i, 9),
            )
            for i in range(3)
        ),
        *(
            (f"http://a.test?{i}", make_div_page(random_text(i, 9)), random_text(i, 9))
            for i in range(3, 6)
        ),
        ("https://b.test/", make_div_page("elsewhere"), f"{slogan}\nelsewhere"),
        *(
            (f"https://c.test/{i}", make_article_page(lines), "\n".join(lines))
            for i, lines in enumerate(articles)
        ),
        *(
            (
                f"https://d.test/{i}",
                f"<div class=ad>{i}</div><p>one story</p>",
                "one story",
            )
            for i in range(9)
        ),
        *((None, make_div_page(i), f"{slogan}\n{i}") for i in range(6)),
    ]
    with settings(spark, plan):
        assert [
            row for row in run_extraction(spark, rows) if row.text != row.expected
        ] == []


def test_edge_case_pages_and_empty_input(spark):
    long_text = random_text(1, 100_000)
    rows = [
        ("https://a.test", None, ""),
        ("", "", ""),
        (None, None, ""),
        *[("no url", f"<p>{long_text}", long_text)] * 2,
    ]
    assert all(row.text == row.expected for row in run_extraction(spark, rows))
    assert run_extraction(spark, []) == []


def test_extracts_article_text_from_sample(spark, sample):
    expected = {}
    for page in pq.read_table(f"{sample.folder}/pages.parquet").to_pylist():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        expected[page["page_id"]] = "\n".join(
            " ".join(unescape(block).split()) for block in blocks if block.strip()
        )
    assert {
        row.page_id: row.text
        for row in queries.extract_page_texts(spark, sample.folder).collect()
    } == expected
