"""Tests for main-text extraction by wrapper induction, using synthetic sites."""

import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from levybook.llm.html_extraction import extract_main_text, wrapper_main_text
from levybook.llm.wrappers import extract_articles, read_article, annotate_pages
from tests.helpers import assert_same_rows
from tests.llm.corpora import random_text, read_sample_rows, with_clashing_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"
TAG_SOUP_TOKENS = (
    "<p> </p> <div> </div> <li> <td> <article> <h1> <nav> <a < > <!-- x y &".split()
)
LAYOUTS = {
    "bare divisions": (
        "<div>{standing}</div><div><h1>{title}</h1>{body}<div>Printed on recycled pixels</div></div>"
        "<div><ul>{links}</ul></div><div>All rights reserved</div>"
    ),
    "a table": "<table><tr><td>{links}<td><h1>{title}</h1>{body}<tr><td>{standing}</table>",
    "meaningless names": (
        '<div class="x1">{chatter}</div><div class="q"><h1>{title}</h1><div class="k">{body}<p>Tell a friend</p></div>'
        '</div><div class="z"><div class="y">{chatter}</div><div class="y">{chatter}</div></div>'
    ),
    "declared parts": (
        '<form><header><h1>Site</h1></header><div class="has-sidebar"><main><article><header><h1>{title}</h1></header>'
        '{body}<div class="adSlot">{chatter}</div><section id="comments"><article>{chatter}</article></section>'
        "</article></main><aside>{chatter}</aside></div><footer>{chatter}</footer></form>"
    ),
}


def site(rng, layout, count):
    """Yield `count` (page HTML, expected article text) pairs for one layout."""
    boilerplate = random_text(rng, 400)
    for _ in range(count):
        title, paragraphs = random_text(rng, 5), [
            random_text(rng, 40) for _ in range(rng.randrange(1, 9))
        ]
        links = "".join(
            f'<li><a href="/{n}">{random_text(rng, 6)}</a>'
            for n in range(rng.randrange(2, 6))
        )
        body = "".join(f"<p>{text}</p>" for text in paragraphs)
        page = layout.format(
            title=title,
            body=body,
            links=links,
            standing=boilerplate,
            chatter=random_text(rng, 10),
        )
        yield page, "\n".join([title, *paragraphs])


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_articles_from_each_layout(layout):
    pages, articles = zip(*site(random.Random(1), LAYOUTS[layout], 12))
    assert extract_articles(pages) == list(articles)


def test_detecting_unlabeled_boilerplate_requires_multiple_pages():
    pages, articles = zip(*site(random.Random(2), LAYOUTS["bare divisions"], 2))
    assert "recycled pixels" in extract_articles(pages[:1])[0]
    assert extract_articles(pages) == list(articles)


@pytest.mark.parametrize(
    "lengths",
    [[10] * 11 + [60], [10, 10, 60] * 4, [5, 200, 47, 48, 49, 120, 6, 96, 97, 8]],
)
@pytest.mark.parametrize("last", ['<div class="k">', "<div>"])
@pytest.mark.parametrize("block", ["<div>{}</div>", "<section><p>{}</p></section>"])
def test_removes_trailing_boilerplate_after_any_number_of_blocks(lengths, last, block):
    rng = random.Random(6)
    articles = [[random_text(rng, 12) for _ in range(1 + length)] for length in lengths]
    pages = [
        f"<div><h1>{title}</h1>{''.join(map(block.format, body))}{last}Printed on recycled pixels</div></div>"
        for title, *body in articles
    ]
    assert extract_articles(pages) == ["\n".join(article) for article in articles]


def test_duplicate_and_near_duplicate_articles_are_not_boilerplate():
    body = "".join(f"<p>{random_text(random.Random(n), 30)}" for n in range(9))
    for pages in (
        [
            f"<div>{n}</div><article><h1>Title</h1>{body}<p>end</article>"
            for n in range(8)
        ],
        [f"<article><h1>Title</h1>{body}<p>{n}</article>" for n in range(8)],
    ):
        assert {len(article.split("\n")) for article in extract_articles(pages)} == {11}


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<p> a\n\tb&nbsp;&amp;lt; <b>c</b>d &#x1F600;&eacute;<p>e<br>f",
            "a b &lt; cd 😀é\ne\nf",
        ),
        (
            "<script>x='</p>'</script><style>p{}</style><!-- <p>no --><P title='a>b'>1 < 2</P><script>open",
            "1 < 2",
        ),
        (
            "<p>a<span hidden>b</span><button>c</button><svg/>d</p></div><p style='display: none'>e<p>f<a href",
            "ad\nf",
        ),
        ("plain text", "plain text"),
        ("<div>" * 5000 + "deep", "deep"),
    ],
    ids=["references", "scripts", "hidden", "plain", "deep"],
)
def test_parses_markup_like_a_browser(page, text):
    assert extract_articles([page]) == [text]


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.sampled_from(TAG_SOUP_TOKENS))))
def test_malformed_html_yields_trimmed_blocks(pages):
    for article in extract_articles([" ".join(page) for page in pages]):
        assert not article or all(
            block and block == " ".join(block.split()) for block in article.split("\n")
        )


def test_handles_skewed_hosts_and_edge_case_rows(table, many_tasks):
    rng = random.Random(3)
    rows = [
        (
            f"https://{rng.choice([host, host.upper()])}.example:80/{rng.random()}",
            page,
            article,
        )
        for host, layout, count in zip("abcd", LAYOUTS.values(), (300, 10, 10, 10))
        for page, article in site(rng, layout, count)
    ]
    long_page = "<article>" + "".join(f"<div>line {n}</div>" for n in range(20_000))
    rows += [
        ("long", long_page, "\n".join(f"line {n}" for n in range(20_000))),
        (None, None, ""),
        ("", "", ""),
    ]
    rows = [
        *((n, *row) for n, row in enumerate(rows)),
        *[(None, "twice", "<p>same", "same")] * 2,
    ]
    pages_df = with_clashing_columns(table([row[:3] for row in rows], PAGES_SCHEMA))
    assert_same_rows(
        extract_main_text(pages_df),
        [(page_id, url, article) for page_id, url, _, article in rows],
    )


@pytest.mark.parametrize("count, script_chars", [(31, 300_000), (6, 2_200_000)])
def test_script_size_does_not_affect_extracted_text(table, count, script_chars):
    cases = site(random.Random(4), LAYOUTS["meaningless names"], count)
    rows = [
        (n, "https://a.example/", page, article)
        for n, (page, article) in enumerate(cases)
    ]
    padded_html_sql = (
        f"concat('<script>', repeat('x', {script_chars}), '</script>', html) AS html"
    )
    pages_df = table([row[:3] for row in rows], PAGES_SCHEMA).selectExpr(
        "page_id", "url", padded_html_sql
    )
    assert_same_rows(
        extract_main_text(pages_df),
        [(page_id, url, article) for page_id, url, _, article in rows],
    )


@pytest.mark.parametrize("waiting_bytes", [1, 5000, 1 << 30])
def test_spilling_to_disk_does_not_affect_extracted_text(waiting_bytes):
    pages, articles = zip(*site(random.Random(5), LAYOUTS["meaningless names"], 12))
    annotated_pages = annotate_pages(enumerate(pages), waiting_bytes)
    assert [(n, read_article(page)) for n, page in annotated_pages] == list(
        enumerate(articles)
    )


def find_mismatched_pages(table, cases):
    """Extract the pages as a single host and return the IDs of those whose text differs from the expected article."""
    pages_df = table(
        [(n, f"https://a.example/{n}", page) for n, (page, _) in enumerate(cases)],
        PAGES_SCHEMA,
    )
    extracted_rows = sorted(extract_main_text(pages_df).collect())
    return [
        row.page_id
        for row, (_, article) in zip(extracted_rows, cases, strict=True)
        if row.text != article
    ]


def test_removes_boilerplate_from_rare_layouts_on_large_host(table, many_tasks):
    rng = random.Random(7)
    counts = {"declared parts": 600, "meaningless names": 15, "bare divisions": 15}
    cases = [
        case
        for layout, count in counts.items()
        for case in site(rng, LAYOUTS[layout], count)
    ]
    assert len(find_mismatched_pages(table, cases)) == 0


def test_repeated_articles_on_large_host_are_not_boilerplate(table):
    rng = random.Random(8)
    cases = list(site(rng, LAYOUTS["declared parts"], 600))
    for class_name, num_varying in ("about", 0), ("story", 3):
        shared_paragraphs = [random_text(rng, 30) for _ in range(7)]
        for visit in range(6):
            body = shared_paragraphs + [
                random_text(rng, 30) for _ in range(num_varying)
            ]
            page = f'<article class="{class_name}"><h1>Title</h1><div>Visit {visit}</div><p>{"<p>".join(body)}</article>'
            cases.append((page, "\n".join(["Title", f"Visit {visit}", *body])))
    assert find_mismatched_pages(table, cases) == []


def test_empty_input_returns_no_rows(table):
    assert extract_main_text(table([], PAGES_SCHEMA)).collect() == []


def test_sample_corpus_matches_reference(spark, large_county):
    def parse_article(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = re.split("</?(?:p|h1|br)>", inner_html.replace("<b>", ""))
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    rows = [
        (*row[:2], parse_article(row[2]))
        for row in read_sample_rows(large_county, "pages", "page_id", "url", "html")
    ]
    assert_same_rows(
        wrapper_main_text(spark, large_county), [(*row, len(row[2])) for row in rows]
    )
