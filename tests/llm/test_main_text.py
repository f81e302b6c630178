"""Test main text extraction across page layouts, and the minimum cut against brute force."""

import re
import time
from html import unescape
from itertools import combinations, product
from random import Random

import pytest

from tests.llm.corpus import (
    run_corpus_sql,
    pages,
    generate_prose,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows
from tillbook.llm import queries
from tillbook.llm.html_blocks import Page
from tillbook.llm.main_text import (
    PRIOR_WEIGHTS,
    extract_main_text,
    train_block_classifier,
)
from tillbook.llm.mincut import find_source_side

FIRST = generate_prose(1, 4)
SECOND = generate_prose(2, 5)
OTHER = generate_prose(3, 2)
ARTICLE_HTML = f"<h1>Headline</h1><p>{FIRST}</p><p>Yes.</p><p>{SECOND}</p>"
ARTICLE_TEXT = f"Headline\n\n{FIRST}\n\nYes.\n\n{SECOND}"
LINKS_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section number {n}</a>' for n in range(6))
    + "</ul>"
)

LAYOUTS = {
    "semantic": f"""<!DOCTYPE html><html><head><title>Site</title><style>p{{}}</style>
        <script>let end = "</p>"</script></head><body class="has-sidebar">
        <header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><div id="cookieNotice"><p>{OTHER}</p></div>
        <main><article>{ARTICLE_HTML}</article><aside><p>{OTHER}</p></aside>
        <section class="comments"><article><p>{generate_prose(4, 30)}</p></article></section></main>
        <form><label>Name</label><button>Send</button></form><footer>{OTHER}</footer>""",
    "interrupted": f"""<article><header><h1>Headline</h1><p>By somebody</p></header><p>{FIRST}
        <div class="ad-slot">{OTHER}</div><p>Yes.<span class="advert">Buy</span>
        <!-- <p>{OTHER} --><p hidden>{OTHER}</p>
        <p>{SECOND}</p>{LINKS_HTML}<footer>Tags</footer></article><div>{OTHER}</div>""",
    "unmarked": f"<div>{LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div><div>Imprint 2020</div></div>",
    "unmarked with comments": f"""<div><p>{OTHER}</div>{LINKS_HTML}<div>{ARTICLE_HTML}</div>
        <div>{f"<div><a href='/u'>Reader</a><p>{generate_prose(5, 3)}</div>" * 6}</div>""",
    "tables": f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<tr><td><a href='/'>Home</a></table>",
    "wrapped in a form": f"<form><div class='menu'>{LINKS_HTML}</div><div>{ARTICLE_HTML}</div></form>",
}

# An article that ends with many short, non-paragraph blocks.
CELLS = [f"item {number}" for number in range(12)]
LISTINGS_HTML = (
    f"<ul><li>{'<li>'.join(CELLS)}</ul><table><tr><td>{'<td>'.join(CELLS)}</table>"
)
LISTINGS_TEXT = "\n\n".join([ARTICLE_TEXT, *CELLS, *CELLS])


@pytest.mark.parametrize("seed", range(30))
def test_min_cut_minimises_cost_then_source_side_size(seed):
    rng = Random(seed)
    gains = [rng.randint(-6, 6) for _ in range(9)]
    pairs = rng.choices([*combinations(range(9), 2)], k=14)
    edges = [(*pair, rng.randint(0, 4)) for pair in pairs]

    def compute_cost(labels):
        cut_capacity = sum(
            capacity for u, v, capacity in edges if labels[u] != labels[v]
        )
        return cut_capacity - sum(map(int.__mul__, gains, labels)), sum(labels)

    assert tuple(find_source_side(gains, edges)) == min(
        product((False, True), repeat=9), key=compute_cost
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<P>a &amp;lt; b&#233;&#x21;\n\t c<BR/>d<b>e</B>f", ["a &lt; bé! c def"]),
        ('<p title="a>b">1 < 2</p></div>tail<hr>more', ["1 < 2", "tail", "more"]),
        (
            "<p><b>open<br><p>next<svg><text>no</text></svg><svg/> one",
            ["open", "next one"],
        ),
        ("<b><p>one</b> block</p>", ["one block"]),
        ("<p>kept<script>never closed <p>text", ["kept"]),
        (f"&#{'0' * 5000}65;&#{'9' * 5000};", ["A\N{REPLACEMENT CHARACTER}"]),
    ],
    ids=["references", "stray", "unclosed", "misnested", "script", "numbers"],
)
def test_parses_blocks_from_malformed_html(html, blocks):
    assert [block.text for block in Page(html).blocks] == blocks


@pytest.mark.parametrize(
    "unit", ["<div>x", "<b>x</i>", "<i>", '<a b="', "<!--", "<", "<li><b>x"]
)
def test_parses_adversarial_html_in_linear_time(unit):
    start_time = time.process_time()
    Page("<u><div>" + unit * 40_000 + "</u>" * 40_000).shapes()
    assert time.process_time() - start_time < 10


@pytest.mark.parametrize("trained", [False, True])
def test_extracts_article_from_every_layout(spark, small_dir, trained):
    sample_df = queries.read_corpus_table(spark, small_dir, "pages")
    weights = train_block_classifier(sample_df if trained else sample_df.limit(0))
    assert (weights != PRIOR_WEIGHTS) == trained
    paragraphs = [generate_prose(seed, 2) for seed in range(5000)]
    cases = [
        *((name, html, ARTICLE_TEXT) for name, html in LAYOUTS.items()),
        *[(None, None, ""), ("empty", "", ""), ("menu", f"<nav>{LINKS_HTML}</nav>", "")]
        * 2,
        (
            "marked",
            f"<main><p>{OTHER}<article>{ARTICLE_HTML}{LISTINGS_HTML}</article></main>",
            LISTINGS_TEXT,
        ),
        (
            "plain",
            f"{LINKS_HTML}<div>{ARTICLE_HTML}{LISTINGS_HTML}</div>",
            LISTINGS_TEXT,
        ),
        (
            "divisions",
            f"{LINKS_HTML}<div><div>{FIRST}</div>{SECOND}</div>",
            f"{FIRST}\n\n{SECOND}",
        ),
        ("long", "<p>".join(["<div>", *paragraphs]), "\n\n".join(paragraphs)),
    ]
    pages_df = add_conflicting_columns(
        pages(spark, [(None, name, html) for name, html, _ in cases])
    )
    result_df = extract_main_text(pages_df.withColumnRenamed("row", "text"), weights)
    assert_rows_equal(
        result_df.select("url", "text"), [(name, text) for name, _, text in cases]
    )
    assert extract_main_text(pages_df.limit(0), weights).isEmpty()


def test_query_returns_article_blocks(spark, medium_dir):
    expected = []
    for page_id, url, html in collect_rows(run_corpus_sql(medium_dir, "FROM pages")):
        parts = re.split(
            "</?(?:h1|p)>", re.search("<article>(.*)</article>", html, re.S)[1]
        )
        blocks = (
            " ".join(unescape(re.sub("<.*?>", "", part)).split()) for part in parts
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    result_df = queries.page_main_text(spark, medium_dir)
    assert_rows_equal(result_df.select("page_id", "url", "text", "n_chars"), expected)
