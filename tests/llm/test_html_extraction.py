"""Tests for HTML parsing and block labelling. The pages defined here are synthetic."""

import time
from html import unescape
from itertools import pairwise, product
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marquee.llm import queries
from marquee.llm.crf import Chain, Crf, fit_crf
from marquee.llm.html_blocks import parse_page
from marquee.llm.html_extraction import (
    bootstrap_labels,
    extract_main_text,
    train_extractor,
)
from marquee.llm.html_features import page_chain
from marquee.llm.page_layouts import labelled_layout
from marquee.llm.tables import SCHEMAS
from tests.llm.support import (
    run_corpus_sql,
    generate_text,
    create_df_with_conflicting_columns,
)
from tests.support.tables import create_df, rows

PAGES_SCHEMA = SCHEMAS["pages"]

FIRST, SECOND, CHATTER = (
    f"{generate_text(seed, count)}." for seed, count in enumerate((60, 35, 90))
)
BODY_HTML = f"<p>{FIRST}</p><h2>Tides</h2><p>Yes.</p><ul><li>High water<li>Low water</ul><p>{SECOND}</p>"
ARTICLE_TEXT = f"Harbour news {FIRST} Tides Yes. High water Low water {SECOND}"
NAV_LINKS_HTML = (
    '<a href="/">Home</a> | <a href="/news">News</a> | <a href="/about">About us</a>'
)
LAYOUTS = {
    "semantic": f"""<header><h1>Gazette</h1><nav>{NAV_LINKS_HTML}</nav></header><main><article><header><h1>Harbour news</h1>
        </header>{BODY_HTML}<footer>Filed under boats</footer></article><section id="comments"><article><p>{CHATTER}</p>
        </article><article><p>{CHATTER}</p></article></section></main><aside><p>{CHATTER}</aside><footer>Gazette""",
    "named": f"""<div class="cookie-bar">This site stores small files on your device. <button>OK</button></div>
        <div id="topMenu">{NAV_LINKS_HTML}</div><div class="page has-sidebar"><div class="post"><h1>Harbour news</h1>
        <div class="ad-slot">{CHATTER}</div>{BODY_HTML}<form><label>Your address</label><input></form></div>
        <div class="sidebar"><h3>Popular</h3>{NAV_LINKS_HTML}</div></div><div class="comment-list"><p>{CHATTER}</p></div>""",
    "table": f"""<table><tr><td>{NAV_LINKS_HTML}</td><tr><td><a href="/a">Older story</a><br><a href="/b">Oldest story</a>
        <td><h1>Harbour news</h1>{BODY_HTML}<tr><td>&copy; Gazette. All rights reserved.</table>""",
    "unnamed": f"""<form><div class="x1">{NAV_LINKS_HTML}</div><div class="x2"><h1>Harbour news</h1>{BODY_HTML}</div>
        <div class="x3"><h3>More</h3><ul><li><a href="/a">Another story of the harbour</a></ul></div></form>""",
}


@pytest.fixture(scope="module")
def model(spark):
    return train_extractor(
        bootstrap_labels(
            create_df_with_conflicting_columns(spark, PAGES_SCHEMA, [(1, None, None)])
        )
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a<b>b</b>\n&amp;&nbsp;&#233;<br>c<p>d", ["ab & é c", "d"]),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>no --><p title="a>b">1 < 2',
            ["1 < 2"],
        ),
        ("<div>a<p>b</p>c</div>", ["a", "b", "c"]),
        (
            '<p hidden>no</p><p>a<span style="display: none">no</span>b<svg><text>no</svg>',
            ["ab"],
        ),
        ("<p hidden>no<p>a<b><div>b</b>c</div></span>d", ["a", "bc", "d"]),
        (f"<![if old]>a&#{'9' * 5_000};", ["a�"]),
        ('<script src="x"/><P>a<BR/>b</P ><!-->c<a href="cut off', ["a b", "c"]),
    ],
)
def test_blocks_contain_only_visible_text(html, blocks):
    assert [block.text for block in parse_page(html).blocks] == blocks


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <li> <td> <tr> <a> </a> <h1> <nav> <svg> </svg> <![ <! < > &# x".split()
        )
    )
)
def test_parses_malformed_html(fragments):
    page = parse_page("".join(fragments))
    assert len(page_chain(page).features) == len(page.blocks)


@pytest.mark.parametrize("unclosed", ["<a ", "<!--", '<a href="', "<script>"])
def test_parses_unclosed_markup_within_time_limit(unclosed):
    start_time = time.process_time()
    assert [block.text for block in parse_page(f"kept{unclosed * 200_000}").blocks] == [
        "kept"
    ]
    assert time.process_time() - start_time < 5


def test_viterbi_finds_highest_scoring_label_sequence():
    rng = Random(0)
    for _ in range(50):
        weights = {str(position): rng.gauss() for position in range(6)}
        transitions = [[[rng.gauss(), rng.gauss()] for _ in range(2)] for _ in range(2)]
        edges = rng.choices((0, 1), k=6)
        scores = {
            labels: sum(
                weight * label for weight, label in zip(weights.values(), labels)
            )
            + sum(
                transitions[edge][a][b]
                for edge, (a, b) in zip(edges[1:], pairwise(labels))
            )
            for labels in product((0, 1), repeat=6)
        }
        decoded = Crf(weights, transitions).decode(
            Chain([[name] for name in weights], edges)
        )
        assert tuple(decoded) == max(scores, key=scores.get)


def test_crf_learns_labels_that_depend_on_neighbours():
    chains = [
        Chain([[feature], ["plain"], ["plain"], ["plain"]], [0, 1, 1, 0])
        for feature in ("on", "off")
    ]
    labels = [[1, 1, 1, 0], [0, 0, 0, 1]]
    assert list(map(fit_crf(chains * 20, labels * 20).decode, chains)) == labels
    assert fit_crf([], []).decode(chains[0]) == [0] * 4


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layouts(spark, model, layout):
    pages_df = create_df(
        spark,
        PAGES_SCHEMA,
        [(1, "u", f"<title>Harbour news - Gazette</title><body>{LAYOUTS[layout]}")],
    )
    assert rows(extract_main_text(pages_df, model)) == [
        (1, "u", ARTICLE_TEXT, len(ARTICLE_TEXT))
    ]


def test_block_label_accuracy_on_held_out_layouts(model):
    is_correct = []
    for html, main_text in map(labelled_layout, range(10_000, 10_200)):
        page, expected_blocks = parse_page(html), set(main_text.split("\n"))
        is_correct += [
            label == (block.text in expected_blocks)
            for block, label in zip(page.blocks, model.decode(page_chain(page)))
        ]
    assert sum(is_correct) / len(is_correct) >= 0.96


def test_handles_edge_case_rows(spark, model):
    long_html = "<div>" * 5_000 + f"<article>{f'<p>{FIRST}' * 5_000}"
    records = [
        (None, None, None),
        (1, "u", ""),
        (1, "u", ""),
        (2, "u", "<p> "),
        (3, "u", long_html),
    ]
    pages_df = create_df_with_conflicting_columns(spark, PAGES_SCHEMA, records)
    expected = [
        (None, None, ""),
        (1, "u", ""),
        (1, "u", ""),
        (2, "u", ""),
        (3, "u", " ".join([FIRST] * 5_000)),
    ]
    assert rows(extract_main_text(pages_df, model)) == [
        (*row, len(row[2])) for row in expected
    ]
    assert rows(extract_main_text(pages_df.limit(0), model)) == []


def test_query_returns_article_element_text(spark, corpus):
    articles_sql = r"""
        SELECT page_id, regexp_replace(regexp_extract(html, '(?s)<article>(.*)</article>', 1), '<[^>]*>', ' ', 'g')
        FROM pages"""
    expected = [
        (page_id, " ".join(unescape(text).split()))
        for page_id, text in rows(run_corpus_sql(corpus, articles_sql))
    ]
    assert (
        rows(queries.page_main_text(spark, corpus).select("page_id", "text"))
        == expected
    )
