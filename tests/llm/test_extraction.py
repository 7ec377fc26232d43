"""Tests for HTML main-content extraction. All pages are synthetic."""

import html
import re
from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staymart.llm import queries
from staymart.llm.dom import Forest
from staymart.llm.extraction import (
    PageModel,
    extract_text,
    fit_extractor,
    node_features,
    auto_label_pages,
)
from staymart.llm.layouts import PageBuilder, generate_pages
from staymart.sources.tables import read_table
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)

TITLE = "Harbour ferry returns after ten years"
FIRST_PARAGRAPH = (
    "The old ferry crossed the harbour again on Monday, ten years after it was laid up. "
    * 2
)
LAST_PARAGRAPH = (
    "Tickets cost the same as the bus, and bicycles travel free outside the rush hour."
)
READER_COMMENT = (
    "I took that boat to school every day, and I have missed it ever since it stopped. "
    * 4
)
ARTICLE = [
    TITLE,
    FIRST_PARAGRAPH.strip(),
    "It was full.",
    "What it costs",
    LAST_PARAGRAPH,
]
BODY_HTML = (
    f"<p>{FIRST_PARAGRAPH}<p>It was full.<h2>What it costs</h2><p>{LAST_PARAGRAPH}</p>"
)
NAV_LINKS_HTML = "<ul><li><a href=/>Home</a><li><a href=/news>News</a><li><a href=/sport>Sport</a></ul>"
HAND_WRITTEN_PAGES = {
    "semantic": f"""<header><h1>The Daily Tide</h1><p>News from the coast since 1901.</p>
        <nav>{NAV_LINKS_HTML}</nav></header><main><article><header><h1>{TITLE}</h1></header>{BODY_HTML}
        <aside><p>{READER_COMMENT}</p></aside><section id="comments"><h2>Comments</h2>
        {f"<article><p>{READER_COMMENT}</p></article>" * 30}</section></article></main>
        <footer><p>© The Daily Tide. All rights reserved.</p></footer>""",
    "class names": f"""<body class="single has-sidebar"><div class="cookieBanner"><p>We use cookies
        to improve your visit. By reading on you agree to that.</p><button>OK</button></div>
        <div id="topnav">{NAV_LINKS_HTML}</div><div class="layout with-sidebar"><div class="post">
        <h1>{TITLE}</h1><div class="entry-content">{BODY_HTML}<div class="ad-slot">Sail away this summer
        with a tenth off every cabin.</div></div><form><p>Get our stories by mail.</p><input></form>
        </div><div class="comment-list"><div class="comment-body"><p>{READER_COMMENT}</p></div></div>
        <div class="sidebar"><p>{READER_COMMENT}</p></div></div>
        <div class="site-footer">Made here.</div>""",
    "no names": f"""<div class="c1">{NAV_LINKS_HTML}</div><div class="c2"><div class="c3"><h1>{TITLE}</h1>
        {BODY_HTML}</div><div class="c4"><h3>3 replies</h3>
        {f"<div><b>reader</b> <span>two days ago</span><p>{READER_COMMENT}</p></div>" * 3}</div></div>
        <div class="c5"><h3>Most read</h3>{NAV_LINKS_HTML}</div><div class="c6">© The Daily Tide</div>""",
    "inline and custom elements": f"""<nav>{NAV_LINKS_HTML}</nav><article><h1>{TITLE}</h1>
        <ins class="adsbygoogle">{READER_COMMENT}</ins> <a class="sponsored" href=/>Sail away.</a>{BODY_HTML}
        <cookie-notice><p>We use cookies to improve your visit.</p></cookie-notice></article>""",
    "names run together": f"""<div id="maincontent"><h1>{TITLE}</h1><div class="commentary">{BODY_HTML}
        </div><div class="adbox">{READER_COMMENT}</div><div class="usercomments"><p>{READER_COMMENT}</div></div>""",
    "table": f"""<table><tr><td colspan=2><a href=/>The Daily Tide</a><tr><td>{NAV_LINKS_HTML}
        <td><h1>{TITLE}</h1>{BODY_HTML}<tr><td colspan=2>© The Daily Tide</table>""",
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_extractor(generate_pages(spark, queries.LAYOUT_PAGES))


def extract_page_texts(spark, model, pages: list) -> list[str]:
    df = spark.createDataFrame([(page,) for page in pages], "html string").coalesce(1)
    return [row.text for row in extract_text(df, model).collect()]


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a <b>b</b>c<br>d<p>e", ["a bc d", "e"]),
        ("<P title='1>2'>&lt;p&gt; &amp;amp; &#x41;&nbsp;\n b", ["<p> &amp; A b"]),
        (
            '<script>x="</p>"</script><style>p{}</style><!-- <p>no --><title>t</title>a',
            ["a"],
        ),
        (
            "<div hidden><p>no</div>a<span style='display: none'>no</span>b<svg/>c",
            ["abc"],
        ),
        ("<ul><li>a<li>b</ul>1 < 2</div><hr>c<p class=", ["a", "b", "1 < 2", "c"]),
        (
            "<div>a <i class=ad>b</i> c<pre><i class=comment>d</i> e</pre>",
            ["a b c", "d e"],
        ),
        (
            "<div> <i class=ad>a</i> b<p>c</div><i class=lead>d</i>e",
            ["a", "b", "c", "de"],
        ),
        ("&#" + "9" * 5000 + "; &#000000000065;", ["� A"]),
    ],
)
def test_parses_html_into_text_blocks(page, blocks):
    assert [text for text in Forest([page]).texts if text] == blocks


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [*"<>='& x", *"</ p div li td h1 a svg script hidden !--".split()]
        )
    )
)
def test_arbitrary_markup_parses_to_valid_tree(fragments):
    forest = Forest(["".join(fragments), ""])
    assert (forest.end <= forest.end[forest.parent]).all() and len(forest.roots) == 2
    assert node_features(forest).shape[1] == len(forest)


def test_message_passing_matches_brute_force_marginals():
    forest = Forest(["<div><p>a</p>b</div>c"])
    rng = np.random.default_rng(0)
    model = PageModel(rng.normal(size=(len(forest), 3)), rng.normal(size=(3, 3)))
    nodes = np.arange(len(forest))
    marginals = np.zeros((len(forest), 3))
    pair_marginals = np.zeros((3, 3))
    for states in map(np.array, product(range(3), repeat=len(forest))):
        edges = states[forest.parent[1:]], states[1:]
        weight = np.exp(model.weights[nodes, states].sum() + model.ties[edges].sum())
        marginals[nodes, states] += weight
        np.add.at(pair_marginals, edges, weight)
    actual_marginals, actual_pair_marginals = model.marginals(forest, nodes[None])
    assert actual_marginals == pytest.approx(marginals / marginals[0].sum())
    assert actual_pair_marginals == pytest.approx(pair_marginals / marginals[0].sum())


@pytest.mark.parametrize("name", HAND_WRITTEN_PAGES)
def test_extracts_article_from_hand_written_pages(spark, model, name):
    assert (
        extract_page_texts(spark, model, [HAND_WRITTEN_PAGES[name]])[0].split("\n\n")
        == ARTICLE
    )


def test_prefers_short_article_over_unmarked_comments(spark, model):
    article = f"<article><h1>{TITLE}</h1><p>Timetable to follow</p></article>"
    page = f"<nav>{NAV_LINKS_HTML}</nav>{article}<div>{f'<p>{READER_COMMENT}</p>' * 4}</div>"
    assert extract_page_texts(spark, model, [page]) == [
        f"{TITLE}\n\nTimetable to follow"
    ]


def test_generalizes_to_held_out_layouts(spark, model):
    pages, expected_texts = zip(
        *(PageBuilder(Random(f"unseen {n}")).page() for n in range(500))
    )
    num_correct = num_errors = 0
    for actual, expected in zip(
        extract_page_texts(spark, model, pages), expected_texts
    ):
        actual = set(actual.split("\n\n"))
        expected = set(expected.split("\n\n"))
        num_correct = num_correct + len(actual & expected)
        num_errors = num_errors + len(actual ^ expected)
    assert num_errors < 0.02 * num_correct


def test_extracts_articles_from_crawled_pages(spark, sample_market):
    pages = dict(
        read_table(spark, sample_market, "pages").select("page_id", "html").collect()
    )
    rows = queries.page_texts(spark, sample_market).collect()
    assert len(rows) == len(pages)
    for row in rows:
        article = (
            pages[row.page_id].partition("<article>")[2].partition("</article>")[0]
        )
        blocks = (
            re.sub("<br?>", " ", block) for block in re.split("</?(?:p|h1)>", article)
        )
        blocks = (" ".join(html.unescape(block).split()) for block in blocks)
        assert (row.text, row.n_chars) == (
            "\n\n".join(filter(None, blocks)),
            len(row.text),
        )


def test_auto_labels_only_plain_articles(spark):
    plain_page = f"{NAV_LINKS_HTML}<article><h1>{TITLE}</h1>{BODY_HTML}</article>"
    pages = [plain_page, *HAND_WRITTEN_PAGES.values(), None]
    labelled_df = auto_label_pages(
        spark.createDataFrame([(page,) for page in pages], "html string")
    )
    assert [row.text for row in labelled_df.collect()] == ["\n\n".join(ARTICLE)]


def test_handles_edge_case_pages_and_conflicting_columns(spark, model):
    long_page = f"<article><h1>{TITLE}</h1>{BODY_HTML * 3000}"
    nested_page = f"{'<div>' * 3000}<h1>{TITLE}</h1>{BODY_HTML}"
    pages = [
        None,
        "",
        f"<nav>{NAV_LINKS_HTML}</nav>",
        long_page,
        nested_page,
        nested_page,
    ]
    df = spark.createDataFrame([(page,) for page in pages], "html string").coalesce(1)
    rows = extract_text(with_conflicting_columns(df, "text"), model).collect()
    expected_blocks = [[""], [""], [""], [TITLE, *ARTICLE[1:] * 3000], ARTICLE, ARTICLE]
    assert [row.text.split("\n\n") for row in rows] == expected_blocks
    assert_conflicting_columns_preserved(rows)
    assert extract_page_texts(spark, model, []) == []


def test_untrained_model_extracts_no_text(spark):
    untrained_model = fit_extractor(
        spark.createDataFrame([(None, "a")], "html string, text string")
    )
    assert extract_page_texts(spark, untrained_model, [BODY_HTML]) == [""]
