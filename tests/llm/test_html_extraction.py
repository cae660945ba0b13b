"""Tests for HTML main text extraction. All pages are synthetic."""

from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pricedock.llm.boosting import BoostedTrees
from pricedock.llm.html_dom import DomForest
from pricedock.llm.html_extraction import MainTextExtractor, decode_tree
from pricedock.llm.html_layouts import ARTICLE_LETTER, OTHER_LETTER, SyntheticPageLayout
from tests.comparing import evaluate, create_df

HEADLINE = "The river is back in its old bed"
PARAGRAPHS = [
    "After six years of digging, the river runs through the meadows again. Engineers opened the "
    "last dam on Monday, and the water found its former course within hours.",
    "Not everyone is pleased.",
    "Farmers downstream fear wetter fields in spring, and have asked the council to pay for new "
    "drains. A decision is expected before the end of the year.",
]
ARTICLE_HTML = f"<h1>{HEADLINE}</h1>" + "".join(f"<p>{text}</p>" for text in PARAGRAPHS)
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(5))
    + "</ul>"
)
READER_COMMENT = "<p>I walked there last week and cannot see what all the money was spent on, honestly.</p>"
AD_TEXT = "Boots for all weathers, now at half price while stocks last."
PAGES = {
    "tags": f"<header><h2>Valley News</h2><nav>{LINKS}</nav></header><main><article>{ARTICLE_HTML}"
    f"<aside><p>{AD_TEXT}</p></aside></article><section id=comments>{READER_COMMENT * 9}</section></main>"
    "<footer><p>Printed and published by Valley News.</p></footer>",
    "classes": f'<div class="cookieBanner">We use cookies to count visits.</div><div class="layout '
    f'with-sidebar"><div id=menu>{LINKS}</div><div class="post-body">{ARTICLE_HTML}<div class="ad-box">'
    f'{AD_TEXT}</div></div><div class="sidebar">{READER_COMMENT}</div></div><div id=footer>Imprint</div>',
    "no names": f'<div class="a1">{LINKS}</div><div class="b2">{AD_TEXT}</div><div class="c3">{ARTICLE_HTML}'
    f'</div><div class="d4"><h3>Your views</h3>{f"<div><b>Sam</b>{READER_COMMENT}</div>" * 4}</div>'
    '<div class="e5">Printed and published by Valley News.</div>',
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE_HTML}<tr><td><a href=/top>Back to top</a></table>",
    "one form": f"<form><nav>{LINKS}</nav><div id=content>{ARTICLE_HTML}</div><footer>Imprint</footer>",
    "bare": ARTICLE_HTML,
}


@pytest.fixture(scope="module")
def extractor(spark) -> MainTextExtractor:
    rows = [(None, None), (1, ""), (1, ""), (2, "<article><p>Only this.</article>")]
    return MainTextExtractor.fit(create_df(spark, rows, "page_id long, html string"))


def extract_text_blocks(html: str) -> list[str]:
    return list(filter(None, DomForest([html]).text))


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<p> a&amp;b &#233;\n\t<i>c</i>d&nbsp;e </p>&#" + "9" * 5000,
            ["a&b é cd e", "\ufffd"],
        ),
        ("<p><b>one<br><p>two<br>lines<br> <br>three", ["one", "two lines", "three"]),
        ("<div>a<p>b</p>c</span></div></div>d", ["a", "b", "c", "d"]),
        ('<title>t</title><script>"</p>"</script><style>p{}</style><!-- c -->a', ["a"]),
        ('<p hidden>x<p>a<span style="display: none"><span>x</span>x</span>b', ["ab"]),
        ("<ul><li>a<li>b<ul><li>c</ul></ul>1 < 2<![if x]>", ["a", "b", "c", "1 < 2"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=["references", "breaks", "stray tags", "not prose", "hidden", "lists", "deep"],
)
def test_extracts_text_blocks_from_malformed_html(html, expected):
    assert extract_text_blocks(html) == expected


@given(st.lists(st.sampled_from("<p> </p> <div> </div> <td> <svg> < &# x".split())))
def test_arbitrary_markup_parses_to_well_formed_trees(fragments):
    forest = DomForest(["".join(fragments), "<p>next page"])
    assert (forest.end <= forest.end[forest.parent]).all() and forest.text[
        -1
    ] == "next page"


@given(
    st.lists(st.tuples(st.integers(0, 99), st.integers(-5, 5)), min_size=1, max_size=8)
)
def test_decode_tree_selects_highest_scoring_rooted_subtree(nodes):
    parents = np.array(
        [raw_parent % max(i, 1) for i, (raw_parent, _) in enumerate(nodes)]
    )
    log_odds = np.array([value for _, value in nodes], float)
    masks = map(np.array, product([False, True], repeat=len(nodes)))
    best_score = max(log_odds @ mask for mask in masks if (mask <= mask[parents]).all())
    selected = np.array(decode_tree(parents, log_odds))
    assert (selected <= selected[parents]).all() and log_odds @ selected == best_score


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).uniform(-1, 1, (3, 6000)).astype(np.float32)
    labels = features[0] * features[1] > 0.1
    trees = BoostedTrees.fit(features[:, :4000].copy(), labels[:4000])
    assert (
        (trees.log_odds(features[:, 4000:].copy()) > 0) == labels[4000:]
    ).mean() > 0.96


def test_extracts_article_from_each_layout(spark, extractor):
    actual = evaluate(spark, extractor.main_text("value"), PAGES.values())
    expected = "\n\n".join([HEADLINE, *PARAGRAPHS])
    assert {name: actual[html] for name, html in PAGES.items()} == dict.fromkeys(
        PAGES, expected
    )


def test_generalizes_to_unseen_layouts(spark, extractor):
    pages = [SyntheticPageLayout(seed).html() for seed in range(10**6, 10**6 + 300)]
    extracted = "".join(evaluate(spark, extractor.main_text("value"), pages).values())
    n_article_chars = "".join(DomForest(pages).text).count(ARTICLE_LETTER)
    assert (
        extracted.count(ARTICLE_LETTER) > 0.97 * n_article_chars
        and extracted.count(OTHER_LETTER) < 0.02 * n_article_chars
    )


def test_empty_and_very_long_pages(spark, extractor):
    texts = [f"Paragraph {i} of a story that goes on and on." for i in range(20_000)]
    long_page = f"<nav>{LINKS}</nav><article><p>{'<p>'.join(texts)}</article>"
    expected = {
        None: "",
        "": "",
        "<script>x</script>": "",
        long_page: "\n\n".join(texts),
    }
    expected[f"<nav>{LINKS}</nav><footer>Nothing here.</footer>"] = ""
    assert evaluate(spark, extractor.main_text("value"), expected) == expected
