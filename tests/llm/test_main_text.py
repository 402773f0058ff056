"""Test HTML parsing and main content extraction. All pages, comments and malformed markup are synthetic."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dealsift.llm.boosted_trees import BoostingSettings, fit_trees
from dealsift.llm.dom import parse_pages
from dealsift.llm.main_text import (
    extract_main_text,
    predict_content_mask,
    train_extractor,
)
from dealsift.llm.page_layouts import generate_page, generate_layout_examples
from dealsift.sources.tables import load_with_inferred_schema
from tests.comparing import assert_same_rows
from tests.helpers import create_df
from tests.llm.corpora import with_conflicting_columns

FIRST_PARAGRAPH = "The harbour opened its new terminal on Monday, after three years of work and a long dispute over the cost."
SECOND_PARAGRAPH = "Ships of any size can now berth at low tide, the port authority said, and the first is due next week."
READER_COMMENT = "I have lived by this harbour for forty years and I must say that nobody asked us, as usual, about any of it."
ARTICLE_HTML = f"<h1>New terminal</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
NAV_LINKS_HTML = "<ul><li><a href=/>Home</a><li><a href=/news>News</a><li><a href=/sport>Sport</a></ul>"
HTML_FRAGMENTS = (
    "<p> </p> <div> </div> <nav> <li> <a href> </a> <svg> </svg> <br> < > word".split()
)
PAGE_LAYOUTS = {
    "semantic": f"""<header><h1><a href=/>Daily Tide</a></h1><nav>{NAV_LINKS_HTML}</nav></header><main><article>{ARTICLE_HTML}</article>
        <section id=comments><article><p>{READER_COMMENT}</p></article></section></main>
        <aside><h3>About</h3><p>{READER_COMMENT}</p></aside><footer>All rights reserved.</footer>""",
    "named boxes": f"""<body class="has-sidebar"><div class=cookieBar>We use cookies to improve your visit.</div>
        <div id=menu>{NAV_LINKS_HTML}</div><div class=post-content>{ARTICLE_HTML}<div class=sponsored>{READER_COMMENT}</div></div>
        <div class=user-comments>{f"<div class=comment><b>Reader</b><p>{READER_COMMENT}</p></div>" * 30}</div>""",
    "bare boxes": f"""<div>{NAV_LINKS_HTML}</div><div><div>{ARTICLE_HTML}</div><div><h3>More</h3>{NAV_LINKS_HTML}</div></div>
        <div>Daily Tide</div>""",
    "table": f"<table><tr><td colspan=2>{NAV_LINKS_HTML}<tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td colspan=2>Daily Tide, 2025</table>",
    "roles": f"""<div role=banner>Daily Tide</div><div role=main>{ARTICLE_HTML}</div><div role=complementary>{READER_COMMENT}</div>
        <div role=contentinfo>Daily Tide, 2025</div>""",
    "interrupted": f"""<article><header><h1>New terminal</h1></header><p>{FIRST_PARAGRAPH}<div class=ad>Buy a boat today</div>
        <form><p>Get our letter every day.</p><input><button>Go</button></form><aside>{READER_COMMENT}</aside><p>{SECOND_PARAGRAPH}
        <footer><a href=/tag>ports</a></footer><div class=comments><p>{READER_COMMENT}</p></div></article>""",
    "form around all": f"<form id=page><input type=hidden><div class=nav>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div></form>",
    "fragment": ARTICLE_HTML,
}


@pytest.fixture(scope="module")
def model(spark):
    return train_extractor(generate_layout_examples(spark))


def blocks(page):
    return [text for text in parse_pages([page]).texts if text]


def main_blocks(page, model):
    dom = parse_pages([page])
    return [
        text
        for text, is_content in zip(dom.texts, predict_content_mask(dom, model))
        if is_content and text
    ]


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<p> a \n\t<b>b</b>c&nbsp;&amp;&lt;p&gt; &#233;&#x1F4F6; &amp;amp; </P>",
            ["a bc &<p> é📶 &amp;"],
        ),
        (
            "<p><b>one<br>two<p>three<ul><li>four<li>five</ul>six",
            ["one", "two", "three", "four", "five", "six"],
        ),
        (
            '<title>no</title><script>x="</p>no"</script ><style>no</style><!-- <p>no -->yes<!-- no',
            ["yes"],
        ),
        ("<p title=\"a > b\" class='c>'>1 < 2 <3 </> ok", ["1 < 2 <3 ok"]),
        (
            'a<span hidden>no</span><svg><text>no</text></svg><div style="display: none"><p>no</div>b',
            ["ab"],
        ),
        (
            "<select><option>no<option>no</select><button>no</button><textarea><p>no</textarea>yes",
            ["yes"],
        ),
        ("</div></p><font><div>one</font> two</div><a href=x", ["one two"]),
        (
            "<script src=/js/>no()</script><iframe src=/ads/>no</iframe><b hidden title=/>no</b>yes",
            ["yes"],
        ),
        ("<script src='a'/>a<svg/>b<style />c", ["abc"]),
        (
            "a<script><!-- write('<script src=x></SCRIPT>no') //--></script>b<script><!-- </script>c",
            ["abc"],
        ),
        (
            "<script><!--> '<script>' </script>yes<script><!-- <script></script>no",
            ["yes"],
        ),
        (
            "<h1>one</h2>two<h2 hidden>no<h3>three</h3>four</h4>",
            ["one", "two", "three", "four"],
        ),
        ("<button>no<button>no</button>yes", ["yes"]),
        (
            '<body style="display:none"><p>one<div hidden=until-found>two</div><p hidden="">no',
            ["one", "two"],
        ),
        (f"&#{'9' * 5000};&#{'0' * 5000}65;&#xD800;", ["�A�"]),
    ],
)
def test_parsed_blocks_match_browser_rendering(page, expected):
    assert blocks(page) == expected


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=25), min_size=1, max_size=3
    )
)
def test_dropping_a_node_drops_its_descendants_in_malformed_html(model, page_fragments):
    pages = [" ".join(fragments) for fragments in page_fragments]
    dom = parse_pages(pages)
    content_mask = predict_content_mask(dom, model)
    assert (content_mask <= content_mask[dom["parent"]]).all()
    assert (dom["end"] <= dom["end"][dom["parent"]]).all()
    assert content_mask.tolist() == [
        flag
        for page in pages
        for flag in predict_content_mask(parse_pages([page]), model)
    ]


def test_boosting_learns_feature_interaction():
    features = np.random.default_rng(0).uniform(-1, 1, (4, 6000)).astype(np.float32)
    labels = (features[0] > 0.2) ^ (features[1] > -0.3)
    trees = fit_trees(
        features[:, :4000],
        labels[:4000],
        np.ones(4000),
        BoostingSettings(30, 3, feature_share=1),
    )
    assert np.mean((trees.log_odds(features[:, 4000:]) > 0) == labels[4000:]) > 0.96


@pytest.mark.parametrize("site", PAGE_LAYOUTS)
def test_extracts_article_from_handwritten_layouts(model, site):
    assert main_blocks(PAGE_LAYOUTS[site], model) == [
        "New terminal",
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
    ]


def test_preserves_all_block_types_within_article(model):
    extra_blocks = f"""<h2>Why</h2><p>Yes.</p><ul><li>Cranes<li>See <a href=/plan>the plan</a> here</ul><p>{FIRST_PARAGRAPH}</p>
        <blockquote><p>{READER_COMMENT}</p></blockquote><table><tr><th>Year<th>Ships<tr><td>2025<td>12</table>
        <pre>a  = 1</pre>"""
    article = f"<article>{ARTICLE_HTML}{extra_blocks}</article>"
    assert main_blocks(
        f"<nav>{NAV_LINKS_HTML}</nav>{article}<footer>Daily Tide</footer>", model
    ) == blocks(article)


def test_accuracy_on_held_out_layouts(model):
    pages = [generate_page(f"held out/{i}") for i in range(300)]
    assert (
        np.mean(
            [
                "\n".join(main_blocks(page, model)) == expected
                for page, expected in pages
            ]
        )
        > 0.9
    )


def test_handles_edge_case_rows(spark, model):
    article_text = f"New terminal\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    long_text = "\n".join(["Long", *[FIRST_PARAGRAPH] * 20_000])
    text_by_page = {
        None: "",
        "": "",
        f"<nav>{NAV_LINKS_HTML}</nav><script>var x": "",
        "<article><p>📶</p></article>": "📶",
        "<div>" * 30_000 + ARTICLE_HTML: article_text,
        f"<nav>{NAV_LINKS_HTML}</nav><article><h1>Long</h1>{f'<p>{FIRST_PARAGRAPH}' * 20_000}</article>": long_text,
    }
    rows = [(i or None, None, page) for i, page in enumerate(text_by_page)] * 2
    pages_df = with_conflicting_columns(
        create_df(spark, "page_id long, url string, html string", rows)
    ).selectExpr("*", "1 AS text")
    expected = [
        (page_id, url, text_by_page[page], len(text_by_page[page]))
        for page_id, url, page in rows
    ]
    assert_same_rows(extract_main_text(pages_df, model).collect(), expected)
    assert extract_main_text(pages_df.limit(0), model).collect() == []


def test_full_table_text_matches_article_element(spark, model, data_dir):
    def extract_article_text(page):
        segments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        return "\n".join(
            filter(
                None, (" ".join(html.unescape(segment).split()) for segment in segments)
            )
        )

    rows = extract_main_text(
        load_with_inferred_schema(spark, data_dir, "pages"), model, keep=["html"]
    ).collect()
    assert [row.text for row in rows] == [
        extract_article_text(row.html) for row in rows
    ]
