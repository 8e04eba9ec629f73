"""Tests for main-text extraction on synthetic pages outside the decision tree's training set."""

import html
import re

import numpy as np
import pytest

from tests.llm.support import generate_prose, with_conflicting_columns
from tests.support import make_df, sort_rows, rows
from viewmart.llm import jobs
from viewmart.llm.decision_tree import fit_tree, predict
from viewmart.llm.html_blocks import extract_text_blocks
from viewmart.llm.html_extraction import (
    extract_block_features,
    extract_main_text,
    load_labelled_blocks,
    extract_page_text,
    train_block_classifier,
)
from viewmart.llm.labelled_layouts import LAYOUTS, iter_labelled_pages

MENU = "<ul>" + "<li><a href=/x>Some page</a>" * 5 + "</ul>"
TEMPLATES = {
    "semantic": """<header><h1>Site</h1><nav>{menu}</nav></header><div>{other}</div><main><article>
        <header><h1>{title}</h1></header><p>{one}<aside>{other}</aside><p>{two}<p>{three}
        <footer>Filed under things</footer></article>
        <section id=comments><article><p>{other}</article></section></main>
        <footer>{other}</footer>""",
    "named": """<body class=sidebar-left><div id=cookieBar>{other}<button>OK</button></div>
        <div class="wrap has-sidebar"><div class=post-body><h2>{title}</h2><div>{one}</div>
        <div class="ad-slot">{other}</div><div>{two}</div><div>{three}</div>
        <form><label>Your address</label><input></form></div>
        <div class=sidebar><p>{other}</div></div>""",
    "nameless": """<table><tr><td>{menu}<td><h2>{title}</h2><p>{one}<p>{two}<p>{three}</table>
        <div><a href=a>Imprint</a> | <a href=b>Contact us</a></div>
        <div>&copy; 2001 Somebody</div>""",
    "meaningless names": """<div class=x1>{menu}</div><div class=x2>{other}</div><div class=x3>
        <h1>{title}</h1><p>{one}<p>{two}<p>{three}</div><div class=x4><div><p>{other}</div>
        <div><p>{other}</div></div><div class=x5>{other}</div>""",
    "in sections": """{menu}<div><div><h1>{title}</h1><p>{one}<p>{two}</div>
        <div><p>{three}</div></div><div>{other}</div>""",
    "flat": """{menu}<h1>{title}</h1><p>{one}<p>{two}<p>{three}
        <h3>2 Comments</h3><p>{other}<p>{other}""",
    "in a form": """<form id=page><div class=menu>{menu}</div><div id=content><h1>{title}</h1>
        <p>{one}<p>{two}<p>{three}</div><div class=footer>{other}</div></form>""",
}


@pytest.fixture(scope="module")
def tree(spark):
    return train_block_classifier(load_labelled_blocks(spark))


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        (
            "<p>a<b>b</b>\n c<br>d<P>e&nbsp;&amp;lt; &#x1F600;&euro",
            ["ab c d", "e &lt; 😀&euro"],
        ),
        ("<script>if (a<b) '</p>'</SCRIPT >a<!-- <p>b -->c<style>p{}", ["ac"]),
        ('<a title="1 > 0" href=x>a</a> < b <3', ["a < b <3"]),
        (
            "<p>a<span hidden>b</span><svg><text>c</text><path/></svg>d</div></p><title>e</title>",
            ["ad"],
        ),
        ('<div style="display: none"><p>a</div>b<img alt="never closed', ["b"]),
        ("<p>a<p hidden>b<p>c", ["a", "c"]),
        (f"&#{'9' * 5_000};", ["\ufffd"]),
    ],
    ids=range(7),
)
def test_extracts_blocks_from_edge_case_markup(markup, expected):
    assert [block.text for block in extract_text_blocks(markup)] == expected


@pytest.mark.parametrize(
    "unit", ["<div>", "<a href='", "<!--", "</b>", "<p a=", "<script>"]
)
def test_parses_pathological_markup_in_linear_time(unit):
    assert [block.text for block in extract_text_blocks("text" + unit * 50_000)] == [
        "text"
    ]


@pytest.mark.parametrize("name", TEMPLATES)
def test_extracts_only_article_text(tree, rng, name):
    article = {
        "title": "A title",
        **{
            key: generate_prose(rng, n, n)
            for key, n in zip(("one", "two", "three"), (45, 30, 60))
        },
    }
    page = TEMPLATES[name].format(menu=MENU, other=generate_prose(rng, 35), **article)
    assert extract_page_text(page, tree) == "\n\n".join(article.values())


def test_classifier_accuracy_on_held_out_layouts():
    pages = [
        (extract_block_features(blocks), labels)
        for blocks, labels in iter_labelled_pages()
    ]
    features, labels = (np.concatenate(arrays) for arrays in zip(*pages, strict=True))
    layout_ids = np.repeat(
        np.arange(len(pages)) * len(LAYOUTS) // len(pages),
        [len(page_labels) for _, page_labels in pages],
    )
    n_correct = 0
    for held_out in (layout_ids == layout_id for layout_id in range(len(LAYOUTS))):
        model = fit_tree(
            features[~held_out], labels[~held_out], max_depth=4, min_leaf=4
        )
        n_correct += (
            [predict(model, row) for row in features[held_out]] == labels[held_out]
        ).sum()
    assert n_correct >= 0.92 * len(labels)


def test_returns_one_row_per_input_row(spark, tree, rng):
    paragraphs = generate_prose(rng, 100_000).split("\n")
    long_html = "<article><p>" + "<p>".join(paragraphs)
    pages = [
        (1, "u", long_html),
        (1, "u", long_html),
        (None, None, None),
        (2, "", ""),
        (3, "u", f"<nav>{MENU}"),
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, pages, "page_id BIGINT, url STRING, html STRING")
    )
    pages_df = pages_df.withColumn("text", pages_df.url)
    expected = [
        (*page[:2], "\n\n".join(paragraphs) if page[2] == long_html else "")
        for page in pages
    ]
    assert rows(extract_main_text(pages_df, tree)) == sort_rows(expected)
    assert extract_main_text(pages_df.limit(0), tree).isEmpty()


def test_job_extracts_article_from_every_page(spark, shop_dir):
    expected = []
    for page_id, url, markup in rows(jobs.read_table(spark, shop_dir, "pages")):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        text = "\n\n".join(filter(None, texts))
        expected.append((page_id, url, text, len(text)))
    assert rows(jobs.html_extraction(spark, shop_dir)) == expected
