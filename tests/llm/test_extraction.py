"""Test main text extraction on synthetic HTML pages."""

import html
import random
import re
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbline.llm.extraction import (
    PRIOR_WEIGHTS,
    compute_cut_capacities,
    extract_content_blocks,
    extract_main_text,
    fit_block_classifier,
)
from kerbline.llm.min_cut import min_cut_source_side
from kerbline.llm.page_layout import PageLayout
from kerbline.llm.queries import main_texts
from kerbline.llm.tables import SCHEMAS, load_table
from tests.llm.sample_pages import (
    ARTICLE_BLOCKS,
    FULL_ARTICLE_PAGES,
    FIRST,
    NAV_LINKS,
    UNRELATED_PARAGRAPH,
    SECOND_PARAGRAPH,
    TEMPLATES,
    generate_random_page,
)
from tests.llm.samples import make_df


@pytest.fixture(scope="module", params=["prior", "fitted"])
def weights(request, spark, corpus) -> np.ndarray:
    is_fitted = request.param == "fitted"
    return (
        fit_block_classifier(load_table(spark, corpus, "pages"))
        if is_fitted
        else np.array(PRIOR_WEIGHTS)
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 9)), max_size=14
    ),
)
def test_min_cut_minimises_cost_and_breaks_ties_by_smallest_source_side(gains, edges):
    def cost(labels: tuple[bool, ...]) -> tuple[int, int]:
        total_gain = sum(
            gain for gain, label in zip(gains, labels, strict=True) if label
        )
        return sum(
            capacity for a, b, capacity in edges if labels[a] != labels[b]
        ) - total_gain, sum(labels)

    assert tuple(min_cut_source_side(gains, edges)) == min(
        product([False, True], repeat=7), key=cost
    )


@pytest.mark.parametrize("template", TEMPLATES)
def test_extracts_article_from_every_template(weights, template):
    assert (
        extract_content_blocks(TEMPLATES[template], weights, smoothness=1)
        == ARTICLE_BLOCKS
    )


@pytest.mark.parametrize("name", FULL_ARTICLE_PAGES)
def test_misleading_name_or_keyword_alone_does_not_drop_article_blocks(weights, name):
    page = FULL_ARTICLE_PAGES[name]
    assert extract_content_blocks(page, weights, smoothness=1) == re.findall(
        "<(?:p|h1|h2)>([^<]*)", page
    )


def test_extracted_blocks_match_brute_force_min_cost_labelling(weights):
    pages = {
        markup: PageLayout(markup)
        for markup in (TEMPLATES | FULL_ARTICLE_PAGES).values()
    }
    small_pages = {
        markup: page for markup, page in pages.items() if len(page.blocks) <= 16
    }
    assert len(small_pages) > 30
    for markup, page in small_pages.items():
        gains, edges = compute_cut_capacities(page, weights, smoothness=1)
        labels = np.array(list(product([False, True], repeat=len(gains))))
        costs = (
            sum(capacity * (labels[:, a] != labels[:, b]) for a, b, capacity in edges)
            - labels @ gains
        )
        best_labels = labels[np.lexsort((labels.sum(axis=1), costs))[0]]
        assert extract_content_blocks(markup, weights, 1) == [
            page.blocks[i].text for i in np.flatnonzero(best_labels)
        ]


@pytest.mark.parametrize(
    ("markup", "least_share"), [("tags", 1.0), ("names", 1.0), ("opaque", 0.9)]
)
def test_exact_match_rate_on_random_pages(weights, markup, least_share):
    pages = [generate_random_page(random.Random(seed), markup) for seed in range(500)]
    assert (
        np.mean(
            [
                extract_content_blocks(page, weights, 1) == article
                for page, article in pages
            ]
        )
        >= least_share
    )


def test_malformed_html_yields_ordered_subset_of_words(weights):
    tags = "div p h1 h2 article main header form nav li td pre title".split()
    tags += ["a href=/", "div class=ad", "span class=ad", "div class=post", "br"]
    rng = random.Random(1)
    fragments = [
        *(f"<{tag}>" for tag in tags),
        *(f"</{tag.split()[0]}>" for tag in tags),
    ]
    for _ in range(3_000):
        markup = "".join(
            rng.choice(fragments) + f" {number} " * rng.randint(0, 1)
            for number in range(25)
        )
        numbers = [
            int(word)
            for block in extract_content_blocks(markup, weights, 1)
            for word in block.split()
        ]
        assert numbers == sorted(set(numbers))


def test_smoothing_keeps_link_between_content_blocks():
    page = f"<article><p>{FIRST}</p><p><a href=/plan>See the whole plan.</a></p><p>{SECOND_PARAGRAPH}</p></article>"
    assert extract_content_blocks(page, np.array(PRIOR_WEIGHTS), smoothness=0) == [
        FIRST,
        SECOND_PARAGRAPH,
    ]
    assert extract_content_blocks(page, np.array(PRIOR_WEIGHTS), smoothness=1) == [
        FIRST,
        "See the whole plan.",
        SECOND_PARAGRAPH,
    ]


def test_normalises_html_entities_inline_markup_and_whitespace(weights):
    page = "<article><p> Fish &amp;amp;\n\tchips &lt;b&gt; caf&eacute; &#x1F68C; un<b>bro</b>ken<br>line<p>open <i>tags"
    assert extract_content_blocks(page, weights, 1) == [
        "Fish &amp; chips <b> café \U0001f68c unbroken line",
        "open tags",
    ]


def test_edge_case_pages(spark):
    expected_by_page = {
        None: "",
        "": "",
        f"<nav>{NAV_LINKS}</nav><footer>{UNRELATED_PARAGRAPH}</footer>": "",
        f"{FIRST} <![odd <<>> </div></p><a>": f"{FIRST} >",
        f"{FIRST}&#{'9' * 5_000};": f"{FIRST}\ufffd",
        "<div>" * 50_000 + FIRST: FIRST,
        f"<p>{FIRST}" * 30_000: "\n".join([FIRST] * 30_000),
    }
    pages_df = make_df(
        spark,
        [(None, None, page) for page in [*expected_by_page, *expected_by_page]],
        SCHEMAS["pages"],
    )
    actual = (
        extract_main_text(pages_df.selectExpr("*", "1 AS text"))
        .select("html", "text", "given")
        .collect()
    )
    assert len(actual) == 2 * len(expected_by_page)
    assert all(
        text == expected_by_page[page] and passthrough == "mine"
        for page, text, passthrough in actual
    )


def test_empty_input(spark):
    assert extract_main_text(make_df(spark, [], SCHEMAS["pages"])).collect() == []


def test_corpus_main_text_matches_article_elements(spark, corpus):
    def build_expected_row(page: dict) -> tuple:
        inner_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())
        return page["page_id"], page["url"], text, len(text)

    pages = pq.read_table(f"{corpus}/pages.parquet").to_pylist()
    assert sorted(main_texts(spark, corpus).collect()) == sorted(
        map(build_expected_row, pages)
    )
