"""Check block-pruned BM25 search against brute-force scoring of every document."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from kerbline.llm.lexical_search import (
    Bm25Params,
    build_inverted_index,
    search_inverted_index,
)
from kerbline.llm.posting_blocks import Tile
from kerbline.llm.queries import benchmark_matches
from kerbline.llm.ragged import lengths_to_offsets, run_offsets
from kerbline.llm.statements import BENCHMARK_MATCHES
from kerbline.llm.tables import SCHEMAS
from tests.comparison import assert_same_rows
from tests.llm.samples import make_df, plain_words, prose


def terms(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", " ".join(plain_words(text))
    )


def brute_force_search(
    documents: list[tuple], queries: list[tuple], k: int, scoring: Bm25Params
) -> Counter:
    doc_counts = [
        (doc_id, Counter(terms(text))) for doc_id, text in documents if terms(text)
    ]
    doc_freqs = Counter(term for _, counts in doc_counts for term in counts)
    total_terms = sum(counts.total() for _, counts in doc_counts)
    idf = {
        term: math.floor(
            1000 * math.log((2 * len(doc_counts) + 2) / (2 * doc_freq + 1))
        )
        for term, doc_freq in doc_freqs.items()
    }

    def score(query_terms: set[str], counts: Counter) -> int:
        length_norm = (
            100
            - scoring.b_percent
            + scoring.b_percent * counts.total() * len(doc_counts) // total_terms
        )
        matched = ((idf[term], counts[term]) for term in query_terms & counts.keys())
        return sum(
            weight * (10**9 * tf // (1000 * tf + scoring.k1_tenths * length_norm))
            for weight, tf in matched
        )

    rows = Counter()
    for item_id in {item_id for item_id, _ in queries}:
        query_terms = {
            term
            for query_id, text in queries
            if query_id == item_id
            for term in terms(text)
        }
        scores = [
            (doc_id, value)
            for doc_id, counts in doc_counts
            if (value := score(query_terms, counts))
        ]
        scores.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        rows.update((item_id, rank, *hit) for rank, hit in enumerate(scores[:k], 1))
    return rows


def search(
    spark,
    documents: list[tuple],
    queries: list[tuple],
    shard_rows: int = 5_000,
    **options,
) -> Counter:
    index = build_inverted_index(make_df(spark, documents), shard_rows)
    return Counter(
        map(
            tuple,
            search_inverted_index(
                index, make_df(spark, queries, SCHEMAS["benchmark"]), **options
            ).collect(),
        )
    )


@pytest.mark.parametrize(
    ("k", "shard_rows", "block_size", "batch_terms"),
    [(10, 5_000, 8, 8_192), (1, 60, 2, 100), (700, 200, 50, 300)],
)
def test_ranking_matches_brute_force_for_any_partitioning(
    spark, k, shard_rows, block_size, batch_terms
):
    rng = random.Random(k)
    texts = [prose(rng, rng.choice([3, 30, 300])) for _ in range(600)]
    texts += [texts[0]] * 300
    documents = list(
        zip(rng.sample(range(-500, 5_000), len(texts)), texts, strict=True)
    )
    queries = list(
        enumerate(
            [*texts[:8], *(prose(rng, length) for length in (1, 2, 5, 20, 20, 400))]
        )
    )
    options = {"k": k, "scoring": Bm25Params(15, 60)}
    actual = search(
        spark,
        documents,
        queries,
        shard_rows,
        block_size=block_size,
        batch_terms=batch_terms,
        **options,
    )
    assert actual == brute_force_search(documents, queries, **options)


def test_groups_similar_documents_and_prunes_blocks_below_threshold():
    # Every document contains the first term. One in seven also contains both other terms; the rest contain only one of them.
    doc_types = np.arange(700) % 7
    matrix = np.array(
        [
            np.full(700, 10),
            np.where(doc_types <= 3, 100, 0),
            np.where((doc_types == 0) | (doc_types > 3), 100, 0),
        ]
    )
    posting_terms, documents = np.nonzero(matrix)
    query = np.array([0]), np.arange(3), lengths_to_offsets([3]), np.ones(3, np.int64)
    tile = Tile(
        *query, documents, matrix[posting_terms, documents], run_offsets(posting_terms)
    )
    scored_docs, scores = tile.in_blocks(block_size=8).search(0, k=5, floor=201)
    assert sorted(scored_docs) == list(range(0, 700, 7)) and set(scores) == {210}
    assert len(tile.in_blocks(block_size=700).search(0, k=5, floor=201)[0]) == 700


def test_edge_case_rows(spark):
    long_text = " ".join(f"w{number}" for number in range(30_000))
    documents = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, "Bus STOP"),
        (5, "bus_stop"),
        (5, "bus_stop"),
    ]
    documents += [(6, "ÉTÉ été 4x4"), (7, f"{long_text} bus"), (8, "bus " * 70_000)]
    documents += [(number, f"w{number}") for number in range(10, 2_500)]
    queries = [
        (1, None),
        (2, "..."),
        (None, "stop stop"),
        (4, "Été"),
        (4, "4X4 bus"),
        (4, "4X4 bus"),
        (5, "unheard"),
    ]
    queries += [(6, long_text)]
    assert search(spark, documents, queries, k=4) == brute_force_search(
        documents, queries, 4, Bm25Params()
    )


def test_term_in_every_document_returns_no_hits(spark):
    assert not search(spark, [(doc_id, "the") for doc_id in range(600)], [(1, "the")])


@pytest.mark.parametrize(
    ("documents", "queries"),
    [([], [(1, "bus")]), ([(1, "bus")], []), ([(1, "")], [(1, "")])],
)
def test_empty_input(spark, documents, queries):
    assert not search(spark, documents, queries)


def test_corpus_results_match_reference_sql(spark, corpus, corpus_sql):
    assert_same_rows(benchmark_matches(spark, corpus), corpus_sql(BENCHMARK_MATCHES))
