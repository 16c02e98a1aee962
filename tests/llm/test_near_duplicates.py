import random
from collections import Counter
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from kerbline.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from kerbline.llm.queries import duplicate_components
from kerbline.llm.signatures import HammingIndex, compute_shingle_sets
from kerbline.llm.statements import DUPLICATE_COMPONENTS
from tests.llm.samples import make_df, plain_words, prose, generate_words

LONG_TEXT = prose(random.Random(4), 300_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n"),
    (4, "Two words"),
    (5, "two\tWORDS "),
    (5, "two\tWORDS "),
]
EDGE_CASE_ROWS += [
    (None, "two words"),
    (6, "É"),
    (7, "é"),
    (7, "é"),
    (7, "other"),
    (None, "nobody's"),
]
EDGE_CASE_ROWS += [(8, LONG_TEXT), (9, f"{LONG_TEXT} end")]


def brute_force_clusters(texts: list[str], threshold_percent: int) -> list[tuple]:
    shingles = [
        {tuple(words[i : i + 5]) for i in range(len(words) - 4)}
        for words in map(plain_words, texts)
    ]
    roots = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if roots[a] != roots[b] and 100 * len(
            shingles[a] & shingles[b]
        ) >= threshold_percent * len(shingles[a] | shingles[b]):
            low, high = sorted((roots[a], roots[b]))
            roots = [low if root == high else root for root in roots]
    return [
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in enumerate(roots)
    ]


@pytest.mark.parametrize(
    "index",
    [HammingIndex(18, 7), HammingIndex(5, 6, errors=2), HammingIndex(9, 4, errors=0)],
)
def test_signatures_within_hamming_radius_always_share_a_key(index):
    rng = np.random.default_rng(1)
    for _ in range(300):
        # The worst case is mismatches spread evenly across the chunks.
        positions = rng.permuted(
            np.arange(index.symbols).reshape(index.chunks, -1), axis=1
        )
        round_robin_positions = rng.permutation(positions).T.ravel()
        signatures = np.tile(rng.integers(0, 256, index.symbols, np.uint8), (3, 1))
        signatures[1, round_robin_positions[: index.radius]] ^= 1
        signatures[2, round_robin_positions[: index.radius + 1]] ^= 1
        base_keys, near_keys, far_keys = map(set, index.keys(signatures))
        assert base_keys & near_keys and not base_keys & far_keys


def test_signature_distance_follows_binomial_distribution():
    rng = random.Random(2)
    index = HammingIndex.for_similarity(0.85)
    texts = [
        " ".join(variant)
        for words in (generate_words(rng, 104) for _ in range(1_000))
        for variant in (words, words[:89])
    ]
    signatures = index.sign(*compute_shingle_sets(pa.array(texts), 5))
    distances = (signatures[::2] != signatures[1::2]).sum(axis=1)
    assert distances.mean() == pytest.approx(0.15 * index.symbols, rel=0.03)
    assert distances.var() == pytest.approx(0.15 * 0.85 * index.symbols, rel=0.2)


@pytest.mark.parametrize(
    "block_shingles", [1 << 19, 8_000], ids=["whole groups", "split groups"]
)
def test_connected_components_match_brute_force(spark, block_shingles):
    rng = random.Random(3)

    def apply_random_edits(original: list[str], n_edits: int) -> str:
        positions = rng.sample(range(len(original)), n_edits)
        return " ".join(
            f"new{rng.random()}" if i in positions else word
            for i, word in enumerate(original)
        )

    template_words, chain_words, shared_prefix, boundary_words = (
        generate_words(rng, count) for count in (150, 400, 60, 24)
    )
    texts = [
        apply_random_edits(template_words, rng.choice((0, 1, 1, 1, 2, 2, 3, 4)))
        for _ in range(260)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)]
    texts += [
        " ".join(shared_prefix + generate_words(rng, rng.randint(4, 30)))
        for _ in range(60)
    ]
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:21]),
        " ".join(boundary_words[4:]),
    ]
    rng.shuffle(texts)
    result_df = find_near_duplicate_groups(
        make_df(spark, list(enumerate(texts))), 0.85, block_shingles=block_shingles
    )
    assert sorted(result_df.collect()) == brute_force_clusters(texts, 85)


def test_pair_at_similarity_threshold_is_linked_even_outside_hamming_radius(spark):
    index = HammingIndex.for_similarity(0.8)
    texts = [
        " ".join(f"{pair}w{i}" for i in range(count))
        for pair in range(30_000)
        for count in (9, 8)
    ]
    signatures = index.sign(*compute_shingle_sets(pa.array(texts), 5))
    distant_pairs = np.flatnonzero(
        (signatures[::2] != signatures[1::2]).sum(axis=1) > index.radius
    ).tolist()
    rows = [
        (doc_id, texts[doc_id])
        for pair in distant_pairs
        for doc_id in (2 * pair, 2 * pair + 1)
    ]
    actual = (
        find_near_duplicate_groups(make_df(spark, rows), 0.8)
        .select("doc_id", "component_id")
        .collect()
    )
    assert distant_pairs and sorted(actual) == [
        (doc_id, doc_id - doc_id % 2) for doc_id, _ in rows
    ]


def test_edge_case_rows(spark):
    blank_rows = [(doc_id, 0, doc_id, True) for doc_id in (1, 2, 3)]
    two_word_rows = [(doc_id, 1, 4, doc_id == 4) for doc_id in (4, 5, 5, None)]
    one_word_rows = [(doc_id, 1, doc_id, True) for doc_id in (6, 7, 7, 7, None)]
    long_rows = [
        (8 + i, size, 8, is_kept)
        for i, size, _, is_kept in brute_force_clusters(
            [LONG_TEXT, f"{LONG_TEXT} end"], 80
        )
    ]
    actual = find_near_duplicate_groups(make_df(spark, EDGE_CASE_ROWS)).collect()
    assert Counter(actual) == Counter(
        blank_rows + two_word_rows + one_word_rows + long_rows
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    documents = make_df(spark, EDGE_CASE_ROWS)
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [1, 2, 3, 4, 6, 7, 7, None, 8]
    )


def test_empty_input(spark):
    assert find_near_duplicate_groups(make_df(spark, [])).collect() == []


def test_corpus_results_match_reference_sql(spark, corpus):
    expected = (
        duckdb.read_parquet(f"{corpus}/documents.parquet")
        .query("documents", DUPLICATE_COMPONENTS)
        .fetchall()
    )
    assert sorted(duplicate_components(spark, corpus).collect()) == sorted(expected)
