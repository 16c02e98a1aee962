"""Check the sparse source audit against a dense reference computed over the full vocabulary."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbline.llm.divergence import (
    audit_sources,
    galloping_intersection,
    smoothed_shares,
)
from kerbline.llm.queries import source_divergences
from kerbline.llm.statements import SOURCE_DIVERGENCES
from tests.comparison import assert_same_rows
from tests.llm.samples import make_df, plain_words, prose

SOURCES_SCHEMA = "lang string, source string, text string"


def brute_force_audit(
    rows: list[tuple], min_documents: int, top_terms: int = 50
) -> list[tuple]:
    def smoothed_distribution(
        texts: list[list[str]], vocabulary: list[str]
    ) -> dict[str, int]:
        counts = Counter(term for text in texts for term in text)
        total = sum(counts[term] + 5 for term in vocabulary)
        return {term: 1 + 10**9 * (counts[term] + 5) // total for term in vocabulary}

    sources_by_lang, result = {}, []
    for lang, source, text in rows:
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", " ".join(plain_words(text))
        )
        sources_by_lang.setdefault(lang or "", {}).setdefault(source or "", []).append(
            terms
        )
    for lang, sources in sources_by_lang.items():
        all_texts = [text for texts in sources.values() for text in texts]
        vocabulary = [
            t
            for t, n in Counter(t for text in all_texts for t in set(text)).items()
            if n >= min_documents
        ]
        q, by_source = smoothed_distribution(all_texts, vocabulary), {
            source: smoothed_distribution(texts, vocabulary)
            for source, texts in sources.items()
        }
        for source, p in by_source.items():
            source_terms = {term for text in sources[source] for term in text}
            distances = {
                other: sum(abs(p[t] - by_source[other][t]) for t in vocabulary)
                for other in sources.keys() - {source}
            }
            overrepresented = {
                term: p[term] - q[term]
                for term in vocabulary
                if term in source_terms and p[term] > q[term]
            }
            for part, values, limit in (
                ("pair", distances, None),
                ("term", overrepresented, top_terms),
            ):
                ranked = sorted(
                    values.items(), key=lambda entry: (-entry[1], entry[0].encode())
                )[:limit]
                result += [
                    (lang, source, part, *entry, rank)
                    for rank, entry in enumerate(ranked, 1)
                ]
    return sorted(result)


def run_audit(spark, rows: list[tuple], **options) -> list[tuple]:
    documents = make_df(spark, rows, SOURCES_SCHEMA).selectExpr(
        "*", "1 AS term", "2 AS count", "3 AS value"
    )
    return sorted(row[:6] for row in audit_sources(documents, **options).collect())


@settings(deadline=None, database=None, max_examples=200)
@given(st.integers(0, 300), st.integers(0, 3_000), st.integers(1, 5_000))
def test_galloping_intersection_matches_numpy(left_size, right_size, upper_bound):
    rng = np.random.default_rng(upper_bound)
    left, right = (
        np.unique(rng.integers(0, upper_bound, size))
        for size in (left_size, right_size)
    )
    _, *expected_indices = np.intersect1d(left, right, return_indices=True)
    np.testing.assert_array_equal(galloping_intersection(left, right), expected_indices)
    np.testing.assert_array_equal(
        galloping_intersection(right, left), expected_indices[::-1]
    )


def test_smoothed_shares_are_exact_for_large_counts():
    counts = [0, 7, 10**12 + 1, 3 * 10**14]
    total = 3 * 10**14 + 5
    assert smoothed_shares(np.array(counts), total, 5).tolist() == [
        1 + 10**9 * (count + 5) // total for count in counts
    ]


def test_distances_match_hand_computed_values(spark):
    rows = [
        ("en", "a", "both both mine mine"),
        ("en", "b", "both yours yours yours"),
        ("en", "c", "neither " * 12),
    ]
    pair_rows = (
        audit_sources(
            make_df(spark, rows, SOURCES_SCHEMA), min_documents=1, smoothing=1
        )
        .filter("part = 'pair'")
        .collect()
    )
    in_millions = {
        row[1] + row[3]: [value / 1e6 for value in (row.value, *row[6:])]
        for row in pair_rows
    }
    # Smoothed term distributions: a = (3, 3, 1, 1) / 8, b = (2, 1, 4, 1) / 8, c = (1, 1, 1, 13) / 16.
    assert in_millions["ab"] == [750, 125, 250, 375, 0] and in_millions["ba"] == [
        750,
        125,
        375,
        250,
        0,
    ]
    assert in_millions["ac"] == [1375, 0, 625, 687.5, 62.5]


@pytest.mark.parametrize("range_terms", [40, 1 << 16])
def test_skewed_sources_match_brute_force_for_any_vocabulary_partitioning(
    spark, range_terms
):
    rng = random.Random(4)
    sources = rng.choices(["hot", "b", "c", "d", "tiny"], [40, 20, 10, 5, 1], k=300)
    rows = [
        (rng.choice(["en", "de"]), source, prose(rng, rng.randint(1, 90)))
        for source in sources
    ]
    assert run_audit(
        spark, rows, min_documents=3, top_terms=7, range_terms=range_terms
    ) == brute_force_audit(rows, 3, 7)


def test_edge_case_rows(spark):
    rows = [
        (None, None, None),
        ("", "", "One1two"),
        (None, "a", "one TWO one"),
        ("", "silent", "123 ..."),
    ]
    rows += [
        ("few", "a", "rare"),
        ("few", "b", ""),
        ("few", "c", None),
        ("alone", "a", "word"),
        ("alone", "a", "word"),
    ]
    rows += [("ties", "a", "～ 🚌 É é z")] * 2 + [
        ("ties", "🚌", "x x"),
        ("ties", "～", "x x"),
    ]
    rows += [("long", "a", "bus stop " * 1_000_000 + "end"), ("long", "b", "bus end")]
    assert run_audit(spark, rows, min_documents=2) == brute_force_audit(rows, 2)


def test_empty_input(spark):
    assert run_audit(spark, []) == []


def test_corpus_results_match_reference_sql(spark, corpus, corpus_sql):
    assert_same_rows(source_divergences(spark, corpus), corpus_sql(SOURCE_DIVERGENCES))
