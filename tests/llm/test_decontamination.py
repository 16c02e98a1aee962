import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from kerbline.llm import latent
from kerbline.llm.decontamination import (
    RetrievalConfig,
    drop_contaminated,
    find_contamination,
)
from kerbline.llm.paraphrases import MatchRule, LcsPattern, answer_window_size
from kerbline.llm.queries import benchmark_leaks
from kerbline.llm.ragged import lengths_to_offsets
from kerbline.llm.screening import CandidateFilter
from kerbline.llm.tables import SCHEMAS
from tests.llm.samples import make_df, prose, generate_words


def collect_matches(result_df) -> set[tuple[int, int]]:
    return {
        (row.doc_id, match.item_id)
        for row in result_df.collect()
        for match in row.matches
    }


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 4), max_size=70), st.lists(st.integers(0, 5), max_size=70)
)
def test_lcs_length_matches_dynamic_programming(left, right):
    lengths = np.zeros((len(left) + 1, len(right) + 1), int)
    for i, j in np.ndindex(len(left), len(right)):
        lengths[i + 1, j + 1] = max(
            lengths[i, j] + (left[i] == right[j]), lengths[i + 1, j], lengths[i, j + 1]
        )
    assert LcsPattern(left).common_length(right) == lengths[-1, -1]
    ngrams = [
        {tuple(terms[start : start + 4]) for start in range(len(terms) - 3)}
        for terms in (left, right)
    ]
    assert LcsPattern(left).shares_run(right, 4) == bool(ngrams[0] & ngrams[1])


def test_distributed_svd_matches_dense_svd(spark):
    rng = random.Random(1)
    topics = [generate_words(rng, 15) for _ in range(6)]
    texts = latent.hashed_terms(
        pa.array([" ".join(rng.choices(topics[n % 6], k=n)) for n in range(120)])
    )
    corpus_df = spark.createDataFrame(pa.table({"terms": texts})).repartition(3)
    terms = [np.frombuffer(text, np.uint32) for text in texts.to_pylist() if text]
    passages = [
        doc_terms[start : start + 32]
        for doc_terms in terms
        for start in range(0, max(len(doc_terms) - 16, 1), 16)
    ]
    vocabulary = np.unique(np.concatenate(terms))
    counts = np.array(
        [(passage[:, None] == vocabulary).sum(axis=0) for passage in passages]
    )
    tfidf = counts * (1 + np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))))
    _, expected_values, expected_vectors = np.linalg.svd(
        tfidf / np.linalg.norm(tfidf, axis=1, keepdims=True)
    )

    space = latent.randomised_svd(
        corpus_df, corpus_df, weight=0, rank=6, passes=3, seed=1
    )
    values = space.singular_values
    basis = space.directions[space.columns.of_terms(vocabulary)]
    assert values * np.sqrt(len(passages)) == pytest.approx(
        expected_values[:6], rel=1e-3
    )
    assert np.linalg.norm(expected_vectors[:6] @ basis, axis=1) == pytest.approx(
        np.ones(6), abs=1e-3
    )


@pytest.mark.parametrize(
    "block_terms", [1 << 16, 4_000], ids=["one block", "several blocks"]
)
def test_detects_copies_and_paraphrases_but_not_reordered_words(spark, block_terms):
    rng = random.Random(2)
    items = [generate_words(rng, rng.randint(15, 60)) for _ in range(250)]

    def paraphrase(item: list[str]) -> list[str]:
        edited = [
            word if i % 5 != 2 else prose(rng, rng.randint(0, 2))
            for i, word in enumerate(item)
        ]
        return [f"{word.upper()}," for word in edited]

    snippets = [
        *items,
        *map(paraphrase, items),
        *(item[::-1] for item in items),
        *([] for _ in items),
    ]
    texts = [
        " ".join([prose(rng, rng.randint(0, 200)), *snippet, prose(rng, 50)])
        for snippet in snippets
    ]
    benchmark = make_df(
        spark, list(enumerate(map(" ".join, items))), SCHEMAS["benchmark"]
    )
    result_df = find_contamination(
        make_df(spark, list(enumerate(texts))),
        benchmark,
        RetrievalConfig(block_terms=block_terms),
    )
    copies, paraphrases = (
        {(offset + item, item) for item in range(250)} for offset in (0, 250)
    )
    actual = collect_matches(result_df)
    assert (
        copies <= actual <= copies | paraphrases
        and len(actual & paraphrases) >= 0.97 * 250
    )


def test_short_excerpts_and_rare_word_paraphrases_match_brute_force(spark):
    rng = random.Random(5)
    items = [generate_words(rng, rng.randint(30, 90)) for _ in range(150)]

    def sample_excerpt(item: list[str]) -> list[str]:
        size = rng.randint(13, 20)
        return item[rng.randint(0, len(item) - size) :][:size]

    def replace_rare_words(item: list[str], fraction: float, stop: int) -> list[str]:
        rare_positions = [i for i, word in enumerate(item[:stop]) if len(word) == 4]
        replaced_positions = rng.sample(
            rare_positions, min(len(rare_positions), int(fraction * len(item)))
        )
        return [
            "other" if i in replaced_positions else word for i, word in enumerate(item)
        ]

    # Synthetic leaks: excerpts, paraphrases that keep 70% of the terms, and paraphrases that keep half, including the answer.
    snippets = [
        *map(sample_excerpt, items),
        *(replace_rare_words(item, 0.29, len(item)) for item in items),
    ]
    snippets += [replace_rare_words(item, 0.5, -len(item) // 4) for item in items]
    texts = [
        [
            *generate_words(rng, rng.randint(0, 80)),
            *snippet,
            *generate_words(rng, rng.randint(0, 40)),
        ]
        for snippet in snippets
    ]
    patterns = [
        (LcsPattern(item), LcsPattern(item[-len(item) // 4 :])) for item in items
    ]
    pairs = np.ndindex(len(texts), len(items))
    expected = {
        (text, item)
        for text, item in pairs
        if MatchRule().best_match(*patterns[item], texts[text])
    }
    assert expected >= {(text, text % len(items)) for text in range(len(texts))}

    benchmark = make_df(
        spark, list(enumerate(map(" ".join, items))), SCHEMAS["benchmark"]
    )
    result_df = find_contamination(
        make_df(spark, list(enumerate(map(" ".join, texts)))), benchmark
    )
    assert collect_matches(result_df) == expected
    method_counts = Counter(
        match.found_by for row in result_df.collect() for match in row.matches
    )
    assert (
        method_counts["cosine"] >= 0.9 * len(expected) and method_counts["screen"] > 0
    )


def test_matches_and_cosine_scores_are_independent_of_block_size(spark):
    rng = random.Random(8)
    items = [generate_words(rng, 40) for _ in range(30)]
    rows = [
        (n, " ".join([prose(rng, 50), *item[3:], prose(rng, 9)]))
        for n, item in enumerate(items)
    ]
    documents = make_df(spark, rows)
    benchmark = make_df(
        spark, list(enumerate(map(" ".join, items))), SCHEMAS["benchmark"]
    )
    single_block, multi_block = (
        sorted(
            find_contamination(documents, benchmark, config)
            .selectExpr("inline(matches)")
            .collect()
        )
        for config in (RetrievalConfig(), RetrievalConfig(block_terms=10))
    )
    assert len(single_block) == 30
    assert list(map(tuple, multi_block)) == [
        pytest.approx(tuple(match), abs=1e-4) for match in single_block
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.integers(1, 6), min_size=1, max_size=16), min_size=1, max_size=4
    ),
    st.lists(st.lists(st.integers(1, 9), max_size=120), min_size=1, max_size=4),
    st.builds(MatchRule, min_terms=st.integers(1, 6), excerpt_terms=st.integers(2, 6)),
)
def test_candidate_filter_has_no_false_negatives(items, texts, rule):
    patterns = [(LcsPattern(item), LcsPattern(item[-2:])) for item in items]
    arrays = [np.array(item, np.uint32) for item in items]
    terms = [term for text in texts for term in text]
    candidate_filter = CandidateFilter(
        arrays, arrays, [answer_window_size(answer) for _, answer in patterns], rule
    )
    spans = candidate_filter.places(
        np.array(terms, np.uint32), lengths_to_offsets([len(text) for text in texts])
    )
    actual = {
        (text, item)
        for item, text, start, stop in spans
        if rule.best_match(*patterns[item], terms[start:stop])
    }
    pairs = np.ndindex(len(texts), len(items))
    assert actual == {
        (text, item)
        for text, item in pairs
        if rule.best_match(*patterns[item], texts[text])
    }


def test_match_offset_and_score_come_from_most_similar_passage(spark):
    rng = random.Random(6)
    items = [prose(rng, 32) for _ in range(20)]
    rows = [
        (n, f"{prose(rng, 16 * n)} {item} {prose(rng, 400)} {item}")
        for n, item in enumerate(items)
    ]
    result_df = find_contamination(
        make_df(spark, rows),
        make_df(spark, list(enumerate(items)), SCHEMAS["benchmark"]),
    )
    actual = sorted(
        tuple(match) for row in result_df.collect() for match in row.matches
    )
    assert actual == [
        (n, pytest.approx(1, abs=1e-3), 1, True, 16 * n, "cosine") for n in range(20)
    ]


def test_multi_block_benchmark_is_not_processed_on_driver(spark, monkeypatch):
    original_init = latent.Passages.__init__

    def executor_only_init(self, texts):
        if TaskContext.get() is None:
            raise AssertionError("items reached the calling process")
        original_init(self, texts)

    rng = random.Random(7)
    items = [prose(rng, 30) for _ in range(60)]
    documents = make_df(
        spark,
        [
            (n, f"{prose(rng, 40)} {item} {items[n - 1]}")
            for n, item in enumerate(items)
        ],
    )
    benchmark = make_df(spark, list(enumerate(items)), SCHEMAS["benchmark"])
    monkeypatch.setattr(latent.Passages, "__init__", executor_only_init)
    actual = collect_matches(
        find_contamination(documents, benchmark, RetrievalConfig(block_terms=250))
    )
    assert actual == {(n, item % 60) for n in range(60) for item in (n, n - 1)}


def test_loose_paraphrase_matches_only_when_answer_is_present(spark):
    question = "which river flows past the old mill before it reaches the northern harbour of the island capital"
    paraphrase = "name a river that flows by an old mill and reaches a northern harbour near the island capital"
    benchmark = make_df(
        spark,
        [(1, question, "The Swift Arrow")],
        f"{SCHEMAS['benchmark']}, answer string",
    )
    rows = [
        (1, f"{paraphrase}? It is the swift arrow."),
        (2, f"{paraphrase}? Nobody knows."),
        (3, f"{question}?"),
    ]
    matches_df = find_contamination(make_df(spark, rows), benchmark).selectExpr(
        "doc_id", "matches.has_answer"
    )
    assert sorted(matches_df.collect()) == [(1, [True]), (2, []), (3, [False])]


def test_detects_excerpt_of_long_item_but_not_short_shared_phrase(spark):
    rng = random.Random(4)
    item = generate_words(rng, 400)
    rows = [
        (size, " ".join([prose(rng, 70), *item[100 : 100 + size], prose(rng, 70)]))
        for size in (12, 25)
    ]
    benchmark = make_df(spark, [(1, " ".join(item))], SCHEMAS["benchmark"])
    assert collect_matches(find_contamination(make_df(spark, rows), benchmark)) == {
        (25, 1)
    }


def test_edge_case_documents_and_items(spark):
    rng = random.Random(3)
    item = prose(rng, 30)
    long_item = prose(rng, 3_000)
    items = [
        (1, item),
        (1, item),
        (None, long_item),
        (2, None),
        (3, "?!"),
        (4, "quartz vexed nymph"),
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, f"{prose(rng, 400_000)} {item}"),
        (4, f"{item} {item}"),
        (4, f"{item} {item}"),
    ]
    rows += [
        (None, long_item),
        (5, "A quartz-vexed nymph."),
        (6, "quartz never vexed any nymph"),
    ]
    documents = make_df(spark, rows)
    benchmark = make_df(spark, items, SCHEMAS["benchmark"])
    actual = (
        find_contamination(documents, benchmark)
        .selectExpr("doc_id", "string(matches.item_id)")
        .collect()
    )
    clean_rows = [(doc_id, "[]") for doc_id in (1, 2, 6)]
    assert Counter(actual) == Counter(
        [*clean_rows, (3, "[1]"), (4, "[1]"), (4, "[1]"), (None, "[null]"), (5, "[4]")]
    )
    assert sorted(drop_contaminated(documents, benchmark).collect()) == sorted(
        documents.filter("doc_id IN (1, 2, 6)").collect()
    )


def test_empty_documents_or_benchmark(spark):
    benchmark = make_df(spark, [(1, "some item")], SCHEMAS["benchmark"])
    assert find_contamination(make_df(spark, []), benchmark).collect() == []
    assert (
        not find_contamination(make_df(spark, [(1, "some item")]), benchmark.limit(0))
        .first()
        .contaminated
    )


def test_corpus_leaks_match_substring_search(spark, corpus):
    documents, items = (
        pq.read_table(f"{corpus}/{name}.parquet").to_pylist()
        for name in ("documents", "benchmark")
    )
    expected = {
        (row["doc_id"], item["item_id"])
        for row in documents
        for item in items
        if item["text"] in row["text"]
    }
    assert collect_matches(benchmark_leaks(spark, corpus)) == expected != set()
