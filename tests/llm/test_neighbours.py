import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from kerbline.llm import neighbours
from kerbline.llm.neighbours import build_index, quantise, search_index
from kerbline.llm.queries import nearest_embeddings
from kerbline.llm.tables import SCHEMAS
from tests.llm.samples import make_df


def compute_recall(results: list, vectors: np.ndarray, k: int) -> float:
    """Return recall@k against brute force for query IDs divisible by 20. Also check the scores and their ordering."""
    scores = vectors.astype(float) @ vectors.astype(float).T
    np.fill_diagonal(scores, -np.inf)
    assert [row.score for row in results] == pytest.approx(
        [scores[row.query_id, row.vec_id] for row in results], rel=1e-12
    )
    assert sorted(results) == sorted(
        results, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    expected = {
        (query_id, vec_id)
        for query_id in range(0, len(vectors), 20)
        for vec_id in np.argsort(-scores[query_id])[:k].tolist()
    }
    assert len(results) == len(expected)
    return len(expected & {(row.query_id, row.vec_id) for row in results}) / len(
        expected
    )


def test_quantised_estimates_are_unbiased_and_rarely_exceed_error_bounds():
    rng = np.random.default_rng(1)
    vectors = rng.normal(1, 3, (5_000, 64))
    query = np.linalg.qr(rng.normal(size=(64, 1))).Q[:, 0]
    centroid = vectors.mean(axis=0)
    rotation = np.linalg.qr(rng.normal(size=(256, 64))).Q.T
    codes, scale, error = quantise(vectors, centroid, rotation)
    estimates = query @ centroid + scale * (
        (np.unpackbits(codes, axis=1) * 2.0 - 1) @ (query @ rotation)
    )
    z_scores = (estimates - vectors @ query) / error
    assert (
        codes.shape == (5_000, 32)
        and abs(z_scores.mean()) < 0.05
        and 0.8 < z_scores.std() < 1.05
    )
    nearest = np.argsort(vectors @ query)[-20:]
    is_reranked = estimates + 3 * error >= vectors[nearest[0]] @ query
    assert is_reranked[nearest].all() and is_reranked.mean() < 0.15


def test_recall_across_many_shards_with_varying_vector_norms(spark):
    rng = np.random.default_rng(2)
    vectors = (
        rng.normal(0.3, 1, (3_000, 48)) * rng.uniform(0.2, 3, (3_000, 1))
    ).astype(np.float32)
    embeddings_df = make_df(
        spark, list(enumerate(vectors.tolist())), SCHEMAS["embeddings"]
    )
    result_df = search_index(
        build_index(embeddings_df),
        embeddings_df.filter("vec_id % 20 = 0"),
        k=10,
        tile_components=48 * 100,
    )
    assert compute_recall(result_df.collect(), vectors, 10) > 0.99


def test_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    embeddings = [
        (0, [1.0, 2.0]),
        (3, [2.0, 0.0]),
        (2, [2.0]),
        (1, [-1.0, 0.0]),
        (1, [-1.0, 0.0]),
        (1, [-5.0, 0.0]),
    ]
    embeddings = make_df(
        spark,
        [*embeddings, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)],
        SCHEMAS["embeddings"],
    )
    result_df = search_index(
        build_index(embeddings), embeddings.filter("vec_id = 0 OR vec_id >= 10")
    )
    assert sorted(result_df.collect()) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -1.0),
    ]


def test_heavily_duplicated_high_dimensional_vector(spark):
    vector = np.random.default_rng(3).normal(size=700).tolist()
    embeddings_df = make_df(
        spark, [(vec_id, vector) for vec_id in range(300)], SCHEMAS["embeddings"]
    )
    result_df = search_index(
        build_index(embeddings_df),
        embeddings_df.filter("vec_id = 1"),
        k=3,
        tile_components=700 * 100,
    )
    assert [row.vec_id for row in result_df.orderBy("rank").collect()] == [0, 2, 3]


def test_oversized_vectors_do_not_widen_codes_and_are_scored_on_all_dimensions(spark):
    rng = np.random.default_rng(4)
    rows = list(enumerate(rng.normal(size=(400, 8)).tolist()))
    rows += [(400, [1.0] * 100_000), (401, [-1.0] * 8 + [0.5] * 99_000)]
    embeddings_df = make_df(spark, rows, SCHEMAS["embeddings"])
    index = build_index(embeddings_df)
    assert index.rotation.shape == (8, 256)
    assert search_index(index, embeddings_df.filter("vec_id = 400"), k=1).collect() == [
        (400, 1, 401, 49_492.0)
    ]


def test_query_blocks_receive_only_codes_then_only_candidate_vectors(
    spark, monkeypatch
):
    captured_dfs, original_meet = [], neighbours._meet

    def spy_meet(blocks, groups, *args):
        captured_dfs.append(groups.selectExpr("inline(members)"))
        return original_meet(blocks, groups, *args)

    monkeypatch.setattr(neighbours, "_meet", spy_meet)
    vectors = np.random.default_rng(5).normal(size=(4_000, 16)).astype(np.float32)
    embeddings_df = make_df(
        spark, list(enumerate(vectors.tolist())), SCHEMAS["embeddings"]
    )
    result_df = search_index(
        build_index(embeddings_df),
        embeddings_df.filter("vec_id % 20 = 0"),
        k=3,
        tile_components=16 * 20,
    )
    assert compute_recall(result_df.collect(), vectors, 3) > 0.99
    (
        first_pass_codes,
        first_pass_candidates,
        second_pass_codes,
        second_pass_candidates,
    ) = captured_dfs
    assert "embedding" not in first_pass_codes.columns + second_pass_codes.columns
    assert (
        first_pass_candidates.count() + second_pass_candidates.count()
        < first_pass_codes.count() / 4
    )


def test_empty_input(spark):
    embeddings_df = make_df(spark, [], SCHEMAS["embeddings"])
    assert search_index(build_index(embeddings_df), embeddings_df).collect() == []


def test_recall_on_corpus(spark, corpus):
    vectors = np.stack(
        pq.read_table(f"{corpus}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_numpy()
    )
    assert (
        compute_recall(nearest_embeddings(spark, corpus).collect(), vectors, 20) > 0.99
    )
