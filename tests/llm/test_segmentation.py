import random
from itertools import groupby

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from kerbline.llm import lattice
from kerbline.llm.queries import piece_segmentations
from kerbline.llm.segmentation import (
    decode_pieces,
    encode_n_best,
    explode_segmentations,
)
from tests.llm.samples import PIECE_SCORES, make_df, prose, enumerate_segmentations

PIECE_BY_ID = dict(enumerate(PIECE_SCORES, 3))


def score(pieces: list[str]) -> float:
    return sum(PIECE_SCORES[piece] for piece in pieces)


def collect_ranked_segmentations(
    spark, texts: list[str], model: str, n_best: int
) -> list[list]:
    df = explode_segmentations(
        encode_n_best(make_df(spark, list(enumerate(texts))), model, n_best)
    )
    return [
        list(group)
        for _, group in groupby(
            df.orderBy("doc_id", "rank").collect(), lambda row: row.doc_id
        )
    ]


@pytest.mark.parametrize("n_best", [1, 4, 30])
def test_n_best_segmentations_match_brute_force(spark, unigram_model, n_best):
    rng = random.Random(1)
    texts = ["".join(rng.choices("aaabbcé  ", k=length % 13)) for length in range(120)]
    for text, rows in zip(
        texts,
        collect_ranked_segmentations(spark, texts, unigram_model, n_best),
        strict=True,
    ):
        candidates = list(enumerate_segmentations(text and f" {text}"))
        actual = [[PIECE_BY_ID[piece_id] for piece_id in row.ids] for row in rows]
        assert (
            [row.score for row in rows]
            == list(map(score, actual))
            == sorted(map(score, candidates))[::-1][:n_best]
        )
        assert all(pieces in candidates for pieces in actual) and len(
            set(map(tuple, actual))
        ) == len(actual)


def test_long_text_scores_match_sentencepiece(spark, unigram_model):
    rng = random.Random(2)
    processor = SentencePieceProcessor(model_file=unigram_model)
    texts = [
        "".join(rng.choices("abcéé  ", k=length)) for length in (30, 40, 60, 100, 2_000)
    ]
    for text, rows in zip(
        texts, collect_ranked_segmentations(spark, texts, unigram_model, 6), strict=True
    ):
        assert all(processor.decode(row.ids) == text for row in rows)
        expected = processor.nbest_encode(text, nbest_size=6)
        assert [row.score for row in rows] == [
            score([PIECE_BY_ID[piece_id] for piece_id in ids]) for ids in expected
        ]


def test_scores_match_sentencepiece_when_splitting_text_without_spaces(
    spark, unigram_model
):
    rng = random.Random(4)
    processor = SentencePieceProcessor(model_file=unigram_model)
    texts = ["".join(rng.choices("abcé", k=length)) for length in (70, 300, 1_500)]
    for text, rows in zip(
        texts, collect_ranked_segmentations(spark, texts, unigram_model, 6), strict=True
    ):
        expected = processor.nbest_encode(text, nbest_size=6)
        assert [row.score for row in rows] == [
            score([PIECE_BY_ID[piece_id] for piece_id in ids]) for ids in expected
        ]
        assert (
            len({tuple(row.ids) for row in rows if processor.decode(row.ids) == text})
            == 6
        )


def test_finds_split_points_across_window_boundaries(unigram_model, monkeypatch):
    monkeypatch.setattr(lattice, "_WINDOW_BYTES", 7)
    data = "".join(random.Random(5).choices("aabbccé\n", k=400)).encode()
    pieces = [piece.encode() for piece in PIECE_SCORES]
    arcs = [
        (start, len(piece))
        for piece in pieces
        for start in range(len(data))
        if data.startswith(piece, start)
    ]
    interior_positions = {
        start + offset for start, length in arcs for offset in range(1, length)
    }
    actual = lattice.find_split_points(
        np.frombuffer(data, np.uint8), lattice.PieceVocabulary(unigram_model)
    )
    assert set(actual.tolist()) == set(range(len(data) + 1)) - interior_positions


def test_large_text_without_spaces_round_trips(spark, public_model):
    text = prose(random.Random(6), 1_000_000).replace(" ", "\n")
    assert encode_n_best(make_df(spark, [(1, text)]), public_model).select(
        "round_trip"
    ).collect() == [(True,)]


def test_all_segmentations_of_edge_case_texts_round_trip(spark, public_model):
    texts = [
        None,
        "",
        " ",
        "  two  spaces \n\t",
        "\U0001f68c ▁ ＲＤ é \x00",
        "<s> </s>",
        "a" * 30_000,
    ]
    texts += ["same", "same", prose(random.Random(3), 250_000)]
    encoded = encode_n_best(make_df(spark, list(enumerate(texts))), public_model, 3)
    decoded = explode_segmentations(encoded).select(
        "doc_id", decode_pieces("ids", public_model)
    )
    assert set(decoded.collect()) == {
        (doc_id, text or "") for doc_id, text in enumerate(texts)
    }


def test_tie_breaking_is_batch_independent_and_extra_columns_pass_through(
    spark, unigram_model
):
    rows = [(None, "aaa aaa aaa"), (1, "b aaaa"), (2, "aaaaa"), (None, "aaa aaa aaa")]
    first, second = (
        encode_n_best(make_df(spark, rows, partitions=4), unigram_model)
        .filter("doc_id IS NULL")
        .collect()
    )
    assert first == second and (first.given, first.computed, first.score) == (
        "mine",
        "mine",
        -22.5,
    )


def test_empty_input_returns_no_rows(spark, unigram_model):
    assert encode_n_best(make_df(spark, []), unigram_model).collect() == []


def test_full_corpus_round_trips(spark, corpus):
    assert piece_segmentations(spark, corpus).groupBy(
        "round_trip"
    ).count().collect() == [(True, 1_000)]
