"""Document likelihood under a unigram subword model, marginalised over all segmentations.

See Kudo, "Subword Regularization" (2018). No piece spans two words, so a document's lattice is a chain of word
lattices. The forward algorithm therefore runs once per distinct word in the corpus. Long words are split further at
positions that no piece crosses, and the resulting parts are scored in parallel.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.llm.batches import (
    Columns,
    map_slices,
    materialise,
    with_unique_id,
    sum_arrays,
    with_computed_columns,
)
from kerbline.llm.lattice import Lattice, PieceVocabulary, pretokenize
from kerbline.llm.ragged import to_lists
from kerbline.llm.words import Words, split_words

END_TOKEN = ""  # appended after the last word; cannot collide with a real word
_LATTICE_SLICE_BYTES = 1 << 18
_MAX_COMMON_TOKEN_BYTES = 64
# Per-token values that are summed for each document.
_SUM_COLUMNS = ("n_known", "log_counts", "score", "vocabulary_score")


def _tokenize(texts: pa.Array) -> Words:
    words = split_words(pc.ascii_lower(texts))
    return Words(
        pa.concat_arrays([words.distinct, pa.array([END_TOKEN], words.distinct.type)]),
        np.insert(words.codes, words.offsets[1:], len(words.distinct)),
        words.offsets + np.arange(len(words.offsets)),
    )


def _count_tokens(documents: DataFrame) -> DataFrame:
    """Count each distinct ``token`` in the ``training`` documents and in ``total``."""

    def count_batch(batch: pa.RecordBatch) -> Columns:
        tokens = _tokenize(batch["text"])
        is_training = np.repeat(
            ~batch["held_out"].to_numpy(zero_copy_only=False), tokens.counts
        )
        train_counts = np.bincount(
            tokens.codes[is_training], minlength=len(tokens.distinct)
        )
        return tokens.distinct, train_counts, np.bincount(tokens.codes)

    partial_counts = map_slices(
        documents, "text", count_batch, "token string, training bigint, total bigint"
    )
    return partial_counts.groupBy("token").agg(
        F.sum("training").alias("training"), F.sum("total").alias("total")
    )


def _build_token_lattice(
    tokens: pa.Array, vocabulary: PieceVocabulary
) -> tuple[Words, Lattice, np.ndarray]:
    """Return the parts of each space-prefixed word, the lattice over those parts, and a mask for the end token."""
    parts = pretokenize(tokens, vocabulary)
    return parts, Lattice(parts.distinct, vocabulary), parts.counts == 0


def adapt_log_probs(
    token_counts: DataFrame, vocabulary: PieceVocabulary, iterations: int
) -> np.ndarray:
    """Re-estimate piece log probabilities by EM on ``(token, training)`` counts. The set of pieces is fixed.

    The vocabulary's scores serve as both the initial values and a prior with a total weight of one pseudocount per piece.
    """

    def compute_expected_counts(
        log_probs: np.ndarray, batch: pa.RecordBatch
    ) -> np.ndarray:
        parts, lattice, is_end = _build_token_lattice(batch["token"], vocabulary)
        train_counts = batch["training"].to_numpy()
        piece_counts = lattice.expected_counts(
            log_probs, np.bincount(parts.codes, np.repeat(train_counts, parts.counts))
        )
        piece_counts[vocabulary.end_id] += train_counts[is_end].sum()
        return piece_counts

    log_probs, vocab_size = vocabulary.log_probs, len(vocabulary.log_probs)
    train_tokens = token_counts.filter("training > 0").select("token", "training")
    for _ in range(iterations):
        piece_counts = sum_arrays(
            train_tokens,
            "token",
            partial(compute_expected_counts, log_probs),
            vocab_size,
            _LATTICE_SLICE_BYTES,
        )
        smoothed_counts = piece_counts + vocab_size * np.exp(vocabulary.log_probs)
        log_probs = np.log(smoothed_counts / smoothed_counts.sum())
    return log_probs


def _score_tokens(
    token_counts: DataFrame, vocabulary: PieceVocabulary, adapted_log_probs: np.ndarray
) -> DataFrame:
    def score_batch(batch: pa.RecordBatch) -> Columns:
        parts, lattice, is_end = _build_token_lattice(batch["token"], vocabulary)

        def compute_log10_marginal(log_probs: np.ndarray) -> np.ndarray:
            word_log_probs = parts.sum_by_text(
                lattice.forward(log_probs, np.logaddexp)[lattice.last]
            )
            return (word_log_probs + is_end * log_probs[vocabulary.end_id]) / np.log(10)

        return compute_log10_marginal(adapted_log_probs), compute_log10_marginal(
            vocabulary.log_probs
        )

    tokens = token_counts.selectExpr(
        "token",
        "total",
        "int(training > 0) AS n_known",
        "log10(training + 1) AS log_counts",
    )
    schema = "score double, vocabulary_score double"
    return with_computed_columns(
        tokens, {"token": F.col("token")}, score_batch, schema, _LATTICE_SLICE_BYTES
    )


def _is_common_token(tokens: DataFrame, limit: int) -> Column:
    """Return a predicate matching at most ``limit`` short tokens: the most frequent, bucketed by bit length of the count."""
    is_short = F.octet_length("token") <= _MAX_COMMON_TOKEN_BYTES
    count_bit_length = F.length(F.bin("total"))
    cumulative_count = 0
    for num_bits, count in sorted(
        tokens.filter(is_short).groupBy(count_bit_length).count().collect(),
        reverse=True,
    ):
        cumulative_count += count
        if cumulative_count > limit:
            return is_short & (count_bit_length > num_bits)
    return is_short


def _sum_token_scores(
    documents: DataFrame, token_scores: DataFrame, broadcast_tokens: int
) -> DataFrame:
    """Sum token scores per document. Common tokens use a broadcast lookup, so the join on the rest has no hot keys."""
    is_common = _is_common_token(token_scores, broadcast_tokens)
    common_scores = (
        token_scores.filter(is_common)
        .select("token", *_SUM_COLUMNS)
        .toArrow()
        .combine_chunks()
    )
    broadcast_scores = documents.sparkSession.sparkContext.broadcast(common_scores)

    def sum_common_scores(batch: pa.RecordBatch) -> Columns:
        words = _tokenize(batch["text"])
        lookup_indices = pc.index_in(
            words.distinct, value_set=broadcast_scores.value["token"]
        )
        sums = [
            words.sum_by_text(
                broadcast_scores.value[name]
                .take(lookup_indices)
                .fill_null(0)
                .to_numpy()
            )
            for name in _SUM_COLUMNS
        ]
        rare_positions = np.flatnonzero(
            lookup_indices.is_null().to_numpy(zero_copy_only=False)[words.codes]
        )
        rare_tokens = to_lists(
            words.distinct.take(words.codes[rare_positions]),
            np.searchsorted(rare_positions, words.offsets),
        )
        return batch["doc_id"], batch["held_out"], words.counts, rare_tokens, *sums

    schema = "doc_id bigint, held_out boolean, n_tokens bigint, rare array<string>, "
    schema += ", ".join(f"{name} double" for name in _SUM_COLUMNS)
    common_sums = with_unique_id(
        map_slices(documents, "text", sum_common_scores, schema), "row", "common-sums"
    )
    rare_sums = (
        common_sums.select("row", F.explode("rare").alias("token"))
        .join(token_scores.filter(~is_common), "token")
        .groupBy("row")
        .agg(*(F.sum(name).alias(f"rare_{name}") for name in _SUM_COLUMNS))
    )
    totals = {name: F.col(name) + F.zeroifnull(f"rare_{name}") for name in _SUM_COLUMNS}
    return common_sums.join(rare_sums, "row", "left").withColumns(totals)


def lattice_likelihood(
    documents: DataFrame,
    model_file: str,
    held_out: Column | None = None,
    em_iterations: int = 2,
    broadcast_tokens: int = 1 << 19,
) -> DataFrame:
    """Score every row of ``(doc_id, text)``, training on the rows where ``held_out`` is not true.

    A text is tokenized into its ASCII-lowercased words plus one end token. The result has ``doc_id``, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` (total tokens in the training documents) and
    three log10 probabilities:

    * ``base_score``: a baseline from a whole-token model with add-one smoothing;
    * ``score``: marginalised over all segmentations, with the vocabulary's scores adapted to the training documents;
    * ``vocabulary_score``: marginalised over all segmentations, with the vocabulary's original scores.

    A null or empty text has only the end token. Texts and words are never truncated. Duplicate rows and rows with a
    null id count in training like any other, and every input row produces one output row. Empty input returns no rows.
    Other columns are ignored. At most ``broadcast_tokens`` tokens are broadcast; this does not affect the result.
    """
    is_held_out = F.lit(False) if held_out is None else held_out.eqNullSafe(True)
    documents = documents.select("doc_id", "text", is_held_out.alias("held_out"))
    vocabulary = PieceVocabulary(model_file)
    token_counts = materialise(_count_tokens(documents), "token-counts")
    num_train_tokens, train_vocab_size = token_counts.selectExpr(
        "zeroifnull(sum(training))", "count_if(training > 0)"
    ).first()
    adapted_log_probs = adapt_log_probs(token_counts, vocabulary, em_iterations)
    token_scores = materialise(
        _score_tokens(token_counts, vocabulary, adapted_log_probs), "token-scores"
    )
    base_score = F.col("log_counts") - F.col("n_tokens") * F.log10(
        F.lit(num_train_tokens + train_vocab_size + 1)
    )
    return _sum_token_scores(documents, token_scores, broadcast_tokens).select(
        "doc_id",
        "held_out",
        "n_tokens",
        F.col("n_known").cast("bigint"),
        F.lit(num_train_tokens).cast("bigint").alias("train_tokens"),
        base_score.alias("base_score"),
        "score",
        "vocabulary_score",
    )
