"""Queries that run each corpus operator on its input tables in a folder, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.llm.cotraining import score_quality_and_toxicity
from kerbline.llm.decontamination import find_contamination
from kerbline.llm.divergence import audit_sources
from kerbline.llm.extraction import extract_main_text
from kerbline.llm.lexical_search import (
    Bm25Params,
    build_inverted_index,
    search_inverted_index,
)
from kerbline.llm.likelihood import lattice_likelihood
from kerbline.llm.near_duplicates import find_near_duplicate_groups
from kerbline.llm.neighbours import build_index, search_index
from kerbline.llm.repeated_lines import remove_repeated_lines
from kerbline.llm.secret_scan import SECRET_PATTERNS, find_secrets
from kerbline.llm.segmentation import encode_n_best
from kerbline.llm.tables import load_table, get_tokenizer_path
from kerbline.llm.token_files import read_token_files, write_token_files
from kerbline.llm.warc import read_archives, resolve_revisits, write_archives
from kerbline.session import resolve_output_path

PIECE_MODEL_FILE = "piece_bpe_32k.model"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's likelihood under a subword model trained with one seventh of the documents held out."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return lattice_likelihood(
        load_table(spark, folder, "documents"),
        get_tokenizer_path(PIECE_MODEL_FILE),
        is_held_out,
    )


def archived_pages(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the pages to deduplicated WARC archives and return the archived record metadata for each page."""
    archive_path = resolve_output_path(spark, output, "archives")
    write_archives(
        load_table(spark, folder, "pages"), archive_path, min_revisit_bytes=1000
    )
    return resolve_revisits(
        read_archives(spark, archive_path, with_payloads=False)
    ).drop("url", "payload")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality and toxicity probabilities, overall and per view, and whether to keep it."""
    documents = load_table(spark, folder, "documents").select(
        "doc_id", "text", "lang", "source"
    )
    return score_quality_and_toxicity(
        documents, load_table(spark, folder, "labels")
    ).drop("text", "lang", "source")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Check each document for benchmark contamination and list the matching items."""
    documents, benchmark = (
        load_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark).drop("fingerprint")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 nearest neighbours by inner product for every twentieth vector id."""
    embeddings = load_table(spark, folder, "embeddings")
    return search_index(
        build_index(embeddings), embeddings.filter("vec_id % 20 = 0"), k=20
    )


def piece_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five best SentencePiece segmentations of each document."""
    documents = load_table(spark, folder, "documents").select("doc_id", "text")
    return encode_n_best(
        documents, get_tokenizer_path(PIECE_MODEL_FILE), n_best=5
    ).drop("text")


def duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a similarity threshold of 0.85."""
    return find_near_duplicate_groups(
        load_table(spark, folder, "documents"), similarity=0.85, shingle_words=5
    )


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate runs of three or more lines across the corpus, keeping the first occurrence."""
    return remove_repeated_lines(
        load_table(spark, folder, "documents").select("doc_id", "text"), window_lines=3
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page as a single line."""
    extracted = extract_main_text(load_table(spark, folder, "pages"), separator=" ")
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def packed_token_ids(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the documents to token files, then read back each document's offset, token count and checksum."""
    token_path = resolve_output_path(spark, output, "tokens")
    write_token_files(
        load_table(spark, folder, "documents"),
        token_path,
        get_tokenizer_path(WORD_TOKENIZER_FILE),
        end_id=2,
    )
    return read_token_files(spark, token_path, as_bytes=True).selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def _format_spans(spans: Column) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document's secrets: counts and a digest of the plaintext findings, and the spans of all."""
    findings = find_secrets(
        load_table(spark, folder, "documents").select("doc_id", "text")
    )
    plaintext_spans = F.col("plain")
    return findings.withColumn(
        "plain", F.expr("filter(secrets, span -> size(span.encodings) = 0)")
    ).select(
        "doc_id",
        *(
            F.expr(
                f"bigint(size(filter(plain, span -> span.kind = '{kind}'))) AS n_{kind}"
            )
            for kind in SECRET_PATTERNS
        ),
        F.sha2(_format_spans(plaintext_spans), 256).alias("base_sha256"),
        _format_spans(F.col("secrets")).alias("spans"),
        (F.size("secrets") - F.size(plaintext_spans)).cast("bigint").alias("n_decoded"),
    )


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 50 documents by BM25 score for each benchmark item."""
    documents, benchmark = (
        load_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return search_inverted_index(
        build_inverted_index(documents),
        benchmark,
        k=50,
        scoring=Bm25Params(k1_tenths=20, b_percent=50),
    )


def source_divergences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the divergence between sources within each language, and each source's 50 most overrepresented terms."""
    return audit_sources(
        load_table(spark, folder, "documents"),
        min_documents=30,
        smoothing=5,
        top_terms=50,
    )


QUERIES = (
    main_texts,
    archived_pages,
    document_quality,
    texts_without_repeats,
    duplicate_components,
    benchmark_leaks,
    document_likelihoods,
    piece_segmentations,
    packed_token_ids,
    nearest_embeddings,
    secret_spans,
    benchmark_matches,
    source_divergences,
)
