"""Pipeline from raw documents to token ids: quality filtering, deduplication, decontamination and tokenization.

Each stage takes the previous stage's output and the directory containing the corpus's other tables. All stages except
the last preserve their input columns, regardless of name. Every stage processes texts of any length without truncation,
handles rows with a null id like any other row, and returns an empty result for empty input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.llm.batches import run_stages
from kerbline.llm.cotraining import score_quality_and_toxicity
from kerbline.llm.decontamination import drop_contaminated
from kerbline.llm.near_duplicates import drop_near_duplicates
from kerbline.llm.queries import PIECE_MODEL_FILE
from kerbline.llm.repeated_lines import remove_repeated_lines
from kerbline.llm.segmentation import encode_n_best
from kerbline.llm.tables import load_table, get_tokenizer_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the co-trained classifiers predict to be low quality or toxic.

    Null text and metadata are treated as empty. A probability of exactly 0.5 keeps the document, and duplicate rows are
    either all kept or all dropped.
    """
    inputs = docs.select(
        "doc_id", "text", "lang", "source", F.struct("*").alias("given")
    )
    return (
        score_quality_and_toxicity(inputs, load_table(spark, sf_dir, "labels"))
        .filter("keep")
        .select("given.*")
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate spans of lines and recompute ``n_chars`` for the modified documents.

    Documents that become blank are dropped; those that were already null or blank are kept. Each span is retained in
    the document with the lowest id (nulls last), and rows with the same id and text are treated as one document.
    """
    inputs = docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("given")
    )
    is_modified = F.col("n_removed_lines") > 0
    n_chars = F.when(is_modified, F.length("text")).otherwise(F.col("given.n_chars"))
    return (
        remove_repeated_lines(inputs)
        .filter(~is_modified | F.col("text").rlike(r"\S"))
        .select(
            F.col("given")
            .withField("text", F.col("text"))
            .withField("n_chars", n_chars)
            .alias("given")
        )
        .select("given.*")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id (nulls last) from each group of exact and near duplicates.

    Null texts and texts without words never match as duplicates. Identical rows are reduced to one, and remaining ties
    are broken by hash.
    """
    return drop_near_duplicates(docs, similarity=0.8, shingle_words=5)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, whether verbatim, paraphrased or excerpted.

    Null and empty texts are kept. Thresholds are inclusive, and duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, replacing ``text`` with ``ids``, ``score``, ``round_trip`` and ``alternatives``.

    Existing columns with those names are overwritten. Null and empty texts produce no ids. Ties are broken
    deterministically, so duplicate rows get the same result.
    """
    return encode_n_best(docs, get_tokenizer_path(PIECE_MODEL_FILE)).drop("text")


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet.

    Only the latest output and the running stage's intermediate tables are kept on disk.
    """
    stages = ((name, partial(stage, spark, sf_dir=sf_dir)) for name, stage in STAGES)
    return run_stages(load_table(spark, sf_dir, "documents"), stages)
