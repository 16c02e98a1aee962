"""Corpus table schemas, and helpers for loading tables and locating tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
}


def load_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS`` from Parquet, keeping any extra columns."""
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")


def get_tokenizer_path(filename: str) -> str:
    """Return the path of a vocabulary file under ``TOKENIZER_DIR``. Only the driver needs the file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)
