import os
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

from kerbline.llm.queries import PIECE_MODEL_FILE
from kerbline.llm.tables import SCHEMAS, get_tokenizer_path
from tests.llm.samples import write_unigram_model


@pytest.fixture(scope="session")
def corpus() -> str:
    """Return the path to a corpus of 1,000 documents and their related tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def unigram_model(tmp_path_factory) -> str:
    return write_unigram_model(tmp_path_factory.mktemp("model") / "unigram.model")


@pytest.fixture(scope="session")
def public_model() -> str:
    return get_tokenizer_path(PIECE_MODEL_FILE)


@pytest.fixture(scope="session")
def corpus_sql(corpus):
    """Run a DuckDB query against the corpus."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{corpus}/{name}.parquet'")
        yield lambda sql: pa.table(connection.sql(sql))
