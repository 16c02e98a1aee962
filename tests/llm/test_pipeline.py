import random

import pytest

import corpus_pipeline
from kerbline.llm.batches import materialise
from kerbline.llm.segmentation import decode_pieces
from kerbline.llm.tables import SCHEMAS, load_table
from kerbline.session import get_shared_dir
from kerbline.sources.filesystem import FileSystem
from tests.llm.samples import make_df, prose


def write_corpus(spark, folder, **tables: list[tuple]) -> str:
    for name in ("documents", "labels", "benchmark"):
        make_df(spark, tables.get(name, []), SCHEMAS[name]).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory) -> list:
    """Return the input documents followed by each stage's output. IDs from 1,000 up are handcrafted edge cases."""
    rng = random.Random(1)
    texts = {
        doc_id: prose(rng, 60).replace(" ", "%%% " if doc_id % 4 == 0 else " ")
        for doc_id in range(120)
    }
    footer = "\n".join(prose(rng, 20) for _ in range(3))
    benchmark_text = prose(rng, 25)
    original = prose(rng, 200)
    texts |= {
        1_000: f"{prose(rng, 50)}\n{footer}",
        1_001: f"own words\n{footer}",
        1_002: footer,
    }
    texts |= {
        1_003: original,
        1_004: f"{original} again",
        1_005: f"{prose(rng, 90)} {benchmark_text}",
    }
    texts |= {1_006: None, 1_007: "", 1_008: prose(rng, 200_000), None: prose(rng, 40)}
    documents = [
        (doc_id, text, None, "web", len(text or ""))
        for doc_id, text in [*texts.items(), (1_003, original)]
    ]
    labels = [(doc_id, int(doc_id % 4 != 0), 0) for doc_id in range(80)]
    tables = {
        "documents": documents,
        "labels": labels,
        "benchmark": [(1, benchmark_text)],
    }
    folder = write_corpus(spark, tmp_path_factory.mktemp("corpus"), **tables)
    results = [
        load_table(spark, folder, "documents").selectExpr(
            "*", "'mine' AS keep", "'mine' AS n_removed_lines"
        )
    ]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialise(stage(spark, results[-1], folder), name))
    return results


def test_each_stage_drops_only_expected_documents(stages):
    ids = [
        {row.doc_id for row in result.select("doc_id").collect()} for result in stages
    ]
    dropped = [before - after for before, after in zip(ids, ids[1:], strict=False)]
    assert dropped == [set(range(0, 120, 4)), {1_002}, {1_004}, {1_005}, set()]
    assert [result.filter("doc_id = 1003").count() for result in stages] == [
        2,
        2,
        2,
        1,
        1,
        1,
    ]


def test_intermediate_stages_preserve_input_columns(stages):
    assert all(result.dtypes == stages[0].dtypes for result in stages[:-1])
    assert stages[-2].select(
        "keep", "n_removed_lines", "given"
    ).distinct().collect() == [("mine",) * 3]


def test_token_ids_decode_to_cleaned_text(stages, public_model):
    decoded = (
        stages[-1]
        .select("doc_id", decode_pieces("ids", public_model), "n_chars")
        .collect()
    )
    assert set(decoded) == set(
        stages[-2].selectExpr("doc_id", "coalesce(text, '')", "n_chars").collect()
    )
    assert (1_001, "own words", 9) in decoded


def test_empty_corpus_runs_and_leaves_no_intermediate_tables(spark, tmp_path):
    fs = FileSystem(spark)
    shared_dir = get_shared_dir(spark)
    before = {entry.name for entry in fs.entries(shared_dir)}
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path)).collect() == []
    # Edges between duplicates are stored as checkpoints, which Spark's ContextCleaner removes.
    (remaining,) = {
        entry.name
        for entry in fs.entries(shared_dir)
        if not entry.name.startswith("rdd-")
    } - before
    assert remaining.startswith("sentencepiece-")
