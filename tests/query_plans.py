"""Helpers for inspecting a Spark job's executed plans and their row metrics."""

from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame as Frame


def _walk_executed_plan(node) -> Iterator:
    """Yield the nodes of an executed plan in pre-order. Subqueries are skipped, as they only fetch a few rows here."""
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from _walk_executed_plan(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from _walk_executed_plan(node.plan())
    else:
        yield node
        for index in range(node.children().size()):
            yield from _walk_executed_plan(node.children().apply(index))


def _get_plan_nodes(df: DataFrame) -> Iterator:
    return _walk_executed_plan(df._jdf.queryExecution().executedPlan())


def run_and_capture_checkpoints(job, *args) -> list[DataFrame]:
    """Run a job and return its result, followed by the DataFrames it checkpointed, most recent first."""
    dfs, checkpoint = [], Frame.checkpoint
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Frame, "checkpoint", lambda df: dfs.append(df) or checkpoint(df))
        dfs.append(job(*args))
    return dfs[::-1]


def run_and_capture_writes(job, *args) -> list[DataFrame]:
    """Run a job and return the DataFrames it wrote as Parquet, re-executed to populate their plan metrics."""
    dfs, write = [], DataFrameWriter.parquet
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrameWriter,
            "parquet",
            lambda writer, path: dfs.append(writer._df) or write(writer, path),
        )
        job(*args)
    for df in dfs:
        df.toArrow()
    return dfs


def get_executed_plan(job, *args) -> str:
    """Return the executed plan of a job's result, followed by the plans of its checkpoints."""
    dfs = run_and_capture_checkpoints(job, *args)
    dfs[0].toArrow()
    return "\n".join(
        f"- {node.simpleString(100)}" for df in dfs for node in _get_plan_nodes(df)
    )


def sum_metric(executed_df: DataFrame, node_name: str, metric: str) -> int:
    """Sum a metric over an executed DataFrame's plan nodes whose names start with ``node_name``."""
    nodes = (
        node
        for node in _get_plan_nodes(executed_df)
        if node.nodeName().startswith(node_name)
    )
    return sum(node.metrics().apply(metric).value() for node in nodes)


def get_shuffle_map_task_counts(executed_df: DataFrame) -> list[int]:
    """Return the number of map tasks for each shuffle in an executed DataFrame."""
    return [
        node.numMappers()
        for node in _get_plan_nodes(executed_df)
        if node.nodeName() == "Exchange"
    ]


def get_pre_broadcast_shuffle_rows(executed_df: DataFrame) -> list[int]:
    """Return the rows written by the nearest upstream shuffle of each broadcast in an executed DataFrame."""
    broadcasts = (
        node
        for node in _get_plan_nodes(executed_df)
        if node.nodeName() == "BroadcastExchange"
    )
    shuffles = (
        next(
            child
            for child in _walk_executed_plan(node)
            if child.nodeName() == "Exchange"
        )
        for node in broadcasts
    )
    return [
        shuffle.metrics().apply("shuffleRecordsWritten").value() for shuffle in shuffles
    ]


def get_max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [
        size
        for _, size in df.groupBy(F.spark_partition_id())
        .agg(F.count(F.to_json(F.struct("*"))))
        .collect()
    ]
    return max(sizes) / sum(sizes)
