"""Test the store's daily sort by line, stop and time, which lets lookups skip other lines and sequences avoid a shuffle."""

import random
from dataclasses import replace
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from kerbline.incremental.pings import PINGS, append_new_pings
from kerbline.inputs import load_pings
from kerbline.operators import slices
from kerbline.operators.slices import StoredSlices, total
from kerbline.plans import loads
from kerbline.sources import store as stores
from kerbline.sources.store import TableStore
from tests.comparison import assert_same_rows
from tests.query_plans import sum_metric
from tests.samples import (
    SECONDS_PER_DAY,
    NEW_YEAR_EPOCH_SECONDS,
    make_ping,
    make_raw_pings_df,
)

LARGE_PING_COUNT = 90_000
# Force many files per day, many splits per file and many Arrow batches per split.
SMALL_PARTITION_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.files.maxPartitionBytes": "100000",
    "spark.sql.files.openCostInBytes": "0",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "700",
}


@pytest.fixture(scope="module")
def session(spark):
    new_session = spark.newSession()
    for key, value in SMALL_PARTITION_CONF.items():
        new_session.conf.set(key, value)
    return new_session


@pytest.fixture(scope="module")
def large(session, tmp_path_factory) -> tuple[str, str]:
    """Return the source and store paths for two days of 100 lines, with a third of the pings at one stop of line 747."""
    base_dir = tmp_path_factory.mktemp("large")
    column_exprs = {
        "ts": f"({NEW_YEAR_EPOCH_SECONDS} + n * 3 DIV 2) * 1000000L",
        "line_id": "if(n % 3 = 0, 747, n % 100)",
        "stop_id": "if(n % 3 = 0, 1, n DIV 100 % 2)",
        "vehicle_id": "pmod(hash(-n), 2)",
        "congestion": "int(n % 199 = 0)",
        "at_stop": "pmod(hash(n), 2)",
        "delay": "n % 17",
    }
    replicated_df = make_raw_pings_df(session, [make_ping()]).selectExpr(
        "*", f"explode(sequence(1L, {LARGE_PING_COUNT})) AS n"
    )
    raw_df = replicated_df.withColumns(
        {name: F.expr(expr).cast("string") for name, expr in column_exprs.items()}
    )
    raw_df.write.parquet(f"{base_dir}/pings.parquet")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(stores, "SORTED_ROW_GROUP_BYTES", 30_000)
        loads.store_pings(session, str(base_dir), f"{base_dir}/store")
    return str(base_dir), f"{base_dir}/store"


@pytest.mark.parametrize(
    ("lines", "most_read"), [([41], 0.05), ([5, 95, 5, -1], 0.1), ([747], 0.37)]
)
def test_lookup_skips_most_rows_of_other_lines(session, large, lines, most_read):
    result_df = loads.look_up_lines(session, large[1], lines)
    expected_count = (
        load_pings(session, large[0])
        .filter(F.col("line_id").isin(*map(str, lines)))
        .count()
    )
    assert (
        len(result_df.toArrow())
        == expected_count
        <= sum_metric(result_df, "Scan", "numOutputRows")
        < most_read * LARGE_PING_COUNT
    )


@pytest.fixture(scope="module")
def partly_scattered(session, awkward_tables, tmp_path_factory) -> str:
    """Return the path of a store of edge-case pings in which part of the second day arrived in a separate, late batch."""
    base_dir = tmp_path_factory.mktemp("scattered")
    raw_df = load_pings(session, awkward_tables)
    is_late = (
        F.col("ts")
        .try_cast("bigint")
        .between(
            (NEW_YEAR_EPOCH_SECONDS + SECONDS_PER_DAY) * 10**6,
            (NEW_YEAR_EPOCH_SECONDS + SECONDS_PER_DAY + 700) * 10**6,
        )
    )
    raw_df.filter(~is_late.eqNullSafe(True)).write.parquet(f"{base_dir}/pings.parquet")
    for source in (str(base_dir), awkward_tables):
        loads.store_pings(session, source, f"{base_dir}/store")
    assert TableStore(session, f"{base_dir}/store").scattered_partitions(PINGS)[0] == {
        "2025-01-02"
    }
    return f"{base_dir}/store"


def test_lookup_rejects_non_store_path(spark, awkward_tables):
    with pytest.raises(ValueError, match="not a store"):
        loads.look_up_lines(spark, awkward_tables)


def read_files(spark, directory, rows_per_file: list[list[tuple]]):
    for file_index, rows in enumerate(rows_per_file):
        keys, values = (
            pa.array(column, pa.int32()) for column in zip(*rows, strict=True)
        )
        pq.write_table(
            pa.table({"key": keys, "value": values}),
            directory / f"{file_index * 7 % 10}.parquet",
        )
    return spark.read.parquet(str(directory))


@pytest.mark.parametrize("broadcast_files", [100, 0])
def test_boundary_row_exchange_handles_ties_nulls_and_single_row_files(
    spark, spark_settings, tmp_path, monkeypatch, broadcast_files
):
    spark_settings(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "2",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    monkeypatch.setattr(slices, "MAX_BROADCAST_FILES", broadcast_files)
    rows_per_file = [
        [(None, None), (None, 1)],
        [(None, 2), (1, None), (1, 5)],
        [(1, 5)],
        [(1, 5)] * 5,
        [(1, 5), (1, 6)],
    ]
    rows_per_file += [
        [(1, 7), (2, 0), (2, 3), (3, 4)],
        [(3, 4)],
        [(3, 4), (4, 0)],
        [(5, 0)],
    ]
    df = read_files(spark, tmp_path, rows_per_file)
    window = Window.partitionBy("key").orderBy("value")
    expected_df = df.select(
        "*", F.row_number().over(window).cast("bigint"), F.lead("value").over(window)
    )
    expected_df = expected_df.toDF("key", "value", "position", "after")
    stored_slices = StoredSlices(df, ["key"], ["value"])
    assert_same_rows(
        stored_slices.linked().selectExpr(
            "key", "value", "position", "next.value AS after"
        ),
        expected_df,
    )
    assert_same_rows(
        stored_slices.followed().selectExpr("key", "value", "next.value AS after"),
        expected_df.drop("position"),
    )
    expected_counts_df = expected_df.groupBy("key").agg(
        F.expr("count_if(after > value) AS rises")
    )
    assert_same_rows(
        stored_slices.measure(["key"], rises=total(F.expr("next.value > value"))),
        expected_counts_df,
    )


@pytest.mark.parametrize("strands", [[], ["strand"]])
def test_unsorted_files_fail_the_job(spark, tmp_path, strands):
    unsorted_df = read_files(spark, tmp_path, [[(1, 2), (1, 1)]]).withColumn(
        "strand", F.lit(1)
    )
    with pytest.raises(Exception, match="not sorted by key, value"):
        StoredSlices(unsorted_df, ["key"], ["value"], strands).linked().collect()
