"""Tests that ordered operations deduplicate pings in their existing shuffle and standard reports share scans."""

import pytest
from pyspark.sql import functions as F
from kerbline.operators import features, histories
from kerbline.operators.cleaning import to_valid, with_fingerprint
from kerbline.plans import loads
from tests.samples import (
    NEW_YEAR_EPOCH_SECONDS,
    make_ping,
    make_raw_pings_df,
    write_tables,
)

NUM_DELIVERED_PINGS = 30_000


def write_feed(
    spark, output_dir, line_id_expr: str, ping_id_expr: str = "delivery * 3 DIV 4"
) -> str:
    """Write a synthetic feed in which rows with the same ``ping_id_expr`` value are duplicates.

    Distinct pings are generated in pairs that differ only in an unused field.
    """
    column_exprs = {
        "ts": f"({NEW_YEAR_EPOCH_SECONDS} + n * 10) * 1000000L",
        "line_id": line_id_expr,
        "vehicle_id": "pmod(hash(-n), 2)",
        "congestion": "int(n % 199 = 0)",
        "at_stop": "pmod(hash(n), 2)",
        "delay": "nullif(n % 17, 3)",
        "block_id": "number % 2",
    }
    exploded_df = make_raw_pings_df(spark, [make_ping()]).selectExpr(
        "*", f"explode(sequence(1L, {NUM_DELIVERED_PINGS})) AS delivery"
    )
    numbered_df = exploded_df.withColumn("number", F.expr(ping_id_expr)).withColumn(
        "n", F.expr("number DIV 2")
    )
    raw_df = numbered_df.withColumns(
        {name: F.expr(expr).cast("string") for name, expr in column_exprs.items()}
    )
    return write_tables(
        output_dir, pings=raw_df.drop("delivery", "number", "n").collect()
    )


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory) -> dict[str, str]:
    exprs_by_scenario = {
        "even": ["n % 100"],
        "hot": ["if(n % 3 = 0, 747, n % 100)"],
        "flooded": ["n % 100", "if(delivery % 3 = 0, 0, delivery)"],
    }
    return {
        name: write_feed(spark, tmp_path_factory.mktemp(name), *exprs)
        for name, exprs in exprs_by_scenario.items()
    }


def test_pings_differing_only_in_raw_text_are_not_deduplicated(spark):
    raw_df = make_raw_pings_df(
        spark,
        [
            make_ping(line_id="747"),
            make_ping(line_id="0747"),
            make_ping(line_id="747"),
            make_ping(ts="?"),
        ],
    )
    histories_df = histories.build_line_histories(to_valid(with_fingerprint(raw_df)))
    assert histories_df.select("line_id", "position").collect() == [(747, 1), (747, 2)]
