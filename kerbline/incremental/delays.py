"""Incremental tables for daily line delays and the time series that merges them with archived history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.incremental.pings import FINGERPRINT_SCHEMA, append_new_pings
from kerbline.schema import LINE_DAY_KEYS
from kerbline.sources.store import Batch, TableStore, TableSpec

DELAY_PINGS = TableSpec(
    "delay_pings",
    f"{FINGERPRINT_SCHEMA}, line_id bigint, delay int, file_name string, service_date date",
    partition="service_date",
)
# Store sums and counts instead of means so that late-arriving pings can be merged exactly.
DAILY_DELAYS = TableSpec(
    "daily_delays",
    "line_id bigint, pings bigint, delays bigint, delay_sum bigint, last_file string, service_date date",
    partition="service_date",
)
DELAY_SERIES = TableSpec(
    "delay_series",
    "line_id bigint, service_date date, avg_delay double, source string, month int",
    partition="month",
)


def _merge_daily_aggregates(parts: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("pings", "delays", "delay_sum"))
    return parts.groupBy(*LINE_DAY_KEYS).agg(
        *sums, F.max("last_file").alias("last_file")
    )


def update_daily_delays(batch: Batch, raw: DataFrame) -> None:
    """Add pings not seen in earlier batches to the aggregates for their line and day."""
    new_pings = append_new_pings(batch, DELAY_PINGS, raw)
    increments = new_pings.selectExpr(
        *LINE_DAY_KEYS,
        "1 AS pings",
        "int(delay IS NOT NULL) AS delays",
        "delay AS delay_sum",
        "file_name AS last_file",
    )
    batch.accumulate(DAILY_DELAYS, increments, _merge_daily_aggregates)


def read_daily_delays(store: TableStore) -> DataFrame:
    """Return the ping count, mean delay and last file that contributed a new ping, per line and day."""
    avg_delay = F.try_divide("delay_sum", "delays").alias("avg_delay")
    return store.read(DAILY_DELAYS).select(
        *LINE_DAY_KEYS, "pings", avg_delay, "last_file"
    )


def _to_series_rows(series: DataFrame, source: str) -> DataFrame:
    month = F.year("service_date") * 100 + F.month("service_date")
    return series.select(
        *LINE_DAY_KEYS, "avg_delay", F.lit(source).alias("source"), month.alias("month")
    )


def upsert_delay_series(
    store: TableStore, archived: DataFrame, measured: DataFrame
) -> None:
    """Backfill the table from ``archived`` on the first run, then upsert ``measured`` by line and day."""
    if "archive" not in store.finished_inputs:
        with store.batch(["archive"]) as batch:
            batch.append(DELAY_SERIES, _to_series_rows(archived, "archive"))
    with store.batch() as batch:
        batch.upsert(DELAY_SERIES, _to_series_rows(measured, "pings"), LINE_DAY_KEYS)


def read_stored_series(store: TableStore) -> DataFrame:
    """Return the full delay series, including the ``source`` of each value."""
    return store.read(DELAY_SERIES).drop("month")
