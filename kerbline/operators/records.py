"""Parse text records into raw pings. The feed has no quoting, so records are split on every comma."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.parsing import with_pushdown_barrier
from kerbline.schema import FIELDS


def split_records(records: DataFrame) -> DataFrame:
    """Add ``field_count`` and the first 15 fields as raw strings. Missing fields are null."""
    fields = with_pushdown_barrier(F.split("raw_text", ",", -1)).alias("fields")
    field_exprs = (
        f"get(fields, {index}) AS {name}" for index, name in enumerate(FIELDS)
    )
    return records.select("*", fields).selectExpr(
        *records.columns, "size(fields) AS field_count", *field_exprs
    )


def is_complete() -> Column:
    """Return whether a split record has exactly the feed's 15 fields."""
    return F.col("field_count") == len(FIELDS)


def select_complete_pings(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the complete records as raw pings: 15 string fields, ``file_name`` and any ``extra_columns``."""
    return (
        split_records(records)
        .filter(is_complete())
        .select(*FIELDS, "file_name", *extra_columns)
    )
