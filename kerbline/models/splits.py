"""Exact-size random train/test splits, based on a seeded hash of line and day so they do not depend on row order."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.operators.features import FEATURES, LABEL
from kerbline.schema import LINE_DAY_KEYS
from kerbline.session import checkpoint

# The percentage of examples held out for testing, and the seed for all shuffling and bootstrap sampling.
TEST_PERCENT = 30
SEED = 42
# The leading bits of the hash assign examples uniformly to 4,096 buckets.
_SLICE_BITS = 12


def _shuffle_key(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), *LINE_DAY_KEYS)


def split_per_line(
    examples: DataFrame, test_percent: int = TEST_PERCENT, seed: int = SEED
) -> DataFrame:
    """Add an ``is_test`` flag that is true for ``test_percent`` percent of each line's examples, rounded up."""
    line_window = Window.partitionBy("line_id")
    row_index = (
        F.row_number().over(line_window.orderBy(_shuffle_key(seed), "service_date")) - 1
    )
    return examples.withColumn(
        "is_test", row_index * 100 < F.count("*").over(line_window) * test_percent
    )


def split_globally(
    examples: DataFrame, test_percent: int = TEST_PERCENT, seed: int = SEED
) -> DataFrame:
    """Add an ``is_test`` flag that is true for ``test_percent`` percent of all examples, rounded up.

    To avoid a global sort, bucket counts identify the hash bucket containing the test set cutoff, and only that bucket
    is searched for the last test example. The input is checkpointed, so the result is cheap to reuse.
    """
    examples = checkpoint(examples)
    sort_key = F.array(_shuffle_key(seed), "line_id", F.unix_date("service_date"))
    bucket = F.shiftright(_shuffle_key(seed), 64 - _SLICE_BITS)
    bucket_sizes = sorted(examples.groupBy(bucket).count().collect())
    remaining = (sum(size for _, size in bucket_sizes) * test_percent + 99) // 100
    for bucket_id, size in bucket_sizes:
        if 0 < remaining <= size:
            boundary_df = (
                examples.filter(bucket == bucket_id).orderBy(sort_key).limit(remaining)
            )
            return examples.withColumn(
                "is_test",
                sort_key <= F.lit(boundary_df.agg(F.max(sort_key)).first()[0]),
            )
        remaining -= size
    return examples.withColumn("is_test", F.lit(remaining > 0))


def assemble_features(split: DataFrame) -> DataFrame:
    """Return a train/test split with a ``features`` array and a ``label`` column."""
    features = F.array(*FEATURES).cast("array<double>")
    return split.select(
        *LINE_DAY_KEYS,
        features.alias("features"),
        F.col(LABEL).alias("label"),
        "is_test"
    )
