"""Spark session helpers and the shared directory where jobs store intermediate results."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from kerbline.sources.filesystem import FileSystem


def build_session(app_name: str = "kerbline") -> SparkSession:
    """Build a session for the CLI. The master and resource settings come from ``spark-submit`` or its defaults."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Where the setting is missing, a local session takes a temporary folder. On a cluster it is an error, since a
    folder on one machine would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="kerbline-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory under the shared directory. It is deleted when the application exits."""
    return FileSystem(spark).make_temporary_folder(get_shared_dir(spark), prefix)


def resolve_output_path(
    spark: SparkSession, output: str | None, default_name: str
) -> str:
    """Return ``output`` if given, otherwise an unused path in a new scratch directory."""
    return output or f"{create_scratch_dir(spark, default_name)}/{default_name}"


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for work where input size is a poor guide: shuffle partitions, at least one per core."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def with_min_scan_partitions(spark: SparkSession, min_partitions: int) -> SparkSession:
    """Return a session with the same config that splits file scans into at least ``min_partitions``, where possible.

    There is no per-read option for this, and other jobs may be using the given session, so it is left unmodified.
    """
    if min_partitions <= 1:
        return spark
    session = spark.newSession()
    conf_key = "spark.sql.files.minPartitionNum"
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    current_min = spark.conf.get(conf_key, None) or spark.conf.get(
        "spark.sql.leafNodeDefaultParallelism", None
    )
    session.conf.set(
        conf_key,
        max(min_partitions, int(current_min or spark.sparkContext.defaultParallelism)),
    )
    return session


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame of bounded size for the duration of a ``with`` block."""
    try:
        yield rows.cache()
    finally:
        rows.unpersist()
