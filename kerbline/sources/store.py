"""Partitioned Parquet tables with atomic, crash-safe batch commits across tables.

Each batch writes to its own directories, ``<table>/batch=<id>/<column>=<value>``, then publishes a small commit file
in ``commits/`` listing its inputs and the partitions it appended to or replaced. Readers only see committed data, so
an interrupted batch is invisible and can safely be retried. Periodic snapshots summarize the commit log, so opening a
store replays only the latest commits. Files are never overwritten. A writer deletes only data that it wrote itself
and later replaced, after a grace period. A store supports a single writer at a time.
"""

import json
import uuid
from collections import deque
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from kerbline.schema import column_names
from kerbline.session import checkpoint
from kerbline.sources.filesystem import FileEntry, FileSystem, escape_glob

COMMITS_DIR = "commits"
SNAPSHOTS_DIR = "snapshots"
SNAPSHOT_EVERY = 32
# Number of commits to retain a replaced partition for, since readers that opened the store earlier may still need it.
GRACE_COMMITS = 8
# Sorted tables use small row groups, since readers skip data at row group granularity.
SORTED_ROW_GROUP_BYTES = 1 << 24


@dataclass(frozen=True)
class TableSpec:
    """A table definition. The partition column must be non-null and have low cardinality, such as a date.

    If ``order`` is set, a batch sorts each partition across all its files, so a filter on the first sort column
    can skip most row groups using their statistics.
    """

    name: str
    schema: str
    partition: str
    order: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return column_names(self.schema)

    @property
    def sort_key(self) -> tuple[str, ...]:
        return (self.partition, *self.order)

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition values in ``rows``."""
        return {str(row[0]) for row in rows.select(self.partition).distinct().collect()}


def _parse_partition_value(folder: FileEntry) -> str:
    """Extract the value from a directory named ``<column>=<value>``."""
    return folder.name.partition("=")[2]


class TableStore:
    """The committed state of the tables under a root directory, as of the last open, refresh or write."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.files = FileSystem(spark)
        snapshots = (
            self.files.entries(f"{root}/{SNAPSHOTS_DIR}")
            if self.files.exists(f"{root}/{SNAPSHOTS_DIR}")
            else []
        )
        state = (
            json.loads(self.files.read_text(snapshots[-1].path)) if snapshots else {}
        )
        self.finished_inputs: set[str] = set(state.get("inputs", ()))
        self.stream_positions: dict[str, int] = state.get("streams", {})
        self._commits: int = state.get("commits", 0)
        self._batches: dict[str, dict[str, list[str]]] = state.get("tables", {})
        self._orders: dict[str, dict[str, list[str]]] = state.get("orders", {})
        self._own_folders: set[str] = set()
        self._replaced_folders: deque[set[str]] = deque()
        self.refresh()

    def _next_commit(self) -> str:
        return f"{self.root}/{COMMITS_DIR}/{self._commits + 1:08d}.json"

    def refresh(self) -> None:
        """Apply any new commits from the commit log."""
        while self.files.exists(self._next_commit()):
            self._apply(json.loads(self.files.read_text(self._next_commit())))

    def _apply(self, commit: dict) -> None:
        self._commits += 1
        self.finished_inputs.update(commit["inputs"])
        self.stream_positions.update(commit.get("streams", {}))
        for name, change in commit["tables"].items():
            active_batches = self._batches.setdefault(name, {})
            sort_orders = self._orders.setdefault(name, {})
            for value in change["partitions"]:
                active_batches[value] = [
                    *([] if change["replaces"] else active_batches.get(value, [])),
                    commit["batch"],
                ]
                sort_orders[value] = (
                    change.get("order", []) if len(active_batches[value]) == 1 else []
                )

    def _write_snapshot(self) -> None:
        state = {
            "commits": self._commits,
            "inputs": sorted(self.finished_inputs),
            "streams": self.stream_positions,
            "tables": self._batches,
            "orders": self._orders,
        }
        self.files.publish_text(
            f"{self.root}/{SNAPSHOTS_DIR}/{self._commits:08d}.json", json.dumps(state)
        )

    def batch_folder(self, table: str, batch: str) -> str:
        return f"{self.root}/{table}/batch={batch}"

    def _remove_own_replaced_folders(self, batch: "Batch") -> None:
        self._own_folders.update(
            self.batch_folder(table, batch.name) for table in batch.changes
        )
        active_folders = {
            self.batch_folder(table, name)
            for table, partitions in self._batches.items()
            for batch_names in partitions.values()
            for name in batch_names
        }
        self._replaced_folders.append(self._own_folders - active_folders)
        self._own_folders &= active_folders
        if len(self._replaced_folders) > GRACE_COMMITS:
            for folder in self._replaced_folders.popleft():
                self.files.remove(folder)

    def read_folders(
        self, table: TableSpec, folders: Sequence[tuple[str, str]]
    ) -> DataFrame:
        """Read the directories given as ``(batch, partition)`` pairs, whether or not they are committed."""
        base_path = f"{self.root}/{table.name}"
        if not folders:
            return self.spark.createDataFrame([], table.schema).limit(0)
        paths = [
            escape_glob(f"{base_path}/batch={batch}/{table.partition}={value}")
            for batch, value in folders
        ]
        return (
            self.spark.read.schema(table.schema)
            .option("basePath", base_path)
            .parquet(*paths)
            .select(*table.columns)
        )

    def read(
        self, table: TableSpec, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a table, optionally only the given partitions. Other partitions are pruned before file listing."""
        active_batches = self._batches.get(table.name, {})
        selected = [
            value
            for value in active_batches
            if partitions is None or value in partitions
        ]
        return self.read_folders(
            table,
            [(batch, value) for value in selected for batch in active_batches[value]],
        )

    def has_rows(self, table: TableSpec) -> bool:
        return bool(self._batches.get(table.name))

    def has_partition(self, table: TableSpec, value: str) -> bool:
        return value in self._batches.get(table.name, {})

    def read_beside(
        self,
        table: TableSpec,
        rows: DataFrame,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Read the stored partitions that ``rows`` belong to. Pass ``partitions`` to avoid scanning ``rows``."""
        if partitions is None:
            partitions = table.partitions_of(rows) if self.has_rows(table) else ()
        return self.read(table, partitions)

    def scattered_partitions(self, table: TableSpec) -> tuple[set[str], set[str]]:
        """Return two sets: partitions that span several batches or lack the table's sort order, and all others."""
        active_batches = self._batches.get(table.name, {})
        sort_orders = self._orders.get(table.name, {})
        fragmented = {
            value
            for value in active_batches
            if len(active_batches[value]) > 1
            or tuple(sort_orders.get(value, ())) != table.order
        }
        return fragmented, active_batches.keys() - fragmented

    def unused_folders(self, table: TableSpec) -> list[str]:
        """List a table's orphaned directories: those replaced by later batches or never committed.

        They only take up space and are safe to delete while no job is running on the store.
        """
        self.refresh()
        base_path = f"{self.root}/{table.name}"
        active_batches = self._batches.get(table.name, {})
        return [
            partition.path
            for batch in (
                self.files.entries(base_path) if self.files.exists(base_path) else ()
            )
            for partition in self.files.entries(batch.path)
            if _parse_partition_value(batch)
            not in active_batches.get(_parse_partition_value(partition), ())
        ]

    @contextmanager
    def batch(
        self, inputs: Collection[str] = (), streams: dict[str, int] | None = None
    ) -> Iterator["Batch"]:
        """Commit the block's writes unless it raises, recording the processed ``inputs`` and ``streams`` positions."""
        batch = Batch(self, f"b{self._commits + 1:08d}-{uuid.uuid4().hex[:12]}")
        yield batch
        commit = {
            "batch": batch.name,
            "inputs": sorted(inputs),
            "streams": streams or {},
            "tables": batch.changes,
        }
        self.files.publish_text(self._next_commit(), json.dumps(commit))
        self._apply(commit)
        if self._commits % SNAPSHOT_EVERY == 0:
            self._write_snapshot()
        self._remove_own_replaced_folders(batch)


class Batch:
    """A set of uncommitted writes, at most one per table."""

    def __init__(self, store: TableStore, name: str):
        self.store, self.name = store, name
        self.changes: dict[str, dict] = {}

    def _write(
        self,
        table: TableSpec,
        rows: DataFrame,
        replaces: bool,
        is_in_ranges: bool = False,
    ) -> DataFrame:
        folder = self.store.batch_folder(table.name, self.name)
        rows = rows.select(*table.columns)
        sort_key = table.sort_key
        if table.order:
            sorted_df = (
                rows if is_in_ranges else rows.repartitionByRange(*sort_key)
            ).sortWithinPartitions(*sort_key)
            writer = sorted_df.write.option(
                "parquet.block.size", SORTED_ROW_GROUP_BYTES
            )
        else:
            # Rebalancing coalesces a small partition into one file while still splitting a large one across tasks.
            writer = rows.hint("rebalance", table.partition).write
        writer.partitionBy(table.partition).parquet(folder)
        partitions = list(map(_parse_partition_value, self.store.files.entries(folder)))
        self.changes[table.name] = {
            "partitions": partitions,
            "replaces": replaces,
            "order": list(table.order),
        }
        return self.store.read_folders(
            table, [(self.name, value) for value in partitions]
        )

    def read(self, table: TableSpec, partitions: Collection[str]) -> DataFrame:
        """Read the rows that this batch wrote to the given partitions."""
        return self.store.read_folders(
            table, [(self.name, value) for value in partitions]
        )

    def extended_partitions(self, table: TableSpec) -> list[str]:
        """Return the partitions written by this batch that already contained rows."""
        return [
            value
            for value in self.changes[table.name]["partitions"]
            if self.store.has_partition(table, value)
        ]

    def append(
        self, table: TableSpec, rows: DataFrame, is_in_ranges: bool = False
    ) -> DataFrame:
        """Append rows to a table and return them read back from storage, to avoid recomputing them downstream.

        Set ``is_in_ranges`` to skip the shuffle when the rows are already range-partitioned by the table's ``sort_key``.
        """
        return self._write(table, rows, replaces=False, is_in_ranges=is_in_ranges)

    def compact(self, table: TableSpec, partitions: Collection[str]) -> None:
        """Rewrite each of the given partitions into a small number of files, in the table's sort order."""
        self._write(table, self.store.read(table, partitions), replaces=True)

    def upsert(
        self, table: TableSpec, updates_df: DataFrame, key: Sequence[str]
    ) -> None:
        """Insert rows, replacing any stored rows with the same key. Only the affected partitions are rewritten."""
        updates_df = checkpoint(updates_df)
        unchanged_df = self.store.read_beside(table, updates_df).join(
            updates_df, list(key), "left_anti"
        )
        self._write(table, unchanged_df.unionByName(updates_df), replaces=True)

    def accumulate(
        self,
        table: TableSpec,
        partials_df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Upsert by reducing to one row per key with ``combine``: first the new rows, then together with stored rows."""
        updates_df = checkpoint(combine(partials_df))
        self._write(
            table,
            combine(self.store.read_beside(table, updates_df).unionByName(updates_df)),
            replaces=True,
        )
