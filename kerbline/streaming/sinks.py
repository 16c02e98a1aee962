"""Apply each micro-batch of a stream to a store exactly once.

Late pings must never be dropped, so there is no watermark, and streaming state that tracked every ping would grow
without bound. The store holds the state instead: duplicates and late pings are reconciled against the stored daily
partitions that a micro-batch affects, and no other partitions are read.
"""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from kerbline.sources.store import Batch, TableStore

UpdateFn = Callable[[Batch, DataFrame], None]


def start_updates(
    stream_df: DataFrame, update_fn: UpdateFn, root: str, interval: str | None = None
) -> StreamingQuery:
    """Start or resume a query that updates the store at ``root``, every ``interval`` or until it has caught up.

    The checkpoint is kept inside the store. After a restart, Spark replays the last micro-batch with the same batch
    ID, and it is skipped if the store has already committed it. Batch IDs are specific to a checkpoint, so if the
    checkpoint is lost the query fails rather than skipping or duplicating pings.
    """
    store = TableStore(stream_df.sparkSession, root)
    checkpoint_dir = f"{root}/checkpoint"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(store.files.read_text(f"{checkpoint_dir}/metadata"))["id"]
        last_committed_id = store.stream_positions.get(query_id, -1)
        if (
            store.stream_positions.keys() - {query_id}
            or not last_committed_id <= batch_id <= last_committed_id + 1
        ):
            raise RuntimeError(
                f"{checkpoint_dir} does not match the store's commits; restore it or start a new store"
            )
        if batch_id > last_committed_id:
            with store.batch(streams={query_id: batch_id}) as batch:
                update_fn(batch, batch_df)

    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_dir
    )
    return writer.trigger(**trigger).start()


def run_updates(
    stream_df: DataFrame, update_fn: UpdateFn, root: str, interval: str | None = None
) -> TableStore:
    """Run :func:`start_updates` until the query terminates, and return the updated store."""
    start_updates(stream_df, update_fn, root, interval).awaitTermination()
    return TableStore(stream_df.sparkSession, root)
