"""A streaming sink that updates a store's tables with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from backtrail.sources.compaction import compact
from backtrail.sources.scratch import scratch_scope, stage
from backtrail.sources.store import Commit, Store
from backtrail.sources.upsert import resize_buckets

CHECKPOINT_DIR = "_checkpoint"

# Readers may lag this many commits behind before the directories they read are removed.
_EXTRA_RETAINED_COMMITS = 10


def commit_each_batch(
    stream: DataFrame, store: Store, process_batch: Callable[[DataFrame, Commit], None]
) -> DataStreamWriter:
    """Return a writer that makes one commit per batch. The caller sets a trigger and starts it.

    The batch id is committed with the data, so a batch that Spark replays after a failure
    is detected and skipped. `stream` must be stateless; state belongs in the store.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.state.get("batch_id", -1):
            return
        with scratch_scope(), store.commit(batch_id=batch_id) as commit:
            process_batch(stage(batch_df, store.spark), commit)
            resize_buckets(commit)
        compact(store)
        store.remove_superseded(_EXTRA_RETAINED_COMMITS)

    writer = stream.writeStream.foreachBatch(commit_batch)
    return writer.option("checkpointLocation", store.folder.child(CHECKPOINT_DIR))
