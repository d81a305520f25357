"""Base class for streams, providing a folder in the lake and idempotent sinks."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Mapping
from types import MappingProxyType
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rosterlake.session import defaults, runs_in_one_process
from rosterlake.storage.folders import Folder
from rosterlake.storage.lake import PROCESSED, DataLake
from rosterlake.storage.versioned import VersionedTable

# Keyword arguments for `DataStreamWriter.trigger`, such as {"processingTime": "1 minute"}.
Trigger = Mapping[str, Any]
# Process all available data, then stop.
AVAILABLE_NOW_TRIGGER: Trigger = MappingProxyType({"availableNow": True})

QUARANTINE = "set_aside"
POLL_SECONDS = 5

_SPARK_STREAMING = "org.apache.spark.sql.execution.streaming"

# No output depends on a watermark, so a no-data micro-batch would only rewrite the state.
SETTINGS = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
# Use RocksDB on clusters, where state grows too large for the default on-heap state store.
CLUSTER_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_SPARK_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# On a local disk, the default checkpoint file manager spawns several shell commands per file.
LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_SPARK_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}


class Stream(ABC):
    """A resumable stream that stores its output and checkpoints under `processed/<dataset>`."""

    dataset: ClassVar[str]

    def __init__(self, spark: SparkSession, lake: DataLake):
        self.spark, self.root = spark, lake.path(PROCESSED, self.dataset)

    @abstractmethod
    def start(self, *inputs) -> list[StreamingQuery]:
        """Start or resume reading the inputs."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current output."""

    def _append_parquet(
        self, df: DataFrame, name: str, trigger: Trigger
    ) -> StreamingQuery:
        """Append a stream to the Parquet dataset `name`, exactly once."""
        return self._start(
            df.writeStream.format("parquet").option("path", f"{self.root}/{name}"),
            name,
            trigger,
        )

    def _for_each_new_batch(
        self,
        df: DataFrame,
        process_batch: Callable[[DataFrame, int], Any],
        commit_table: VersionedTable,
        trigger: Trigger,
        output_mode: str = "update",
    ) -> StreamingQuery:
        """Call `process_batch` on each micro-batch's changed rows, skipping batches already committed.

        As its final step, `process_batch` must commit the batch ID as a version of `commit_table`.
        """
        last_committed_id = commit_table.version()

        def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
            if last_committed_id is None or last_committed_id < batch_id:
                process_batch(batch_df, batch_id)
            elif last_committed_id == batch_id:
                # A replayed batch must still be evaluated so that Spark updates the state store.
                batch_df.write.format("noop").mode("append").save()
            else:
                raise RuntimeError(
                    f"{commit_table.root} is ahead of the progress under {self.root}"
                )

        return self._start(
            df.writeStream.outputMode(output_mode).foreachBatch(process_batch_once),
            "batches",
            trigger,
        )

    def _start(
        self, writer: DataStreamWriter, name: str, trigger: Trigger
    ) -> StreamingQuery:
        checkpoint_uri = Folder(self.spark, f"{self.root}/progress/{name}").uri
        # Spark cannot coalesce state partitions, so local mode uses one per core instead of the default 200.
        local_settings = {
            "spark.sql.shuffle.partitions": str(
                self.spark.sparkContext.defaultParallelism
            )
        }
        settings = {
            **SETTINGS,
            **(local_settings if runs_in_one_process(self.spark) else CLUSTER_SETTINGS),
            **(LOCAL_DISK_SETTINGS if checkpoint_uri.startswith("file:") else {}),
        }
        # A query keeps the settings that it was started with.
        with defaults(self.spark, settings):
            return (
                writer.option("checkpointLocation", checkpoint_uri)
                .trigger(**trigger)
                .start()
            )


def await_queries(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others."""
    active_queries = list(queries)
    try:
        # Poll round-robin, because blocking on a query that never terminates would hide another's failure.
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(POLL_SECONDS)
            ]
    finally:
        for query in active_queries:
            query.stop()
