"""Trigger and checkpoint configuration for streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial
from threading import Lock
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from undertone.session import defaults, is_local
from undertone.sources.sinks import MicroBatch
from undertone.sources.topics import TopicSink
from undertone.sources.workspace import create_scratch_folder, short_lived_tables

BatchHandler = Callable[[DataFrame, MicroBatch], object]

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": False,
}
# A query copies the session's settings at startup, so queries must not start concurrently.
_query_start_lock = Lock()


@dataclass(frozen=True)
class Schedule:
    """A job's checkpoint location and trigger interval. With ``every=None``, it processes available data and stops.

    Jobs whose state grows with input volume pass ``large_state`` to store it off-heap in RocksDB.
    Logs and progress reports show the job's ``name`` plus a checkpoint path hash to distinguish same-named jobs.
    """

    checkpoint: str
    every: str | None = "5 seconds"
    name: str | None = None

    @classmethod
    def one_off(cls, spark: SparkSession) -> "Schedule":
        """Return a schedule that processes the full backlog once, using a new application-scoped checkpoint."""
        return cls(create_scratch_folder(spark, "checkpoint"), every=None)

    def named(self, name: str) -> "Schedule":
        """Return a copy of this schedule, using ``name`` unless a name is already set."""
        return replace(self, name=self.name or name)

    def append_to(
        self, rows: DataFrame, table_path: str, *, large_state: bool = False
    ) -> StreamingQuery:
        """Append a stream to a Parquet table. Spark's file sink commits each batch exactly once."""
        return self._start(
            rows,
            rows.writeStream.format("parquet").option("path", table_path),
            large_state,
        )

    def publish_to(self, records: DataFrame, sink: TopicSink) -> StreamingQuery:
        """Publish a stream of records, routing each to the topic it specifies."""
        return self._start(
            records, records.writeStream.format(sink.format).options(**sink.options)
        )

    def on_rows(self, rows: DataFrame, handle: BatchHandler) -> StreamingQuery:
        """Call ``handle`` with the new rows of each micro-batch. A batch may be replayed after a failure."""
        return self._start(
            rows, rows.writeStream.foreachBatch(partial(_run_batch, handle))
        )

    def on_changes(
        self, aggregates: DataFrame, handle: BatchHandler, *, large_state: bool = False
    ) -> StreamingQuery:
        """Run an aggregation in update mode and call ``handle`` with the rows updated by each micro-batch."""

        def handle_changes(changes: DataFrame, number: int) -> None:
            changes.persist()
            try:
                # Aggregation state only advances when the batch is consumed, so force that even on a skipped replay.
                changes.count()
                _run_batch(handle, changes, number)
            finally:
                changes.unpersist()

        return self._start(
            aggregates,
            aggregates.writeStream.outputMode("update").foreachBatch(handle_changes),
            large_state,
        )

    def _start(
        self, rows: DataFrame, writer: DataStreamWriter, large_state: bool = False
    ) -> StreamingQuery:
        spark = rows.sparkSession
        settings = _get_local_mode_settings(spark) if is_local(spark) else {}
        if large_state:
            settings |= _ROCKSDB_STATE_SETTINGS
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        name = f"{self.name or 'job'}-{crc32(self.checkpoint.encode()):08x}"
        with _query_start_lock, defaults(spark, settings):
            return (
                writer.queryName(name)
                .option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all of a job's queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


def _get_local_mode_settings(spark: SparkSession) -> dict[str, str | int]:
    return {
        # State partitions are never coalesced, and the default of 200 is far too many for local mode.
        "spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism,
        # On a local filesystem, the default manager spawns several processes for every file rename.
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
        ),
    }


def _run_batch(handle: BatchHandler, rows: DataFrame, number: int) -> None:
    # The query ID is stored in the checkpoint, so it is stable across restarts.
    query_id = rows.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    with short_lived_tables():
        handle(rows, MicroBatch(query_id, number))
