"""Base class and shared configuration for streaming jobs.

Envelopes can arrive weeks late and must not be dropped, so jobs set no watermark unless configured
to. State therefore grows without bound and is kept on disk in RocksDB instead of on the executor
heap. Output tables record the last committed micro-batch, so replaying a batch after a restart
is idempotent.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from paxlake.session import is_local
from paxlake.sources.filesystem import Folder
from paxlake.sources.keyed import KeyedTable
from paxlake.sources.parquet_table import IdempotencyKey
from paxlake.sources.scratch import scratch_scope

# Defaults for each job's streaming query. Values set on the session take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Use one state store per partition for stream-stream joins instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

_start_lock = Lock()
_STREAM_ID = "_stream_id"


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``uri`` and resumes from that checkpoint."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = uri

    @abstractmethod
    def _writer(self, *sources: DataFrame) -> DataStreamWriter:
        """Build the job's streaming query and configure its sink."""

    def start(self, *sources: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every``, such as ``"1 minute"``; defaults to ``availableNow``."""
        trigger = {"availableNow": True} if every is None else {"processingTime": every}
        writer = (
            self._writer(*sources)
            .option("checkpointLocation", f"{self.uri}/checkpoint")
            .trigger(**trigger)
        )
        with _start_lock, _apply_stream_defaults(self.spark):
            return writer.start()

    def catch_up(self, *sources: DataFrame) -> None:
        """Process everything that has arrived since the last run, then stop."""
        self.start(*sources).awaitTermination()

    def _per_batch(
        self, df: DataFrame, write_batch: Callable[[DataFrame, int], None]
    ) -> DataStreamWriter:
        """Build a ``foreachBatch`` sink that calls ``write_batch`` with each batch and its ID, then cleans up scratch space."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._check_checkpoint()
            with scratch_scope(self.spark):
                write_batch(batch_df, batch_id)

        return df.writeStream.foreachBatch(process_batch)

    def _receipt(self, batch_id: int) -> IdempotencyKey:
        return IdempotencyKey(type(self).__name__, str(batch_id))

    def _check_checkpoint(self) -> None:
        """Raise if the checkpoint was replaced, since batch IDs would restart at 0 and be mistaken for replays."""
        folder = Folder(self.spark, self.uri)
        stream_id = folder.read_text("checkpoint/metadata")
        if not folder.exists(_STREAM_ID):
            folder.write_text(_STREAM_ID, stream_id)
        elif folder.read_text(_STREAM_ID) != stream_id:
            raise RuntimeError(
                f"the tables below {self.uri} were filled from another checkpoint"
            )

    def _upserting(self, aggregated: DataFrame, table: KeyedTable) -> DataStreamWriter:
        """Build an update-mode sink that upserts the groups changed by each batch."""
        return self._per_batch(aggregated, partial(self._upsert, table)).outputMode(
            "update"
        )

    @staticmethod
    def _upsert(table: KeyedTable, updates: DataFrame, batch_id: int) -> None:
        if batch_id < table.next_version():
            # The rows were already written, but the replayed batch must still run for Spark to commit its state.
            updates.write.format("noop").mode("overwrite").save()
        else:
            table.upsert(updates, version=batch_id)


@contextmanager
def _apply_stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs so that a streaming query copies them on start."""
    defaults = dict(STATE_SETTINGS)
    if is_local(spark):
        # State partitions are never coalesced, and Spark's default of 200 is far too many for local mode.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
