"""Read source tables as streams and write streams to tables with exactly-once semantics."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from thermotill.sources.tables import SCHEMAS
from thermotill.storage import scratch
from thermotill.storage.files import Files, escape_glob
from thermotill.storage.warehouse import Warehouse

BATCH_BYTES_PER_CORE = 32 * 1024 * 1024

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
STATE_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}

_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class Streams:
    """Runs streaming queries from a source directory into a warehouse that also holds checkpoints.

    Without a trigger `interval`, such as '1 minute', a query processes all available data and
    stops; the next run resumes from the checkpoint. A backlog is split into micro-batches by size,
    or by `files_per_batch`.

    `state_partitions` is fixed when a query first starts, so size it for the query's lifetime data
    volume. It defaults to the session's shuffle partition count.
    """

    source_dir: str
    warehouse: Warehouse
    interval: str | None = None
    files_per_batch: int | None = None
    state_partitions: int | None = None

    @property
    def spark(self) -> SparkSession:
        return self.warehouse.spark

    def read(self, name: str) -> DataFrame:
        """Read a source table as a file stream with its declared schema."""
        # By default Spark skips a file whose modification time is a week behind the newest one's.
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxFileAge", "36500d"
        )
        if self.files_per_batch:
            reader.option("maxFilesPerTrigger", self.files_per_batch)
        else:
            n_cores = self.spark.sparkContext.defaultParallelism
            reader.option("maxBytesPerTrigger", n_cores * BATCH_BYTES_PER_CORE)
        # Using a glob allows the path to be either a single file or a directory.
        return reader.parquet(f"{escape_glob(self.source_dir)}/{{{name}.parquet}}")

    def arrived(self, name: str) -> DataFrame:
        """Batch-read a source table, returning an empty DataFrame if it doesn't exist yet."""
        path = f"{self.source_dir}/{name}.parquet"
        paths = [escape_glob(path)] if Files(self.spark).exists(path) else []
        return self.spark.read.schema(SCHEMAS[name]).parquet(*paths)

    def checkpoint_of(self, table: str) -> str:
        """Return the checkpoint directory of the query that writes to `table`."""
        return self.warehouse.work_folder(f"streams/{table}")

    def append(self, df: DataFrame, table: str) -> StreamingQuery:
        """Append rows to a table exactly once. The file sink's log hides uncommitted files."""
        writer = df.writeStream.format("parquet").option(
            "path", self.warehouse.table(table).path
        )
        return self._start(writer, table)

    def upsert(
        self,
        totals_df: DataFrame,
        table: str,
        key: Sequence[str],
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> StreamingQuery:
        """Apply `transform` to each micro-batch's updated running totals and upsert them by key.

        The totals are absolute rather than deltas, so replaying a batch after a restart is
        idempotent. Only the updated rows are written, and the target table is not read.
        """
        target = self.warehouse.table(table)
        return self.for_each_batch(
            totals_df, table, lambda df, _: target.upsert(transform(df), key)
        )

    def for_each_batch(
        self, df: DataFrame, table: str, batch_fn: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Update a table by calling `batch_fn` with each micro-batch and its ID.

        Batches may be replayed. Each is materialized first, so state is updated only once no matter
        how often the batch is read. This also lets it be read with adaptive query execution, which
        is disabled in a stateful query's cloned session.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch.held(self.spark, batch_df) as materialized_df:
                batch_fn(materialized_df, batch_id)

        return self._start(
            df.writeStream.outputMode("update").foreachBatch(process_batch), table
        )

    def result(self, query: StreamingQuery, table: str) -> DataFrame:
        """Wait for the query to terminate and return its table. Raise if the query failed."""
        query.awaitTermination()
        return self.warehouse.read(table)

    def _start(self, writer: DataStreamWriter, table: str) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint_dir = self.checkpoint_of(table)
        with _state_settings(self.spark, self.state_partitions):
            return (
                writer.option("checkpointLocation", checkpoint_dir)
                .trigger(**trigger)
                .start()
            )


@contextmanager
def _state_settings(spark: SparkSession, n_partitions: int | None) -> Iterator[None]:
    """Temporarily apply defaults for unset state configs so that a starting query inherits them.

    If given, `n_partitions` overrides the session's shuffle partition count.
    """
    sc = spark.sparkContext
    defaults = dict(STATE_SETTINGS)
    # A cluster's core count can change, so derive state partitions from it only in local mode.
    if sc.master.partition("[")[0] == "local":
        defaults[_SHUFFLE_PARTITIONS_SETTING] = str(sc.defaultParallelism)
    with _START_LOCK:
        original = {
            key: spark.conf.get(key, None)
            for key in (*defaults, _SHUFFLE_PARTITIONS_SETTING)
        }
        overrides = {
            key: value for key, value in defaults.items() if original[key] is None
        }
        overrides |= (
            {_SHUFFLE_PARTITIONS_SETTING: str(n_partitions)} if n_partitions else {}
        )
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key in overrides:
                if original[key] is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, original[key])
