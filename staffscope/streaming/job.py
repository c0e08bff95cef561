"""Base classes for streaming jobs with a file source, checkpoint recovery and idempotent writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from staffscope.session import settings
from staffscope.sources.tables import SCHEMAS
from staffscope.workspace import materialize, scratch

DEFAULT_FILES_PER_BATCH = 10_000

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_CHANGELOG_SETTING = f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled"
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# Keep state on executor disks with bounded memory usage. Each micro-batch checkpoints only its state changes.
_ROCKSDB_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    _CHANGELOG_SETTING: "true",
    # Otherwise every open state store preallocates megabytes of disk, regardless of its size.
    f"{_STATE_STORE_PREFIX}.rocksdb.allowFAllocate": "false",
}

# With changelog checkpointing, finished partitions keep their changes in the executor's shared write buffer, leaving
# progressively less for running partitions. Without it, each partition flushes to a new state file on completion.
NO_CHANGELOG_SETTINGS = {_CHANGELOG_SETTING: "false"}

# Serialize query startup so that one job can't restore the session settings while another still needs them.
_QUERY_START_LOCK = Lock()


class FileStreamJob(ABC):
    """Base class for jobs that stream Parquet files and write their checkpoint and tables under `output_dir`.

    On restart, Spark replays the unfinished micro-batch with the same batch ID. `store` keys its writes by that ID,
    so the retry overwrites the first attempt and every input row is counted exactly once.
    """

    # The input table that defines the stream's schema, and the columns to drop because the job never reads them.
    feed_table: str
    unused_columns: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.spark = spark
        self.folder = output_dir

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Each micro-batch of the output is passed to `store`."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of `transform` output."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current result from the output tables."""

    def start(
        self,
        input_dir: str,
        interval: str | None = None,
        files_per_batch: int = DEFAULT_FILES_PER_BATCH,
    ) -> StreamingQuery:
        """Start or resume the query.

        With a trigger `interval` such as "1 minute" it keeps running; otherwise it stops after the available files.
        """
        reader = self.spark.readStream.schema(SCHEMAS[self.feed_table]).option(
            "maxFilesPerTrigger", files_per_batch
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.transform(
                reader.option("recursiveFileLookup", True)
                .parquet(input_dir)
                .drop(*self.unused_columns)
            )
            .writeStream.foreachBatch(self._deliver)
            .outputMode("update")
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(
        self, input_dir: str, files_per_batch: int = DEFAULT_FILES_PER_BATCH
    ) -> None:
        """Process the files that have landed since the last run, then stop."""
        self.start(input_dir, files_per_batch=files_per_batch).awaitTermination()

    def _deliver(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store(batch_df, batch_id)


class StatefulJob(FileStreamJob):
    """Base class for jobs whose `transform` keeps per-key state in the state store and emits rows for updated keys.

    A micro-batch looks up only its own keys and writes to the output tables without reading them, so its cost doesn't
    grow with history. There is no watermark, so state is never evicted. State is saved in the checkpoint, from which
    any executor can recover it.

    The number of state partitions is the session's shuffle partition count at first start, or one per core if that is
    unset. It is fixed for the lifetime of the checkpoint.
    """

    # Job-specific session settings that extend or override the defaults.
    state_settings: Mapping[str, str] = {}

    def start(
        self,
        input_dir: str,
        interval: str | None = None,
        files_per_batch: int = DEFAULT_FILES_PER_BATCH,
    ) -> StreamingQuery:
        with _QUERY_START_LOCK:
            num_partitions = self.spark.conf.get(
                _SHUFFLE_PARTITIONS_SETTING, None
            ) or str(self.spark.sparkContext.defaultParallelism)
            with settings(
                self.spark,
                {
                    **_ROCKSDB_SETTINGS,
                    _SHUFFLE_PARTITIONS_SETTING: num_partitions,
                    **self.state_settings,
                },
            ):
                return super().start(input_dir, interval, files_per_batch)

    def _deliver(self, batch_df: DataFrame, batch_id: int) -> None:
        """Materialize the micro-batch and pass it to `store`.

        Evaluating the batch updates the state store, so it must be read fully and exactly once, whatever `store` does.
        The rest is batch processing, so re-enable adaptive query execution, which Spark disables for stateful queries.
        """
        with scratch(batch_df.sparkSession), settings(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            self.store(materialize(batch_df), batch_id)
