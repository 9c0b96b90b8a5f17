"""Base classes and helpers for streaming jobs: explicit schemas, checkpoints next to the output, and on-disk state.

No job uses a watermark. Samples can arrive years late and field kit clocks can be wrong, so late data must be kept.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from aquagrade.runtime import session_settings
from aquagrade.sources.keyed import KeyedTable
from aquagrade.sources.tables import SCHEMAS

# For unbounded state: use RocksDB with changelog checkpointing, so each batch checkpoints only its changes.
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a directory of Parquet files as a stream, using the declared schema of `table`."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return (
        spark.readStream.schema(SCHEMAS[table])
        .options(recursiveFileLookup=True, **options)
        .parquet(path)
    )


class StreamJob(ABC):
    """Base class for streaming jobs that incrementally update one output and resume from a checkpoint."""

    settings: ClassVar[Mapping[str, str]] = {}

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformation and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every `interval` (e.g. "1 minute"), or with `availableNow` if omitted."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self._writer(stream_df).option(
            "checkpointLocation", f"{self.location}/checkpoint"
        )
        with session_settings(self.spark, self.settings):
            return writer.trigger(**trigger).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all new data since the last run, blocking until it is written."""
        self.start(stream_df).awaitTermination()


class AppendJob(StreamJob):
    """Appends rows to a Parquet table. The file sink's metadata log provides exactly-once semantics."""

    @abstractmethod
    def _rows(self, stream_df: DataFrame) -> DataFrame:
        """Return the rows to append."""

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            self._rows(stream_df)
            .writeStream.format("parquet")
            .option("path", f"{self.location}/table")
        )

    def result(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.location}/table")


class SummaryJob(StreamJob):
    """Maintains a streaming aggregate by upserting only the groups that changed in each micro-batch."""

    key: ClassVar[Sequence[str]]

    @abstractmethod
    def _summary(self, stream_df: DataFrame) -> DataFrame:
        """Return the running aggregate, with one row per `key`."""

    def _table(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.location}/table", self.key, precedence=["batch_id"]
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        table = self._table()

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            table.upsert(
                batch_df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            )

        return (
            self._summary(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(upsert_batch)
        )

    def result(self) -> DataFrame:
        return self._table().read().drop("batch_id")
