"""Streaming ingestion of delivered CSV files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from aquagrade.functions.classes import CLASS_COUNT_COLUMNS
from aquagrade.operators.labelling import with_label
from aquagrade.runtime import run_concurrently
from aquagrade.sources.deliveries import Delivery, filter_accepted, filter_rejected
from aquagrade.sources.text_files import number_lines
from aquagrade.sources.versions import VersionedFolder
from aquagrade.streaming.job import StreamJob
from aquagrade.water import CLASS_NAMES, LABEL


class CsvIngestion(StreamJob):
    """Parses each new file using its own header, stores its labelled records and quarantines rejected lines.

    Accepts the output of `text_files.stream_text_files`, where quoted fields may contain line breaks, or a stream
    of numbered lines with one record per line. Each file must arrive in a single micro-batch.

    A batch's records, rejected lines and file list are committed atomically under its batch ID, so a batch
    replayed after a restart is detected and skipped.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self._batches = VersionedFolder(spark, f"{location}/batches")

    def _store(
        self, last_committed_id: int, batch_df: DataFrame, batch_id: int
    ) -> None:
        if batch_id <= last_committed_id:
            return
        is_numbered = "line_no" in batch_df.columns
        delivery = Delivery.parse(
            batch_df if is_numbered else number_lines(batch_df),
            multiline=not is_numbered,
        )
        tables = {
            "outcomes": with_label(delivery.outcomes()),
            "files": delivery.layouts.select("file_id", "titles", "usable"),
        }
        with self._batches.new_version(batch_id) as batch_path:
            run_concurrently(
                self.spark,
                [
                    partial(df.write.parquet, f"{batch_path}/{name}")
                    for name, df in tables.items()
                ],
            )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        # Only batches from a previous run can be replayed, so list the committed batches once at startup.
        return stream_df.writeStream.foreachBatch(
            partial(self._store, max(self._batches.versions(), default=-1))
        )

    def _read(self, table_name: str) -> DataFrame:
        return self.spark.read.parquet(
            *(f"{batch_path}/{table_name}" for batch_path in self._batches.history())
        )

    def records(self) -> DataFrame:
        """Return all accepted records with their quality class."""
        return filter_accepted(self._read("outcomes"))

    def quarantine(self) -> DataFrame:
        """Return all rejected lines with their rejection reason."""
        return filter_rejected(self._read("outcomes"))

    def result(self) -> DataFrame:
        """Return stored, rejected and per-class counts for each file, including files with no records."""
        lines = self._read("outcomes").selectExpr(
            "file_id",
            f"IF(reason IS NULL, {LABEL}, NULL) AS {LABEL}",
            "reason IS NOT NULL AS rejected",
        )
        combined_df = lines.union(
            self._read("files").selectExpr("file_id", "NULL", "false")
        )
        return combined_df.groupBy("file_id").agg(
            F.expr(f"count({LABEL}) AS n_stored"),
            F.expr("count_if(rejected) AS n_rejected"),
            *(
                F.expr(f"count_if({LABEL} = {k}) AS {name}")
                for k, name in zip(CLASS_NAMES, CLASS_COUNT_COLUMNS)
            ),
        )
