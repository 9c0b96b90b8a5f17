"""Streaming jobs for laboratory samples and their revisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from aquagrade.functions.classes import class_name
from aquagrade.functions.numeric import utc_date
from aquagrade.operators.labelling import labelled_inputs
from aquagrade.operators.shares import compute_class_shares
from aquagrade.sources.sample_store import SampleStore
from aquagrade.streaming.job import AppendJob, StreamJob, SummaryJob
from aquagrade.water import CATEGORIES, LABEL, MEASUREMENTS, SAMPLE_KEY


class SampleLabelling(AppendJob):
    """Cleans and labels raw samples as they arrive."""

    def _rows(self, stream_df: DataFrame) -> DataFrame:
        return labelled_inputs(stream_df, [*SAMPLE_KEY, "received_at"]).selectExpr(
            *SAMPLE_KEY,
            f"{utc_date('received_at')} AS received_date",
            *CATEGORIES,
            *MEASUREMENTS,
            LABEL,
            f"{class_name()} AS quality_label",
        )


class YearlyClassShares(SummaryJob):
    """Aggregates class shares by water body and sample year, including late-arriving samples."""

    key = ("water_body", "sample_year")

    def _summary(self, stream_df: DataFrame) -> DataFrame:
        return compute_class_shares(
            labelled_inputs(stream_df, ["sample_year"]), self.key
        )


class RevisionMerging(StreamJob):
    """Merges revisions, which may arrive out of order, into the sample store at `location`.

    Each micro-batch is staged and immediately readable. The table is rewritten every `batches_per_merge` batches and
    at the end of `catch_up`.
    """

    def __init__(
        self, spark: SparkSession, location: str, batches_per_merge: int = 1_000
    ):
        super().__init__(spark, location)
        self.store = SampleStore(spark, location)
        self._batches_per_merge = batches_per_merge

    def _take(self, revisions_df: DataFrame, batch_id: int) -> None:
        self.store.stage(revisions_df)
        if (batch_id + 1) % self._batches_per_merge == 0:
            self.store.merge()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._take)

    def catch_up(self, stream_df: DataFrame) -> None:
        super().catch_up(stream_df)
        self.store.merge()

    def result(self) -> DataFrame:
        return self.store.class_changes()
