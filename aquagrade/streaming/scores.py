"""Streaming evaluation metrics for logged predictions."""

from pyspark.sql import DataFrame

from aquagrade.operators.metrics import scores
from aquagrade.streaming.job import ROCKSDB_STATE_CONFIG, SummaryJob


class RunningScores(SummaryJob):
    """Maintains cumulative metrics for each experiment. The state holds one row of counts per experiment."""

    key = ("run_id", "variant_name")
    settings = ROCKSDB_STATE_CONFIG

    def _summary(self, stream_df: DataFrame) -> DataFrame:
        metrics_df = scores(stream_df, self.key)
        return metrics_df.select(
            *self.key, "n", "accuracy", "f1_weighted", "balanced_accuracy", "log_loss"
        )
