"""Streaming jobs that classify field readings with a saved model."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquagrade.functions.classes import PREDICTION_COLUMNS, class_name
from aquagrade.functions.numeric import utc_date
from aquagrade.models.base import Model
from aquagrade.operators.cleaning import model_inputs
from aquagrade.streaming.job import (
    ROCKSDB_STATE_CONFIG,
    AppendJob,
    StreamJob,
    SummaryJob,
)
from aquagrade.water import READING_KEY


def _deduplicate_readings(readings_df: DataFrame) -> DataFrame:
    """Deduplicate readings by key, first within each Arrow batch because streaming has no map-side deduplication."""
    [key] = READING_KEY

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key].to_numpy(), return_index=True)[1])

    return readings_df.mapInArrow(
        deduplicate_batches, readings_df.schema
    ).dropDuplicates([key])


class _ScoringJob(StreamJob):
    """Scores deduplicated readings. Duplicates can arrive at any time, so seen IDs are never evicted from state."""

    settings = ROCKSDB_STATE_CONFIG

    def __init__(self, spark: SparkSession, location: str, model: Model):
        super().__init__(spark, location)
        self.model = model

    def _predict_once(
        self, stream_df: DataFrame, passthrough_cols: Sequence[str]
    ) -> DataFrame:
        return self.model.predict(
            _deduplicate_readings(
                model_inputs(stream_df, [*READING_KEY, *passthrough_cols])
            )
        )


class ReadingScoring(_ScoringJob, AppendJob):
    """Writes one prediction per reading, ignoring duplicate deliveries."""

    def _rows(self, stream_df: DataFrame) -> DataFrame:
        scored_df = self._predict_once(stream_df, ["stn_code"])
        return scored_df.selectExpr(
            *READING_KEY,
            "stn_code",
            *PREDICTION_COLUMNS,
            f"{class_name('y_pred')} AS quality_label",
        )


class DailyPredictions(_ScoringJob, SummaryJob):
    """Aggregates reading count and mean confidence by UTC measurement date and predicted class."""

    key = ("measured_date", "y_pred")

    def _summary(self, stream_df: DataFrame) -> DataFrame:
        dated_df = stream_df.withColumn(
            "measured_date", F.expr(utc_date("measured_at"))
        )
        return (
            self._predict_once(dated_df, ["measured_date"])
            .groupBy(*self.key)
            .agg(
                F.expr("count(*) AS n"),
                F.expr("avg(y_pred_confidence) AS mean_confidence"),
            )
        )
