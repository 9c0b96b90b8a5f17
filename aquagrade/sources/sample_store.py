"""The stored table of cleaned, labelled samples, kept up to date by merging revisions into it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquagrade.operators.labelling import labelled_inputs
from aquagrade.sources.keyed import KeyedTable
from aquagrade.sources.versions import VersionedFolder
from aquagrade.water import CATEGORIES, LABEL, MEASUREMENTS, SAMPLE_KEY

_PRECEDENCE_COLUMNS = ("revised_at", "revision_id")
_RECORD_COLUMNS = (*_PRECEDENCE_COLUMNS, *CATEGORIES, *MEASUREMENTS, LABEL)


class SampleStore:
    """The sample archive with its revisions applied as idempotent upserts.

    Each sample keeps the revision with the latest `revised_at`, then the highest `revision_id`, regardless of
    arrival order. That revision replaces the whole record, including nulls, or is inserted if the sample is new.

    A merge joins once and commits the result, so subsequent reads are plain scans. It rewrites the whole table,
    which is too expensive for every micro-batch. Streams therefore stage their revisions, which are applied
    on read until the next merge.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.location = location
        self._spark = spark
        self._folder = VersionedFolder(spark, f"{location}/archive")

    def load(self, samples: DataFrame) -> None:
        """Clean, label and write raw samples as the archive, replacing all existing data in the store."""
        revision_defaults = (
            "timestamp(NULL) AS revised_at",
            "bigint(NULL) AS revision_id",
            f"{LABEL} AS previous_quality",
        )
        self._commit(labelled_inputs(samples).selectExpr("*", *revision_defaults))

    def stage(self, revisions: DataFrame) -> None:
        """Upsert revisions into the staging table. The cost scales with the number of revisions."""
        self._staged().upsert(
            labelled_inputs(revisions, [*SAMPLE_KEY, *_PRECEDENCE_COLUMNS])
        )

    def merge(self, revisions: DataFrame | None = None) -> None:
        """Rewrite the table with `revisions` and all staged revisions. An interrupted merge is safe to retry."""
        if revisions is not None:
            self.stage(revisions)
        if self._staged().exists():
            self._commit(self._current())

    def read(self) -> DataFrame:
        """Return one row per sample, with the applied `revision_id` and the archived class in `previous_quality`."""
        return self._current().drop("revised_at")

    def class_changes(self) -> DataFrame:
        """Return the revised samples, each with its `outcome`: inserted, changed or same."""
        outcome = (
            f"CASE WHEN previous_quality IS NULL THEN 'inserted' WHEN previous_quality = {LABEL} THEN 'same'"
            " ELSE 'changed' END AS outcome"
        )
        revised_df = self.read().filter("revision_id IS NOT NULL")
        return revised_df.selectExpr(
            *SAMPLE_KEY, "revision_id", LABEL, "previous_quality", outcome
        )

    def _staged(self) -> KeyedTable:
        return KeyedTable(
            self._spark,
            f"{self._folder.latest()}/staged",
            SAMPLE_KEY,
            _PRECEDENCE_COLUMNS,
        )

    def _commit(self, df: DataFrame) -> None:
        with self._folder.new_version() as version_path:
            df.select(*SAMPLE_KEY, *_RECORD_COLUMNS, "previous_quality").write.parquet(
                f"{version_path}/table"
            )

    def _current(self) -> DataFrame:
        table = self._spark.read.parquet(f"{self._folder.latest()}/table")
        if not self._staged().exists():
            return table
        stored_df = table.select(
            *SAMPLE_KEY, F.struct(*_RECORD_COLUMNS).alias("stored"), "previous_quality"
        )
        staged_df = (
            self._staged()
            .read()
            .select(*SAMPLE_KEY, F.struct(*_RECORD_COLUMNS).alias("staged"))
        )
        # The structs compare by their leading precedence columns. Unrevised records have nulls there, which sort first.
        merged_df = stored_df.join(staged_df, list(SAMPLE_KEY), "full").withColumn(
            "winner", F.greatest("stored", "staged")
        )
        return merged_df.select(*SAMPLE_KEY, "winner.*", "previous_quality")
