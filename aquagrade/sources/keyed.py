"""A merge-on-read Parquet table whose upsert cost scales with the size of the change, not of the table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aquagrade.sources.versions import VersionedFolder

# Compact the table into a full snapshot at this interval to limit how many versions a reader has to merge.
UPSERTS_PER_SNAPSHOT = 32


class KeyedTable:
    """A table deduplicated by `key`, keeping the row with the highest `precedence` across all upserts.

    Only precedence determines which row is kept, so upserts are idempotent and may arrive in any order.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        key: Sequence[str],
        precedence: Sequence[str],
    ):
        self._spark = spark
        self._folder = VersionedFolder(spark, location)
        self._key = list(key)
        self._precedence = list(precedence)
        self._next_number: int | None = None

    def _winners(self, df: DataFrame) -> DataFrame:
        # Spark keeps each task's top row per key before the shuffle, so frequently updated keys do not cause skew.
        window = Window.partitionBy(*self._key).orderBy(*map(F.desc, self._precedence))
        return (
            df.withColumn("_place", F.row_number().over(window))
            .filter("_place = 1")
            .drop("_place")
        )

    def upsert(self, df: DataFrame) -> None:
        """Upsert rows atomically. The table stays readable, and an interrupted upsert is never visible."""
        # There is only one writer at a time, so cache the next version to avoid a listing on every upsert.
        version = self._next_number or max(self._folder.versions(), default=-1) + 1
        if version and version % UPSERTS_PER_SNAPSHOT == 0:
            df = self._winners(df.unionByName(self.read()))
        with self._folder.new_version(version) as path:
            df.write.parquet(path)
        self._next_number = version + 1

    def exists(self) -> bool:
        return bool(self._folder.versions())

    def read(self) -> DataFrame:
        """Return the current row for each key. Raises if nothing has been upserted."""
        versions = self._folder.versions()
        if not versions:
            raise FileNotFoundError(f"Nothing has been stored at {self._folder.path}")
        snapshot_version = max(versions) // UPSERTS_PER_SNAPSHOT * UPSERTS_PER_SNAPSHOT
        return self._winners(
            self._spark.read.parquet(
                *(p for n, p in versions.items() if n >= snapshot_version)
            )
        )
