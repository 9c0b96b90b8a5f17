"""Ingestion of delivered CSV files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from aquagrade.operators.labelling import labelled_inputs
from aquagrade.sources.cleaned import write_cleaned_table
from aquagrade.sources.deliveries import (
    LINE_KEY,
    Delivery,
    filter_accepted,
    filter_rejected,
)
from aquagrade.sources.tables import materialize_parquet
from aquagrade.sources.versions import VersionedFolder
from aquagrade.water import RECORD_COLUMNS, STUDY_COLUMNS


def get_cleaned_location(output_dir: str) -> str:
    """Return the path of a study's cleaned table."""
    return f"{output_dir}/cleaned"


def _get_quarantine_folder(spark: SparkSession, output_dir: str) -> VersionedFolder:
    return VersionedFolder(spark, f"{output_dir}/quarantine")


def ingest_records(
    lines_df: DataFrame,
    output_dir: str,
    columns: Sequence[str] = RECORD_COLUMNS,
    multiline: bool = False,
) -> DataFrame:
    """Return a delivery's valid raw records. Those that cannot be parsed or labelled are quarantined with a reason.

    The text is parsed once and materialized in `<output_dir>/parsed`. See `Delivery.parse` for `multiline`.
    """
    with VersionedFolder(
        lines_df.sparkSession, f"{output_dir}/parsed"
    ).new_version() as path:
        parsed_df = materialize_parquet(
            Delivery.parse(lines_df, multiline).outcomes(columns), path
        )
    with _get_quarantine_folder(
        lines_df.sparkSession, output_dir
    ).new_version() as path:
        filter_rejected(parsed_df).write.parquet(path)
    return filter_accepted(parsed_df)


def read_quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the lines quarantined by the latest `ingest_records` run."""
    return spark.read.parquet(_get_quarantine_folder(spark, output_dir).latest())


def clean_delivery(
    lines_df: DataFrame, output_dir: str, multiline: bool = False
) -> None:
    """Ingest a delivery and write the cleaned table, without training a model."""
    samples_df = labelled_inputs(
        ingest_records(lines_df, output_dir, STUDY_COLUMNS, multiline), LINE_KEY
    )
    write_cleaned_table(samples_df, get_cleaned_location(output_dir), LINE_KEY)
