"""Queries that ingest delivered CSV files and write and reload the cleaned tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquagrade.operators.wide import describe_columns, list_indicators
from aquagrade.plans.ingest import ingest_records, clean_delivery, get_cleaned_location
from aquagrade.queries.inputs import (
    read_delivered_lines,
    read_raw_samples,
    read_training_samples,
)
from aquagrade.runtime import new_scratch_path, repartition_small_scan
from aquagrade.sources.cleaned import read_cleaned_table, write_cleaned_table
from aquagrade.sources.deliveries import LINE_KEY, Delivery
from aquagrade.sources.sample_store import SampleStore
from aquagrade.sources.tables import read_table
from aquagrade.water import LABEL, MEASUREMENTS, SAMPLE_KEY


def csv_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest CSV files with differing schemas into one typed table, quarantining malformed lines."""
    return ingest_records(
        read_delivered_lines(spark, data_dir),
        output_dir or new_scratch_path(spark, "delivery"),
    )


def spreadsheet_export_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Like `csv_scan`, for exports with multiline quoted fields. A truncated record does not affect other records."""
    lines_df = repartition_small_scan(
        read_table(spark, data_dir, "sample_export_lines"), LINE_KEY
    )
    return ingest_records(
        lines_df, output_dir or new_scratch_path(spark, "delivery"), multiline=True
    )


def csv_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivered file's missing columns, malformed line counts and whether it can be labelled."""
    return Delivery.parse(read_delivered_lines(spark, data_dir)).file_report()


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types for each delivered file, showing where text values prevent a numeric type."""
    return Delivery.parse(read_delivered_lines(spark, data_dir)).column_types()


def csv_to_cleaned_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned table directly from the delivered files and read it back."""
    output_dir = output_dir or new_scratch_path(spark, "delivery")
    clean_delivery(read_delivered_lines(spark, data_dir), output_dir)
    cleaned_df = list_indicators(
        read_cleaned_table(spark, get_cleaned_location(output_dir))
    )
    return cleaned_df.select(
        *LINE_KEY, *MEASUREMENTS, "indicators", "n_indicators", LABEL
    )


def _export_and_read_cleaned_table(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    location = get_cleaned_location(output_dir or new_scratch_path(spark, "archive"))
    write_cleaned_table(read_training_samples(spark, data_dir), location)
    return read_cleaned_table(spark, location)


def cleaned_table_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all samples as the cleaned CSV table and read it back."""
    wide_df = _export_and_read_cleaned_table(spark, data_dir, output_dir)
    n_columns = F.lit(len(wide_df.columns)).alias("n_columns")
    return list_indicators(wide_df).select(
        *SAMPLE_KEY, *MEASUREMENTS, "indicators", LABEL, n_columns
    )


def cleaned_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned table, reload it using only its path, and compute summary statistics for each column."""
    return describe_columns(
        _export_and_read_cleaned_table(spark, data_dir, output_dir),
        leave_out=SAMPLE_KEY,
    )


def cleaned_table_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the labelled samples, upsert the revisions, and return each sample's previous and current class."""
    store = SampleStore(spark, output_dir or new_scratch_path(spark, "samples"))
    store.load(read_raw_samples(spark, data_dir))
    store.merge(read_table(spark, data_dir, "sample_revisions"))
    return store.read()
