"""Read input tables from a data folder, and materialize DataFrames as Parquet or CSV."""

from pyspark.sql import DataFrame, SparkSession

from aquagrade.water import RECORD_TYPES

_RECORD_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in RECORD_TYPES.items()
)

# Input table schemas for streaming reads. Batch reads use the schema stored in the files.
SCHEMAS = {
    "water_samples": f"sample_id bigint, {_RECORD_SCHEMA}, received_at timestamp",
    "sample_revisions": f"revision_id bigint, sample_id bigint, revised_at timestamp, {_RECORD_SCHEMA}",
    "sample_csv_lines": "file_id bigint, line_no bigint, line_text string",
    "field_readings": (
        "reading_id bigint, stn_code string, water_body string, state_name string, temp_min double,"
        " temp_max double, do_min string, ph_min double, ph_max double, measured_at timestamp,"
        " received_at timestamp"
    ),
    "prediction_log": (
        "run_id bigint, model_name string, variant_name string, fold int, row_no bigint,"
        " proba_0 double, proba_1 double, proba_2 double, y_true int"
    ),
}

# RFC 4180 with a header. Spark's defaults would escape quotes with a backslash and trim whitespace.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at `<data_dir>/<name>.parquet`. Raises if it does not exist."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def materialize_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write the DataFrame to a new path as Parquet and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_csv(df: DataFrame, path: str) -> DataFrame:
    """Write the DataFrame to a new path as CSV with headers and read it back."""
    df.write.options(**CSV_OPTIONS).csv(path)
    has_string_columns = any(data_type == "string" for _, data_type in df.dtypes)
    return df.sparkSession.read.options(**CSV_OPTIONS).csv(
        path, df.schema, multiLine=has_string_columns
    )
