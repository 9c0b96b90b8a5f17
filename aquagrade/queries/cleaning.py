"""Queries that profile, clean and label raw samples."""

from pyspark.sql import DataFrame, SparkSession

from aquagrade.functions.classes import class_name
from aquagrade.functions.parsing import null_if_missing
from aquagrade.operators.cleaning import is_below_detection, parse_numeric_columns
from aquagrade.operators.labelling import (
    audit_missing_values,
    check_limits,
    grade_by_rule_sets,
    load_rule_sets,
    with_label,
)
from aquagrade.operators.plausibility import find_invalid_values
from aquagrade.operators.profiling import estimate_cardinality, profile_text_columns
from aquagrade.queries.inputs import (
    read_cleaned_samples,
    read_raw_samples,
    read_repartitioned_samples,
)
from aquagrade.sources.tables import read_table
from aquagrade.water import (
    DESCRIPTIVE_COLUMNS,
    DRINKABLE_RULE,
    LABEL,
    LABEL_INPUTS,
    SAMPLE_KEY,
    TEXT_MEASUREMENTS,
    TREATABLE_RULE,
)


def text_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which raw columns fail numeric parsing and the most frequent non-numeric value in each."""
    return profile_text_columns(read_repartitioned_samples(spark, data_dir))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each descriptive column's cardinality, which determines its one-hot encoded width."""
    return estimate_cardinality(read_raw_samples(spark, data_dir), DESCRIPTIVE_COLUMNS)


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all text measurements as numbers, returning null for unparseable values."""
    raw_measurements = read_repartitioned_samples(spark, data_dir).select(
        *SAMPLE_KEY, *TEXT_MEASUREMENTS
    )
    return parse_numeric_columns(
        raw_measurements, TEXT_MEASUREMENTS, detection_limits={}
    )


def detection_limit_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the label's text inputs as numbers and flag values imputed with half the detection limit."""
    input_columns = ("do_min", "bod_max", "coliform_max")
    flagged = read_raw_samples(spark, data_dir).selectExpr(
        *SAMPLE_KEY,
        *input_columns,
        f"{is_below_detection('do_min')} AS do_filled",
        f"{is_below_detection('bod_max')} AS bod_filled",
    )
    return parse_numeric_columns(flagged, input_columns)


def threshold_predicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each sample against the drinkable and treatable limits and list the failed checks."""
    return check_limits(
        read_raw_samples(spark, data_dir), {"a": DRINKABLE_RULE, "c": TREATABLE_RULE}
    )


def rule_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each sample with its regulatory quality class."""
    labelled = with_label(read_raw_samples(spark, data_dir))
    return labelled.selectExpr(*SAMPLE_KEY, LABEL, f"{class_name()} AS quality_label")


def rule_table_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each sample under every rule set in the `grade_limits` table."""
    rule_sets = load_rule_sets(read_table(spark, data_dir, "grade_limits"))
    return grade_by_rule_sets(read_raw_samples(spark, data_dir), rule_sets)


def base_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned samples with only the model inputs that are cheap to measure."""
    return read_cleaned_samples(spark, data_dir)


def label_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count samples labelled Other solely because of a missing measurement, by state and year."""
    samples = read_raw_samples(spark, data_dir).selectExpr(
        f"{null_if_missing('state_name')} AS state_name", "sample_year", *LABEL_INPUTS
    )
    return audit_missing_values(samples, ["state_name", "sample_year"])


def impossible_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all physically impossible sample values, with the station code for requesting corrections."""
    return find_invalid_values(
        read_repartitioned_samples(spark, data_dir), keep=[*SAMPLE_KEY, "stn_code"]
    )
