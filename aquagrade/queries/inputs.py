"""Readers that load the tables in a data directory and prepare them as query inputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from aquagrade.models.tree import TreeModel
from aquagrade.operators.cleaning import deduplicate_readings, model_inputs
from aquagrade.operators.labelling import labelled_inputs
from aquagrade.runtime import repartition_small_scan
from aquagrade.sources.saved_models import models_from_table
from aquagrade.sources.tables import read_table
from aquagrade.water import READING_KEY, SAMPLE_KEY


def read_raw_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw `water_samples` table."""
    return read_table(spark, data_dir, "water_samples")


def read_repartitioned_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw samples, repartitioning small scans for expensive per-row processing."""
    return repartition_small_scan(read_raw_samples(spark, data_dir), SAMPLE_KEY)


def read_cleaned_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the samples as cleaned model inputs."""
    return model_inputs(read_raw_samples(spark, data_dir))


def read_labelled_samples(
    spark: SparkSession, data_dir: str, passthrough_columns: Sequence[str] = SAMPLE_KEY
) -> DataFrame:
    """Read the samples as cleaned model inputs with the quality label."""
    return labelled_inputs(read_raw_samples(spark, data_dir), passthrough_columns)


def read_training_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like `read_labelled_samples`, but repartition small scans for expensive per-row processing."""
    return labelled_inputs(read_repartitioned_samples(spark, data_dir))


def readings(
    spark: SparkSession, data_dir: str, passthrough_columns: Sequence[str] = READING_KEY
) -> DataFrame:
    """Read the field readings as deduplicated model inputs."""
    return deduplicate_readings(
        read_table(spark, data_dir, "field_readings"), passthrough_columns
    )


def read_delivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of the delivered CSV files with their line numbers."""
    return read_table(spark, data_dir, "sample_csv_lines")


def load_saved_trees(spark: SparkSession, data_dir: str) -> dict[str, TreeModel]:
    """Load all saved trees, keyed by model name."""
    return models_from_table(read_table(spark, data_dir, "tree_models"))


def load_saved_tree(spark: SparkSession, data_dir: str, name: str) -> TreeModel:
    """Load a saved tree by name, raising `LookupError` if it does not exist."""
    trees = load_saved_trees(spark, data_dir)
    if name not in trees:
        raise LookupError(f"No saved tree is named {name!r}; there are {list(trees)}")
    return trees[name]
