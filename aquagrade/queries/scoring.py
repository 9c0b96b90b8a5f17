"""Queries that score readings with saved trees and evaluate the trees against labelled samples."""

from pyspark.sql import DataFrame, SparkSession

from aquagrade.functions.classes import PREDICTION_COLUMNS
from aquagrade.models.auditing import audit_leaves, audit_scores
from aquagrade.models.tree import predict_with_trees
from aquagrade.queries.inputs import read_labelled_samples, readings, load_saved_trees
from aquagrade.water import READING_KEY


def prediction_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every field reading with each saved tree."""
    predictions_df = predict_with_trees(
        readings(spark, data_dir), load_saved_trees(spark, data_dir)
    )
    return predictions_df.select(
        "model_name", *READING_KEY, "leaf_node", *PREDICTION_COLUMNS
    )


def leaf_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each leaf of the saved trees on the current samples to check which decision rules still hold."""
    return audit_leaves(
        read_labelled_samples(spark, data_dir), load_saved_trees(spark, data_dir)
    )


def saved_tree_scores_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved tree's metrics by state to show where it underperforms."""
    metrics_df = audit_scores(
        read_labelled_samples(spark, data_dir),
        load_saved_trees(spark, data_dir),
        ["state_name"],
    )
    return metrics_df.select(
        "model_name",
        "state_name",
        "n",
        "accuracy",
        "f1_weighted",
        "balanced_accuracy",
        "log_loss",
        "n_false_drinkable",
    )
