"""Queries that explain saved models using SHAP values, partial dependence and permutation importance."""

from pyspark.sql import DataFrame, SparkSession

from aquagrade.models.dependence import (
    compute_partial_dependence,
    compute_permutation_importance,
)
from aquagrade.models.explaining import (
    attribution_points,
    explain_linear_models,
    explain_trees,
    summarise_explanations,
)
from aquagrade.models.importance import (
    SUMMARY_FEATURES,
    Pruning,
    mean_tree_attributions,
    rank_features,
    rank_tree_features,
)
from aquagrade.plans.modelling import TREE_NAME
from aquagrade.queries.inputs import (
    read_cleaned_samples,
    read_labelled_samples,
    readings,
    load_saved_tree,
    load_saved_trees,
)
from aquagrade.runtime import new_scratch_path, create_small_dataframe
from aquagrade.sources.outputs import write_rankings
from aquagrade.sources.saved_models import models_from_table
from aquagrade.sources.tables import read_table
from aquagrade.water import READING_KEY

# Additional digits would only reflect floating-point noise from summation order.
ESTIMATE_DECIMALS = 10
PRUNING_CONFIGS = (Pruning(), Pruning(floor=5))


def tree_shap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact SHAP values per saved tree, field reading, split feature and class."""
    return explain_trees(
        readings(spark, data_dir), load_saved_trees(spark, data_dir), READING_KEY
    )


def shap_class_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's SHAP summary and top feature for the highest quality class each tree was trained on."""
    return summarise_explanations(
        readings(spark, data_dir), load_saved_trees(spark, data_dir), READING_KEY
    )


def shap_importance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and read back each saved tree's feature ranking by mean absolute SHAP value over all samples."""
    rankings = rank_tree_features(
        read_cleaned_samples(spark, data_dir), load_saved_trees(spark, data_dir)
    )
    return write_rankings(
        spark, rankings, output_dir or new_scratch_path(spark, "importance")
    )


def approx_shap_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHAP importances over all samples without writing them, explaining each distinct case only once."""
    trees = load_saved_trees(spark, data_dir)
    return create_small_dataframe(
        spark,
        [
            (
                name,
                feature.name,
                feature in trees[name].used_features,
                round(importance, ESTIMATE_DECIMALS),
                rank,
            )
            for name, ranking in rank_tree_features(
                read_cleaned_samples(spark, data_dir), trees
            ).items()
            for feature, importance, rank in ranking
        ],
        "model_name string, feature string, is_used boolean, mean_abs_shap double, importance_rank int",
    )


def shap_summary(
    spark: SparkSession, data_dir: str, model_name: str = TREE_NAME
) -> DataFrame:
    """Return summary plot points (SHAP value and feature value) for a saved tree's top 20 features."""
    field_readings = readings(spark, data_dir)
    tree = load_saved_tree(spark, data_dir, model_name)
    top_features = [
        entry.feature
        for entry in rank_features(field_readings, tree, tree.explained_class)[
            :SUMMARY_FEATURES
        ]
    ]
    return attribution_points(
        field_readings, tree, tree.explained_class, top_features, READING_KEY
    )


def importance_prune(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the features that pruning would retain for each saved tree, and why, at minimum counts of 25 and 5."""
    rankings = rank_tree_features(
        read_cleaned_samples(spark, data_dir), load_saved_trees(spark, data_dir)
    )
    return create_small_dataframe(
        spark,
        [
            (name, pruning.floor, entry.feature.name, entry.rank, reason)
            for name, ranking in rankings.items()
            for pruning in PRUNING_CONFIGS
            for entry in ranking
            if (reason := pruning.reason_to_keep(entry))
        ],
        "model_name string, min_features int, feature string, importance_rank int, reason string",
    )


def linear_shap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute SHAP values for saved linear models on field readings, using the sample means as the baseline."""
    models = models_from_table(read_table(spark, data_dir, "linear_models"))
    return explain_linear_models(
        readings(spark, data_dir),
        models,
        read_cleaned_samples(spark, data_dir),
        READING_KEY,
    )


def shap_importance_by_water_body(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean signed and absolute SHAP values per saved tree, water body type and feature."""
    return mean_tree_attributions(
        read_cleaned_samples(spark, data_dir),
        load_saved_trees(spark, data_dir),
        by=["water_body"],
    )


def partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the partial dependence of each saved tree's class probabilities on each input, over all samples."""
    return compute_partial_dependence(
        read_labelled_samples(spark, data_dir), load_saved_trees(spark, data_dir)
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved tree's drop in balanced accuracy on the current samples when an input is permuted."""
    return compute_permutation_importance(
        read_labelled_samples(spark, data_dir), load_saved_trees(spark, data_dir)
    )
