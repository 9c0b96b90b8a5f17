"""Queries that fit models to all samples."""

from collections.abc import Iterator

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession

from aquagrade.functions.classes import (
    PREDICTION_COLUMNS,
    PROBABILITY_COLUMNS,
    per_class,
)
from aquagrade.functions.numeric import ZERO_TOLERANCE
from aquagrade.models.fitting import fit_model, fit_per_group
from aquagrade.models.growing import APPROXIMATE_TOLERANCE, TreeLearner
from aquagrade.models.search import Split
from aquagrade.models.training import training_data
from aquagrade.models.tree import TreeModel
from aquagrade.operators.imputation import null_count_sql
from aquagrade.plans.modelling import LEARNERS, LINEAR_NAME, TREE_NAME
from aquagrade.queries.inputs import (
    read_labelled_samples,
    readings,
    read_repartitioned_samples,
    read_training_samples,
)
from aquagrade.runtime import persisted, new_scratch_path, create_small_dataframe
from aquagrade.sources.saved_models import load_models, save_models
from aquagrade.sources.tables import read_table
from aquagrade.sources.versions import VersionedFolder
from aquagrade.stages import QualityTree, SampleCleaner
from aquagrade.water import CATEGORIES, LABEL, MEASUREMENTS, READING_KEY, SAMPLE_KEY

SPLIT_GAIN_ERROR = 0.005

_NODE_SCHEMA = f"node int, feature string, threshold double, n_rows bigint, {', '.join(per_class('proba_{k} double'))}"


def _iter_node_rows(tree: TreeModel) -> Iterator[tuple]:
    for node_id, node in tree.nodes.items():
        yield node_id, node.feature and node.feature.name, node.threshold, sum(
            node.class_counts
        ), *node.probabilities


def _get_split_values(split: Split | None, n_rows: int) -> tuple:
    if split is None:
        return None, None, None, None
    n_left = sum(split.left_counts)
    return (
        split.threshold,
        split.gain if split.gain >= ZERO_TOLERANCE else 0.0,
        n_left,
        n_rows - n_left,
    )


def _build_best_splits_table(samples_df: DataFrame, learner: TreeLearner) -> DataFrame:
    with persisted(samples_df) as cached_df, training_data(cached_df) as data:
        [training_set] = data.sets
        splits = learner.best_splits(data, training_set)
    n_rows = training_set.n_rows
    return create_small_dataframe(
        samples_df.sparkSession,
        [
            (feature.name, n_rows, *_get_split_values(split, n_rows))
            for feature, split in splits.items()
        ]
        + [
            (name, n_rows, *_get_split_values(None, n_rows))
            for name in MEASUREMENTS
            if name not in training_set.quartiles
        ],
        "feature string, n bigint, threshold double, gain double, n_left bigint, n_right bigint",
    )


def gini_best_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact split threshold with the highest Gini gain for each feature."""
    return _build_best_splits_table(
        read_training_samples(spark, data_dir), TreeLearner()
    ).drop("n")


def approx_gini_split(
    spark: SparkSession, data_dir: str, bins: int = TreeLearner.bins
) -> DataFrame:
    """Find a split threshold for each measurement whose true gain is guaranteed to be within 0.005 of the optimum."""
    samples_df = read_training_samples(spark, data_dir).drop(*CATEGORIES)
    splits_df = _build_best_splits_table(
        samples_df, TreeLearner(tolerance=SPLIT_GAIN_ERROR, bins=bins)
    )
    return splits_df.select("feature", "n", "threshold", "n_left", "gain")


def tree_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an exact class-weighted Gini tree on all samples and return one row per node."""
    return create_small_dataframe(
        spark,
        _iter_node_rows(
            fit_model(read_training_samples(spark, data_dir), TreeLearner())
        ),
        _NODE_SCHEMA,
    )


def trees_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate exact tree for each state so that regional decision rules can be compared."""
    trees = fit_per_group(
        read_training_samples(spark, data_dir), "state_name", TreeLearner()
    )
    rows = [
        (state, *row) for state, tree in trees.items() for row in _iter_node_rows(tree)
    ]
    return create_small_dataframe(spark, rows, f"state_name string, {_NODE_SCHEMA}")


def tree_fit_binned(
    spark: SparkSession, data_dir: str, bins: int = TreeLearner.bins
) -> DataFrame:
    """Fit a fast approximate tree with `bins` bins per measurement and return each sample's leaf and prediction."""
    tree = fit_model(
        read_training_samples(spark, data_dir),
        TreeLearner(tolerance=APPROXIMATE_TOLERANCE, bins=bins),
    )
    predictions_df = tree.predict(read_labelled_samples(spark, data_dir))
    return predictions_df.selectExpr(
        *SAMPLE_KEY,
        f"{LABEL} AS y_true",
        "leaf_node AS leaf_id",
        *PROBABILITY_COLUMNS,
        "y_pred",
    )


def linear_model_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the linear model and return its class probabilities for every sample."""
    model = fit_model(read_training_samples(spark, data_dir), LEARNERS[LINEAR_NAME])
    save_models(
        spark, {LINEAR_NAME: model}, output_dir or new_scratch_path(spark, "model")
    )
    predictions_df = model.predict(read_labelled_samples(spark, data_dir))
    return predictions_df.selectExpr(
        *SAMPLE_KEY, f"{LABEL} AS y_true", *PROBABILITY_COLUMNS, "y_pred"
    )


def fit_save_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a tree on all laboratory samples, save it, and classify the field readings with the reloaded tree."""
    location = output_dir or new_scratch_path(spark, "model")
    save_models(
        spark,
        {
            TREE_NAME: fit_model(
                read_training_samples(spark, data_dir), LEARNERS[TREE_NAME]
            )
        },
        location,
    )
    predictions_df = load_models(spark, location)[TREE_NAME].predict(
        readings(spark, data_dir)
    )
    return predictions_df.selectExpr(
        *READING_KEY, f"{null_count_sql(MEASUREMENTS)} AS n_filled", *PREDICTION_COLUMNS
    )


def spark_ml_fit_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a Spark ML pipeline (cleaning and an exact tree), save and reload it, and classify the raw readings."""
    with VersionedFolder(
        spark, output_dir or new_scratch_path(spark, "model")
    ).new_version() as path:
        Pipeline(stages=[SampleCleaner(), QualityTree()]).fit(
            read_repartitioned_samples(spark, data_dir)
        ).save(path)
    raw_readings_df = read_table(spark, data_dir, "field_readings").select(
        *READING_KEY, *CATEGORIES, *MEASUREMENTS
    )
    return (
        PipelineModel.load(path)
        .transform(raw_readings_df.distinct())
        .select(*READING_KEY, *PREDICTION_COLUMNS)
    )
