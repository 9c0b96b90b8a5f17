"""Queries that run the modelling experiment, its individual steps, and the end-to-end study."""

from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession

from aquagrade.functions.classes import PREDICTION_COLUMNS
from aquagrade.models.experiment import open_experiment
from aquagrade.models.growing import BALANCED, UNWEIGHTED, TreeLearner
from aquagrade.models.importance import Pruning
from aquagrade.models.spark_ml import SparkMLLearner
from aquagrade.operators.cleaning import FeatureColumns
from aquagrade.operators.encoding import fit_vocabulary
from aquagrade.operators.metrics import SCORERS, Scorer
from aquagrade.operators.sampling import HOLDOUT_FOLD
from aquagrade.plans.backtest import backtest_retraining
from aquagrade.plans.comparing import (
    assess_feature_sets,
    assess_models,
    comparison_sheet,
    search_tree_settings,
)
from aquagrade.plans.exploration import summarise_figures, run_exploration
from aquagrade.plans.generalising import (
    compute_learning_curve,
    validate_on_unseen_stations,
)
from aquagrade.plans.ingest import get_cleaned_location
from aquagrade.plans.modelling import (
    FULL,
    LEARNERS,
    LINEAR_NAME,
    REDUCED,
    TREE_NAME,
    ModellingSettings,
    rank_on_training_rows,
    run_modelling,
    score_sheet,
    store_evaluation,
    store_explanation,
    store_predictions,
)
from aquagrade.plans.study import run_study
from aquagrade.queries.inputs import (
    read_delivered_lines,
    read_repartitioned_samples,
    read_training_samples,
)
from aquagrade.runtime import (
    checkpoint_dataframe,
    new_scratch_path,
    create_small_dataframe,
)
from aquagrade.sources.cleaned import write_cleaned_table
from aquagrade.sources.versions import VersionedFolder
from aquagrade.water import DRINKABLE, LABEL, MEASUREMENTS, SAMPLE_KEY

# Laboratory measurements that are not used to derive the label.
_EXTRA_MEASUREMENTS = (
    "do_max",
    *(
        f"{prefix}_{suffix}"
        for prefix in ("conductivity", "nitrate", "fecal_coliform", "fecal")
        for suffix in ("min", "max")
    ),
)
FEATURE_SETS = {
    "study": FeatureColumns(),
    "no_oxygen": FeatureColumns([name for name in MEASUREMENTS if name != "do_min"]),
    "extended": FeatureColumns(MEASUREMENTS + _EXTRA_MEASUREMENTS),
}
TREE_CANDIDATES = tuple(
    TreeLearner(weighting=weighting, max_depth=max_depth, min_split=min_split)
    for weighting in (BALANCED, UNWEIGHTED)
    for max_depth in (4, 6)
    for min_split in (2, 200)
)
SEARCH_SCORERS = {
    **{
        name: SCORERS[name]
        for name in ("balanced_accuracy", "log_loss", "accuracy", "f1_macro")
    },
    "precision_a": Scorer(f"precision_{DRINKABLE}"),
}

_TREE = LEARNERS[TREE_NAME]
_SPLIT_COLUMNS = (
    *SAMPLE_KEY,
    f"IF(fold = {HOLDOUT_FOLD}, 'test', 'train') AS split_name",
    f"{LABEL} AS y_true",
)


def _get_results_folder(spark: SparkSession, output_dir: str | None) -> VersionedFolder:
    return VersionedFolder(spark, output_dir or new_scratch_path(spark, "experiment"))


def _null_unless_holdout(columns: Sequence[str]) -> list[str]:
    return [f"IF(fold = {HOLDOUT_FOLD}, {name}, NULL) AS {name}" for name in columns]


def holdout_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the tree on 80% of the samples, write its holdout predictions, and return every sample with its split."""
    with (
        _get_results_folder(spark, output_dir).new_version() as folder,
        open_experiment(
            read_training_samples(spark, data_dir), SAMPLE_KEY, validate=False
        ) as experiment,
    ):
        trees = experiment.fit(_TREE)
        store_predictions(experiment, trees, FULL, folder)
    return (
        trees[HOLDOUT_FOLD]
        .predict(experiment.rows)
        .selectExpr(*_SPLIT_COLUMNS, *_null_unless_holdout(PREDICTION_COLUMNS))
    )


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 5-fold cross-validation on the training set, refitting all steps and reporting five metrics per fold."""
    with open_experiment(
        read_training_samples(spark, data_dir), SAMPLE_KEY
    ) as experiment:
        return checkpoint_dataframe(experiment.fold_scores(experiment.fit(_TREE)))


def explain_and_prune(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a tree, write its SHAP explanation for the training set, and report which features are selected."""
    with (
        _get_results_folder(spark, output_dir).new_version() as folder,
        open_experiment(
            read_training_samples(spark, data_dir), SAMPLE_KEY, validate=False
        ) as experiment,
    ):
        [tree] = experiment.fit(_TREE)
        ranking = rank_on_training_rows(experiment, tree)
        store_explanation(experiment, tree, ranking, folder)
        all_features = fit_vocabulary(experiment.rows).features
    importances = {
        feature: (mean_abs_shap, rank) for feature, mean_abs_shap, rank in ranking
    }
    selected_features = set(Pruning().kept(ranking))
    n_splits = tree.split_counts
    return create_small_dataframe(
        spark,
        [
            (
                f.name,
                tree.explained_class,
                *importances.get(f, (None, None)),
                n_splits[f],
                f in selected_features,
            )
            for f in all_features
        ],
        "feature string, explained_class int, mean_abs_shap double, importance_rank int, n_splits int, kept boolean",
    )


def linear_importance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a linear model, write its explanation for the training set, and return the stored feature importances."""
    with (
        _get_results_folder(spark, output_dir).new_version() as folder,
        open_experiment(
            read_training_samples(spark, data_dir), SAMPLE_KEY, validate=False
        ) as experiment,
    ):
        [model] = experiment.fit(LEARNERS[LINEAR_NAME])
        return store_explanation(
            experiment, model, rank_on_training_rows(experiment, model), folder
        )["importance"]


def reduced_refit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refit the tree on the selected features and return holdout predictions from the reduced and full models."""
    with (
        _get_results_folder(spark, output_dir).new_version() as folder,
        open_experiment(
            read_training_samples(spark, data_dir), SAMPLE_KEY
        ) as experiment,
    ):
        full_trees = experiment.fit(_TREE)
        selected_features = Pruning().kept(
            rank_on_training_rows(experiment, full_trees[HOLDOUT_FOLD])
        )
        reduced_trees = experiment.refit(_TREE, selected_features, full_trees)
        store_predictions(experiment, full_trees, FULL, folder)
        store_evaluation(experiment, reduced_trees, REDUCED, folder)
    samples_df = experiment.rows
    full_predictions_df = (
        full_trees[HOLDOUT_FOLD]
        .predict(samples_df)
        .selectExpr(*samples_df.columns, "y_pred AS y_pred_full")
    )
    predictions_df = reduced_trees[HOLDOUT_FOLD].predict(full_predictions_df)
    return predictions_df.selectExpr(
        *_SPLIT_COLUMNS,
        f"{len(selected_features)} AS n_features",
        *_null_unless_holdout([*PREDICTION_COLUMNS, "y_pred_full"]),
    )


def model_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the tree and the linear model on the same train/test split and folds."""
    location = output_dir or new_scratch_path(spark, "comparison")
    evaluations = assess_models(
        read_repartitioned_samples(spark, data_dir),
        location,
        ModellingSettings(LEARNERS),
    )
    return comparison_sheet(evaluations, "model_name")


def custom_classifier_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    classifier: Estimator | None = None,
    model_name: str = "Random Forest",
) -> DataFrame:
    """Return each sample's out-of-sample prediction from a Spark ML classifier (default: a 20-tree random forest)."""
    classifier = classifier or RandomForestClassifier(
        numTrees=20,
        maxDepth=6,
        impurity="gini",
        minInstancesPerNode=5,
        featureSubsetStrategy="0.5",
        seed=42,
    )
    settings = ModellingSettings({model_name: SparkMLLearner(classifier)})
    evaluations = assess_models(
        read_repartitioned_samples(spark, data_dir),
        output_dir or new_scratch_path(spark, "custom"),
        settings,
    )
    return evaluations[model_name]["out_of_sample"].drop("y_pred_confidence")


def feature_set_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feature_sets: Mapping[str, FeatureColumns] = FEATURE_SETS,
) -> DataFrame:
    """Evaluate the tree on each feature set. The defaults test dropping dissolved oxygen and adding lab measurements."""
    location = output_dir or new_scratch_path(spark, "feature-sets")
    return comparison_sheet(
        assess_feature_sets(
            read_repartitioned_samples(spark, data_dir), location, feature_sets
        ),
        "feature_set",
    )


def tree_settings_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    candidates: Sequence[TreeLearner] = TREE_CANDIDATES,
    scorers: Mapping[str, Scorer] = SEARCH_SCORERS,
    selection_metric: str = "balanced_accuracy",
) -> DataFrame:
    """Return validation scores per candidate and test scores for the best, which is saved with its hyperparameters."""
    location = output_dir or new_scratch_path(spark, "tuned")
    search = search_tree_settings(
        read_repartitioned_samples(spark, data_dir),
        location,
        candidates,
        scorers,
        selection_metric,
    )
    return search.sheet.drop("min_leaf_rows")


def retraining_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest annual retraining by evaluating each year-end tree on every subsequent month."""
    return backtest_retraining(read_repartitioned_samples(spark, data_dir))


def unseen_station_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the tree on unseen stations using 5-fold cross-validation grouped by station."""
    return validate_on_unseen_stations(read_repartitioned_samples(spark, data_dir))


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tree's holdout scores as the training size doubles from 1/16 to the full training set."""
    return compute_learning_curve(read_repartitioned_samples(spark, data_dir))


def model_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the modelling stage on the samples and report the scores of the full and reduced trees."""
    outputs = run_modelling(
        read_repartitioned_samples(spark, data_dir),
        output_dir or new_scratch_path(spark, "study"),
    )
    return score_sheet(outputs[TREE_NAME])


def exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned table, run the exploration stage on it, and summarise the data behind each figure."""
    output_dir = output_dir or new_scratch_path(spark, "study")
    write_cleaned_table(
        read_training_samples(spark, data_dir), get_cleaned_location(output_dir)
    )
    return summarise_figures(run_exploration(spark, output_dir))


def full_study_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the end-to-end study on the delivered CSV files and return a manifest of its outputs and their sizes."""
    study = run_study(
        read_delivered_lines(spark, data_dir),
        output_dir or new_scratch_path(spark, "study"),
    )
    return study.manifest(TREE_NAME)
