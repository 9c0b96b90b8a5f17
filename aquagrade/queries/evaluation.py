"""Queries that evaluate logged predictions."""

from pyspark.sql import DataFrame, SparkSession

from aquagrade.functions.classes import PROBABILITY_COLUMNS
from aquagrade.operators import curves, metrics
from aquagrade.operators.sampling import HOLDOUT_FOLD
from aquagrade.plans.evaluation import evaluate_predictions
from aquagrade.runtime import new_scratch_path
from aquagrade.sources.tables import read_table
from aquagrade.water import DRINKABLE

EXPERIMENT_KEYS = ("run_id", "variant_name")
EXPERIMENT_FOLD_KEYS = (*EXPERIMENT_KEYS, "fold")


def _read_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_log")


def _read_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_prediction_log(spark, data_dir).filter(f"fold = {HOLDOUT_FOLD}")


def _compute_fold_scores(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return metrics.scores(
        _read_prediction_log(spark, data_dir), EXPERIMENT_FOLD_KEYS
    ).select(*EXPERIMENT_FOLD_KEYS, "n", *columns)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each experiment's holdout set."""
    return metrics.compute_confusion_matrix(
        _read_holdout_predictions(spark, data_dir), EXPERIMENT_KEYS
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-class precision, recall, F1 and support, plus accuracy and averages, for each holdout set."""
    return metrics.build_classification_report(
        _read_holdout_predictions(spark, data_dir), EXPERIMENT_KEYS
    )


def weighted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute support-weighted precision, recall and F1 for every fold and holdout set."""
    return _compute_fold_scores(
        spark, data_dir, "precision_weighted", "recall_weighted", "f1_weighted"
    )


def balanced_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean per-class recall for every fold and holdout set, giving the rare drinkable class equal weight."""
    return _compute_fold_scores(spark, data_dir, "n_classes", "balanced_accuracy")


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log loss for every fold and holdout set, and count rows with zero probability for the true class."""
    return _compute_fold_scores(spark, data_dir, "n_zero", "log_loss")


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of five metrics across each experiment's validation folds."""
    cv_predictions = _read_prediction_log(spark, data_dir).filter(
        f"fold != {HOLDOUT_FOLD}"
    )
    return metrics.summarise_folds(
        metrics.compute_scores_by_metric(cv_predictions, EXPERIMENT_FOLD_KEYS),
        EXPERIMENT_KEYS,
    )


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's mean confidence with its accuracy in ten confidence bins on the holdout set."""
    return metrics.calibration(
        _read_holdout_predictions(spark, data_dir), EXPERIMENT_KEYS
    )


def confidence_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's holdout confidence histogram, using 20 equal-width bins over the observed range."""
    return metrics.compute_confidence_histogram(
        _read_holdout_predictions(spark, data_dir), EXPERIMENT_KEYS
    )


def class_ranking_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-vs-rest ROC AUC and average precision per model and class on the holdout set."""
    return curves.compute_ranking_scores(
        _read_holdout_predictions(spark, data_dir), EXPERIMENT_KEYS
    )


def safe_drinkable_cut(
    spark: SparkSession, data_dir: str, min_precision: float = 0.9
) -> DataFrame:
    """Select each model's drinkable probability threshold on its validation folds and evaluate it on the holdout set."""
    cv_predictions = _read_prediction_log(spark, data_dir).filter(
        f"fold != {HOLDOUT_FOLD}"
    )
    return curves.evaluate_precision_thresholds(
        cv_predictions,
        _read_holdout_predictions(spark, data_dir),
        EXPERIMENT_KEYS,
        DRINKABLE,
        min_precision,
    )


def variant_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare paired predictions before and after feature pruning, on the holdout set and validation folds."""
    pairs = metrics.pair_variants(
        _read_prediction_log(spark, data_dir), case=["run_id", "fold", "row_no"]
    )
    pairs_with_stage = pairs.selectExpr(
        "*", f"IF(fold = {HOLDOUT_FOLD}, 'holdout', 'cv') AS stage"
    )
    return metrics.compare_variants(pairs_with_stage, ["run_id", "stage"])


def evaluation_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the diagnostic tables and return a metrics summary for all holdout sets."""
    predictions = _read_holdout_predictions(spark, data_dir).select(
        *EXPERIMENT_KEYS, *PROBABILITY_COLUMNS, "y_true"
    )
    return evaluate_predictions(
        predictions,
        EXPERIMENT_KEYS,
        output_dir or new_scratch_path(spark, "evaluation"),
    )
