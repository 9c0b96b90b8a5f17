"""Model generalisation checks: cross-validation grouped by station, and learning curves."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquagrade.functions.literals import array_literal
from aquagrade.functions.numeric import total
from aquagrade.models.base import Learner
from aquagrade.models.experiment import Design
from aquagrade.models.growing import TreeLearner
from aquagrade.models.training import training_data
from aquagrade.operators.labelling import labelled_inputs
from aquagrade.operators.metrics import METRICS, scores
from aquagrade.operators.sampling import HOLDOUT_FOLD, assign_holdout_and_folds
from aquagrade.operators.stations import station_code_sql
from aquagrade.runtime import checkpoint_dataframe, persisted
from aquagrade.water import LABEL, SAMPLE_KEY


def assign_station_fold(design: Design = Design()) -> Column:
    """Assign a one-based fold by hashing the station code, or the sample key if the station is missing."""
    station = F.expr(station_code_sql())
    seed = F.lit(design.seed)
    fold_hash = F.when(station.isNull(), F.xxhash64(seed, *SAMPLE_KEY)).otherwise(
        F.xxhash64(seed, station)
    )
    return (F.pmod(fold_hash, design.n_folds) + 1).cast("int")


def validate_on_unseen_stations(
    samples_df: DataFrame, learner: Learner = TreeLearner(), design: Design = Design()
) -> DataFrame:
    """Cross-validate on raw samples grouped by station, returning (fold, n_train, n_test) and the `METRICS`.

    Scores well below those of random folds indicate overfitting to stations. A large station enlarges its fold but
    causes no task skew, because samples are never partitioned by station. Empty folds are omitted.
    """
    if design.n_folds < 2:
        raise ValueError("n_folds must be at least 2")
    labelled_df = labelled_inputs(samples_df, [*SAMPLE_KEY, "stn_code"])
    with persisted(
        labelled_df.withColumn("model_no", assign_station_fold(design) - 1).drop(
            "stn_code"
        )
    ) as df:
        folds = range(design.n_folds)
        train_folds = [
            [fold for fold in folds if fold != test_fold] for test_fold in folds
        ]
        return _fit_and_score(
            df, "model_no", train_folds, learner, df, "model_no + 1 AS fold"
        )


def compute_learning_curve(
    samples_df: DataFrame,
    learner: Learner = TreeLearner(),
    design: Design = Design(),
    n_halvings: int = 4,
) -> DataFrame:
    """Train on all training rows, then half, a quarter and so on, evaluating on one holdout set of the raw samples.

    Returns (training_share, n_train, n_test) and the `METRICS`. Each training set is a stratified subset of the next
    larger one. A curve still rising at full size suggests that more laboratory samples would improve the model.
    """
    if n_halvings < 1:
        raise ValueError("n_halvings must be at least 1")
    with persisted(labelled_inputs(samples_df)) as labelled_df:
        folds_df = assign_holdout_and_folds(
            labelled_df, SAMPLE_KEY, design.test_share, 2**n_halvings, design.seed
        )
        train_df = folds_df.filter(f"fold != {HOLDOUT_FOLD}")
        holdout_df = folds_df.filter(f"fold = {HOLDOUT_FOLD}")
        split_sql = total(f"int(fold > {2**step})" for step in range(n_halvings))
        train_splits = [range(step + 1) for step in range(n_halvings + 1)]
        test_df = holdout_df.selectExpr(
            "*", f"explode(sequence(0, {n_halvings})) AS model_no"
        )
        share_sql = f"pow(2, model_no - {n_halvings}) AS training_share"
        return _fit_and_score(
            train_df, split_sql, train_splits, learner, test_df, share_sql
        )


def _fit_and_score(
    train_df: DataFrame,
    split_sql: str,
    train_splits: Sequence[Sequence[int]],
    learner: Learner,
    test_df: DataFrame,
    id_sql: str,
) -> DataFrame:
    """Fit one model per entry of `train_splits` in shared passes, and evaluate each on test rows with its `model_no`."""
    with training_data(train_df, split_sql, train_splits, key=SAMPLE_KEY) as data:
        models = learner.fit(data, data.sets)
    predictions_df = models[0].predict_each(
        test_df.withColumnRenamed(LABEL, "y_true"), models, "model_no"
    )
    n_train = F.get(
        array_literal([train_set.n_rows for train_set in data.sets], "array<bigint>"),
        "model_no",
    )
    metrics_df = scores(predictions_df, ["model_no"])
    return checkpoint_dataframe(
        metrics_df.select(
            F.expr(id_sql),
            n_train.alias("n_train"),
            F.col("n").alias("n_test"),
            *METRICS,
        )
    )
