"""Threshold-independent ranking metrics, and threshold selection for a target precision.

Rows are aggregated by probability before sorting, and large experiments are sorted in slices.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquagrade.functions.literals import double, quoted
from aquagrade.operators.metrics import VALUE_SALTS, filter_labelled_predictions
from aquagrade.operators.ordering import add_running_totals
from aquagrade.operators.reshape import join_lookup
from aquagrade.runtime import checkpoint_dataframe
from aquagrade.water import CLASSES

_PRECISION = "true_calls / (true_calls + false_calls)"


def _count_by_probability(
    df: DataFrame, group_cols: Sequence[str], labels: Sequence[int]
) -> DataFrame:
    """Count one-vs-rest positives and negatives per group, class and predicted probability."""
    unpivot_sql = f"stack({len(labels)}, {', '.join(f'{k}, proba_{k}' for k in labels)}) AS (label, proba)"
    predictions_df = filter_labelled_predictions(df).selectExpr(
        *map(quoted, group_cols), "y_true", unpivot_sql
    )
    return predictions_df.groupBy(*group_cols, "label", "proba").agg(
        F.expr("count_if(y_true = label) AS n_in"),
        F.expr("count_if(y_true != label) AS n_out"),
    )


def _count_positives_by_threshold(
    df: DataFrame, group_cols: Sequence[str], labels: Sequence[int]
) -> DataFrame:
    """Extend `_count_by_probability` with cumulative true and false positives at or above each probability."""
    counts_df = _count_by_probability(df, group_cols, labels).withColumn(
        "descending", -F.col("proba")
    )
    running_totals = {"true_calls": "n_in", "false_calls": "n_out"}
    return add_running_totals(
        counts_df,
        [*group_cols, "label"],
        ["descending"],
        running_totals,
        group_sizes=[math.inf],
    )


def compute_ranking_scores(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the exact one-vs-rest ROC AUC and average precision per group and class.

    Ties count as half. Both scores are null if the class has no positives; AUC is also null with no negatives.
    """
    return (
        _count_positives_by_threshold(df, group_cols, CLASSES)
        .groupBy(*group_cols, "label")
        .agg(
            F.expr("sum(n_in) AS n_positive"),
            F.expr("sum(n_out) AS n_negative"),
            F.expr(
                "try_divide(sum(n_out * (true_calls - n_in / 2)), double(sum(n_in)) * sum(n_out)) AS roc_auc"
            ),
            F.expr(
                f"try_divide(sum(n_in * ({_PRECISION})), sum(n_in)) AS average_precision"
            ),
        )
    )


def evaluate_precision_thresholds(
    validation_df: DataFrame,
    holdout_df: DataFrame,
    group_cols: Sequence[str],
    label: int,
    min_precision: float,
) -> DataFrame:
    """Select the lowest threshold (`cut`) that meets `min_precision` in validation and evaluate it on the holdout.

    Returns one row per group present in both inputs. If none qualifies, `cut` is null and no row is predicted positive.
    """
    min_threshold = F.expr(
        f"min(IF({_PRECISION} >= {double(min_precision)}, proba, NULL)) AS cut"
    )
    thresholds_df = checkpoint_dataframe(
        _count_positives_by_threshold(validation_df, group_cols, [label])
        .groupBy(*group_cols)
        .agg(min_threshold)
    )
    counts_df = _count_by_probability(holdout_df, group_cols, [label])
    true_positives, predicted_positives = (
        f"sum(IF(proba >= cut, {count}, 0))" for count in ("n_in", "n_in + n_out")
    )
    return (
        join_lookup(
            counts_df,
            thresholds_df,
            group_cols,
            salt=F.expr(f"pmod(hash(proba), {VALUE_SALTS})"),
        )
        .groupBy(*group_cols, "cut")
        .agg(
            F.expr(f"{predicted_positives} AS n_called"),
            F.expr(f"try_divide({true_positives}, {predicted_positives}) AS precision"),
            F.expr(f"try_divide({true_positives}, sum(n_in)) AS recall"),
        )
    )
