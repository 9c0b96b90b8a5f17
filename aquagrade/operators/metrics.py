"""Evaluation metrics and diagnostic tables for predictions.

Operators take rows with `proba_0` to `proba_2` and `y_true`, plus the grouping columns `by` that identify
an experiment. Each group is pre-aggregated to one row of counts before the shuffle, and all metrics are
derived from that row, so shuffle cost does not grow with the size of an experiment.
"""

import sys
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquagrade.functions.classes import (
    PROBABILITY_COLUMNS,
    confidence,
    most_probable_class,
    per_class,
    class_probability,
)
from aquagrade.functions.literals import double, quoted
from aquagrade.functions.numeric import zero_if_negligible, safe_divide, total
from aquagrade.operators.reshape import join_lookup
from aquagrade.runtime import checkpoint_dataframe
from aquagrade.water import CLASSES, DRINKABLE

METRICS = (
    "f1_weighted",
    "precision_weighted",
    "recall_weighted",
    "balanced_accuracy",
    "log_loss",
)

# Clip probabilities to [eps, 1 - eps], with eps = 2^-52, so that log loss stays finite.
LOG_LOSS_CLIP = sys.float_info.epsilon
CALIBRATION_BINS = 10
HISTOGRAM_BINS = 20
# Salt the join key to spread one group's distinct probabilities over up to this many tasks.
VALUE_SALTS = 1024
NEGLIGIBLE_SPREAD = 1e-9


def with_prediction(df: DataFrame) -> DataFrame:
    """Replace null and NaN probabilities with 0, and add `y_pred` and `y_pred_confidence`."""
    filled_df = df.withColumns(
        {
            name: F.expr(f"coalesce(nanvl({name}, 0D), 0D)")
            for name in PROBABILITY_COLUMNS
        }
    )
    return filled_df.withColumns(
        {
            "y_pred": F.expr(most_probable_class()),
            "y_pred_confidence": F.expr(confidence()),
        }
    )


def filter_labelled_predictions(df: DataFrame) -> DataFrame:
    """Return predictions whose true class is known."""
    return with_prediction(df.filter(f"y_true IN {CLASSES}"))


def _aggregate_prediction_stats(
    df: DataFrame,
    by: Sequence[str],
    eps: float = LOG_LOSS_CLIP,
    also: Iterable[Column] = (),
) -> DataFrame:
    """Return one row per group with confusion counts `n_<true>_<predicted>`, per-class metrics and probability means."""
    predictions_df = filter_labelled_predictions(df).selectExpr(
        "*", f"{class_probability('y_true')} AS p_true"
    )
    counts_df = predictions_df.groupBy(*by).agg(
        F.expr("count(*) AS n"),
        F.expr(f"count_if(p_true < {double(eps)}) AS n_zero"),
        F.expr(
            f"avg(-ln(least(greatest(p_true, {double(eps)}), {double(1 - eps)}))) AS log_loss"
        ),
        F.expr("avg(y_pred_confidence) AS mean_confidence"),
        *(
            F.expr(f"count_if(y_true = {t} AND y_pred = {p}) AS n_{t}_{p}")
            for t in CLASSES
            for p in CLASSES
        ),
        *also,
    )
    marginals_df = counts_df.selectExpr(
        "*",
        *(f"{total(f'n_{k}_{p}' for p in CLASSES)} AS support_{k}" for k in CLASSES),
        *(f"{total(f'n_{t}_{k}' for t in CLASSES)} AS predicted_{k}" for k in CLASSES),
    )
    return marginals_df.selectExpr(
        "*",
        f"try_divide({total(per_class('n_{k}_{k}'))}, n) AS accuracy",
        *per_class("support_{k} + predicted_{k} > 0 AS occurs_{k}"),
        *per_class(safe_divide("n_{k}_{k}", "predicted_{k}") + " AS precision_{k}"),
        *per_class(safe_divide("n_{k}_{k}", "support_{k}") + " AS recall_{k}"),
        *per_class(
            safe_divide("2 * n_{k}_{k}", "support_{k} + predicted_{k}") + " AS f1_{k}"
        ),
    )


def _weighted_class_mean_sql(metric: str, weight: str) -> str:
    """Return SQL for the weighted mean of a per-class metric."""
    return f"try_divide({total(per_class(f'{metric}_{{k}} * {weight}'))}, {total(per_class(weight))})"


def _explode_stats(
    stats_df: DataFrame, by: Sequence[str], names: str, row_exprs: Iterable[str]
) -> DataFrame:
    """Unpivot each group's statistics into rows. Each entry in `row_exprs` starts with that row's filter condition."""
    row_exprs = list(row_exprs)
    stack_expr = f"stack({len(row_exprs)}, {', '.join(row_exprs)}) AS (shown, {names})"
    return (
        stats_df.selectExpr(*map(quoted, by), stack_expr).filter("shown").drop("shown")
    )


class Scorer(NamedTuple):
    """A metric defined as a SQL expression over a group's aggregated statistics.

    It may use `n`, `accuracy`, `log_loss`, `mean_confidence`, the confusion counts `n_<true>_<predicted>`, and for
    each class k `support_k`, `predicted_k`, `occurs_k`, `precision_k`, `recall_k` and `f1_k`.
    """

    formula: str
    higher_is_better: bool = True


_HAS_SUPPORT = "int(support_{k} > 0)"
SCORERS = {
    "accuracy": Scorer("accuracy"),
    **{
        f"{s}_weighted": Scorer(_weighted_class_mean_sql(s, "support_{k}"))
        for s in ("f1", "precision", "recall")
    },
    "balanced_accuracy": Scorer(_weighted_class_mean_sql("recall", _HAS_SUPPORT)),
    "log_loss": Scorer("log_loss", higher_is_better=False),
    "f1_macro": Scorer(_weighted_class_mean_sql("f1", "int(occurs_{k})")),
}
STUDY_SCORERS = {name: SCORERS[name] for name in METRICS}


def scores(
    df: DataFrame,
    by: Sequence[str],
    eps: float = LOG_LOSS_CLIP,
    also: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row per group with `n`, all `METRICS`, diagnostic counts and the extra aggregates in `also`.

    Supports streaming DataFrames. Metrics that the caller does not select are pruned from the query plan.
    """
    also = also or {}
    return _aggregate_prediction_stats(
        df, by, eps, [aggregate.alias(name) for name, aggregate in also.items()]
    ).selectExpr(
        *map(quoted, by),
        "n",
        *(f"{SCORERS[name].formula} AS {name}" for name in ("accuracy", *METRICS)),
        "mean_confidence",
        f"{total(per_class(_HAS_SUPPORT))} AS n_classes",
        "n_zero",
        f"{total(f'n_{t}_{DRINKABLE}' for t in CLASSES if t != DRINKABLE)} AS n_false_drinkable",
        *map(quoted, also),
    )


def compute_scores_by_metric(
    df: DataFrame, by: Sequence[str], scorers: Mapping[str, Scorer] = STUDY_SCORERS
) -> DataFrame:
    """Compute the given metrics in long format: (`by`, n, metric, value)."""
    metric_structs = [
        F.struct(
            F.lit(name).alias("metric"),
            F.expr(scorer.formula).cast("double").alias("value"),
        )
        for name, scorer in scorers.items()
    ]
    return _aggregate_prediction_stats(df, by).select(
        *map(quoted, by), "n", F.inline(F.array(*metric_structs))
    )


def summarise_folds(fold_scores_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the unweighted mean and population standard deviation across folds, per group and metric."""
    return fold_scores_df.groupBy(*by, "metric").agg(
        F.expr("int(count(value)) AS n_folds"),
        F.expr("avg(value) AS cv_mean"),
        F.expr(
            f"{zero_if_negligible('stddev_pop(value)', NEGLIGIBLE_SPREAD)} AS cv_std"
        ),
    )


def compute_confusion_matrix(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the confusion matrix, including zero counts, over classes present in the labels or predictions."""
    cell_exprs = (
        f"occurs_{t} AND occurs_{p}, {t}, {p}, n_{t}_{p}"
        for t in CLASSES
        for p in CLASSES
    )
    return _explode_stats(
        _aggregate_prediction_stats(df, by), by, "y_true, y_pred, n", cell_exprs
    )


def build_classification_report(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return precision, recall, F1 and support per observed class, plus accuracy and macro and weighted averages."""

    def build_average_row(name: str, weight: str) -> str:
        means = ", ".join(
            _weighted_class_mean_sql(metric, weight)
            for metric in ("precision", "recall", "f1")
        )
        return f"n > 0, '{name}', {means}, n"

    row_exprs = [
        *per_class("occurs_{k}, '{k}', precision_{k}, recall_{k}, f1_{k}, support_{k}"),
        "n > 0, 'accuracy', NULL, NULL, accuracy, n",
        build_average_row("macro avg", "int(occurs_{k})"),
        build_average_row("weighted avg", "support_{k}"),
    ]
    return _explode_stats(
        _aggregate_prediction_stats(df, by),
        by,
        "row_name, precision, recall, f1, support",
        row_exprs,
    )


def calibration(
    df: DataFrame, by: Sequence[str], bins: int = CALIBRATION_BINS
) -> DataFrame:
    """Compute mean confidence and accuracy in equal-width, right-closed bins over [0, 1], omitting empty bins."""
    bin_index_sql = total(
        f"int(y_pred_confidence > {double(i * (1 / bins))})" for i in range(1, bins)
    )
    return (
        filter_labelled_predictions(df)
        .withColumn("bin", F.expr(bin_index_sql))
        .groupBy(*by, "bin")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("avg(y_pred_confidence) AS mean_confidence"),
            F.expr("avg(double(y_pred = y_true)) AS accuracy"),
        )
    )


def compute_confidence_histogram(
    df: DataFrame, by: Sequence[str], bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute a confidence histogram over each group's observed range, including unlabelled rows.

    Bins are left-closed, and the last is closed on both sides. A constant confidence gets a range of width 1.
    """
    if not by:
        raise ValueError("by must name at least one column")
    confidence_df = with_prediction(df).selectExpr(
        *map(quoted, by), "y_pred_confidence AS value"
    )
    # Pre-aggregate by confidence, so a model with constant output contributes only one row to the join.
    value_counts_df = confidence_df.groupBy(*by, "value").agg(
        F.expr("count(*) AS n_rows")
    )
    padding = "IF(min(value) = max(value), 0.5D, 0D)"
    ranges_df = confidence_df.groupBy(*by).agg(
        F.expr(f"min(value) - {padding} AS low"),
        F.expr(f"max(value) + {padding} AS high"),
    )
    ranges_df = checkpoint_dataframe(
        ranges_df.selectExpr("*", f"(high - low) / {bins} AS step")
    )
    # Compare directly against the bin edges so rounding cannot put a boundary value in the wrong bin.
    bin_index_sql = total(f"int(value >= low + {i} * step)" for i in range(1, bins))
    bin_counts_df = (
        join_lookup(
            value_counts_df,
            ranges_df,
            by,
            salt=F.expr(f"pmod(hash(value), {VALUE_SALTS})"),
        )
        .withColumn("bin", F.expr(bin_index_sql))
        .groupBy(*by, "low", "high", "step")
        .agg(
            F.expr(
                f"array({', '.join(f'sum(IF(bin = {i}, n_rows, 0))' for i in range(bins))}) AS counts"
            )
        )
    )
    return bin_counts_df.selectExpr(
        "*", "posexplode_outer(counts) AS (bin, n)"
    ).selectExpr(
        *map(quoted, by),
        "bin",
        "low + bin * step AS bin_low",
        f"IF(bin = {bins - 1}, high, low + (bin + 1) * step) AS bin_high",
        "n",
    )


def pair_variants(df: DataFrame, case: Sequence[str]) -> DataFrame:
    """Pair the `full` and `reduced` predictions for each `case` key that has both, taking `truth` from the full row.

    Each key has at most one row per variant, so grouping by it scans the input once with no hot keys.
    """
    paired_df = (
        with_prediction(df)
        .groupBy(*case)
        .agg(
            F.expr("max(IF(variant_name = 'full', y_true, NULL)) AS truth"),
            F.expr("max(IF(variant_name = 'full', y_pred, NULL)) AS by_full"),
            F.expr("max(IF(variant_name = 'reduced', y_pred, NULL)) AS by_reduced"),
        )
    )
    return paired_df.filter(f"truth IN {CLASSES} AND by_reduced IS NOT NULL")


def compare_variants(paired_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count, per group of `pair_variants` output, how often the variants agree and how often only one is correct."""
    counts_df = paired_df.groupBy(*by).agg(
        F.expr("count(*) AS n_pairs"),
        F.expr("count_if(by_full = by_reduced) AS n_same"),
        F.expr("count_if(by_full = truth AND by_reduced != truth) AS n_only_full"),
        F.expr("count_if(by_reduced = truth AND by_full != truth) AS n_only_reduced"),
    )
    return counts_df.selectExpr(
        "*", "(n_only_reduced - n_only_full) / n_pairs AS accuracy_change"
    )
