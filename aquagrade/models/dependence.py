"""Partial dependence and permutation importance for decision trees.

A tree discretizes each column into a few levels: an interval between two of its thresholds, a category that it splits
on, or all other categories. Samples are aggregated into distinct cases in one pass, and each case is scored at every
level. Both measures are therefore exact over all samples and need no random sampling.
"""

from collections.abc import Iterator, Mapping
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquagrade.functions.classes import per_class
from aquagrade.functions.literals import array_literal, quoted
from aquagrade.models.base import shared_vocabulary
from aquagrade.models.tree import TreeModel
from aquagrade.operators.encoding import Vocabulary
from aquagrade.operators.sampling import compute_balanced_class_weights, lookup_by_class
from aquagrade.runtime import checkpoint_dataframe
from aquagrade.water import LABEL

_LEVELS_TYPE = (
    "array<struct<model_no: int, model_name: string, source_column: string, above: double, up_to: double,"
    " fill: double, category: string, other_than: array<string>>>"
)
_LEVEL_COLUMNS = ("model_name", "source_column", "above", "up_to", "category")


def compute_partial_dependence(
    samples_df: DataFrame, trees: Mapping[str, TreeModel]
) -> DataFrame:
    """Return the mean class probabilities per tree, split column and level, with all samples set to that level.

    A numeric level is the interval from `above` to `up_to`, where null means unbounded. A null `category` covers all
    categories the tree does not split on. `n_at_level` counts the samples observed at the level after imputation.
    """
    return _score_levels(samples_df, trees).select(
        *_LEVEL_COLUMNS, "n_at_level", *per_class("mean_proba_{k}")
    )


def compute_permutation_importance(
    samples_df: DataFrame, trees: Mapping[str, TreeModel]
) -> DataFrame:
    """Return, per tree and split column, the balanced accuracy and its mean over all permutations of that column.

    Their difference is the column's `importance`. Unlike a Shapley value, it is not positive for a column that changes
    predictions without improving them.
    """
    accuracy_df = (
        _score_levels(samples_df, trees)
        .groupBy("model_name", "source_column")
        .agg(
            F.expr("sum(right_at_level / n) AS balanced_accuracy"),
            F.expr("sum(right_if_set / n * n_at_level / n) AS shuffled_accuracy"),
        )
    )
    return accuracy_df.selectExpr(
        "*", "balanced_accuracy - shuffled_accuracy AS importance"
    )


def _iter_levels(tree: TreeModel) -> Iterator[dict]:
    for column, split_categories in Vocabulary(tree.used_features).categories.items():
        yield from (
            {"source_column": column, "category": category}
            for category in split_categories
        )
        yield {"source_column": column, "other_than": split_categories}
    for feature in (
        feature for feature in tree.used_features if not feature.is_indicator
    ):
        thresholds = sorted(
            {node.threshold for node in tree.nodes.values() if node.feature == feature}
        )
        for lower, upper in pairwise([None, *thresholds, None]):
            yield {
                "source_column": feature.column,
                "above": lower,
                "up_to": upper,
                "fill": tree.fills[feature],
            }


def _is_at_level(column: str, is_categorical: bool) -> Column:
    if is_categorical:
        is_other = f"array_contains(level.other_than, {quoted(column)}) IS NOT TRUE"
        return F.expr(
            f"IF(level.category IS NULL, {is_other}, {quoted(column)} <=> level.category)"
        )
    value = f"coalesce({quoted(column)}, level.fill)"
    return F.expr(
        f"({value} > level.above) IS NOT FALSE AND ({value} <= level.up_to) IS NOT FALSE"
    )


def _score_levels(samples_df: DataFrame, trees: Mapping[str, TreeModel]) -> DataFrame:
    """Score all samples at every level and return one row per level.

    `right_if_set` is the total weight of the samples classified correctly when set to the level. `right_at_level`
    restricts that sum to the samples observed at the level.
    """
    models = list(trees.values())
    vocabulary = shared_vocabulary(models)
    # Cases are small but expensive to score, so partition by core count rather than by data size.
    n_partitions = samples_df.sparkSession.sparkContext.defaultParallelism
    cases_df = checkpoint_dataframe(
        TreeModel.distinct_cases(samples_df, models, [LABEL]).repartition(n_partitions)
    )
    class_counts = cases_df.selectExpr(
        *per_class(f"coalesce(sum(IF({LABEL} = {{k}}, n_rows, 0)), 0)")
    ).first()
    weight = F.col("n_rows") * lookup_by_class(
        compute_balanced_class_weights(class_counts), "double"
    )
    levels = [
        {"model_no": model_no, "model_name": name, **level}
        for model_no, (name, tree) in enumerate(trees.items())
        for level in _iter_levels(tree)
    ]
    is_observed_level = F.lit(False)
    overridden_columns = []
    for column in vocabulary.columns:
        is_overridden = F.col("level.source_column") == column
        is_categorical = column in vocabulary.categories
        value = F.expr(
            "level.category"
            if is_categorical
            else "coalesce(level.up_to, double('inf'))"
        )
        overridden_columns.append(
            F.when(is_overridden, value).otherwise(F.col(quoted(column))).alias(column)
        )
        is_observed_level |= is_overridden & _is_at_level(column, is_categorical)
    levels_array = array_literal(levels, _LEVELS_TYPE)
    # Carry only the level index, not the full struct, through prediction and the shuffle.
    exploded_df = cases_df.select(
        "*",
        weight.alias("weight"),
        F.posexplode(levels_array).alias("level_no", "level"),
    ).select(
        "level_no",
        "level.model_no",
        LABEL,
        "n_rows",
        "weight",
        is_observed_level.alias("is_own"),
        *overridden_columns,
    )
    scored_df = (
        TreeModel.predict_each(exploded_df, models, "model_no")
        .groupBy("level_no")
        .agg(
            F.expr("sum(n_rows) AS n"),
            F.expr("sum(IF(is_own, n_rows, 0)) AS n_at_level"),
            F.expr(f"sum(IF(y_pred = {LABEL}, weight, 0D)) AS right_if_set"),
            F.expr(
                f"sum(IF(y_pred = {LABEL} AND is_own, weight, 0D)) AS right_at_level"
            ),
            *map(
                F.expr,
                per_class("sum(proba_{k} * n_rows) / sum(n_rows) AS mean_proba_{k}"),
            ),
        )
    )
    return scored_df.withColumns(
        {name: F.get(levels_array, "level_no")[name] for name in _LEVEL_COLUMNS}
    )
