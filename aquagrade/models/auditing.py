"""Evaluate saved decision trees against newly labelled samples."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquagrade.functions.classes import per_class
from aquagrade.functions.numeric import total
from aquagrade.models.tree import TreeModel, predict_with_trees
from aquagrade.operators.metrics import scores
from aquagrade.runtime import create_small_dataframe
from aquagrade.water import LABEL


def audit_leaves(samples: DataFrame, trees: Mapping[str, TreeModel]) -> DataFrame:
    """Return the prediction, class counts and accuracy per tree and leaf, including leaves with no samples."""
    leaves = create_small_dataframe(
        samples.sparkSession,
        [
            (model_no, name, leaf_id, leaf.prediction, max(leaf.probabilities))
            for model_no, (name, tree) in enumerate(trees.items())
            for leaf_id, leaf in tree.leaves.items()
        ],
        "model_no int, model_name string, leaf_node int, y_pred int, confidence double",
    )
    class_counts = (
        predict_with_trees(samples, trees)
        .groupBy("model_no", "leaf_node")
        .agg(*map(F.expr, per_class(f"count_if({LABEL} = {{k}}) AS n_{{k}}")))
    )
    count_cols = per_class("n_{k}")
    # The counts are safe to broadcast because there is at most one row per leaf.
    return leaves.join(
        F.broadcast(class_counts), ["model_no", "leaf_node"], "left"
    ).selectExpr(
        "model_name",
        "leaf_node",
        "y_pred",
        "confidence",
        *per_class("coalesce(n_{k}, 0) AS n_{k}"),
        f"array({', '.join(count_cols)})[y_pred] / {total(count_cols)} AS accuracy",
    )


def audit_scores(
    samples: DataFrame, trees: Mapping[str, TreeModel], group_cols: Sequence[str]
) -> DataFrame:
    """Compute `metrics.scores` for each tree, grouped by `group_cols`."""
    predictions = predict_with_trees(samples.withColumnRenamed(LABEL, "y_true"), trees)
    return scores(predictions, ["model_name", *group_cols])
