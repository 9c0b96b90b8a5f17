"""A fitted decision tree, and scoring rows with any number of trees inside the JVM."""

import math
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquagrade.functions.classes import PREDICTION_COLUMNS, per_class
from aquagrade.functions.literals import array_literal, double, quoted
from aquagrade.models.base import Model, shared_vocabulary
from aquagrade.models.nodes import ROOT, Node, depth_of
from aquagrade.models.shapley import TreeGame, shapley_values
from aquagrade.operators.encoding import Feature, Vocabulary

_SPLIT_FIELDS = "_column: int, _low: double, _high: double, _fill: double, _next: int"
_OUTCOME_FIELDS = ", ".join(
    [
        "leaf_node: int",
        *per_class("proba_{k}: double"),
        "y_pred: int",
        "y_pred_confidence: double",
    ]
)


@dataclass(frozen=True)
class TreeModel(Model):
    """A decision tree with nodes keyed by ID. A leaf predicts its weighted class proportions."""

    nodes: Mapping[int, Node]

    @property
    def split_counts(self) -> Counter[Feature]:
        return Counter(node.feature for node in self.nodes.values() if not node.is_leaf)

    @property
    def used_features(self) -> tuple[Feature, ...]:
        """The features that the tree splits on, sorted by name in code-point order."""
        return tuple(sorted(self.split_counts, key=lambda feature: feature.name))

    @property
    def leaves(self) -> dict[int, Node]:
        return {node_id: node for node_id, node in self.nodes.items() if node.is_leaf}

    def knows(self, label: int) -> bool:
        return self.nodes[ROOT].weights[label] > 0

    def game(self, vocabulary: Vocabulary, labels: Sequence[int]) -> TreeGame:
        """Build the Shapley lookup tables that explain the probabilities of `labels` on encoded rows."""
        return TreeGame.of(
            self.nodes, self.used_features, self.fills, vocabulary, labels
        )

    def attributions(self, df: DataFrame, label: int) -> Column:
        vocabulary = shared_vocabulary([self])
        return shapley_values(
            vocabulary.coded_array(df), [self.game(vocabulary, [label])]
        )

    @classmethod
    def distinct_cases(
        cls,
        df: DataFrame,
        models: Sequence["TreeModel"],
        group_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Group and count equivalent rows by binning values at split thresholds and merging unused categories."""
        vocabulary = shared_vocabulary(models)
        thresholds = defaultdict(set)
        for node in (
            node
            for model in models
            for node in model.nodes.values()
            if not node.is_leaf
        ):
            thresholds[node.feature.column].add(node.threshold)

        def bin_column(column: str) -> Column:
            if column in vocabulary.categories:
                return F.when(vocabulary.code_of(column) > 0, F.col(quoted(column)))
            upper_edge = _upper_edge_sql(
                quoted(column), [*sorted(thresholds[column]), math.inf]
            )
            return F.expr(f"IF({quoted(column)} IS NULL, NULL, {upper_edge})")

        split_cols = [
            column
            for column in vocabulary.columns
            if column in df.columns and column not in group_cols
        ]
        binned_cols = [bin_column(column).alias(column) for column in split_cols]
        return df.groupBy(*map(quoted, group_cols), *binned_cols).agg(
            F.count("*").alias("n_rows")
        )

    @classmethod
    def predict_each(
        cls, df: DataFrame, models: Sequence["TreeModel"], model_no: str
    ) -> DataFrame:
        """Score each row with the tree at index `model_no`, adding the prediction and `leaf_node`.

        Traversal uses an array literal of all nodes, with one lookup per level. Unlike nested CASE expressions,
        the generated code does not grow with the trees, and so stays small enough for the JIT compiler.
        """
        vocabulary = shared_vocabulary(models)
        flat_nodes = _flatten_trees(models, vocabulary)
        # Each step is a one-row generator: the optimizer would inline plain columns into one another,
        # and the expression would grow fivefold with every level.
        splits = array_literal(
            [[split] for split, _ in flat_nodes],
            f"array<array<struct<{_SPLIT_FIELDS}>>>",
        )
        outcomes = array_literal(
            [[outcome] for _, outcome in flat_nodes],
            f"array<array<struct<{_OUTCOME_FIELDS}>>>",
        )
        value = "coalesce(get(_values, _column), _fill)"
        input_cols = [F.col(quoted(name)) for name in df.columns]
        traversal_df = df.withColumn("_values", vocabulary.coded_array(df))
        node_idx_sql = model_no
        for _ in range(
            max((depth_of(max(model.nodes)) for model in models), default=0)
        ):
            traversal_df = traversal_df.select(
                *input_cols, "_values", F.inline(F.get(splits, F.expr(node_idx_sql)))
            )
            node_idx_sql = f"_next + int({value} >= _low AND {value} <= _high)"
        return traversal_df.select(
            *input_cols, F.inline(F.get(outcomes, F.expr(node_idx_sql)))
        )


def _upper_edge_sql(value: str, edges: Sequence[float]) -> str:
    """Build SQL that binary-searches the sorted edges for the first one greater than or equal to `value`."""
    if len(edges) == 1:
        return double(edges[0])
    lower = edges[: len(edges) // 2]
    upper = edges[len(edges) // 2 :]
    return f"IF({value} <= {double(lower[-1])}, {_upper_edge_sql(value, lower)}, {_upper_edge_sql(value, upper)})"


def _flatten_trees(
    trees: Sequence[TreeModel], vocabulary: Vocabulary
) -> list[tuple[dict, dict]]:
    """Return (split, outcome) for every node: roots first, siblings adjacent, leaves pointing to themselves."""
    non_roots = [
        (t, node_id)
        for t, tree in enumerate(trees)
        for node_id in sorted(tree.nodes)
        if node_id != ROOT
    ]
    node_keys = [(t, ROOT) for t in range(len(trees))] + non_roots
    index = {node_key: position for position, node_key in enumerate(node_keys)}
    flat_nodes = []
    for t, node_id in node_keys:
        node = trees[t].nodes[node_id]
        column, low, high, fill = node.right_branch(vocabulary, trees[t].fills)
        next_idx = index[t, node_id if node.is_leaf else 2 * node_id]
        split = {
            "_column": column,
            "_low": low,
            "_high": high,
            "_fill": fill,
            "_next": next_idx,
        }
        prediction = (*node.probabilities, node.prediction, max(node.probabilities))
        flat_nodes.append(
            (split, {"leaf_node": node_id, **dict(zip(PREDICTION_COLUMNS, prediction))})
        )
    return flat_nodes


def predict_with_trees(df: DataFrame, trees: Mapping[str, TreeModel]) -> DataFrame:
    """Return one row per input row and named tree, with `model_name`, `leaf_node` and the prediction."""
    model_cols = F.posexplode(array_literal(list(trees), "array<string>")).alias(
        "model_no", "model_name"
    )
    return TreeModel.predict_each(
        df.select("*", model_cols), list(trees.values()), "model_no"
    )
