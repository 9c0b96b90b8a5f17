"""Exact Shapley values of a tree's class probabilities.

The value of a feature subset is the tree's expected output when splits on those features follow the row and
all others take the weighted average of their children (Lundberg, Erion and Lee, "Consistent Individualized
Feature Attribution for Tree Ensembles", 2018). This value function is a sum over leaves, and a leaf's term
depends on the row only through one bit per path feature: whether the row meets that feature's conditions.
Each leaf's terms are therefore precomputed, and tasks look them up per Arrow batch without a shuffle.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from aquagrade.functions.numeric import ZERO_TOLERANCE
from aquagrade.models.histograms import to_matrix
from aquagrade.models.nodes import ROOT, Node, RightBranch, depth_of
from aquagrade.operators.encoding import Feature, Vocabulary

# Limits the size of a leaf's lookup table, which has one entry per bitmask of its path features.
MAX_PATH_FEATURES = 12
SHAP_SUMMARY_SIZE = 4


class _Leaf(NamedTuple):
    """Lookup data for a leaf. Each path feature has its child nodes in `steps` and a row of `terms` by bitmask."""

    steps: dict[int, list[int]]
    terms: np.ndarray
    outputs: np.ndarray


def _leaf_terms(covers: np.ndarray) -> np.ndarray:
    """Compute the Shapley values of reaching a leaf, indexed by path feature and bitmask.

    `covers` holds the fraction of weight that passes each feature's splits. The sum over coalitions is the
    integral of a polynomial on [0, 1], which Gauss-Legendre quadrature evaluates exactly.
    """
    n_features = len(covers)
    if n_features > MAX_PATH_FEATURES:
        raise ValueError(
            f"Cannot explain a path with more than {MAX_PATH_FEATURES} distinct features"
        )
    follows_path = (np.arange(2**n_features) >> np.arange(n_features)[:, None]) & 1
    points, weights = np.polynomial.legendre.leggauss((n_features + 1) // 2)
    t = (points + 1) / 2
    factors = covers[:, None, None] * (1 - t) + follows_path[:, :, None] * t
    return (follows_path - covers[:, None]) * (
        (factors.prod(axis=0) / factors) @ (weights / 2)
    )


class TreeGame(NamedTuple):
    """A tree reduced to the arrays that tasks need to compute its Shapley values."""

    n_features: int
    n_labels: int
    splits: dict[int, RightBranch]
    leaves: list[_Leaf]

    @classmethod
    def of(
        cls,
        nodes: Mapping[int, Node],
        features: Sequence[Feature],
        fill_values: Mapping[Feature, float],
        vocabulary: Vocabulary,
        labels: Sequence[int],
    ) -> "TreeGame":
        splits, leaves = {}, []
        for node_id, node in nodes.items():
            if not node.is_leaf:
                splits[node_id] = node.right_branch(vocabulary, fill_values)
            elif node_id != ROOT:
                steps = defaultdict(list)
                covers = defaultdict(lambda: 1.0)
                for child in (
                    node_id >> levels_up for levels_up in range(depth_of(node_id))
                ):
                    parent = nodes[child // 2]
                    steps[features.index(parent.feature)].append(child)
                    covers[features.index(parent.feature)] *= sum(
                        nodes[child].weights
                    ) / sum(parent.weights)
                terms = _leaf_terms(np.array(list(covers.values())))
                leaves.append(
                    _Leaf(dict(steps), terms, np.take(node.probabilities, labels))
                )
        return cls(len(features), len(labels), splits, leaves)

    def play(self, values: np.ndarray) -> np.ndarray:
        """Compute Shapley values by (feature, class) and row from encoded values indexed by column and row."""
        branch_masks = {}
        for node_id, split in self.splits.items():
            column_values = values[split.column]
            goes_right = (column_values >= split.low) & (column_values <= split.high)
            if split.low <= split.fill <= split.high:
                goes_right |= np.isnan(column_values)
            branch_masks[2 * node_id], branch_masks[2 * node_id + 1] = (
                ~goes_right,
                goes_right,
            )
        shap = np.zeros((self.n_features, self.n_labels, values.shape[1]))
        for leaf in self.leaves:
            bitmask = np.zeros(values.shape[1], np.uint16)
            for bit, children in enumerate(leaf.steps.values()):
                bitmask |= np.logical_and.reduce(
                    [branch_masks[child] for child in children]
                ) * np.uint16(1 << bit)
            bitmask = bitmask.astype(np.intp)
            for feature, terms in zip(leaf.steps, leaf.terms):
                for label in np.flatnonzero(leaf.outputs):
                    shap[feature, label] += (terms * leaf.outputs[label]).take(bitmask)
        shap[np.abs(shap) < ZERO_TOLERANCE] = 0.0
        return shap.reshape(-1, values.shape[1])


def _summarise_shap(shap: np.ndarray) -> np.ndarray:
    """Return each row's top feature by magnitude (first on ties), its value, and the positive and negative sums."""
    if not len(shap):
        return np.zeros((SHAP_SUMMARY_SIZE, shap.shape[1]))
    top = (np.abs(shap) >= np.abs(shap).max(axis=0) - ZERO_TOLERANCE).argmax(axis=0)
    return np.stack(
        [
            top,
            shap[top, np.arange(len(top))],
            shap.clip(min=0).sum(axis=0),
            shap.clip(max=0).sum(axis=0),
        ]
    )


def shapley_values(
    encoded: Column, games: Sequence[TreeGame], digest: bool = False
) -> Column:
    """Return a flat array of Shapley values per row, ordered by game, feature and class. Negligible values become 0.

    With `digest`, each single-class game yields a four-number summary instead: the index of its most
    influential feature, that feature's Shapley value, and the sums of the positive and of the negative values.
    """
    if not games:
        return F.array().cast("array<double>")

    @F.arrow_udf("array<double>")
    def tree_shapley_values(batch: pa.Array) -> pa.Array:
        values = np.ascontiguousarray(to_matrix(batch))
        shap = np.concatenate(
            [
                _summarise_shap(game.play(values)) if digest else game.play(values)
                for game in games
            ]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(batch) + 1, dtype=np.int32) * len(shap), shap.T.ravel()
        )

    return tree_shapley_values(encoded)
