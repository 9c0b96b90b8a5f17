"""Nodes of a decision tree. The root is node 1; node n has the children 2n and 2n + 1."""

import math
from collections.abc import Mapping
from typing import NamedTuple

from aquagrade.operators.encoding import Feature, Vocabulary

ROOT = 1
INDICATOR_THRESHOLD = 0.5


class RightBranch(NamedTuple):
    """The closed range of an encoded column that routes to the right child, and the fill value for nulls."""

    column: int
    low: float
    high: float
    fill: float = 0.0


NO_BRANCH = RightBranch(0, math.inf, -math.inf)


class Node(NamedTuple):
    """A tree node with weighted class totals and, unless it is a leaf, a split: values <= `threshold` go left.

    Unweighted `class_counts` are available on newly trained nodes but are not saved with the model.
    """

    weights: tuple[float, ...]
    feature: Feature | None = None
    threshold: float | None = None
    class_counts: tuple[int, ...] | None = None

    @property
    def is_leaf(self) -> bool:
        return self.feature is None

    @property
    def probabilities(self) -> tuple[float, ...]:
        return tuple(weight / (sum(self.weights) or 1.0) for weight in self.weights)

    @property
    def prediction(self) -> int:
        """The most probable class, with ties broken by the lowest label."""
        return self.probabilities.index(max(self.probabilities))

    def right_branch(
        self, vocabulary: Vocabulary, fill_values: Mapping[Feature, float]
    ) -> RightBranch:
        """Express the split as a range, so that measurements and category codes use the same predicate."""
        if self.is_leaf:
            return NO_BRANCH
        column_idx = vocabulary.columns.index(self.feature.column)
        if not self.feature.is_indicator:
            return RightBranch(
                column_idx,
                math.nextafter(self.threshold, math.inf),
                math.inf,
                fill_values[self.feature],
            )
        if self.threshold < 0:
            return RightBranch(column_idx, -math.inf, math.inf)
        code = float(vocabulary.codes[self.feature])
        return RightBranch(column_idx, code, code) if self.threshold < 1 else NO_BRANCH


def depth_of(node_id: int) -> int:
    """Return the depth of a node; 0 for the root."""
    return node_id.bit_length() - 1
