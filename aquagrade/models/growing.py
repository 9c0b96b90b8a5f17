"""Train any number of class-weighted Gini decision trees in shared passes over the data.

Each node is first searched on a coarse grid. Only ranges that could still contain a better threshold then
get an exact scan, so even an exact tree shuffles only a small part of the data. MLlib's tree is not used
because it tries sampled thresholds only, fits one tree at a time, and merges sibling leaves that predict
the same class, which distorts the probabilities.
"""

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import accumulate

from aquagrade.models.nodes import ROOT, depth_of
from aquagrade.models.search import (
    GRID_CELLS,
    ScanResult,
    PartialTree,
    Scan,
    Split,
    build_initial_scans,
    count_grid_cells,
    run_scans,
)
from aquagrade.models.splits import GAIN_TIE_TOLERANCE
from aquagrade.models.training import TrainingData, TrainingSet
from aquagrade.models.tree import TreeModel
from aquagrade.operators.encoding import Feature
from aquagrade.runtime import run_concurrently

MAX_DEPTH = 12
# Limit the query plan size and per-task histogram memory of a pass. Remaining nodes are deferred to later passes.
NODES_PER_PASS = 2_000
CELLS_PER_PASS = 2_500_000
# Exact trees skip the grid if their combined row count is at most this. The resulting trees are identical.
SMALL_FOREST_ROWS = 200_000
# Large enough to choose a split from the grid alone, unless a heavily populated cell could contain a far better one.
APPROXIMATE_TOLERANCE = 0.05
BALANCED, UNWEIGHTED = "balanced", "none"


@dataclass
class _PendingNode:
    """A leaf waiting to be split, with the scans to run next and the best splits found so far."""

    sapling: PartialTree
    number: int
    scans: list[Scan]
    splits: list[Split] = field(default_factory=list)


@dataclass(frozen=True)
class TreeLearner:
    """Settings of a decision tree. Leaves hold `min_leaf` rows, and only nodes of `min_split` rows are split.

    With `tolerance` 0 the tree is exact: every midpoint between adjacent values is considered. Otherwise each
    measurement is searched on a grid of `bins` cells, whatever the number of rows, and a split may lower the
    impurity of the whole tree by up to `tolerance` less than the best split of its node would.
    """

    max_depth: int = 6
    min_leaf: int = 5
    tolerance: float = 0.0
    min_split: int = 2
    weighting: str = BALANCED
    bins: int = GRID_CELLS

    def __post_init__(self) -> None:
        if (
            not 0 <= self.max_depth <= MAX_DEPTH
            or self.min_leaf < 1
            or self.tolerance < 0
        ):
            raise ValueError(
                f"Expected 0 <= max_depth <= {MAX_DEPTH}, min_leaf >= 1 and tolerance >= 0"
            )
        if self.weighting not in (BALANCED, UNWEIGHTED):
            raise ValueError(f"Expected the weighting {BALANCED!r} or {UNWEIGHTED!r}")
        if self.bins < 2 or GRID_CELLS % self.bins:
            raise ValueError(
                f"Expected a power of two from 2 to {GRID_CELLS} as the number of bins"
            )

    def fit(
        self,
        data: TrainingData,
        training_sets: Sequence[TrainingSet],
        previous_models: Sequence[TreeModel] = (),
    ) -> list[TreeModel]:
        """Fit one tree per training set, reusing splits from `previous_models` down to the first dropped feature."""
        trees = [
            self._sapling(training_set, training_sets) for training_set in training_sets
        ]
        pending = [
            node
            for tree, previous_model in zip(
                trees, previous_models or [None] * len(training_sets), strict=True
            )
            for node in self._open(tree, ROOT, previous_model)
        ]
        while pending:
            cell_counts = (
                sum(count_grid_cells(scan, data.vocabulary) for scan in node.scans)
                for node in pending[:NODES_PER_PASS]
            )
            batch_size = max(
                1, bisect_right(list(accumulate(cell_counts)), CELLS_PER_PASS)
            )
            pending = self._advance(data, pending[:batch_size]) + pending[batch_size:]
        return [
            TreeModel(tree.training.fills, dict(sorted(tree.nodes.items())))
            for tree in trees
        ]

    def best_splits(
        self, data: TrainingData, training_set: TrainingSet
    ) -> dict[Feature, Split | None]:
        """Return each feature's best root split, or `None` if no split leaves `min_leaf` rows on both sides."""
        tree = self._sapling(training_set, [training_set])
        splits_by_feature = {feature: [] for feature in training_set.features}
        scans = build_initial_scans(tree, ROOT)
        while scans:
            results = run_scans(data, scans, self.min_leaf, every_category=True)
            for split in (split for result in results for split in result.splits):
                splits_by_feature[split.feature].append(split)
            scans = [
                exact_scan
                for s, r in zip(scans, results)
                for exact_scan in self._closer_look(s, r, r.splits)
            ]
        return {
            feature: tree.best_of(splits)
            for feature, splits in splits_by_feature.items()
        }

    def _sapling(
        self, training_set: TrainingSet, all_sets: Sequence[TrainingSet]
    ) -> PartialTree:
        weights = (
            training_set.class_weights
            if self.weighting == BALANCED
            else (1.0,) * len(training_set.class_counts)
        )
        if self.tolerance:
            return PartialTree(training_set, weights, bins=self.bins)
        return PartialTree(
            training_set,
            weights,
            skips_grid=sum(s.n_rows for s in all_sets) <= SMALL_FOREST_ROWS,
        )

    def _may_split(self, node_id: int, counts: Sequence[int]) -> bool:
        is_impure = max(counts) < sum(counts)
        return (
            is_impure
            and depth_of(node_id) < self.max_depth
            and sum(counts) >= max(2 * self.min_leaf, self.min_split)
        )

    def _open(
        self, tree: PartialTree, node_id: int, previous_model: TreeModel | None = None
    ) -> Iterator[_PendingNode]:
        """Yield the nodes at or below `node_id` that need a split search.

        Splits from `previous_model` are reused while their feature is still available, because the best split
        over a feature set is also the best over any subset that contains its feature.
        """
        previous_node = previous_model.nodes[node_id] if previous_model else None
        if (previous_node and previous_node.is_leaf) or not self._may_split(
            node_id, tree.counts(node_id)
        ):
            return
        if previous_node and previous_node.feature in tree.training.features:
            left_counts = previous_model.nodes[2 * node_id].class_counts
            for child_id in tree.split(
                node_id, previous_node.feature, previous_node.threshold, left_counts
            ):
                yield from self._open(tree, child_id, previous_model)
        else:
            yield _PendingNode(tree, node_id, build_initial_scans(tree, node_id))

    def _closer_look(
        self, scan: Scan, result: ScanResult, candidates: Sequence[Split]
    ) -> Iterator[Scan]:
        """Yield an exact scan of the unresolved range if it could contain a better split than `candidates`."""
        node_weight, root_weight = (
            sum(scan.sapling.nodes[node_id].weights) for node_id in (scan.node, ROOT)
        )
        min_gain = (
            max((split.gain for split in candidates), default=0.0)
            + self.tolerance * root_weight / node_weight
        )
        if (
            result.open_range
            and result.open_range.bound >= min_gain - GAIN_TIE_TOLERANCE
        ):
            yield scan._replace(within=result.open_range)

    def _advance(
        self, data: TrainingData, nodes: Sequence[_PendingNode]
    ) -> list[_PendingNode]:
        """Run one pass, split the nodes whose search is complete, and return the nodes pending afterwards."""
        results = iter(
            run_scans(
                data, [scan for node in nodes for scan in node.scans], self.min_leaf
            )
        )

        pending = []
        for node in nodes:
            scan_results = [(scan, next(results)) for scan in node.scans]
            node.splits += [
                split for _, result in scan_results for split in result.splits
            ]
            node.scans = [
                exact_scan
                for pair in scan_results
                for exact_scan in self._closer_look(*pair, node.splits)
            ]
            if node.scans:
                pending.append(node)
            elif best := node.sapling.best_of(node.splits):
                for child_id in node.sapling.split(
                    node.number, best.feature, best.threshold, best.left_counts
                ):
                    pending += self._open(node.sapling, child_id)
        return pending


def fit_variants(
    data: TrainingData, learners: Sequence[TreeLearner]
) -> dict[TreeLearner, list[TreeModel]]:
    """Fit each learner on all training sets and return the trees by learner.

    `max_depth` and `min_split` only truncate a tree. Learners that differ only in these settings therefore share
    one base tree and derive their own by pruning it, without rereading the data.
    """
    relaxed_limits = {
        "max_depth": max(learner.max_depth for learner in learners),
        "min_split": min(learner.min_split for learner in learners),
    }
    base_learners = list(
        dict.fromkeys(replace(learner, **relaxed_limits) for learner in learners)
    )
    base_trees = dict(
        zip(
            base_learners,
            run_concurrently(
                data.rows.sparkSession,
                [partial(base.fit, data, data.sets) for base in base_learners],
            ),
        )
    )
    return {
        learner: learner.fit(
            data, data.sets, base_trees[replace(learner, **relaxed_limits)]
        )
        for learner in learners
    }
