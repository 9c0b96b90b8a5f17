"""Run one pass of the split search, batching the requested scans of all trees into a single Spark query."""

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

import numpy as np

from aquagrade.models.histograms import (
    ColumnRequest,
    GridLayout,
    RoutingTable,
    TreeRequest,
    count_cells,
)
from aquagrade.models.nodes import INDICATOR_THRESHOLD, ROOT, Node, depth_of
from aquagrade.models.splits import (
    GAIN_TIE_TOLERANCE,
    SplitCandidate,
    Counts,
    UnresolvedRange,
    ScanContext,
    find_split_candidates,
)
from aquagrade.models.training import TrainingData, TrainingSet
from aquagrade.operators import ordering
from aquagrade.operators.encoding import Feature, Vocabulary

# A measurement's grid is centred on its median. Out-of-range values are clipped to the outermost cells.
GRID_CELLS = 1024
CELLS_PER_QUARTILE_RANGE = 128
# A node of an exact tree gets about this factor times sqrt(row count) cells, capped at GRID_CELLS.
CELLS_PER_ROOT_OF_ROWS = 4
MIN_CELLS_PER_TASK = 10_000


class Split(NamedTuple):
    """A valid split of a node, with the class counts of its left child."""

    feature: Feature
    threshold: float
    gain: float
    left_counts: Counts


class PartialTree:
    """A tree under construction.

    An approximate tree has a fixed number of `bins`. For an exact tree the grid only narrows the search, so it is
    sized per node. If `skips_grid` is set, nodes go straight to an exact scan.
    """

    def __init__(
        self,
        training_set: TrainingSet,
        class_weights: tuple[float, ...],
        bins: int | None = None,
        skips_grid: bool = False,
    ):
        self.training = training_set
        self.class_weights = class_weights
        self.bins = bins
        self.skips_grid = skips_grid
        self.nodes: dict[int, Node] = {}
        self._add_leaf(ROOT, training_set.class_counts)

    def _add_leaf(self, node_id: int, counts: Counts) -> None:
        weights = tuple(n * weight for n, weight in zip(counts, self.class_weights))
        self.nodes[node_id] = Node(weights, class_counts=counts)

    def counts(self, node_id: int) -> Counts:
        return self.nodes[node_id].class_counts

    def split(
        self, node_id: int, feature: Feature, threshold: float, left_counts: Counts
    ) -> tuple[int, int]:
        """Split a leaf and return the IDs of its children."""
        self.nodes[node_id] = self.nodes[node_id]._replace(
            feature=feature, threshold=threshold
        )
        self._add_leaf(2 * node_id, left_counts)
        self._add_leaf(
            2 * node_id + 1,
            tuple(n - left for n, left in zip(self.counts(node_id), left_counts)),
        )
        return 2 * node_id, 2 * node_id + 1

    def best_of(self, splits: Sequence[Split]) -> Split | None:
        """Return the split with the highest gain, breaking ties by feature order and then by lowest threshold."""
        max_gain = max((split.gain for split in splits), default=0.0)
        tied = (
            split for split in splits if split.gain >= max_gain - GAIN_TIE_TOLERANCE
        )
        return min(
            tied,
            key=lambda s: (self.training.features.index(s.feature), s.threshold),
            default=None,
        )


class Scan(NamedTuple):
    """A split search over one column of one node: on the column's grid, or exact if `within` gives a range."""

    sapling: PartialTree
    node: int
    column: str
    within: UnresolvedRange | None = None

    @property
    def n_rows(self) -> int:
        return (
            self.within.n_rows if self.within else sum(self.sapling.counts(self.node))
        )


class ScanResult(NamedTuple):
    """A scan's best splits, and the unresolved range that may still contain a better one."""

    splits: list[Split]
    open_range: UnresolvedRange | None


def build_initial_scans(tree: PartialTree, node: int) -> list[Scan]:
    """Build a full-range scan for each column available to the tree."""
    counts = tree.counts(node)
    full_range = UnresolvedRange(
        -math.inf, math.inf, (0,) * len(counts), sum(counts), math.inf
    )
    columns = {
        feature.column: feature.is_indicator for feature in tree.training.features
    }
    return [
        Scan(
            tree,
            node,
            column,
            full_range if tree.skips_grid and not is_categorical else None,
        )
        for column, is_categorical in columns.items()
    ]


def _compute_grid(
    training_set: TrainingSet, column: str, vocabulary: Vocabulary
) -> tuple[float, float, int]:
    """Return the grid's origin, cell width and cell count. Each category code gets its own cell."""
    if column in vocabulary.categories:
        return 0.0, 1.0, len(vocabulary.categories[column]) + 1
    q1, median, q3 = training_set.quartiles[column]
    width = (
        q3 / CELLS_PER_QUARTILE_RANGE - q1 / CELLS_PER_QUARTILE_RANGE
    ) or 1 / CELLS_PER_QUARTILE_RANGE
    return median - width * GRID_CELLS / 2, width, GRID_CELLS


def _coarsening_level(scan: Scan, vocabulary: Vocabulary) -> int:
    """Return how many times the column's grid resolution is halved for this node."""
    if scan.column in vocabulary.categories:
        return 0
    target_cells = scan.sapling.bins or CELLS_PER_ROOT_OF_ROWS * math.sqrt(scan.n_rows)
    return max(0, int(math.log2(GRID_CELLS / target_cells)))


def count_grid_cells(scan: Scan, vocabulary: Vocabulary) -> int:
    """Return the number of grid cells that each task must allocate for the scan."""
    if scan.within:
        return 0
    return _compute_grid(scan.sapling.training, scan.column, vocabulary)[
        2
    ] >> _coarsening_level(scan, vocabulary)


def _layout(scans: Sequence[Scan], vocabulary: Vocabulary) -> GridLayout:
    """Lay out all grids contiguously. Null categories and those unavailable to a tree are excluded from the output."""
    offsets = np.cumsum([0, *(count_grid_cells(scan, vocabulary) for scan in scans)])

    @cache
    def get_excluded_codes(tree: PartialTree, column: str) -> list[int]:
        allowed_codes = {
            vocabulary.codes[f] for f in tree.training.features if f.column == column
        }
        return [
            code
            for code in range(len(vocabulary.categories[column]) + 1)
            if code not in allowed_codes
        ]

    categorical_scans = [
        (scan, offset)
        for scan, offset in zip(scans, offsets.tolist())
        if scan.column in vocabulary.categories
    ]
    excluded_cells = [
        offset + code
        for scan, offset in categorical_scans
        for code in get_excluded_codes(scan.sapling, scan.column)
    ]
    return GridLayout(offsets, np.array(excluded_cells, np.intp))


def _build_routing_table(tree: PartialTree, vocabulary: Vocabulary) -> RoutingTable:
    nodes = [
        tree.nodes.get(node_id, Node(())) for node_id in range(max(tree.nodes) + 1)
    ]
    branches = [node.right_branch(vocabulary, tree.training.fills) for node in nodes]
    column, low, high, _ = map(np.array, zip(*branches))
    child = np.array(
        [node_id if node.is_leaf else 2 * node_id for node_id, node in enumerate(nodes)]
    )
    return RoutingTable(depth_of(max(tree.nodes)), column, low, high, child)


def _build_column_request(
    scans_by_id: dict[int, Scan], offsets: np.ndarray, vocabulary: Vocabulary
) -> ColumnRequest:
    """Build the request for scans that share the same tree and column."""
    tree, _, column, _ = next(iter(scans_by_id.values()))
    size = max(tree.nodes) + 1
    grid_start = np.full(size, -1)
    coarseness = np.full(size, 0)
    exact_scan = np.full(size, -1)
    low = np.full(size, np.inf)
    high = np.full(size, -np.inf)
    for scan_id, scan in scans_by_id.items():
        if scan.within is None:
            grid_start[scan.node], coarseness[scan.node] = offsets[
                scan_id
            ], _coarsening_level(scan, vocabulary)
        else:
            exact_scan[scan.node], low[scan.node], high[scan.node] = (
                scan_id,
                scan.within.low,
                scan.within.high,
            )
    grid = _compute_grid(tree.training, column, vocabulary)
    return ColumnRequest(
        vocabulary.columns.index(column),
        *grid,
        grid_start,
        coarseness,
        exact_scan,
        low,
        high,
    )


def _build_tree_requests(
    scans: Sequence[Scan], offsets: np.ndarray, vocabulary: Vocabulary
) -> list[TreeRequest]:
    scans_by_tree = defaultdict(lambda: defaultdict(dict))
    for scan_id, scan in enumerate(scans):
        scans_by_tree[scan.sapling][scan.column][scan_id] = scan
    requests = []
    for tree, scans_by_column in scans_by_tree.items():
        medians = tree.training.fills
        fill_values = np.array(
            [medians.get(Feature(column), 0.0) for column in vocabulary.columns]
        )
        columns = [
            _build_column_request(scans_by_id, offsets, vocabulary)
            for scans_by_id in scans_by_column.values()
        ]
        requests.append(
            TreeRequest(
                tree.training.parts,
                fill_values,
                _build_routing_table(tree, vocabulary),
                columns,
            )
        )
    return requests


def _build_scan_context(scan: Scan, vocabulary: Vocabulary) -> ScanContext:
    counts = scan.sapling.counts(scan.node)
    return ScanContext(
        categorical=scan.column in vocabulary.categories,
        node_counts=counts,
        counts_below=scan.within.counts_below if scan.within else (0,) * len(counts),
        class_weights=scan.sapling.class_weights,
        max_cells=scan.n_rows if scan.within else count_grid_cells(scan, vocabulary),
    )


def _candidate_to_split(
    candidate: SplitCandidate, column: str, vocabulary: Vocabulary
) -> Split:
    if column not in vocabulary.categories:
        return Split(Feature(column), *candidate)
    category = vocabulary.categories[column][int(candidate.position) - 1]
    return Split(
        Feature(column, category),
        INDICATOR_THRESHOLD,
        candidate.gain,
        candidate.left_counts,
    )


def _choose_scan_task_count(
    data: TrainingData, scans: Sequence[Scan], contexts: Sequence[ScanContext]
) -> int | None:
    """Return the number of tasks to distribute the scans across, or `None` if any scan is too large for one task."""
    if max(scan.n_rows for scan in scans) > ordering.WINDOW_ROWS:
        return None
    n_cells = sum(ctx.max_cells for ctx in contexts)
    parallelism = data.rows.sparkSession.sparkContext.defaultParallelism
    return max(
        2,
        min(parallelism, n_cells // MIN_CELLS_PER_TASK),
        n_cells // ordering.WINDOW_ROWS,
    )


def run_scans(
    data: TrainingData,
    scans: Sequence[Scan],
    min_leaf: int,
    every_category: bool = False,
) -> list[ScanResult]:
    """Run the scans in one pass. With `every_category`, each category's split is kept, not only the best."""
    if not scans:
        return []
    contexts = [_build_scan_context(scan, data.vocabulary) for scan in scans]
    layout = _layout(scans, data.vocabulary)
    requests = _build_tree_requests(scans, layout.starts, data.vocabulary)
    cells_df = count_cells(
        data.blocks, requests, layout, _choose_scan_task_count(data, scans, contexts)
    )
    return [
        ScanResult(
            [
                _candidate_to_split(c, scan.column, data.vocabulary)
                for c in result.candidates
            ],
            result.open_range,
        )
        for scan, result in zip(
            scans, find_split_candidates(cells_df, contexts, min_leaf, every_category)
        )
    ]
