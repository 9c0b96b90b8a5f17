"""Map-side aggregation for tree training: class counts per node, column and value, for many trees in one pass.

Vectorized counting inside each task is several times faster than exploding every row per tree
and column, and only the counts need to be shuffled.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquagrade.water import CLASSES

COUNT_COLUMNS = tuple(f"n_{label}" for label in CLASSES)
BLOCK_ROWS = 30_000
CODE_TYPE = np.uint16


class RoutingTable(NamedTuple):
    """A tree as arrays indexed by node ID. A row is routed to `child`, plus 1 if its value is in [low, high]."""

    depth: int
    column: np.ndarray
    low: np.ndarray
    high: np.ndarray
    child: np.ndarray


class ColumnRequest(NamedTuple):
    """The histogram specification for one column of one tree. The arrays are indexed by node ID.

    `grid_start` is the node's offset in the task's histogram, or -1 if it has no grid scan. Each of the node's cells
    spans 2^`coarseness` of the column's cells. Values from `low` to `high` are counted individually for `exact_scan`.
    """

    column: int
    origin: float
    cell_width: float
    n_cells: int
    grid_start: np.ndarray
    coarseness: np.ndarray
    exact_scan: np.ndarray
    low: np.ndarray
    high: np.ndarray


class TreeRequest(NamedTuple):
    """One tree's training parts, fill values, current routing table and per-column histogram requests."""

    parts: tuple[int, ...]
    fills: np.ndarray
    routes: RoutingTable
    columns: list[ColumnRequest]


class GridLayout(NamedTuple):
    """Each scan's offset in the histogram followed by the total size, and the cells to exclude from the output."""

    starts: np.ndarray
    unwanted: np.ndarray


def to_matrix(list_array: pa.Array) -> np.ndarray:
    """Convert equal-length lists of doubles to a matrix with one column per list; null becomes NaN."""
    return (
        list_array.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(list_array), -1)
        .T
    )


def pack_blocks(arrays_df: DataFrame, n_measurements: int) -> DataFrame:
    """Pack rows into binary blocks, so later passes can send them to Python without per-row conversion.

    Each input row is a single array: the measurements, then the category codes, the class label and the part ID.
    """

    def build_block(matrices: list[np.ndarray]) -> pa.RecordBatch:
        measurements, codes = np.split(
            np.concatenate(matrices, axis=1), [n_measurements]
        )
        packed = [
            [codes.shape[1]],
            [measurements.tobytes()],
            [np.nan_to_num(codes).astype(CODE_TYPE).tobytes()],
        ]
        return pa.record_batch(packed, names=["n_rows", "measurements", "codes"])

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(to_matrix(batch.column(0)))
            if sum(matrix.shape[1] for matrix in buffer) >= BLOCK_ROWS:
                yield build_block(buffer)
                buffer = []
        if buffer:
            yield build_block(buffer)

    return arrays_df.mapInArrow(
        pack_partition, "n_rows bigint, measurements binary, codes binary"
    )


def _unpack_blocks(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for n_rows, measurements, codes in zip(*batch.columns):
        arrays = [
            np.frombuffer(measurements.as_buffer()),
            np.frombuffer(codes.as_buffer(), CODE_TYPE),
        ]
        yield np.concatenate(arrays).reshape(-1, n_rows.as_py())


def _build_cell_batch(
    scan: np.ndarray,
    cell: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    counts: np.ndarray,
) -> pa.RecordBatch:
    columns = [scan.astype(np.int32), cell.astype(float), low, high, *counts.T]
    return pa.record_batch(
        columns, names=["scan", "cell", "low", "high", *COUNT_COLUMNS]
    )


class _GridHistogram:
    """Class counts and min/max values for every grid cell, accumulated over one task."""

    def __init__(self, layout: GridLayout):
        self._layout = layout
        self._counts = np.zeros(layout.starts[-1] * len(COUNT_COLUMNS), np.int64)
        self._low = np.full(layout.starts[-1], np.inf)
        self._high = np.full(layout.starts[-1], -np.inf)

    def add(
        self,
        request: ColumnRequest,
        node_ids: np.ndarray,
        values: np.ndarray,
        labels: np.ndarray,
    ) -> None:
        offsets = request.grid_start[node_ids]
        mask = offsets >= 0
        if not mask.all():
            offsets = offsets[mask]
            node_ids = node_ids[mask]
            values = values[mask]
            labels = labels[mask]
        with np.errstate(over="ignore"):
            positions = (values - request.origin) / request.cell_width
        cells = offsets + (
            positions.clip(0, request.n_cells - 1).astype(np.intp)
            >> request.coarseness[node_ids]
        )
        np.add.at(self._counts, cells * len(COUNT_COLUMNS) + labels, 1)
        np.minimum.at(self._low, cells, values)
        np.maximum.at(self._high, cells, values)

    def occupied_cells(self) -> pa.RecordBatch:
        occupied = self._low <= self._high
        occupied[self._layout.unwanted] = False
        cells = np.flatnonzero(occupied)
        scan_ids = np.searchsorted(self._layout.starts, cells, side="right") - 1
        counts = self._counts.reshape(-1, len(COUNT_COLUMNS))[cells]
        return _build_cell_batch(
            scan_ids, cells, self._low[cells], self._high[cells], counts
        )


def _count_exact_values(
    request: ColumnRequest, node_ids: np.ndarray, values: np.ndarray, labels: np.ndarray
) -> pa.RecordBatch:
    in_range = np.flatnonzero(
        (values >= request.low[node_ids]) & (values <= request.high[node_ids])
    )
    distinct, value_idx = np.unique(values[in_range], return_inverse=True)
    keys, key_idx = np.unique(
        request.exact_scan[node_ids[in_range]] * len(distinct) + value_idx,
        return_inverse=True,
    )
    counts = np.bincount(
        key_idx * len(COUNT_COLUMNS) + labels[in_range],
        minlength=len(keys) * len(COUNT_COLUMNS),
    )
    scan_ids, value_idx = np.divmod(keys, max(len(distinct), 1))
    cell_values = distinct[value_idx]
    return _build_cell_batch(
        scan_ids,
        cell_values,
        cell_values,
        cell_values,
        counts.reshape(-1, len(COUNT_COLUMNS)),
    )


def _route_rows(routes: RoutingTable, values: np.ndarray) -> np.ndarray:
    n_rows = values.shape[1]
    node_ids = np.ones(n_rows, np.intp)
    row_idx = np.arange(n_rows)
    for _ in range(routes.depth):
        split_values = values.take(routes.column[node_ids] * n_rows + row_idx)
        node_ids = routes.child[node_ids] + (
            (split_values >= routes.low[node_ids])
            & (split_values <= routes.high[node_ids])
        )
    return node_ids


def _count_block(
    block: np.ndarray, tree: TreeRequest, histogram: _GridHistogram
) -> Iterator[pa.RecordBatch]:
    training_block = block.compress(np.isin(block[-1], tree.parts), axis=1)
    values = training_block[:-2]
    labels = training_block[-2].astype(np.intp)
    np.copyto(values, tree.fills[:, None], where=np.isnan(values))
    node_ids = _route_rows(tree.routes, values)
    for request in tree.columns:
        if request.grid_start.max() >= 0:
            histogram.add(request, node_ids, values[request.column], labels)
        if request.exact_scan.max() >= 0:
            yield _count_exact_values(request, node_ids, values[request.column], labels)


def count_cells(
    blocks_df: DataFrame,
    trees: Sequence[TreeRequest],
    layout: GridLayout,
    n_partitions: int | None,
) -> DataFrame:
    """Return (scan, cell, low, high, class counts) for every non-empty cell. Cell order matches value order.

    If every scan is small, set `n_partitions` to repartition by scan, so that one shuffle serves both
    this aggregation and the split search that follows.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        histogram = _GridHistogram(layout)
        for batch in batches:
            for block in _unpack_blocks(batch):
                for tree in trees:
                    yield from _count_block(block, tree, histogram)
        yield histogram.occupied_cells()

    schema = f"scan int, cell double, low double, high double, {', '.join(f'{n} bigint' for n in COUNT_COLUMNS)}"
    partial_counts_df = blocks_df.mapInArrow(count_partition, schema)
    if n_partitions:
        partial_counts_df = partial_counts_df.repartition(n_partitions, "scan")
    agg_exprs = [
        "min(low) AS low",
        "max(high) AS high",
        *(f"sum({n}) AS {n}" for n in COUNT_COLUMNS),
    ]
    return partial_counts_df.groupBy("scan", "cell").agg(*map(F.expr, agg_exprs))
