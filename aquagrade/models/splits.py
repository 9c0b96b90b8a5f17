"""The reduce side of tree training: find split candidates from class counts per histogram cell.

A scan is the histogram of one column at one node, with ordered cells (bins). Running totals give the exact
weighted Gini gain of every threshold between two cells. Gain is convex in the left class counts, so the
gain of a threshold inside a cell is bounded by the best corner of the box spanned by the cell's counts
(Gehrke et al., "BOAT: Optimistic Decision Tree Construction", 1999). This bound identifies the range of
values, if any, that needs refinement.
"""

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from aquagrade.functions.classes import per_class
from aquagrade.functions.literals import with_optimizer_barrier, array_literal, double
from aquagrade.functions.numeric import total
from aquagrade.operators import ordering
from aquagrade.runtime import collect_bounded
from aquagrade.water import CLASSES

# Gains within this tolerance are treated as tied.
GAIN_TIE_TOLERANCE = 1e-12
_LEVELS_PER_TIE = 1000
_GAIN_QUANTISATION_STEP = double(GAIN_TIE_TOLERANCE / _LEVELS_PER_TIE)

Counts = tuple[int, ...]


class ScanContext(NamedTuple):
    """Scan metadata that cannot be derived from its histogram cells."""

    categorical: bool
    node_counts: Counts
    counts_below: Counts
    class_weights: tuple[float, ...]
    max_cells: int


class SplitCandidate(NamedTuple):
    """A valid split of a scan. `position` is the threshold, or the category code for a categorical column."""

    position: float
    gain: float
    left_counts: Counts


class UnresolvedRange(NamedTuple):
    """A value range in which an unevaluated threshold could have a gain of up to `bound`."""

    low: float
    high: float
    counts_below: Counts
    n_rows: int
    bound: float


class SplitSearchResult(NamedTuple):
    candidates: list[SplitCandidate]
    open_range: UnresolvedRange | None


def _per_class_list(template: str) -> str:
    return ", ".join(per_class(template))


def _sum_over_classes(template: str) -> str:
    return total(per_class(template))


def _gini_gain(left: str) -> str:
    """Build SQL for the Gini gain of a split that sends `left` rows of class {k} to the left child."""

    def purity(count: str) -> str:
        return f"try_divide({_sum_over_classes(f'pow({count} * weight_{{k}}, 2D)')}, {_sum_over_classes(f'{count} * weight_{{k}}')})"

    return (
        f"{purity(f'({left})')} + {purity(f'(total_{{k}} - ({left}))')} - node_purity"
    )


_SCAN_STATS_FIELDS = f"categorical: boolean, node_purity: double, {_per_class_list('weight_{k}: double, total_{k}: bigint, below_{k}: bigint')}"

# Select the first split at each near-best gain, plus the unresolved range. Near-best gains are quantised to
# a thousand levels, which bounds the rows per scan and slice; one or two are typical. Positions and counts
# increase together, so their minima all belong to the same split.
_SPLIT_CANDIDATES_SQL = f"""
WITH sides AS (
  SELECT *,
    {_per_class_list("IF(categorical, total_{k} - n_{k}, below_{k} + through_{k}) AS left_{k}")},
    high / 2D + next_low / 2D AS midpoint
  FROM {{cells}}
), rated AS (
  SELECT *,
    -- The midpoint of neighbouring doubles may come out as the upper one, which has to go right.
    IF(NOT categorical AND midpoint < next_low, midpoint, high) AS position,
    IF((categorical OR next_low IS NOT NULL)
         AND least({_sum_over_classes("left_{k}")}, {_sum_over_classes("total_{k} - left_{k}")}) >= {{min_leaf}},
       {_gini_gain("left_{k}")}, NULL) AS gain,
    low < high AND least({_sum_over_classes("left_{k}")}, {_sum_over_classes("total_{k} - left_{k} + n_{k}")}) > {{min_leaf}} AS has_inside
  FROM sides
), compared AS (
  SELECT *,
    IF(categorical AND {{every_category}}, -1D,
       coalesce(max(gain) OVER (PARTITION BY scan, slice), 0D) - {double(GAIN_TIE_TOLERANCE)}) AS bar
  FROM rated
)
SELECT scan, IF(categorical, cell, NULL) AS category,
  max(IF(gain >= bar, gain, NULL)) AS gain,
  min(position) AS position,
  array({_per_class_list("min(left_{k})")}) AS left_counts,
  max(IF(bound >= bar, bound, NULL)) AS bound,
  min(IF(bound >= bar, low, NULL)) AS low,
  max(IF(bound >= bar, high, NULL)) AS high,
  array({_per_class_list("min(IF(bound >= bar, left_{k} - n_{k}, NULL))")}) AS counts_below,
  max(IF(bound >= bar, {_sum_over_classes("left_{k}")}, NULL)) AS n_through,
  max(bar) AS slice_bar
FROM compared
LATERAL VIEW OUTER explode(IF(has_inside, sequence(0, {2 ** len(CLASSES) - 1}), NULL)) AS corner
LATERAL VIEW {with_optimizer_barrier(_gini_gain("left_{k} - n_{k} * bit_get(corner, {k})"))} AS bound
WHERE gain >= bar OR bound >= bar
GROUP BY scan, slice, IF(categorical, cell, NULL), IF(gain >= bar, floor(gain / {_GAIN_QUANTISATION_STEP}), NULL)
"""

# Repeat the selection over the candidates from all slices of a scan.
_MERGE_SLICES_SQL = f"""
SELECT scan,
  max(IF(gain >= bar, gain, NULL)) AS gain,
  min(position) AS position,
  array({_per_class_list("min(left_counts[{k}])")}) AS left_counts,
  max(IF(bound >= bar, bound, NULL)) AS bound,
  min(IF(bound >= bar, low, NULL)) AS low,
  max(IF(bound >= bar, high, NULL)) AS high,
  array({_per_class_list("min(IF(bound >= bar, counts_below[{k}], NULL))")}) AS counts_below,
  max(IF(bound >= bar, n_through, NULL)) AS n_through
FROM (SELECT *, max(slice_bar) OVER (PARTITION BY scan) AS bar FROM {{contenders}})
GROUP BY scan, category, IF(gain >= bar, floor(gain / {_GAIN_QUANTISATION_STEP}), NULL)
"""


def _get_scan_stats(scan: ScanContext) -> dict:
    """Return scan statistics keyed by SQL field name, with weights normalised to a total node weight of 1."""
    node_weight = sum(
        n * weight for n, weight in zip(scan.node_counts, scan.class_weights)
    )
    stats = {"categorical": scan.categorical, "node_purity": 0.0}
    for k, n, n_below, weight in zip(
        CLASSES, scan.node_counts, scan.counts_below, scan.class_weights
    ):
        stats |= {
            f"weight_{k}": weight / node_weight,
            f"total_{k}": n,
            f"below_{k}": n_below,
        }
        stats["node_purity"] += (n * weight / node_weight) ** 2
    return stats


def _parse_search_result(rows: Sequence[Row]) -> SplitSearchResult:
    candidates = [
        SplitCandidate(r.position, r.gain, tuple(r.left_counts))
        for r in rows
        if r.gain is not None
    ]
    unresolved = [row for row in rows if row.bound is not None]
    if not unresolved:
        return SplitSearchResult(candidates, None)
    first = min(unresolved, key=lambda row: row.low)
    last = max(unresolved, key=lambda row: row.high)
    n_rows = last.n_through - sum(first.counts_below)
    bound = max(row.bound for row in unresolved)
    return SplitSearchResult(
        candidates,
        UnresolvedRange(first.low, last.high, tuple(first.counts_below), n_rows, bound),
    )


def find_split_candidates(
    cells_df: DataFrame,
    scans: Sequence[ScanContext],
    min_leaf: int,
    every_category: bool = False,
) -> list[SplitSearchResult]:
    """Find each scan's best splits with at least `min_leaf` rows on each side, and any unresolved range."""
    running_totals = dict(zip(per_class("through_{k}"), per_class("n_{k}")))
    sizes = [scan.max_cells for scan in scans]
    cumulative_df = ordering.add_running_totals(
        cells_df,
        ["scan"],
        ["cell"],
        running_totals,
        sizes,
        following={"next_low": "low"},
    )
    scan_stats = array_literal(
        [[_get_scan_stats(scan)] for scan in scans],
        f"array<array<struct<{_SCAN_STATS_FIELDS}>>>",
    )
    candidates_df = cells_df.sparkSession.sql(
        _SPLIT_CANDIDATES_SQL,
        cells=cumulative_df.select("*", F.inline(F.get(scan_stats, "scan"))),
        min_leaf=min_leaf,
        every_category=every_category,
    )
    if max(sizes) > ordering.WINDOW_ROWS:
        candidates_df = cells_df.sparkSession.sql(
            _MERGE_SLICES_SQL, contenders=candidates_df
        )
    rows_by_scan = defaultdict(list)
    max_rows = sum(
        scan.max_cells if scan.categorical else _LEVELS_PER_TIE + 3 for scan in scans
    )
    for row in collect_bounded(candidates_df, max_rows, "contending splits"):
        rows_by_scan[row.scan].append(row)
    return [
        _parse_search_result(rows_by_scan[scan_idx]) for scan_idx in range(len(scans))
    ]
