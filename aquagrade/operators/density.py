"""Gaussian kernel density curves of measurements per quality class."""

import math
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquagrade.functions.literals import double
from aquagrade.functions.numeric import ZERO_TOLERANCE, zero_if_negligible
from aquagrade.operators.reshape import unpivot_features
from aquagrade.runtime import checkpoint_dataframe
from aquagrade.water import LABEL

CURVE_POINTS = 200
# A curve extends this many bandwidths beyond the data.
CURVE_MARGIN = 3
# Binning at this resolution changes a kernel by under 1% within nine bandwidths of its centre.
BINS_PER_BANDWIDTH = 32

_CURVE_KEYS = ["feature", LABEL]


def _compute_kde_grids(values_df: DataFrame, points: int) -> DataFrame:
    """Compute Scott's bandwidth and the grid for each feature and class with at least two distinct values."""
    stats_df = values_df.groupBy(*_CURVE_KEYS).agg(
        F.expr("count(*) AS n"),
        F.expr("min(value) AS low"),
        F.expr("max(value) AS high"),
        F.expr("stddev_samp(value) * pow(count(*), -0.2D) AS bandwidth"),
    )
    # Beyond `reach`, the kernels' combined contribution is below the floating-point precision of any reported density.
    negligible_density = double(ZERO_TOLERANCE * sys.float_info.epsilon)
    return (
        stats_df.selectExpr("*", "sum(n) OVER (PARTITION BY feature) AS n_feature")
        .filter("low < high AND bandwidth > 0")
        .selectExpr(
            *_CURVE_KEYS,
            "monotonically_increasing_id() AS curve",
            "n_feature",
            "bandwidth",
            f"low - {CURVE_MARGIN} * bandwidth AS start",
            f"(high - low + {2 * CURVE_MARGIN} * bandwidth) / {points - 1} AS step",
            f"bandwidth * sqrt(greatest(-2 * ln({negligible_density} * bandwidth), 0D)) AS reach",
        )
    )


def compute_density_curves(
    df: DataFrame,
    columns: Sequence[str],
    exact: bool = True,
    points: int = CURVE_POINTS,
) -> DataFrame:
    """Compute a KDE curve of `points` rows per feature and class, scaled by the class's share of the feature's values.

    Equal values share one kernel, and a kernel is evaluated only at the grid points that it can affect.
    If `exact` is false, values are binned with one kernel at each bin's mean, which leaves a few thousand
    kernels per curve and keeps the error within 1% of the curve's peak.
    """
    values_df = unpivot_features(df, columns, [LABEL])
    grids_df = checkpoint_dataframe(_compute_kde_grids(values_df, points))
    broadcast_grids_df = F.broadcast(grids_df)

    bin_sql = (
        "value"
        if exact
        else f"floor((value - start) / bandwidth * {BINS_PER_BANDWIDTH})"
    )
    kernels_df = (
        values_df.join(broadcast_grids_df, _CURVE_KEYS)
        .groupBy("curve", F.expr(bin_sql))
        .agg(
            F.expr("count(*) AS n"),
            F.expr(f"{'min' if exact else 'avg'}(value) AS centre"),
        )
    )
    first_point = "int(greatest(floor((centre - reach - start) / step), 0))"
    last_point = f"int(least(ceil((centre + reach - start) / step), {points - 1}))"
    heights_df = (
        kernels_df.join(broadcast_grids_df, "curve")
        .selectExpr("*", f"explode(sequence({first_point}, {last_point})) AS point_no")
        .selectExpr(
            "curve",
            "point_no",
            "n",
            "(start + point_no * step - centre) / bandwidth AS z",
        )
        .groupBy("curve", "point_no")
        .agg(F.expr("sum(n * exp(-0.5D * z * z)) AS height"))
    )
    density = f"coalesce(height, 0D) / (n_feature * bandwidth * {double(math.sqrt(math.tau))})"
    grid_points_df = grids_df.selectExpr(
        "*", f"explode(sequence(0, {points - 1})) AS point_no"
    )
    # Small enough to broadcast: at most `points` rows per column and class.
    return grid_points_df.join(
        F.broadcast(heights_df), ["curve", "point_no"], "left"
    ).selectExpr(
        *_CURVE_KEYS,
        "point_no",
        "start + point_no * step AS x",
        "bandwidth",
        f"{zero_if_negligible(density)} AS density",
    )
