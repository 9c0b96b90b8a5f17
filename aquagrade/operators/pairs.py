"""Pairwise analysis of measurements: scatter points, grid counts and correlations.

A pair is two columns within one sample; samples are never paired with each other.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquagrade.functions.classes import class_name
from aquagrade.functions.literals import array_literal, double, quoted
from aquagrade.water import LABEL

GRID_WIDTH = 0.25
# Doubles of this magnitude are already integers and may overflow the bigint that `floor` returns.
FLOAT_INTEGER_THRESHOLD = 2.0**53

Pair = tuple[str, str]


def _explode_complete_pairs(
    df: DataFrame, pairs: Sequence[Pair], keep: Sequence[str]
) -> DataFrame:
    """Explode each row into (`keep`, pair_no, x, y) for every column pair where both values are non-null."""
    stack_args = ", ".join(
        f"{index}, {quoted(x)}, {quoted(y)}" for index, (x, y) in enumerate(pairs)
    )
    stacked_df = df.selectExpr(
        *map(quoted, keep), f"stack({len(pairs)}, {stack_args}) AS (pair_no, x, y)"
    )
    return stacked_df.filter("x IS NOT NULL AND y IS NOT NULL")


def _with_feature_names(df: DataFrame, pairs: Sequence[Pair]) -> DataFrame:
    x_names, y_names = zip(*pairs)
    return df.withColumns(
        {
            "x_feature": F.get(array_literal(x_names, "array<string>"), "pair_no"),
            "y_feature": F.get(array_literal(y_names, "array<string>"), "pair_no"),
            "quality_label": F.expr(class_name()),
        }
    )


def get_scatter_points(df: DataFrame, x: str, y: str, keep: Sequence[str]) -> DataFrame:
    """Return samples where both measurements are non-null, with their class label."""
    return _explode_complete_pairs(df, [(x, y)], [*keep, LABEL]).selectExpr(
        *map(quoted, keep),
        f"x AS {quoted(x)}",
        f"y AS {quoted(y)}",
        LABEL,
        f"{class_name()} AS quality_label",
    )


def get_pairwise_points(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Return labelled points for every column pair; a null excludes only the pairs that use that value."""
    pairs = list(combinations(columns, 2))
    points_df = _with_feature_names(
        _explode_complete_pairs(df, pairs, [*keep, LABEL]), pairs
    )
    return points_df.select(*keep, "x_feature", "y_feature", "x", "y", "quality_label")


def count_by_grid_cell(
    df: DataFrame, columns: Sequence[str], width: float = GRID_WIDTH
) -> DataFrame:
    """Count the points of `get_pairwise_points` in square grid cells, each identified by its lower edges."""

    def floor_to_grid(column: str) -> str:
        scaled = f"{column} / {double(width)}"
        return f"IF(abs({scaled}) < {double(FLOAT_INTEGER_THRESHOLD)}, floor({scaled}) * {double(width)}, {column}) AS {column}"

    pairs = list(combinations(columns, 2))
    binned_df = df.selectExpr(LABEL, *(floor_to_grid(quoted(name)) for name in columns))
    counts_df = (
        _explode_complete_pairs(binned_df, pairs, [LABEL])
        .groupBy("pair_no", LABEL, "x", "y")
        .count()
    )
    return _with_feature_names(counts_df, pairs).selectExpr(
        "x_feature",
        "y_feature",
        "quality_label",
        "x AS x_low",
        "y AS y_low",
        "count AS n",
    )


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's `r` for every ordered column pair, over the `n` rows where both values are non-null.

    `r` is null if either column is constant. This is detected by comparing min and max, because a variance
    merged across partitions can be non-zero due to rounding.
    """

    def build_correlation_struct(x_name: str, y_name: str) -> Column:
        # Sort the names so (x, y) and (y, x) share the same aggregates, which Spark computes once.
        x, y = (quoted(name) for name in sorted((x_name, y_name)))
        x, y = f"IF({y} IS NULL, NULL, {x})", f"IF({x} IS NULL, NULL, {y})"
        pearson = f"greatest(-1D, least(1D, try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))))"
        r = f"IF(min({x}) < max({x}) AND min({y}) < max({y}), {'1D' if x_name == y_name else pearson}, NULL) AS r"
        return F.struct(
            F.lit(x_name).alias("x_feature"),
            F.lit(y_name).alias("y_feature"),
            F.expr(f"count({x}) AS n"),
            F.expr(r),
        )

    correlations = F.array(
        *(
            build_correlation_struct(x_name, y_name)
            for x_name in columns
            for y_name in columns
        )
    )
    return df.agg(correlations.alias("cells")).select(F.inline_outer("cells"))
