"""Exact quantiles in two passes, without a global sort or holding a group's values in memory.

Spark's built-in `percentile` keeps every distinct value of a group in one buffer. Here the first pass counts
values in coarse ordered buckets to locate the bucket containing each target rank. The second pass sorts
only the distinct values in those buckets.
"""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from aquagrade.functions.literals import double, quoted
from aquagrade.operators.ordering import add_running_totals
from aquagrade.operators.reshape import null_safe_join, unpivot_features
from aquagrade.runtime import collect_bounded, create_small_dataframe

BUCKETS_PER_SIGN = 4096
MAX_TARGET_BUCKETS = 1_000_000
QUARTILES = (0.25, 0.5, 0.75)
# A KLL sketch of this size has a rank error below 0.04% at 99% confidence.
SKETCH_SIZE = 8192


def approx_quantiles_sql(column: str, probabilities: Sequence[float]) -> str:
    """Build a single-pass SQL aggregate for an array of approximate quantiles, or null if there are no values."""
    sketch = f"kll_sketch_agg_double({quoted(column)}, {SKETCH_SIZE})"
    probabilities_sql = f"array({', '.join(map(double, probabilities))})"
    return f"IF(count({quoted(column)}) = 0, NULL, kll_sketch_get_quantile_double({sketch}, {probabilities_sql}))"


def _bucket_sql(value: str) -> str:
    """Build SQL for a bucket ID that is non-decreasing in the value and finest at typical measurement magnitudes."""
    return f"int(signum({value}) * ({BUCKETS_PER_SIGN} - {BUCKETS_PER_SIGN} / (1 + sqrt(abs({value})))))"


def _contains_target_rank_sql(probabilities: Sequence[float]) -> str:
    """Build a predicate for whether the zero-based ranks [below, below + n) include one needed for interpolation."""
    positions = [f"{double(p)} * (size - 1)" for p in probabilities]
    return " OR ".join(
        f"({position} > below - 1 AND {position} < below + n)" for position in positions
    )


def _mask_values_outside_buckets(
    df: DataFrame, columns: Sequence[str], buckets: Sequence[Row]
) -> DataFrame:
    """Replace values outside their column's target buckets with null."""
    masked_columns = {}
    for name in columns:
        bucket_ids = (
            ", ".join(map(str, {row.cell for row in buckets if row.feature == name}))
            or "NULL"
        )
        masked_columns[name] = F.expr(
            f"IF({_bucket_sql(quoted(name))} IN ({bucket_ids}), {quoted(name)}, NULL)"
        )
    return df.withColumns(masked_columns)


def _interpolate(rank_ranges: Sequence[Row], probability: float) -> float:
    position = probability * (rank_ranges[0].size - 1)
    lower, upper = (
        next(row.value for row in rank_ranges if row.below <= rank < row.below + row.n)
        for rank in (math.floor(position), math.ceil(position))
    )
    fraction = position % 1
    return lower if lower == upper else lower * (1 - fraction) + upper * fraction


def compute_exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    by: str | None = None,
    pools: Column | None = None,
) -> dict[object, dict[str, tuple[float, ...]]]:
    """Compute linearly interpolated quantiles of finite-valued columns, returned as `result[group][column]`.

    Groups are the values of `by`, or the single group `None`. For overlapping groups, such as the training
    sets of several folds, pass `pools`: an array, derived from `by`, of the groups each row belongs to.
    Columns that are entirely null within a group are omitted from it. The input is scanned twice.
    """
    group_columns = [by] if by else []

    def unpivot_and_bucket(wide_df: DataFrame) -> DataFrame:
        return unpivot_features(wide_df, columns, group_columns).selectExpr(
            "*", f"{_bucket_sql('value')} AS cell"
        )

    def count_by(values_df: DataFrame, *keys: str) -> DataFrame:
        counts_df = values_df.groupBy(*group_columns, *keys).agg(
            F.expr("count(*) AS n")
        )
        if pools is None:
            return counts_df.select(
                F.col(by).alias("pool") if by else F.expr("int(NULL) AS pool"),
                *keys,
                "n",
            )
        return (
            counts_df.withColumn("pool", F.explode(pools))
            .groupBy("pool", *keys)
            .agg(F.expr("sum(n) AS n"))
        )

    buckets_df = count_by(unpivot_and_bucket(df), "feature", "cell").selectExpr(
        "*",
        "sum(n) OVER (PARTITION BY pool, feature ORDER BY cell) - n AS below",
        "sum(n) OVER (PARTITION BY pool, feature) AS size",
    )
    targets = collect_bounded(
        buckets_df.filter(_contains_target_rank_sql(probabilities)),
        MAX_TARGET_BUCKETS,
        "quantiles",
    )
    if not targets:
        return {}

    bucket_key = ["pool", "feature", "cell"]
    targets_df = F.broadcast(
        create_small_dataframe(df.sparkSession, targets, buckets_df.schema).drop("n")
    )
    candidates_df = unpivot_and_bucket(
        _mask_values_outside_buckets(df, columns, targets)
    )
    value_counts_df = null_safe_join(
        count_by(candidates_df, "feature", "cell", "value"), targets_df, bucket_key
    )
    ranked_df = add_running_totals(
        value_counts_df,
        bucket_key,
        ["value"],
        {"through": "n"},
        [row.n for row in targets],
    )
    neighbours_df = ranked_df.selectExpr(
        "pool", "feature", "value", "n", "size", "below + through - n AS below"
    ).filter(_contains_target_rank_sql(probabilities))

    ranges_by_key = defaultdict(list)
    for row in collect_bounded(
        neighbours_df, 2 * len(probabilities) * len(targets), "quantiles"
    ):
        ranges_by_key[row.pool, row.feature].append(row)
    quantiles = defaultdict(dict)
    for (group, column), rank_ranges in ranges_by_key.items():
        quantiles[group][column] = tuple(
            _interpolate(rank_ranges, p) for p in probabilities
        )
    return dict(quantiles)
