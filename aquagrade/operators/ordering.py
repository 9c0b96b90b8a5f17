"""Running totals and ranks over ordered groups of any size."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquagrade.functions.literals import array_literal, quoted
from aquagrade.operators.reshape import null_safe_join
from aquagrade.runtime import checkpoint_dataframe, collect_bounded

# Maximum number of rows to sort in a single task.
WINDOW_ROWS = 1_000_000


def _over_clause(
    group_by: Sequence[str], order_by: Sequence[str], frame: str = ""
) -> str:
    partition_clause = (
        f"PARTITION BY {', '.join(map(quoted, group_by))}" if group_by else ""
    )
    return (
        f"OVER ({partition_clause} ORDER BY {', '.join(map(quoted, order_by))} {frame})"
    )


def _previous_non_null_sql(
    value: str, group_by: Sequence[str], order_by: Sequence[str]
) -> str:
    return f"last({value}, true) {_over_clause(group_by, order_by, 'ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING')}"


def _add_window_columns(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    totals: Mapping[str, str],
    following: Mapping[str, str],
    preceding: Mapping[str, str],
) -> DataFrame:
    cumulative_window = _over_clause(group_by, order_by, "ROWS UNBOUNDED PRECEDING")
    return df.selectExpr(
        "*",
        *(
            f"sum({amount}) {cumulative_window} AS {name}"
            for name, amount in totals.items()
        ),
        *(
            f"lead({value}) {_over_clause(group_by, order_by)} AS {name}"
            for name, value in following.items()
        ),
        *(
            f"{_previous_non_null_sql(value, group_by, order_by)} AS {name}"
            for name, value in preceding.items()
        ),
    )


def add_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    totals: Mapping[str, str],
    group_sizes: Sequence[int],
    following: Mapping[str, str] | None = None,
    preceding: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running totals per group, sorted ascending by `order_by`, which must be unique within each group.

    `totals`, `following` and `preceding` map new column names to SQL expressions. `totals` are summed up to
    and including the current row, `following` take the next row's value, and `preceding` take the last non-null
    value before the current row. `group_sizes` gives upper bounds on the row count of each group, or of several
    groups combined; if a bound exceeds `WINDOW_ROWS`, the actual group sizes are computed.

    If every group fits in one task, a single window is used. Otherwise the rows are range-partitioned, and each
    partition is summed independently and then offset by the totals of the preceding partitions. In both cases the
    result has a `slice` column, and a window partitioned by the group and `slice` has bounded size.
    """
    following, preceding = following or {}, preceding or {}
    max_group_size = max(group_sizes, default=0)
    n_rows = sum(group_sizes)
    if max_group_size > WINDOW_ROWS:
        df = checkpoint_dataframe(df)
        max_group_size, n_rows = (
            df.groupBy(*map(quoted, group_by))
            .count()
            .selectExpr("max(count)", "sum(count)")
            .first()
        )
    if not n_rows or max_group_size <= WINDOW_ROWS:
        return _add_window_columns(
            df, group_by, order_by, totals, following, preceding
        ).selectExpr("*", "0 AS slice")

    partitioned_df = df.repartitionByRange(
        math.ceil(n_rows / WINDOW_ROWS), *group_by, *order_by
    )
    # Each job resamples the range boundaries, so checkpoint to keep the partitions identical across both reads.
    sliced_df = checkpoint_dataframe(
        partitioned_df.withColumn("slice", F.spark_partition_id())
    )
    slice_key = [*group_by, "slice"]
    sort_key = f"struct({', '.join(map(quoted, order_by))})"
    slice_stats_df = sliced_df.groupBy(*slice_key).agg(
        *(F.expr(f"sum({amount}) AS {name}") for name, amount in totals.items()),
        *(
            F.expr(f"min_by({value}, {sort_key}) AS {name}")
            for name, value in following.items()
        ),
        *(
            F.expr(f"max_by({v}, {sort_key}) FILTER (WHERE ({v}) IS NOT NULL) AS {n}")
            for n, v in preceding.items()
        ),
    )
    carry_df = slice_stats_df.selectExpr(
        *map(quoted, slice_key),
        *(
            f"sum({name}) {_over_clause(group_by, ['slice'])} - {name} AS _carry_{name}"
            for name in totals
        ),
        *(
            f"lead({name}) {_over_clause(group_by, ['slice'])} AS _carry_{name}"
            for name in following
        ),
        *(
            f"{_previous_non_null_sql(name, group_by, ['slice'])} AS _carry_{name}"
            for name in preceding
        ),
    )
    windowed_df = _add_window_columns(
        sliced_df, slice_key, order_by, totals, following, preceding
    )
    return null_safe_join(windowed_df, carry_df, slice_key).selectExpr(
        *map(quoted, df.columns),
        *(f"{name} + _carry_{name} AS {name}" for name in totals),
        *(
            f"coalesce({name}, _carry_{name}) AS {name}"
            for name in [*following, *preceding]
        ),
        "slice",
    )


def rank_by_size(groups_df: DataFrame, name: str, size: str = "n") -> DataFrame:
    """Add a 1-based `size_rank`, ordering by descending size and breaking ties by name.

    After a distributed sort, rows are numbered within each partition and then offset by the row counts of the
    preceding partitions.
    """
    position_columns = {
        "_task": F.spark_partition_id(),
        "_id": F.monotonically_increasing_id(),
    }
    indexed_df = checkpoint_dataframe(
        groups_df.orderBy(F.desc(size), name).withColumns(position_columns)
    )
    partition_stats_df = indexed_df.groupBy("_task").agg(
        F.expr("min(_id) AS first_id"), F.expr("count(*) AS n")
    )
    offsets = [0] * indexed_df.rdd.getNumPartitions()
    n_preceding = 0
    for partition_id, first_id, n in sorted(
        collect_bounded(partition_stats_df, len(offsets), "tasks")
    ):
        offsets[partition_id] = n_preceding + 1 - first_id
        n_preceding += n
    rank = F.col("_id") + F.get(array_literal(offsets, "array<bigint>"), "_task")
    return indexed_df.withColumn("size_rank", rank).drop("_task", "_id")
