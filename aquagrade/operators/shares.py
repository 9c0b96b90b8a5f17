"""Quality class distributions, overall and per group of samples."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquagrade.functions.classes import CLASS_COUNT_COLUMNS, CLASS_SHARE_COLUMNS
from aquagrade.functions.literals import quoted
from aquagrade.operators.ordering import rank_by_size
from aquagrade.water import CLASS_NAMES, LABEL

_SHARES = [
    f"{count} / n AS {share}"
    for count, share in zip(CLASS_COUNT_COLUMNS, CLASS_SHARE_COLUMNS)
]


def crosstab(
    df: DataFrame, by: Sequence[str], weight_column: str | None = None
) -> DataFrame:
    """Count each group's samples per class and in total (`n`). Null keys form their own group.

    Each row counts as one sample, unless `weight_column` gives the number of samples it represents.
    """

    def count_where(condition: str) -> Column:
        return F.expr(
            f"coalesce(sum(IF({condition}, {quoted(weight_column)}, 0)), 0)"
            if weight_column
            else f"count_if({condition})"
        )

    class_counts = [
        count_where(f"{LABEL} = {k}").alias(name)
        for k, name in zip(CLASS_NAMES, CLASS_COUNT_COLUMNS)
    ]
    return df.groupBy(*by).agg(*class_counts, count_where("true").alias("n"))


def compute_class_totals(df: DataFrame, weight_column: str | None = None) -> DataFrame:
    """Count samples per class, best quality first, including empty classes. See `crosstab` for `weight_column`."""
    stack_args = ", ".join(
        f"{label}, '{name}', {order}, {count}"
        for order, ((label, name), count) in enumerate(
            zip(CLASS_NAMES.items(), CLASS_COUNT_COLUMNS), start=1
        )
    )
    return crosstab(df, [], weight_column).selectExpr(
        f"stack({len(CLASS_NAMES)}, {stack_args}) AS ({LABEL}, quality_label, display_order, n)"
    )


def compute_class_shares(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each group's size and class proportions. Also supports streaming DataFrames."""
    return crosstab(df, by).selectExpr(*map(quoted, by), "n", *_SHARES)


def compute_ranked_class_shares(df: DataFrame, column: str) -> DataFrame:
    """Apply `compute_class_shares` to the rows where `column` is not null, and add `size_rank`."""
    return rank_by_size(
        compute_class_shares(df.filter(f"{quoted(column)} IS NOT NULL"), [column]),
        column,
    )


def compute_decoded_class_shares(
    df: DataFrame, column: str, weight_column: str | None = None
) -> DataFrame:
    """Compute ranked class shares per category, as decoded from indicator columns.

    Decoding assigns samples with a null category to the first category; `n_missing` counts those samples.
    See `crosstab` for `weight_column`.
    """
    quoted_column = quoted(column)
    # Cardinality is bounded by the model's feature count, so the counts can be finalised in a single task.
    decoded_df = crosstab(df, [column], weight_column).selectExpr(
        f"coalesce({quoted_column}, min({quoted_column}) OVER ()) AS category",
        f"IF({quoted_column} IS NULL, n, 0) AS n_missing",
        "n",
        *CLASS_COUNT_COLUMNS,
    )
    totals_df = decoded_df.groupBy("category").agg(
        *(F.expr(f"sum({c}) AS {c}") for c in decoded_df.columns[1:])
    )
    rank_sql = "row_number() OVER (ORDER BY n DESC, category) AS size_rank"
    return totals_df.selectExpr(
        f"category AS {quoted_column}", "n", "n_missing", *_SHARES, rank_sql
    )
