"""Box plot statistics of measurements per quality class."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquagrade.functions.literals import double, quoted
from aquagrade.operators.quantiles import (
    QUARTILES,
    compute_exact_quantiles,
    approx_quantiles_sql,
)
from aquagrade.operators.reshape import unpivot_features
from aquagrade.runtime import collect_bounded, create_small_dataframe
from aquagrade.water import CLASSES, LABEL

# Outlier fences lie this many IQRs beyond the quartiles. The tolerance keeps rounding errors from creating outliers.
IQR_MULTIPLIER = 1.5
FENCE_TOLERANCE = 1e-9


def _build_quartile_table(
    spark: SparkSession, quartiles: Mapping[int, Mapping[str, Sequence[float] | None]]
) -> DataFrame:
    rows = [
        (name, label, *values)
        for label, by_feature in quartiles.items()
        for name, values in by_feature.items()
        if values
    ]
    return create_small_dataframe(
        spark, rows, f"feature string, {LABEL} int, q1 double, median double, q3 double"
    )


def compute_exact_quartiles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the linearly interpolated q1, median and q3 for each feature and class with a non-null value."""
    return _build_quartile_table(
        df.sparkSession, compute_exact_quantiles(df, columns, QUARTILES, by=LABEL)
    )


def compute_approx_quartiles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Approximate `compute_exact_quartiles` in a single pass using quantile sketches."""
    quartiles_df = df.groupBy(LABEL).agg(
        *(F.expr(approx_quantiles_sql(name, QUARTILES)) for name in columns)
    )
    class_rows = collect_bounded(quartiles_df, len(CLASSES), "classes")
    return _build_quartile_table(
        df.sparkSession,
        {label: dict(zip(columns, values)) for label, *values in class_rows},
    )


def _flag_outliers(
    df: DataFrame,
    columns: Sequence[str],
    quartiles_df: DataFrame,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Join each value to its quartiles and fences. `side` is 'low' or 'high' for outliers and null otherwise."""
    fence_offset = f"{double(IQR_MULTIPLIER)} * (q3 - q1)"
    tolerance = double(FENCE_TOLERANCE)
    # Small enough to broadcast: one row per column and class.
    fences_df = F.broadcast(
        quartiles_df.selectExpr(
            "*",
            f"q1 - {fence_offset} AS low_fence",
            f"q3 + {fence_offset} AS high_fence",
        )
    )
    side_sql = f"CASE WHEN value < low_fence - {tolerance} THEN 'low' WHEN value > high_fence + {tolerance} THEN 'high' END"
    values_df = unpivot_features(df, columns, [*keep, LABEL])
    return values_df.join(fences_df, ["feature", LABEL]).withColumn(
        "side", F.expr(side_sql)
    )


def compute_box_stats(
    df: DataFrame, columns: Sequence[str], quartiles_df: DataFrame
) -> DataFrame:
    """Compute the count, quartiles, whiskers and number of outliers per feature and class."""
    return (
        _flag_outliers(df, columns, quartiles_df)
        .groupBy("feature", LABEL)
        .agg(
            F.expr("count(*) AS n"),
            *(F.expr(f"min({name}) AS {name}") for name in ("q1", "median", "q3")),
            F.expr("min(least(q1, IF(side IS NULL, value, NULL))) AS whisker_low"),
            F.expr("max(greatest(q3, IF(side IS NULL, value, NULL))) AS whisker_high"),
            F.expr("count(side) AS n_outliers"),
        )
    )


def find_outliers(
    df: DataFrame, columns: Sequence[str], quartiles_df: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Return the values outside the fences of their class, each with its `side` and that side's `fence`."""
    return (
        _flag_outliers(df, columns, quartiles_df, keep)
        .filter("side IS NOT NULL")
        .selectExpr(
            *map(quoted, keep),
            "feature",
            LABEL,
            "value",
            "side",
            "IF(side = 'low', low_fence, high_fence) AS fence",
        )
    )
