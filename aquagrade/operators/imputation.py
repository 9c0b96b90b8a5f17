"""Imputation of missing measurements with medians computed from training data."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquagrade.functions.literals import double, quoted
from aquagrade.functions.numeric import total
from aquagrade.operators.quantiles import compute_exact_quantiles, approx_quantiles_sql
from aquagrade.water import MEASUREMENTS


class MedianEstimate(NamedTuple):
    feature: str
    n_present: int
    n_filled: int
    fill_value: float | None


def compute_exact_medians(
    df: DataFrame, columns: Sequence[str] = MEASUREMENTS
) -> dict[str, float]:
    """Return the median of each column with non-null values, averaging the middle two for an even count."""
    quantiles = compute_exact_quantiles(df, columns, [0.5]).get(None, {})
    return {column: quantiles[column][0] for column in columns if column in quantiles}


def estimate_medians(
    df: DataFrame, columns: Sequence[str] = MEASUREMENTS
) -> list[MedianEstimate]:
    """Compute approximate medians and exact null counts in a single pass."""
    agg_exprs = [
        f"struct(count({quoted(name)}), count_if({quoted(name)} IS NULL), {approx_quantiles_sql(name, [0.5])}[0])"
        for name in columns
    ]
    return [
        MedianEstimate(name, *stats)
        for name, stats in zip(columns, df.selectExpr(*agg_exprs).first())
    ]


def null_count_sql(columns: Sequence[str]) -> str:
    """Return SQL that counts each row's nulls across `columns`."""
    return total(f"int({quoted(name)} IS NULL)" for name in columns)


def impute_missing_values(
    df: DataFrame,
    fill_values: Mapping[str, float],
    columns: Sequence[str] = MEASUREMENTS,
) -> DataFrame:
    """Impute nulls in `columns` and add `n_filled`, the number of imputed values per row.

    A column without a fill value was entirely null in training, so no model can use it and it is set to null.
    """
    imputed_columns = {
        name: F.expr(
            f"coalesce({quoted(name)}, {double(fill_values[name])})"
            if name in fill_values
            else "double(NULL)"
        )
        for name in columns
    }
    n_filled = F.expr(null_count_sql([name for name in columns if name in fill_values]))
    return df.withColumns(imputed_columns | {"n_filled": n_filled})
