"""Detect data drift against the training data, and leakage between training and test sets."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquagrade.functions.literals import array_literal, double, quoted
from aquagrade.functions.numeric import total
from aquagrade.operators.cleaning import FeatureColumns
from aquagrade.operators.encoding import fit_vocabulary
from aquagrade.operators.quantiles import compute_exact_quantiles
from aquagrade.runtime import collect_bounded

DECILES = tuple(tenths / 10 for tenths in range(1, 10))
# Added to every bin's count so that the PSI stays finite when a bin is empty.
SMOOTHING = 0.5


def _build_bin_columns(
    training_df: DataFrame, features: FeatureColumns
) -> list[tuple[Column, int]]:
    """Return each column's bin expression and number of bins. Nulls go in bin 0 and unseen categories in bin 1."""
    deciles = (
        compute_exact_quantiles(training_df, features.measurements, DECILES).get(
            None, {}
        )
        if features.measurements
        else {}
    )
    vocabulary = fit_vocabulary(training_df, (), features.categories)
    bins = []
    for name in features.measurements:
        edges = sorted(set(deciles.get(name, ())))
        edges_below = total(f"int({quoted(name)} > {double(edge)})" for edge in edges)
        bins.append(
            (
                F.expr(f"IF({quoted(name)} IS NULL, 0, {edges_below} + 1)"),
                len(edges) + 2,
            )
        )
    for name in features.categories:
        code = F.coalesce(vocabulary.code_of(name).cast("int") + 1, F.lit(0))
        bins.append((code, len(vocabulary.categories.get(name, ())) + 2))
    return bins


def compute_psi(
    df: DataFrame,
    training_df: DataFrame,
    group_cols: Sequence[str],
    features: FeatureColumns = FeatureColumns(),
) -> DataFrame:
    """Compute the population stability index (`psi`) of cleaned rows against the training data, per group and feature.

    Measurements are binned at the training deciles and categories by value. Nulls and unseen categories get
    separate bins. By convention, a PSI above 0.1 indicates drift, and one above 0.25 calls for retraining.
    """
    bin_cols, n_bins = zip(*_build_bin_columns(training_df, features))

    def count_by_bin(input_df: DataFrame, *keys: str) -> DataFrame:
        binned_df = input_df.select(
            *keys, F.posexplode(F.array(*bin_cols)).alias("column_no", "bin")
        )
        return binned_df.groupBy(*keys, "column_no", "bin").count()

    training_counts = defaultdict(dict)
    for column_no, bin_no, n in collect_bounded(
        count_by_bin(training_df), sum(n_bins), "bins"
    ):
        training_counts[column_no][bin_no] = n
    smoothed = [
        [training_counts[i].get(b, 0) + SMOOTHING for b in range(size)]
        for i, size in enumerate(n_bins)
    ]
    proportions = [
        [n / n_total for n in bin_counts]
        for bin_counts, n_total in zip(smoothed, map(sum, smoothed))
    ]
    expected_proportions = F.get(
        array_literal(proportions, "array<array<double>>"), "column_no"
    )

    def compute_psi_term(expected: Column, bin_no: Column) -> Column:
        count = F.coalesce(F.col("counts")[bin_no], F.lit(0)) + SMOOTHING
        actual = count / (F.col("n") + SMOOTHING * F.size(expected_proportions))
        return (actual - expected) * F.log(actual / expected)

    histograms_df = (
        count_by_bin(df, *group_cols)
        .groupBy(*group_cols, "column_no")
        .agg(
            F.expr("sum(count) AS n"),
            F.expr("map_from_entries(collect_list(struct(bin, count))) AS counts"),
        )
    )
    return histograms_df.select(
        *group_cols,
        F.get(array_literal(features.columns, "array<string>"), "column_no").alias(
            "feature"
        ),
        "n",
        F.expr("coalesce(counts[0], 0) AS n_gaps"),
        F.aggregate(
            F.transform(expected_proportions, compute_psi_term),
            F.lit(0.0),
            lambda acc, x: acc + x,
        ).alias("psi"),
    )


def hash_record(columns: Sequence[str]) -> Column:
    """Return a SHA-256 hash that matches only for rows that are equal in all `columns`, including nulls."""
    return F.unhex(F.sha2(F.to_json(F.struct(*map(quoted, columns))), 256))


def count_leaked_rows(
    split_df: DataFrame, record_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Count each group's test rows from `split_train_test`, and those whose `record_col` value is also in training.

    Identical records must belong to the same group.
    """
    records_df = split_df.groupBy(*group_cols, record_col).agg(
        F.expr("count_if(split_name = 'test') AS n"),
        F.expr("bool_or(split_name = 'train') AS is_trained_on"),
    )
    counts_df = records_df.groupBy(*group_cols).agg(
        F.expr("sum(n) AS n_test"), F.expr("sum(IF(is_trained_on, n, 0)) AS n_leaked")
    )
    return counts_df.selectExpr("*", "try_divide(n_leaked, n_test) AS leaked_share")
