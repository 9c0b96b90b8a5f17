"""Backtesting of yearly retraining, to measure how quickly model performance degrades."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquagrade.functions.classes import PROBABILITY_COLUMNS, confidence
from aquagrade.functions.literals import array_literal, double
from aquagrade.functions.numeric import ZERO_TOLERANCE, utc_date
from aquagrade.models.base import Learner
from aquagrade.models.growing import TreeLearner
from aquagrade.models.training import (
    TrainingData,
    count_categories_by_part,
    training_data,
)
from aquagrade.operators.encoding import Feature
from aquagrade.operators.labelling import labelled_inputs
from aquagrade.operators.metrics import METRICS, scores
from aquagrade.runtime import checkpoint_dataframe, persisted, create_small_dataframe
from aquagrade.water import CATEGORIES, LABEL

MAX_YEARS = 1_000

_SCHEMA = (
    "train_through int, test_month date, n_train bigint, n_test bigint, n_unseen bigint, "
    + ", ".join(f"{metric} double" for metric in METRICS)
)


def backtest_retraining(
    samples_df: DataFrame,
    learner: Learner = TreeLearner(),
    arrival_column: str = "received_at",
) -> DataFrame:
    """For each UTC year except the last, train on raw samples received by year end and evaluate on each later month.

    The vocabulary, medians, weights and model are refitted for each year, in shared passes over the data. `n_unseen`
    counts a month's samples with a category unseen in training. The result is empty if there is only one year.
    """
    spark = samples_df.sparkSession
    dated_df = labelled_inputs(samples_df, [arrival_column]).withColumn(
        "test_month", F.expr(f"trunc({utc_date(arrival_column)}, 'month')")
    )
    with persisted(dated_df.drop(arrival_column)) as df:
        counts_by_year = count_categories_by_part(df, "year(test_month)")
        years = sorted(counts_by_year.keys() - {None})
        if len(years) > MAX_YEARS:
            raise ValueError(f"Found more than {MAX_YEARS:,} years")
        if len(years) < 2:
            return create_small_dataframe(spark, [], _SCHEMA)
        year_index = (
            F.array_position(
                array_literal(years, "array<int>"), F.year("test_month")
            ).cast("int")
            - 1
        )
        df = df.withColumn("year_no", year_index)
        train_windows = [range(n_years) for n_years in range(1, len(years))]
        train_counts = {i: counts_by_year[year] for i, year in enumerate(years[:-1])}
        with training_data(
            df.filter(F.col("year_no") < len(train_windows)),
            "year_no",
            train_windows,
            counted=train_counts,
        ) as data:
            models = learner.fit(data, data.sets)

        test_df = df.filter("year_no > 0").selectExpr(
            "*", "explode(sequence(0, year_no - 1)) AS model_no"
        )
        test_df = test_df.withColumnRenamed(LABEL, "y_true")
        predictions_df = _resolve_near_ties(
            models[0].predict_each(test_df, models, "model_no")
        )
        n_unseen = F.count_if(
            F.col("model_no") < _first_model_covering_categories(data, CATEGORIES)
        )
        metrics_df = scores(
            predictions_df, ["model_no", "test_month"], also={"n_unseen": n_unseen}
        )
        return checkpoint_dataframe(
            metrics_df.select(
                F.get(array_literal(years, "array<int>"), "model_no").alias(
                    "train_through"
                ),
                "test_month",
                F.get(
                    array_literal(
                        [train_set.n_rows for train_set in data.sets], "array<bigint>"
                    ),
                    "model_no",
                ).alias("n_train"),
                F.col("n").alias("n_test"),
                "n_unseen",
                *METRICS,
            )
        )


def _first_model_covering_categories(
    data: TrainingData, categories: Sequence[str]
) -> Column:
    """Return the index of the first model trained on all of a row's categories. Later models cover them too."""
    first_model = {
        feature: i
        for i, train_set in reversed(list(enumerate(data.sets)))
        for feature in train_set.features
    }
    model_indices = [F.lit(0)]
    for column in set(categories) & set(data.rows.columns):
        model_by_code = [
            len(data.sets),
            *(
                first_model[Feature(column, c)]
                for c in data.vocabulary.categories.get(column, [])
            ),
        ]
        model_indices.append(
            F.get(
                array_literal(model_by_code, "array<int>"),
                data.vocabulary.code_of(column).cast("int"),
            )
        )
    return F.array_max(F.array(*model_indices))


def _resolve_near_ties(predictions_df: DataFrame) -> DataFrame:
    """Round near-maximum probabilities up to the maximum so floating-point error in class weights cannot break ties."""
    max_prob = confidence()
    return predictions_df.withColumns(
        {
            name: F.expr(
                f"IF({name} >= {max_prob} - {double(ZERO_TOLERANCE)}, {max_prob}, {name})"
            )
            for name in PROBABILITY_COLUMNS
        }
    )
