"""Fit models on the full dataset, with no holdout set."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from aquagrade.functions.literals import quoted
from aquagrade.models.base import Learner, Model
from aquagrade.models.training import training_data
from aquagrade.operators.encoding import Feature, fit_vocabulary
from aquagrade.runtime import persisted
from aquagrade.water import CATEGORIES


def fit_model(
    samples_df: DataFrame, learner: Learner, features: Collection[Feature] | None = None
) -> Model:
    """Fit the vocabulary, medians, class weights and a model on labelled samples, using all features by default."""
    with persisted(samples_df) as cached_df, training_data(cached_df) as data:
        [full_set] = data.sets
        return learner.fit(
            data, [full_set if features is None else full_set.restricted_to(features)]
        )[0]


def fit_per_group(
    samples_df: DataFrame, group_column: str, learner: Learner
) -> dict[str, Model]:
    """Fit a separate model for each category of `group_column`, using only that category's samples.

    Each group's rows stay distributed across the cluster, so no group has to fit on a single machine.
    """
    with persisted(
        samples_df.filter(f"{quoted(group_column)} IS NOT NULL")
    ) as cached_df:
        group_vocabulary = fit_vocabulary(
            cached_df, measurements=(), categories=[group_column]
        )
        if not group_vocabulary.features:
            return {}
        encoded_df = cached_df.withColumn(
            group_column, group_vocabulary.code_of(group_column)
        )
        parts_per_set = [[code] for code in group_vocabulary.codes.values()]
        categorical_columns = [name for name in CATEGORIES if name != group_column]
        with training_data(
            encoded_df,
            quoted(group_column),
            parts_per_set,
            categories=categorical_columns,
        ) as data:
            return dict(
                zip(
                    group_vocabulary.categories[group_column],
                    learner.fit(data, data.sets),
                )
            )
