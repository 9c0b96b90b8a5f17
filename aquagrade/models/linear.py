"""Multinomial logistic regression on the same features as the trees, fitted by MLlib."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquagrade.functions.classes import per_class
from aquagrade.functions.literals import array_literal, quoted
from aquagrade.functions.numeric import total
from aquagrade.models.base import Model, shared_vocabulary
from aquagrade.models.spark_ml import instances
from aquagrade.models.training import TrainingData, TrainingSet
from aquagrade.operators.encoding import (
    LOCATOR_FIELDS,
    Feature,
    Vocabulary,
    get_feature_value,
)
from aquagrade.operators.metrics import with_prediction
from aquagrade.runtime import run_concurrently
from aquagrade.water import CLASSES

# Intercept for a class absent from the training data. It is finite but gives a probability of exactly 0.
ABSENT_CLASS_SCORE = -1e300

_NO_EFFECT = (0.0,) * len(CLASSES)


@dataclass(frozen=True)
class LinearModel(Model):
    """A model that scores each class as its intercept plus the dot product of coefficients and feature values."""

    coefficients: Mapping[Feature, tuple[float, ...]]
    intercepts: tuple[float, ...]

    @property
    def used_features(self) -> tuple[Feature, ...]:
        return self.features

    def knows(self, label: int) -> bool:
        return self.intercepts[label] != ABSENT_CLASS_SCORE

    def attributions(self, df: DataFrame, label: int) -> Column:
        """Return feature attributions in logit units, using the feature means of `df` as the background."""
        [means] = feature_means(df, [self])
        vocabulary = shared_vocabulary([self])
        entries = [
            vocabulary.locator(feature, fill)
            | {"mean": means[feature], "slope": self.coefficients[feature][label]}
            for feature, fill in self.fills.items()
        ]
        terms = array_literal(
            entries, f"array<struct<{LOCATOR_FIELDS}, mean: double, slope: double>>"
        )

        def compute_attribution(term: Column, encoded_values: Column) -> Column:
            value = get_feature_value(
                encoded_values, term["_column"], term["_code"], term["_fill"]
            )
            return (value - term["mean"]) * term["slope"]

        return F.zip_with(
            terms,
            F.array_repeat(vocabulary.coded_array(df), len(entries)),
            compute_attribution,
        )

    def _lookup(self, vocabulary: Vocabulary) -> dict:
        """Build a lookup of the intercepts and each encoded column's fill value and coefficients.

        A categorical column has one set of coefficients per code; a numeric column has a single set.
        """
        column_coefficients = []
        for column in vocabulary.columns:
            features = [
                Feature(column, category)
                for category in [None, *vocabulary.categories.get(column, [])]
            ]
            column_coefficients.append(
                [self.coefficients.get(feature, _NO_EFFECT) for feature in features]
            )
        fill_values = [
            self.fills.get(Feature(column), 0.0) for column in vocabulary.columns
        ]
        return {
            "intercepts": self.intercepts,
            "fills": fill_values,
            "effects": column_coefficients,
        }

    @classmethod
    def predict_each(
        cls, df: DataFrame, models: Sequence["LinearModel"], model_no: str
    ) -> DataFrame:
        """Score each row with the model selected by `model_no`.

        Categorical coefficients are looked up by code, which avoids materializing one-hot columns.
        """
        vocabulary = shared_vocabulary(models)
        lookups = array_literal(
            [model._lookup(vocabulary) for model in models],
            "array<struct<intercepts: array<double>, fills: array<double>, effects: array<array<array<double>>>>>",
        )
        terms = ["get(_model.intercepts, {k})"]
        for i, column in enumerate(vocabulary.columns):
            value = f"coalesce(get(_values, {i}), get(_model.fills, {i}))"
            code, factor = (
                (f"int({value})", "1D")
                if column in vocabulary.categories
                else ("0", value)
            )
            terms.append(
                f"get(get(get(_model.effects, {i}), {code}), {{k}}) * {factor}"
            )
        max_score = f"greatest({', '.join(per_class('_score_{k}'))})"
        probabilities_df = (
            df.withColumns(
                {
                    "_values": vocabulary.coded_array(df),
                    "_model": F.get(lookups, F.expr(model_no)),
                }
            )
            .selectExpr("*", *per_class(total(terms) + " AS _score_{k}"))
            .selectExpr(
                "*", *per_class(f"exp(_score_{{k}} - {max_score}) AS _odds_{{k}}")
            )
            .selectExpr(
                *map(quoted, df.columns),
                *per_class(
                    f"_odds_{{k}} / {total(per_class('_odds_{k}'))} AS proba_{{k}}"
                ),
            )
        )
        return with_prediction(probabilities_df)


def feature_means(
    df: DataFrame, models: Sequence[Model]
) -> list[dict[Feature, float | None]]:
    """Compute every model's feature means in one pass, imputing nulls with that model's fill values."""
    feature_fills = list(
        dict.fromkeys(pair for model in models for pair in model.fills.items())
    )
    if not feature_fills:
        return [{} for _ in models]
    vocabulary = Vocabulary(feature for feature, _ in feature_fills)
    mean_exprs = [
        f"avg({vocabulary.value_of(feature, fill)})" for feature, fill in feature_fills
    ]
    means = dict(
        zip(
            feature_fills,
            df.withColumns(vocabulary.coded(df)).selectExpr(*mean_exprs).first(),
        )
    )
    return [
        {feature: means[feature, fill] for feature, fill in model.fills.items()}
        for model in models
    ]


@dataclass(frozen=True)
class LinearLearner:
    """Class-balanced logistic regression learner. A small L2 penalty keeps rare indicators' coefficients finite."""

    penalty: float = 1e-4
    max_iterations: int = 100
    convergence: float = 5e-3

    def fit(
        self,
        data: TrainingData,
        training_sets: Sequence[TrainingSet],
        previous_models: Sequence[Model] = (),
    ) -> list[LinearModel]:
        """Fit one model per training set. Fits run concurrently, as each leaves the cluster idle between iterations."""
        return run_concurrently(
            data.rows.sparkSession,
            [partial(self._fit_one, data, s) for s in training_sets],
        )

    def _fit_one(self, data: TrainingData, training_set: TrainingSet) -> LinearModel:
        present_classes = training_set.classes
        coefficients = {feature: list(_NO_EFFECT) for feature in training_set.features}
        intercepts = [
            0.0 if label in present_classes else ABSENT_CLASS_SCORE for label in CLASSES
        ]
        if len(present_classes) > 1 and training_set.features:
            lr_model = LogisticRegression(
                family="multinomial",
                weightCol="weight",
                regParam=self.penalty,
                maxIter=self.max_iterations,
                tol=self.convergence,
            ).fit(instances(data.rows, training_set, training_set.class_weights))
            coef_matrix = lr_model.coefficientMatrix.toArray()
            intercept_vector = lr_model.interceptVector.toArray()
            for label, class_coefs, intercept in zip(
                present_classes, coef_matrix.tolist(), intercept_vector.tolist()
            ):
                intercepts[label] = intercept
                for feature, coef in zip(training_set.features, class_coefs):
                    coefficients[feature][label] = coef
        return LinearModel(
            training_set.fills,
            {f: tuple(c) for f, c in coefficients.items()},
            tuple(intercepts),
        )
