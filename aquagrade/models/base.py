"""Common classifier interfaces that let jobs work with any model type."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar, Protocol

from pyspark.sql import Column, DataFrame

from aquagrade.models.training import TrainingData, TrainingSet
from aquagrade.operators.encoding import Feature, Vocabulary
from aquagrade.water import DRINKABLE, TREATABLE


@dataclass(frozen=True)
class Model(ABC):
    """A fitted classifier with its own feature layout.

    `fills` maps each feature, in order, to the value imputed when it is missing. A model scores
    cleaned, unencoded rows (see `cleaning.model_inputs`) without access to the training data.
    """

    fills: Mapping[Feature, float]

    is_explainable: ClassVar[bool] = True

    @property
    def features(self) -> tuple[Feature, ...]:
        return tuple(self.fills)

    @property
    def explained_class(self) -> int:
        """The target class for explanations: drinkable if it was seen in training, otherwise treatable."""
        return DRINKABLE if self.knows(DRINKABLE) else TREATABLE

    @property
    @abstractmethod
    def used_features(self) -> tuple[Feature, ...]:
        """The features that can affect a prediction."""

    @abstractmethod
    def knows(self, label: int) -> bool:
        """Return whether this class was present in the training data."""

    @classmethod
    @abstractmethod
    def predict_each(
        cls, df: DataFrame, models: Sequence["Model"], model_index_expr: str
    ) -> DataFrame:
        """Add predictions, selecting each row's model by the index from the SQL expression `model_index_expr`."""

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the class probabilities, `y_pred` and `y_pred_confidence`."""
        return self.predict_each(df, [self], "0")

    @abstractmethod
    def attributions(self, df: DataFrame, label: int) -> Column:
        """Return an array column of Shapley values for class `label`, one per feature in `used_features`."""

    @classmethod
    def distinct_cases(
        cls, df: DataFrame, models: Sequence["Model"], group_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Return rows that each represent `n_rows` input rows with equal `group_cols` and attributions in every model."""
        return df.selectExpr("*", "1L AS n_rows")


class Learner(Protocol):
    """An estimator that holds hyperparameters and fits models."""

    def fit(
        self,
        data: TrainingData,
        training_sets: Sequence[TrainingSet],
        previous_models: Sequence[Model] = (),
    ) -> list[Model]:
        """Fit one model per training set.

        To avoid recomputation, `previous_models` may contain this learner's models for the same rows with more features.
        """


def shared_vocabulary(models: Sequence[Model]) -> Vocabulary:
    """Build a single input encoding that covers the features used by all the models."""
    return Vocabulary(feature for model in models for feature in model.used_features)
