"""Persistable Spark ML stages for encoding, feature selection and imputation.

The stages share one array<double> column. Its ordered feature names are stored in the column metadata, which survives
a Parquet round trip. Unlike one column per feature, this supports names that differ only in case. `MedianImputer`
also adds the vector column that Spark ML classifiers expect.
"""

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquagrade.functions.literals import double
from aquagrade.operators.encoding import (
    Feature,
    Vocabulary,
    align_to_vocabulary,
    fit_vocabulary,
)
from aquagrade.operators.imputation import compute_exact_medians
from aquagrade.water import CATEGORIES, MEASUREMENTS

VALUES, VECTOR = "feature_values", "features"


def get_encoded_features(dataset: DataFrame) -> list[Feature]:
    """Read the features from the `VALUES` column metadata, in array order."""
    metadata = dataset.schema[VALUES].metadata if VALUES in dataset.columns else {}
    if "feature_names" not in metadata:
        raise ValueError(
            f"The input has no column {VALUES} with feature names; apply a FeatureEncoder first"
        )
    return [
        Feature.named(name, metadata["categorical_columns"])
        for name in metadata["feature_names"]
    ]


def _with_feature_values(
    dataset: DataFrame, features: Sequence[Feature], values: Column
) -> DataFrame:
    meta = {
        "feature_names": [f.name for f in features],
        "categorical_columns": list(Vocabulary(features).categories),
    }
    return dataset.withColumn(VALUES, values).withMetadata(VALUES, meta)


def _select_and_fill_features(
    dataset: DataFrame, fill_values: dict[str, float | None]
) -> DataFrame:
    """Restrict `VALUES` to the features in `fill_values`, in that order, imputing nulls where a fill value is given."""
    features_by_name = {
        feature.name: (index, feature)
        for index, feature in enumerate(get_encoded_features(dataset))
    }
    if missing_names := [name for name in fill_values if name not in features_by_name]:
        raise ValueError(f"The input lacks fitted features: {', '.join(missing_names)}")
    value_exprs = [
        f"coalesce(get({VALUES}, {features_by_name[name][0]}), {'NULL' if fill_value is None else double(fill_value)})"
        for name, fill_value in fill_values.items()
    ]
    values = F.expr(f"CAST(array({', '.join(value_exprs)}) AS array<double>)")
    return _with_feature_values(
        dataset, [features_by_name[name][1] for name in fill_values], values
    )


class _KeywordParamsStage:
    """Mixin that sets a stage's params from constructor keyword arguments."""

    def __init__(self, **kwargs):
        super().__init__()
        self._set(**kwargs)

    def _setting(self, name: str, default=None):
        return self.getOrDefault(name) if self.isDefined(name) else default


class _ParamsPersistable(DefaultParamsReadable, DefaultParamsWritable):
    """Persistence mixin for stages whose fitted state is stored entirely in params."""


class _HasFeatureNames(_KeywordParamsStage):
    featureNames = Param(
        Params._dummy(),
        "featureNames",
        "feature names, in order",
        TypeConverters.toListString,
    )


class _HasCategoricalCols(_KeywordParamsStage):
    categoricalCols = Param(
        Params._dummy(),
        "categoricalCols",
        "columns to encode",
        TypeConverters.toListString,
    )


class FeatureEncoderModel(
    _HasFeatureNames, _HasCategoricalCols, Model, _ParamsPersistable
):
    """Replaces the feature columns with `VALUES`.

    Missing or unseen categories set no indicator. Missing measurements stay null.
    """

    def _transform(self, dataset: DataFrame) -> DataFrame:
        categorical_cols = self._setting("categoricalCols")
        vocabulary = Vocabulary(
            Feature.named(name, categorical_cols)
            for name in self._setting("featureNames")
        )
        passthrough_cols = [
            name
            for name in dataset.columns
            if name not in (*vocabulary.columns, *categorical_cols)
        ]
        encoded_df = align_to_vocabulary(
            dataset, vocabulary, passthrough_cols, categorical_cols
        ).drop("n_unseen")
        return _with_feature_values(encoded_df, vocabulary.features, F.col(VALUES))


class FeatureEncoder(_HasCategoricalCols, Estimator, _ParamsPersistable):
    """Fits a vocabulary on cleaned rows: the measurements, then a one-hot indicator per observed category."""

    numericCols = Param(
        Params._dummy(), "numericCols", "the measurements", TypeConverters.toListString
    )

    def _fit(self, dataset: DataFrame) -> FeatureEncoderModel:
        categories = self._setting("categoricalCols", list(CATEGORIES))
        features = fit_vocabulary(
            dataset, self._setting("numericCols", MEASUREMENTS), categories
        ).features
        return FeatureEncoderModel(
            featureNames=[feature.name for feature in features],
            categoricalCols=categories,
        )


class FeatureSelectorModel(_HasFeatureNames, Model, _ParamsPersistable):
    """Restricts `VALUES` to the selected features."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return _select_and_fill_features(
            dataset, dict.fromkeys(self._setting("featureNames"))
        )


class FeatureSelector(_HasFeatureNames, Estimator, _ParamsPersistable):
    """Selects the `featureNames` present in the encoded input, in the requested order. Keeps all features if unset."""

    def _fit(self, dataset: DataFrame) -> FeatureSelectorModel:
        available = dict.fromkeys(
            feature.name for feature in get_encoded_features(dataset)
        )
        requested = self._setting("featureNames")
        selected = (
            list(available)
            if requested is None
            else [name for name in requested if name in available]
        )
        return FeatureSelectorModel(featureNames=selected)


class MedianImputerModel(_HasFeatureNames, Model, _ParamsPersistable):
    """Imputes nulls in `VALUES` and adds the result as the ML vector column `VECTOR`."""

    fills = Param(
        Params._dummy(),
        "fills",
        "what stands in for each feature's gaps",
        TypeConverters.toListFloat,
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        imputed = _select_and_fill_features(
            dataset, dict(zip(self._setting("featureNames"), self._setting("fills")))
        )
        return imputed.withColumn(VECTOR, array_to_vector(VALUES))


class MedianImputer(_KeywordParamsStage, Estimator, _ParamsPersistable):
    """Computes the exact median of each measurement. All-null measurements are dropped; indicators are never null."""

    def _fit(self, dataset: DataFrame) -> MedianImputerModel:
        features = get_encoded_features(dataset)
        numeric_cols = [
            F.get(VALUES, index).alias(f.name)
            for index, f in enumerate(features)
            if not f.is_indicator
        ]
        numeric_df = dataset.select(*numeric_cols)
        medians = (
            compute_exact_medians(numeric_df, numeric_df.columns)
            if numeric_cols
            else {}
        )
        fill_values = {
            f.name: medians.get(f.name, 0.0)
            for f in features
            if f.is_indicator or f.name in medians
        }
        return MedianImputerModel(
            featureNames=list(fill_values), fills=list(fill_values.values())
        )
