"""Cleaning and the decision tree as Spark ML stages, for use in a `Pipeline` or a `CrossValidator`."""

import json

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquagrade.models.fitting import fit_model
from aquagrade.models.growing import TreeLearner
from aquagrade.models.tree import TreeModel
from aquagrade.operators.cleaning import model_inputs, get_existing_columns
from aquagrade.operators.encoding import Feature
from aquagrade.operators.labelling import labelled_inputs
from aquagrade.sources.saved_models import from_record, to_record
from aquagrade.water import LABEL, LABEL_INPUTS, MEASUREMENTS, READING_KEY, SAMPLE_KEY

_LABORATORY_COLUMNS = [name for name in LABEL_INPUTS if name not in MEASUREMENTS]


class SampleCleaner(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Converts raw records to model inputs.

    If any laboratory column is present, the records are also labelled, which requires all label input columns.
    """

    keepCols = Param(
        Params._dummy(),
        "keepCols",
        "columns passed through if present",
        TypeConverters.toListString,
    )

    def __init__(self, **kwargs):
        super().__init__()
        self._setDefault(keepCols=[*SAMPLE_KEY, *READING_KEY])
        self._set(**kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        clean = (
            labelled_inputs
            if get_existing_columns(dataset, _LABORATORY_COLUMNS)
            else model_inputs
        )
        return clean(
            dataset, get_existing_columns(dataset, self.getOrDefault(self.keepCols))
        )


class QualityTreeModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds class probabilities, and the predicted class as the double `prediction` column that evaluators expect."""

    treeJson = Param(
        Params._dummy(),
        "treeJson",
        "features, fills and nodes",
        TypeConverters.toString,
    )

    @property
    def tree(self) -> TreeModel:
        return from_record(json.loads(self.getOrDefault(self.treeJson)))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.tree.predict(dataset).withColumn(
            "prediction", F.col("y_pred").cast("double")
        )


class QualityTree(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Fits the vocabulary, imputation medians, class weights and decision tree on the output of `SampleCleaner`."""

    maxDepth = Param(
        Params._dummy(), "maxDepth", "the greatest depth", TypeConverters.toInt
    )
    minLeaf = Param(
        Params._dummy(), "minLeaf", "the fewest rows in a leaf", TypeConverters.toInt
    )
    tolerance = Param(
        Params._dummy(),
        "tolerance",
        "gain that a split may forgo",
        TypeConverters.toFloat,
    )
    minSplit = Param(
        Params._dummy(),
        "minSplit",
        "the fewest rows in a node that is split",
        TypeConverters.toInt,
    )
    weighting = Param(
        Params._dummy(), "weighting", "balanced or none", TypeConverters.toString
    )
    featureNames = Param(
        Params._dummy(),
        "featureNames",
        "if set, the only features",
        TypeConverters.toListString,
    )

    def __init__(self, **kwargs):
        super().__init__()
        self._setDefault(
            maxDepth=TreeLearner.max_depth,
            minLeaf=TreeLearner.min_leaf,
            tolerance=TreeLearner.tolerance,
        )
        self._setDefault(
            minSplit=TreeLearner.min_split, weighting=TreeLearner.weighting
        )
        self._set(**kwargs)

    def _fit(self, dataset: DataFrame) -> QualityTreeModel:
        if LABEL not in dataset.columns:
            raise ValueError(
                f"Cannot learn from unlabelled records; they need {', '.join(_LABORATORY_COLUMNS)}"
            )
        tree_params = (
            self.maxDepth,
            self.minLeaf,
            self.tolerance,
            self.minSplit,
            self.weighting,
        )
        learner = TreeLearner(*map(self.getOrDefault, tree_params))
        feature_names = (
            self.getOrDefault(self.featureNames)
            if self.isSet(self.featureNames)
            else None
        )
        tree = fit_model(
            dataset,
            learner,
            features=feature_names and [Feature.named(name) for name in feature_names],
        )
        model = QualityTreeModel()
        model.set(model.treeJson, json.dumps(to_record(tree)))
        return model
