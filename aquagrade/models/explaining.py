"""Row-level explanations: each feature's contribution to a prediction."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquagrade.functions.classes import per_class, class_probability
from aquagrade.functions.literals import array_literal, quoted
from aquagrade.models.base import Model, shared_vocabulary
from aquagrade.models.linear import LinearModel, feature_means
from aquagrade.models.nodes import ROOT
from aquagrade.models.shapley import SHAP_SUMMARY_SIZE, shapley_values
from aquagrade.models.tree import TreeModel
from aquagrade.operators.encoding import (
    LOCATOR_FIELDS,
    Feature,
    Vocabulary,
    get_feature_value,
)
from aquagrade.water import CLASSES


def _with_feature_value(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "feature_value",
        get_feature_value(*map(F.col, ("_values", "_column", "_code", "_fill"))),
    )


def _explode_entries(df: DataFrame, entries: list[dict], fields: str) -> DataFrame:
    """Repeat each row for every entry in a small list of model metadata, adding the entry's fields as columns."""
    return df.select("*", F.inline(array_literal(entries, f"array<struct<{fields}>>")))


def explain_trees(
    df: DataFrame, trees: Mapping[str, TreeModel], key_columns: Sequence[str]
) -> DataFrame:
    """Return the Shapley values `shap_<class>` per tree, row and split feature."""
    vocabulary = shared_vocabulary(list(trees.values()))
    games = [tree.game(vocabulary, CLASSES) for tree in trees.values()]
    model_features = [
        (name, feature.name)
        for name, tree in trees.items()
        for feature in tree.used_features
    ]
    entries = [
        {"model_name": m, "feature": f, "_at": i * len(CLASSES)}
        for i, (m, f) in enumerate(model_features)
    ]
    shap_df = df.select(
        *key_columns, shapley_values(vocabulary.coded_array(df), games).alias("_shap")
    )
    return _explode_entries(
        shap_df, entries, "model_name: string, feature: string, _at: int"
    ).selectExpr(
        "model_name",
        *map(quoted, key_columns),
        "feature",
        *per_class("_shap[_at + {k}] AS shap_{k}"),
    )


def summarise_explanations(
    df: DataFrame, trees: Mapping[str, TreeModel], key_columns: Sequence[str]
) -> DataFrame:
    """Decompose the explained class's probability into its base value and summed attributions, per tree and row.

    `top_feature` has the largest absolute attribution, with ties broken by feature name.
    """
    models = list(trees.values())
    vocabulary = shared_vocabulary(models)
    games = [tree.game(vocabulary, [tree.explained_class]) for tree in models]
    entries = [
        {
            "_model_no": model_no,
            "model_name": name,
            "explained_class": tree.explained_class,
            "base_value": tree.nodes[ROOT].probabilities[tree.explained_class],
            "_names": [feature.name for feature in tree.used_features],
        }
        for model_no, (name, tree) in enumerate(trees.items())
    ]
    per_tree_df = _explode_entries(
        df.withColumn(
            "_digests", shapley_values(vocabulary.coded_array(df), games, digest=True)
        ),
        entries,
        "_model_no: int, model_name: string, explained_class: int, base_value: double, _names: array<string>",
    )
    top_index, top_shap, positive_sum, negative_sum = (
        f"_digests[_model_no * {SHAP_SUMMARY_SIZE} + {i}]"
        for i in range(SHAP_SUMMARY_SIZE)
    )
    return TreeModel.predict_each(per_tree_df, models, "_model_no").selectExpr(
        "model_name",
        *map(quoted, key_columns),
        "explained_class",
        "base_value",
        f"{class_probability('explained_class')} AS proba",
        f"get(_names, int({top_index})) AS top_feature",
        f"{top_shap} AS top_shap",
        f"{positive_sum} AS positive_sum",
        f"{negative_sum} AS negative_sum",
    )


def attribution_points(
    df: DataFrame,
    model: Model,
    label: int,
    ranked_features: Sequence[Feature],
    key_columns: Sequence[str],
) -> DataFrame:
    """Return SHAP summary plot data: the imputed feature value and its `shap`, per row and ranked feature."""
    vocabulary = Vocabulary(ranked_features)
    indices = {feature: i for i, feature in enumerate(model.used_features)}
    entries = [
        {
            "feature": f.name,
            "importance_rank": rank,
            "_at": indices.get(f),
            **vocabulary.locator(f, model.fills[f]),
        }
        for rank, f in enumerate(ranked_features, start=1)
    ]
    shap_df = df.select(
        *key_columns,
        vocabulary.coded_array(df).alias("_values"),
        model.attributions(df, label).alias("_shap"),
    )
    fields = f"feature: string, importance_rank: int, _at: int, {LOCATOR_FIELDS}"
    return _with_feature_value(_explode_entries(shap_df, entries, fields)).selectExpr(
        *map(quoted, key_columns),
        "feature",
        "importance_rank",
        "feature_value",
        "coalesce(get(_shap, _at), 0D) AS shap",
    )


def explain_linear_models(
    df: DataFrame,
    models: Mapping[str, LinearModel],
    background_df: DataFrame,
    key_columns: Sequence[str],
) -> DataFrame:
    """Return each class's attribution, coefficient * (value - background mean), per model, row and feature."""
    vocabulary = shared_vocabulary(list(models.values()))
    entries = [
        {
            "model_name": name,
            "feature": feature.name,
            "background_mean": mean,
            "_coefficients": model.coefficients[feature],
            **vocabulary.locator(feature, model.fills[feature]),
        }
        for (name, model), means in zip(
            models.items(), feature_means(background_df, list(models.values()))
        )
        for feature, mean in means.items()
    ]
    fields = "model_name: string, feature: string, background_mean: double, _coefficients: array<double>"
    encoded_df = df.select(*key_columns, vocabulary.coded_array(df).alias("_values"))
    return _with_feature_value(
        _explode_entries(encoded_df, entries, f"{fields}, {LOCATOR_FIELDS}")
    ).selectExpr(
        "model_name",
        *map(quoted, key_columns),
        "feature",
        "feature_value",
        "background_mean",
        *per_class(
            "_coefficients[{k}] * (feature_value - background_mean) AS shap_{k}"
        ),
    )
