"""Persist models as Parquet tables: one row per named model, with its features, imputation values and parameters."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquagrade.models.linear import LinearModel
from aquagrade.models.nodes import Node
from aquagrade.models.tree import TreeModel
from aquagrade.operators.encoding import Feature
from aquagrade.runtime import collect_bounded, create_small_dataframe
from aquagrade.sources.versions import VersionedFolder

MAX_MODELS = 1_000

TREE_SCHEMA = (
    "model_name string, features array<struct<name: string, fill: double>>,"
    " nodes array<struct<node: int, feature: string, threshold: double, weights: array<double>>>"
)
LINEAR_SCHEMA = (
    "model_name string, features array<struct<name: string, fill: double, coefs: array<double>>>,"
    " intercepts array<double>"
)


def from_record(record: dict) -> TreeModel | LinearModel:
    """Deserialize a model from plain lists and dicts that follow its table schema."""
    entries_by_feature = {
        Feature.named(entry["name"]): entry for entry in record["features"]
    }
    fill_values = {
        feature: entry["fill"] for feature, entry in entries_by_feature.items()
    }
    if "intercepts" in record:
        coefficients = {
            feature: tuple(entry["coefs"])
            for feature, entry in entries_by_feature.items()
        }
        return LinearModel(fill_values, coefficients, tuple(record["intercepts"]))
    nodes = {
        n["node"]: Node(
            tuple(n["weights"]),
            n["feature"] and Feature.named(n["feature"]),
            n["threshold"],
        )
        for n in record["nodes"]
    }
    return TreeModel(fill_values, dict(sorted(nodes.items())))


def to_record(model: TreeModel | LinearModel) -> dict:
    """Serialize a model to the format that `from_record` reads."""
    if isinstance(model, LinearModel):
        features = [
            {"name": f.name, "fill": fill, "coefs": model.coefficients[f]}
            for f, fill in model.fills.items()
        ]
        return {"features": features, "intercepts": model.intercepts}
    nodes = [
        {
            "node": node_id,
            "feature": n.feature and n.feature.name,
            "threshold": n.threshold,
            "weights": n.weights,
        }
        for node_id, n in model.nodes.items()
    ]
    return {
        "features": [{"name": f.name, "fill": fill} for f, fill in model.fills.items()],
        "nodes": nodes,
    }


def models_from_table(table: DataFrame) -> dict[str, TreeModel | LinearModel]:
    """Collect and deserialize the tree or linear models in a table, sorted by name."""
    rows = sorted(
        collect_bounded(table, MAX_MODELS, "saved models"),
        key=lambda row: row.model_name,
    )
    return {row.model_name: from_record(row.asDict(recursive=True)) for row in rows}


def save_models(
    spark: SparkSession,
    models: Mapping[str, TreeModel | LinearModel],
    location: str,
    settings: Mapping[str, object] | None = None,
) -> None:
    """Save models of a single type, replacing any at `location`. `settings` are written as extra columns."""
    model_types = {type(model) for model in models.values()}
    if len(model_types) != 1:
        raise ValueError("Expected one or more models of the same kind")
    schema = TREE_SCHEMA if model_types == {TreeModel} else LINEAR_SCHEMA
    with VersionedFolder(spark, location).new_version() as path:
        rows = [(name, *to_record(model).values()) for name, model in models.items()]
        setting_columns = {
            name: F.lit(value) for name, value in (settings or {}).items()
        }
        create_small_dataframe(spark, rows, schema).withColumns(
            setting_columns
        ).write.parquet(path)


def load_models(
    spark: SparkSession, location: str
) -> dict[str, TreeModel | LinearModel]:
    """Load the models most recently written by `save_models`."""
    return models_from_table(
        spark.read.parquet(VersionedFolder(spark, location).latest())
    )
