"""Named CSV outputs, such as the predictions or the feature ranking of each model."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aquagrade.models.importance import Importance
from aquagrade.operators.metrics import with_prediction
from aquagrade.operators.sampling import HOLDOUT_FOLD
from aquagrade.runtime import create_small_dataframe
from aquagrade.sources.tables import CSV_OPTIONS
from aquagrade.sources.versions import VersionedFolder

OUTPUT_NAME_COLUMN = "output_name"

_PREDICTIONS_SCHEMA = (
    f"run_id bigint, variant_name string, row_no bigint, {OUTPUT_NAME_COLUMN} string,"
    " proba_0 double, proba_1 double, proba_2 double, y_true int, y_pred int, y_pred_confidence double"
)


def write_outputs(df: DataFrame, location: str) -> None:
    """Write CSV files with headers, partitioned by `output_name`, in one pass and without a shuffle.

    Only partitions present in `df` are replaced. All others are left unchanged.
    """
    with VersionedFolder(df.sparkSession, location).new_version() as path:
        df.write.partitionBy(OUTPUT_NAME_COLUMN).options(**CSV_OPTIONS).csv(path)


def read_outputs(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read the latest version of every output. `schema` must match the schema they were written with."""
    paths_by_version = defaultdict(list)
    for partition, version_path in (
        VersionedFolder(spark, location).latest_parts().items()
    ):
        paths_by_version[version_path].append(f"{version_path}/{partition}")
    dfs = [
        spark.read.options(**CSV_OPTIONS, basePath=version_path).csv(
            paths, schema, multiLine=True
        )
        for version_path, paths in paths_by_version.items()
    ]
    return (
        reduce(DataFrame.union, dfs).select(*schema.names)
        if dfs
        else create_small_dataframe(spark, [], schema)
    )


def write_holdout_predictions(prediction_log: DataFrame, location: str) -> None:
    """Write holdout predictions to one output per model and variant, e.g. `test_pred_proba_reduced_linear_model`."""
    variant_prefix = "IF(variant_name = 'reduced', 'reduced_', '')"
    output_name = f"concat('test_pred_proba_', {variant_prefix}, replace(lower(model_name), ' ', '_'))"
    holdout_df = with_prediction(
        prediction_log.filter(f"fold = {HOLDOUT_FOLD}")
    ).withColumn(OUTPUT_NAME_COLUMN, F.expr(output_name))
    write_outputs(
        holdout_df.select(*StructType.fromDDL(_PREDICTIONS_SCHEMA).names), location
    )


def read_holdout_predictions(spark: SparkSession, location: str) -> DataFrame:
    """Read the latest version of every output written by `write_holdout_predictions`."""
    # The CSV reader parses an empty variant name as null.
    return read_outputs(
        spark, location, StructType.fromDDL(_PREDICTIONS_SCHEMA)
    ).fillna({"variant_name": ""})


def build_rankings_table(
    spark: SparkSession, rankings: Mapping[str, Sequence[Importance]]
) -> DataFrame:
    """Build a single DataFrame from feature rankings keyed by model name."""
    return create_small_dataframe(
        spark,
        [
            (name, i.feature.name, i.mean_abs_shap, i.rank)
            for name, ranking in rankings.items()
            for i in ranking
        ],
        "model_name string, feature string, mean_abs_shap double, importance_rank int",
    )


def write_rankings(
    spark: SparkSession, rankings: Mapping[str, Sequence[Importance]], location: str
) -> DataFrame:
    """Write a new version with one CSV file per model, most important feature first, and read that version back."""
    rankings_df = build_rankings_table(spark, rankings).withColumn(
        OUTPUT_NAME_COLUMN, F.col("model_name")
    )
    write_outputs(
        rankings_df.repartition(OUTPUT_NAME_COLUMN).sortWithinPartitions(
            OUTPUT_NAME_COLUMN, "importance_rank"
        ),
        location,
    )
    version_path = VersionedFolder(spark, location).latest()
    return (
        spark.read.options(**CSV_OPTIONS)
        .csv(version_path, rankings_df.schema, multiLine=True)
        .drop(OUTPUT_NAME_COLUMN)
    )
