import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression

from aquagrade.feature_stages import (
    VALUES,
    FeatureEncoder,
    FeatureSelector,
    MedianImputer,
    get_encoded_features,
)
from aquagrade.queries import features
from aquagrade.queries.inputs import read_labelled_samples, readings, load_saved_trees
from aquagrade.sources.tables import materialize_parquet
from aquagrade.sources.versions import VersionedFolder
from aquagrade.water import LABEL
from tests import brute_force
from tests.building import make_labelled_df
from tests.comparing import assert_same_rows

TRAINING_ROWS = [
    {"do_min": 1.0, "water_body": "a"},
    {"do_min": 2.0},
    {"do_min": 9.0, "water_body": "A", LABEL: 1},
    {},
]


def test_each_stage_supports_standalone_fit_save_load_and_transform(spark, tmp_path):
    train_df, test_df = make_labelled_df(spark, TRAINING_ROWS), make_labelled_df(
        spark, [{"water_body": "A"}, {"water_body": "b"}]
    )
    requested = ["water_body_a", "ph_min", "unknown", "do_min", "water_body_A"]
    for stage in (
        FeatureEncoder(),
        FeatureSelector(featureNames=requested),
        MedianImputer(),
    ):
        fitted = stage.fit(train_df)
        fitted.save(f"{tmp_path}/{stage.uid}")
        loaded = type(fitted).load(f"{tmp_path}/{stage.uid}")
        train_df, test_df = materialize_parquet(
            loaded.transform(train_df), f"{tmp_path}/{stage.uid}-rows"
        ), loaded.transform(test_df)
    assert [feature.name for feature in get_encoded_features(test_df)] == [
        "water_body_a",
        "do_min",
        "water_body_A",
    ]
    assert_same_rows(
        test_df.select("sample_id", VALUES),
        [(0, [0.0, 2.0, 1.0]), (1, [0.0, 2.0, 0.0])],
    )


def test_stages_work_in_pipeline_with_mllib_classifier(spark):
    df = make_labelled_df(spark, TRAINING_ROWS)
    stages = [
        FeatureEncoder(),
        FeatureSelector(),
        MedianImputer(),
        LogisticRegression(labelCol=LABEL, maxIter=5),
    ]
    assert all(
        row.prediction == row[LABEL]
        for row in Pipeline(stages=stages).fit(df).transform(df).collect()
    )


def test_unencoded_input_raises_error_naming_required_stage(spark):
    with pytest.raises(ValueError, match="FeatureEncoder"):
        MedianImputer().fit(make_labelled_df(spark, TRAINING_ROWS))


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_model_input_export_matches_brute_force(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    samples = read_labelled_samples(spark, data_dir).collect()
    model = load_saved_trees(spark, data_dir).get(features.REDUCED_TREE_NAME)
    fill_values = brute_force.compute_fill_values(samples)
    weights = brute_force.class_weights_by_row(samples).sum(axis=1).tolist()
    names = (
        [feature.name for feature in model.features if feature.name in fill_values]
        if model
        else list(fill_values)
    )

    def encode(row):
        return [brute_force.feature_value(row, name, fill_values) for name in names]

    expected = [
        ("sample", row.sample_id, encode(row), row[LABEL], weight)
        for row, weight in zip(samples, weights)
    ]
    expected += [
        ("reading", row.reading_id, encode(row), None, None)
        for row in readings(spark, data_dir).collect()
    ]
    assert_same_rows(
        features.model_input_export(spark, data_dir, str(tmp_path)), expected
    )
    saved_names_df = spark.read.parquet(
        f"{VersionedFolder(spark, str(tmp_path)).latest()}/feature_names"
    )
    assert_same_rows(saved_names_df, enumerate(names, start=1))
