"""Tests for the CLI and the Spark ML pipeline stages."""

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from aquagrade.cli import main
from aquagrade.functions.classes import PREDICTION_COLUMNS
from aquagrade.operators.metrics import scores
from aquagrade.queries.inputs import read_raw_samples
from aquagrade.sources.tables import read_table
from aquagrade.sources.versions import VersionedFolder
from aquagrade.stages import QualityTree, SampleCleaner
from aquagrade.water import LABEL
from tests.building import HEADER, make_df
from tests.comparing import assert_same_rows


@pytest.fixture
def csv_file(tmp_path):
    lines = [
        f"7,8,{tenths / 10},1,10,{'POND' if tenths % 3 else 'WELL'}"
        for tenths in range(20, 80)
    ]
    csv_path = tmp_path / "samples.csv"
    # The last line is a synthetic record with malformed quoting.
    csv_path.write_text("\n".join([HEADER, *lines, '7,"8']))
    return str(csv_path)


def test_check_clean_and_explore_run_as_separate_commands(
    spark, csv_file, tmp_path, capsys
):
    main(["check", csv_file, f"{tmp_path}/out"])
    assert "samples.csv" in capsys.readouterr().out
    main(["clean", csv_file, f"{tmp_path}/out"])
    assert "bad_quoting" in capsys.readouterr().out
    main(["explore", f"{tmp_path}/out"])
    class_counts_df = spark.read.parquet(
        f"{VersionedFolder(spark, f'{tmp_path}/out/explore').latest()}/figure_1"
    )
    assert_same_rows(
        class_counts_df.select("quality_label", "n"),
        [("A", 20), ("C", 20), ("Other", 20)],
    )


def test_check_reports_every_file_and_counts_multiline_records_once(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for i in range(70):
        (tmp_path / "in" / f"{i}.csv").write_text(
            f'{HEADER}\n7,8,7,1,10,"A\n7,8,7,1,10,B\nC"\n'
        )
    main(["check", f"{tmp_path}/in", f"{tmp_path}/out"])
    report = spark.read.parquet(
        VersionedFolder(spark, f"{tmp_path}/out/check").latest()
    )
    assert_same_rows(
        report.select("file_name", "n_complete", "n_bad_quoting"),
        [(f"{i}.csv", 1, 0) for i in range(70)],
    )


def test_cli_options_select_features_and_metrics(spark, csv_file, tmp_path, capsys):
    options = "--measurements bod_max do_min --categories water_body --metrics accuracy --weighting none"
    main(
        [
            "model",
            csv_file,
            str(tmp_path),
            "--folds",
            "2",
            "--max-depth",
            "2",
            "--no-prune",
            *options.split(),
        ]
    )
    stdout = capsys.readouterr().out
    assert "|accuracy" in stdout and "log_loss" not in stdout
    importance_path = f"{VersionedFolder(spark, f'{tmp_path}/model').latest()}/decision_tree/importance"
    ranked_features = [
        row.feature for row in spark.read.csv(importance_path, header=True).collect()
    ]
    assert ranked_features == [
        "do_min",
        "bod_max",
        "water_body_POND",
        "water_body_WELL",
    ]


def test_pipeline_error_lists_missing_laboratory_columns(spark, awkward_dir):
    samples = read_raw_samples(spark, awkward_dir)
    pipeline = Pipeline(stages=[SampleCleaner(), QualityTree()])
    with pytest.raises(ValueError, match="columns: bod_max$"):
        pipeline.fit(samples.drop("bod_max"))
    with pytest.raises(ValueError, match="bod_max, coliform_max"):
        pipeline.fit(samples.drop("bod_max", "coliform_max"))


def test_train_and_score_run_as_separate_commands(spark, csv_file, tmp_path):
    readings = [
        {"reading_id": 1, "do_min": "BDL"},
        {"reading_id": 2, "do_min": "7.5", "water_body": "SEA"},
    ]
    make_df(spark, readings, "field_readings").write.parquet(f"{tmp_path}/readings")
    main(["train", csv_file, f"{tmp_path}/out", "--max-depth", "2"])
    main(["score", f"{tmp_path}/readings", f"{tmp_path}/out"])
    scored_df = spark.read.parquet(
        VersionedFolder(spark, f"{tmp_path}/out/scored").latest()
    )
    assert_same_rows(scored_df.select("reading_id", "y_pred"), [(1, 0), (2, 2)])


def test_pipeline_model_round_trips_and_f1_matches_spark_evaluator(
    spark, awkward_dir, tmp_path
):
    samples = read_raw_samples(spark, awkward_dir)
    readings = read_table(spark, awkward_dir, "field_readings")
    tree = QualityTree(
        maxDepth=2, featureNames=["ph_max", "do_min", "water_body_UNKNOWN"]
    )
    fitted = Pipeline(stages=[SampleCleaner(), tree]).fit(samples)
    fitted.save(f"{tmp_path}/model")
    loaded = PipelineModel.load(f"{tmp_path}/model")

    assert [feature.name for feature in loaded.stages[1].tree.features] == [
        "do_min",
        "ph_max",
    ]
    columns = ["reading_id", *PREDICTION_COLUMNS]
    assert_same_rows(
        loaded.transform(readings).select(columns),
        fitted.transform(readings).select(columns),
    )
    predictions = loaded.transform(samples)
    metrics = scores(predictions.withColumnRenamed(LABEL, "y_true"), []).first()
    assert MulticlassClassificationEvaluator(labelCol=LABEL).evaluate(
        predictions
    ) == pytest.approx(metrics.f1_weighted)
