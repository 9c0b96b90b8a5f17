"""Tests for physical plan and Spark session properties that matter on a cluster."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import SparkSession

from aquagrade.operators import metrics, ordering, reshape
from aquagrade.queries import (
    cleaning,
    evaluation,
    explanation,
    exploration,
    features,
    scoring,
    storage,
)
from aquagrade.runtime import (
    in_own_session,
    persisted,
    new_scratch_path,
    session_settings,
    get_shared_folder,
    repartition_small_scan,
)
from aquagrade.sources.deliveries import Delivery
from aquagrade.sources.sample_store import SampleStore
from aquagrade.sources.tables import read_table
from aquagrade.sources.text_files import number_lines, read_text_files
from tests.building import HEADER
from tests.comparing import assert_same_rows


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain(query):
        query(spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def count(operator_pattern, plan):
    return len(re.findall(rf"^\(\d+\) (?:{operator_pattern})\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (cleaning.rule_table_label, 0),
        (features.one_hot_encode, 0),
        (features.stratified_split, 0),
        (features.stratified_kfold, 0),
        (exploration.pairwise_points, 0),
        (exploration.box_outliers, 0),
        (exploration.correlation_matrix, 1),
        (evaluation.classification_report, 1),
        (scoring.prediction_table, 1),
        (scoring.saved_tree_scores_by_state, 1),
    ],
)
def test_plan_has_one_scan_expected_shuffles_and_no_python_udfs(
    plan_of, query, shuffles
):
    plan = plan_of(query)
    assert (count("Scan parquet", plan), count("Exchange", plan)) == (1, shuffles)
    assert (
        count(
            r"\w*Python\w*|MapInArrow|Window|CartesianProduct|BroadcastNestedLoopJoin",
            plan,
        )
        == 0
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    assert re.search(
        r"PushedFilters: .*EqualTo\(fold,0\)", plan_of(evaluation.confusion_matrix)
    )
    read_schema = re.search(
        r"ReadSchema: struct<(.*)>", plan_of(exploration.class_distribution)
    ).group(1)
    assert set(re.findall(r"(\w+):", read_schema)) == {
        "ph_min",
        "ph_max",
        "do_min",
        "bod_max",
        "coliform_max",
    }


def test_all_trees_are_explained_in_one_arrow_udf_pass(plan_of):
    assert count("ArrowEvalPython", plan_of(explanation.shap_class_slice)) == 1


@pytest.fixture
def nothing_broadcast(spark, monkeypatch):
    monkeypatch.setattr(reshape, "BROADCAST_ROWS", -1)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def test_upserted_table_is_read_with_single_scan(plan_of, nothing_broadcast):
    plan = plan_of(storage.cleaned_table_upsert)
    assert (
        count("Scan parquet", plan),
        count(r"\w*Exchange|\w*Join|Window", plan),
    ) == (1, 0)


def test_staged_revisions_are_partially_deduplicated_before_shuffle(plan_of, tmp_path):
    def stage_and_read(spark, data_dir):
        store = SampleStore(spark, str(tmp_path))
        store.load(read_table(spark, data_dir, "water_samples"))
        store.stage(read_table(spark, data_dir, "sample_revisions"))
        assert_same_rows(store.read(), storage.cleaned_table_upsert(spark, data_dir))
        return store.read()

    assert "row_number(), 1, Partial" in plan_of(stage_and_read)


def test_constant_confidence_is_aggregated_before_histogram_join(
    spark, monkeypatch, nothing_broadcast
):
    join_row_counts = []

    def spy_join_lookup(df, *args, **kwargs):
        join_row_counts.append(df.count())
        return reshape.join_lookup(df, *args, **kwargs)

    monkeypatch.setattr(metrics, "join_lookup", spy_join_lookup)
    df = spark.range(200_000).selectExpr(
        "1 AS run_id", "1D AS proba_0", "0D AS proba_1", "0D AS proba_2"
    )
    assert metrics.compute_confidence_histogram(df, ["run_id"]).filter("n > 0").select(
        "bin", "n"
    ).collect() == [(10, 200_000)]
    assert join_row_counts == [1]


def test_delivered_lines_are_split_once_and_never_sorted_or_checkpointed(
    spark, tmp_path, monkeypatch, capsys
):
    checkpoint_row_counts = []
    original_checkpoint = type(spark.range(0)).checkpoint

    def spy_checkpoint(df):
        df.explain("formatted")
        checkpoint_row_counts.append(df.count())
        return original_checkpoint(df)

    monkeypatch.setattr(type(spark.range(0)), "checkpoint", spy_checkpoint)
    (tmp_path / "a.csv").write_text("\n".join([HEADER, *["7,8,7,1,10,POND"] * 500]))
    outcomes_df = Delivery.parse(
        number_lines(read_text_files(spark, f"{tmp_path}/a.csv"))
    ).outcomes()
    assert (
        set(checkpoint_row_counts) == {1}
        and count("SortAggregate", capsys.readouterr().out) == 0
    )
    outcomes_df.explain("formatted")
    plan = capsys.readouterr().out
    assert (count(r"Sort\w*", plan), plan.count("split(")) == (0, 1)


def test_accepted_records_are_read_without_reparsing(plan_of):
    plan = plan_of(storage.csv_scan)
    assert (count("Scan parquet", plan), count(r"\w*Exchange|Generate", plan)) == (1, 0)


def test_slice_count_depends_on_actual_row_count_not_upper_bound(spark, monkeypatch):
    monkeypatch.setattr(ordering, "WINDOW_ROWS", 100)
    for n_rows, n_slices in [(80, 1), (250, 3)]:
        totals_df = ordering.add_running_totals(
            spark.range(n_rows), [], ["id"], {"through": "1"}, [10**12]
        )
        assert totals_df.selectExpr(
            "count(DISTINCT slice)", "bool_and(through = id + 1)"
        ).first() == (n_slices, True)


def test_isolated_session_config_does_not_leak(spark):
    with in_own_session(spark.range(3), {"spark.sql.caseSensitive": "true"}) as df:
        conf = df.sparkSession.conf
        assert (
            conf.get("spark.sql.caseSensitive"),
            spark.conf.get("spark.sql.caseSensitive"),
        ) == ("true", "false")
        assert (conf.get("spark.sql.session.timeZone"), df.count()) == (
            "Pacific/Auckland",
            3,
        )
    assert SparkSession.getActiveSession() is spark


def test_only_small_scans_are_repartitioned(spark):
    parallelism = spark.sparkContext.defaultParallelism
    large_df = spark.range(100, numPartitions=parallelism + 1)
    assert repartition_small_scan(large_df, ["id"]) is large_df
    assert (
        repartition_small_scan(
            spark.range(100, numPartitions=1), ["id"]
        ).rdd.getNumPartitions()
        == parallelism
    )


def test_dataframe_is_unpersisted_only_by_context_that_persisted_it(spark):
    with persisted(spark.range(7)) as df:
        with persisted(df):
            pass
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "a").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert new_scratch_path(spark, "a") != new_scratch_path(spark, "a")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
