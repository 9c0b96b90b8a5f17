import csv
import random
from collections import defaultdict
from pathlib import Path
from statistics import fmean

import numpy as np
import pytest

from aquagrade.models.explaining import explain_trees
from aquagrade.models.nodes import Node
from aquagrade.models.tree import TreeModel
from aquagrade.operators.encoding import Feature
from aquagrade.queries import explanation
from aquagrade.queries.inputs import read_cleaned_samples, readings, load_saved_trees
from aquagrade.sources.saved_models import from_record
from aquagrade.sources.tables import read_table
from aquagrade.water import READING_KEY, SAMPLE_KEY
from tests import brute_force
from tests.awkward import generate_tree_nodes
from tests.building import make_labelled_df
from tests.comparing import assert_same_rows


def test_shap_values_match_exhaustive_coalition_enumeration(spark, awkward_dir):
    readings_df = readings(spark, awkward_dir).where("reading_id < 6")
    trees, expected = {}, []
    for depth in (1, 3, 6, 8):
        nodes = generate_tree_nodes(random.Random(depth), depth)
        fill_values = {node["feature"]: 7.0 for node in nodes if node["feature"]}
        feature_records = [
            {"name": name, "fill": fill} for name, fill in fill_values.items()
        ]
        trees[str(depth)] = from_record({"features": feature_records, "nodes": nodes})
        for row in readings_df.collect():
            feature_values = {
                name: brute_force.feature_value(row, name, fill_values)
                for name in fill_values
            }
            shap_values = brute_force.shapley_values(nodes, feature_values)
            expected += [
                (str(depth), row.reading_id, name, *shap.tolist())
                for name, shap in shap_values.items()
            ]
    assert_same_rows(explain_trees(readings_df, trees, READING_KEY), expected)


def test_shap_values_match_hand_computed_example(spark):
    oxygen = Feature("do_min")
    temperature = Feature("temp_max")
    nodes = {
        1: Node((74, 0, 26), oxygen, 5.0),
        2: Node((50, 0, 0)),
        3: Node((24, 0, 26), temperature, 20.0),
        6: Node((0, 0, 20)),
        7: Node((24, 0, 6)),
    }
    samples_df = make_labelled_df(
        spark, [{"do_min": 7.0, "temp_max": 15.0}, {"do_min": 3.0}]
    )
    shap_df = explain_trees(
        samples_df,
        {"tree": TreeModel({oxygen: 0.0, temperature: 25.0}, nodes)},
        SAMPLE_KEY,
    )
    assert_same_rows(
        shap_df.select("sample_id", "feature", "shap_2"),
        [
            (0, "do_min", 0.38),
            (0, "temp_max", 0.36),
            (1, "do_min", -0.18),
            (1, "temp_max", -0.08),
        ],
    )


def test_each_ranking_is_one_csv_with_header_sorted_by_rank(
    spark, awkward_dir, tmp_path
):
    explanation.shap_importance(spark, awkward_dir, str(tmp_path))
    csv_paths = list(Path(tmp_path).rglob("part-*.csv"))
    assert len(csv_paths) == 4
    for path in csv_paths:
        with path.open(newline="") as file:
            ranks = [int(row["importance_rank"]) for row in csv.DictReader(file)]
        assert ranks == list(range(1, 12))


def test_rerun_with_fewer_trees_excludes_stale_results(spark, awkward_dir, tmp_path):
    data_dir = tmp_path / "tables"
    read_table(spark, awkward_dir, "water_samples").write.parquet(
        f"{data_dir}/water_samples.parquet"
    )
    single_tree_df = read_table(spark, awkward_dir, "tree_models").where(
        "model_name = 'Decision Tree'"
    )
    single_tree_df.write.parquet(f"{data_dir}/tree_models.parquet")
    initial_df = explanation.shap_importance(spark, awkward_dir, f"{tmp_path}/out")
    rerun_df = explanation.shap_importance(spark, str(data_dir), f"{tmp_path}/out")
    assert initial_df.count() > rerun_df.count()
    assert_same_rows(rerun_df, initial_df.where("model_name = 'Decision Tree'"))


def test_approx_shap_importance_matches_exact_mean_abs_shap(spark, medium_dir):
    trees = load_saved_trees(spark, medium_dir)
    shap_pdf = explain_trees(
        read_cleaned_samples(spark, medium_dir), trees, SAMPLE_KEY
    ).toPandas()
    exact = {
        key: group[f"shap_{trees[key[0]].explained_class}"].abs().mean()
        for key, group in shap_pdf.groupby(["model_name", "feature"])
    }
    estimates = explanation.approx_shap_importance(spark, medium_dir).collect()
    assert len(estimates) == sum(len(tree.features) for tree in trees.values())
    assert {
        row[:2]: row.mean_abs_shap for row in estimates if row.is_used
    } == pytest.approx(exact, abs=1e-9)
    assert all(row.is_used or row.mean_abs_shap == 0 for row in estimates)


@pytest.fixture(scope="module")
def saved(spark, awkward_dir):
    """Return the model name, nodes, fill values and explained class of each saved tree."""
    trees = read_table(spark, awkward_dir, "tree_models").toArrow().to_pylist()
    roots = [
        next(node for node in tree["nodes"] if node["node"] == 1) for tree in trees
    ]
    return [
        (
            tree["model_name"],
            tree["nodes"],
            dict(map(dict.values, tree["features"])),
            2 if root["weights"][2] else 1,
        )
        for tree, root in zip(trees, roots)
    ]


def test_base_value_plus_shap_values_equals_probability(spark, awkward_dir):
    rows = explanation.shap_class_slice(spark, awkward_dir).collect()
    assert any(row.positive_sum > 0 > row.negative_sum for row in rows)
    for row in rows:
        assert row.base_value + row.positive_sum + row.negative_sum == pytest.approx(
            row.proba, abs=1e-9
        )
        assert row.negative_sum <= row.top_shap <= row.positive_sum


def test_shap_summary_pairs_feature_values_with_shap_values(spark, awkward_dir, saved):
    [(_, nodes, fill_values, label)] = [
        tree for tree in saved if tree[0] == "Decision Tree"
    ]
    rows = readings(spark, awkward_dir).collect()
    expected = [
        (
            row.reading_id,
            name,
            brute_force.feature_value(row, name, fill_values),
            float(shap.get(name, [0] * 3)[label]),
        )
        for row, shap in zip(rows, brute_force.explain(nodes, fill_values, rows))
        for name in fill_values
    ]
    assert_same_rows(
        explanation.shap_summary(spark, awkward_dir).drop("importance_rank"), expected
    )


def test_shap_importance_by_water_body_matches_brute_force(spark, awkward_dir, saved):
    rows = read_cleaned_samples(spark, awkward_dir).collect()
    shap_by_group = defaultdict(list)
    for model_name, nodes, fill_values, label in saved:
        for row, shap in zip(rows, brute_force.explain(nodes, fill_values, rows)):
            for feature, values in shap.items():
                shap_by_group[model_name, row.water_body, feature].append(values[label])
    expected = [
        (*key, len(values), fmean(values), fmean(map(abs, values)))
        for key, values in shap_by_group.items()
    ]
    assert_same_rows(
        explanation.shap_importance_by_water_body(spark, awkward_dir), expected
    )


def test_linear_shap_values_sum_to_deviation_from_mean_score(spark, awkward_dir):
    samples = read_cleaned_samples(spark, awkward_dir).collect()
    expected = []
    for model in read_table(spark, awkward_dir, "linear_models").collect():
        fill_values, coefs = {f.name: f.fill for f in model.features}, np.array(
            [f.coefs for f in model.features]
        )
        mean = np.mean(
            [
                [
                    brute_force.feature_value(row, name, fill_values)
                    for name in fill_values
                ]
                for row in samples
            ],
            axis=0,
        )
        for row in readings(spark, awkward_dir).collect():
            deviations = [
                brute_force.feature_value(row, name, fill_values)
                for name in fill_values
            ] - mean
            expected.append(
                (model.model_name, row.reading_id, *(deviations @ coefs).tolist())
            )
    shap_df = explanation.linear_shap(spark, awkward_dir)
    assert_same_rows(
        shap_df.groupBy("model_name", "reading_id").sum("shap_0", "shap_1", "shap_2"),
        expected,
    )
