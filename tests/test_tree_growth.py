import math
import random

import numpy as np
import pytest

from aquagrade.models import growing, search
from aquagrade.models.fitting import fit_model, fit_per_group
from aquagrade.models.growing import TreeLearner
from aquagrade.operators import ordering
from aquagrade.queries import training
from aquagrade.queries.inputs import read_labelled_samples
from aquagrade.water import LABEL
from tests import brute_force
from tests.building import make_labelled_df
from tests.comparing import assert_same_rows, tree_to_rows


def column(rows, feature):
    fill_values = brute_force.compute_fill_values(rows)
    return np.array(
        [brute_force.feature_value(row, feature, fill_values) for row in rows]
    )


@pytest.fixture
def as_if_large(monkeypatch):
    """Force the large-table code path on small tables, using a coarse grid that omits most candidate thresholds."""
    monkeypatch.setattr(growing, "SMALL_FOREST_ROWS", 0)
    monkeypatch.setattr(search, "CELLS_PER_ROOT_OF_ROWS", 1)


@pytest.fixture(scope="module")
def awkward_rows(spark, awkward_dir):
    return read_labelled_samples(spark, awkward_dir).collect()


def test_small_tree_is_exact(spark, awkward_dir, awkward_rows):
    assert_same_rows(
        training.tree_fit(spark, awkward_dir), brute_force.fit_tree(awkward_rows)
    )


def test_tree_is_exact_with_grid_based_split_search(spark, small_dir, as_if_large):
    expected = brute_force.fit_tree(read_labelled_samples(spark, small_dir).collect())
    assert len(expected) > 31
    assert_same_rows(training.tree_fit(spark, small_dir), expected)


def test_tree_is_exact_when_scans_exceed_window_row_limit(
    spark, awkward_dir, awkward_rows, as_if_large, monkeypatch
):
    monkeypatch.setattr(ordering, "WINDOW_ROWS", 20)
    monkeypatch.setattr(growing, "NODES_PER_PASS", 1)
    tree = fit_model(
        read_labelled_samples(spark, awkward_dir), TreeLearner(max_depth=2, min_leaf=1)
    )
    assert_same_rows(
        tree_to_rows(tree), brute_force.fit_tree(awkward_rows, max_depth=2, min_leaf=1)
    )


def test_fits_independent_tree_per_state(spark, awkward_dir, awkward_rows, as_if_large):
    expected = [
        (state, *node)
        for state in {row.state_name for row in awkward_rows} - {None}
        for node in brute_force.fit_tree(
            [row for row in awkward_rows if row.state_name == state]
        )
    ]
    assert_same_rows(training.trees_per_state(spark, awkward_dir), expected)


def test_best_split_per_feature(spark, awkward_dir, awkward_rows, as_if_large):
    weights = brute_force.class_weights_by_row(awkward_rows)
    expected = []
    for feature in brute_force.compute_fill_values(awkward_rows):
        values = column(awkward_rows, feature)
        best_split = brute_force.select_best_split(
            brute_force.candidates(values, weights)
        )
        child_counts = best_split and (
            int((values <= best_split[0]).sum()),
            int((values > best_split[0]).sum()),
        )
        expected.append(
            (feature, *best_split, *child_counts)
            if best_split
            else (feature, None, None, None, None)
        )
    assert_same_rows(training.gini_best_split(spark, awkward_dir), expected)


@pytest.mark.parametrize("bins", [32, TreeLearner.bins])
def test_approximate_splits_report_exact_gain_and_are_near_optimal(
    spark, small_dir, bins
):
    rows = read_labelled_samples(spark, small_dir).collect()
    weights = brute_force.class_weights_by_row(rows)
    splits = training.approx_gini_split(spark, small_dir, bins).collect()
    assert len(splits) == 5
    for split in splits:
        values = column(rows, split.feature)
        assert (split.n, split.n_left) == (len(rows), (values <= split.threshold).sum())
        assert split.gain == pytest.approx(
            brute_force.gain(weights, values <= split.threshold)
        )
        assert (
            split.gain
            >= brute_force.select_best_split(brute_force.candidates(values, weights))[1]
            - 0.005
        )


def test_binned_tree_has_correct_leaf_probabilities_and_accuracy_close_to_exact_tree(
    spark, medium_dir
):
    samples_df = read_labelled_samples(spark, medium_dir)
    exact_pdf = fit_model(samples_df, TreeLearner()).predict(samples_df).toPandas()
    binned_pdf = training.tree_fit_binned(spark, medium_dir).toPandas()

    proba_cols = ["proba_0", "proba_1", "proba_2"]
    class_counts = np.bincount(binned_pdf.y_true)
    assert binned_pdf.leaf_id.nunique() <= 64
    for _, leaf_pdf in binned_pdf.groupby("leaf_id"):
        weights = np.bincount(leaf_pdf.y_true, minlength=3) / class_counts
        assert len(leaf_pdf) >= 5
        assert np.allclose(leaf_pdf[proba_cols], weights / weights.sum())
    exact_accuracy = brute_force.compute_metrics(
        exact_pdf[LABEL], exact_pdf[proba_cols]
    )["balanced_accuracy"]
    assert (
        brute_force.compute_metrics(binned_pdf.y_true, binned_pdf[proba_cols])[
            "balanced_accuracy"
        ]
        >= exact_accuracy - 0.01
    )


def test_binned_tree_is_invariant_to_row_replication(spark, small_dir):
    samples_df = read_labelled_samples(spark, small_dir)
    learner = TreeLearner(3, 1, growing.APPROXIMATE_TOLERANCE, bins=64)
    replicated_df = samples_df.selectExpr("*", "explode(sequence(1, 30))")
    splits, replicated_splits = (
        [node[:3] for node in tree_to_rows(fit_model(df, learner))]
        for df in (samples_df, replicated_df)
    )
    assert (
        splits
        == replicated_splits
        != [
            node[:3]
            for node in sorted(brute_force.fit_tree(samples_df.collect(), 3, 1))
        ]
    )


def test_siblings_that_predict_the_same_class_are_not_merged(spark):
    records = (
        [{"do_min": 0.0}] * 10 + [{"do_min": 1.0}] * 6 + [{"do_min": 1.0, LABEL: 1}] * 4
    )
    tree = fit_model(
        make_labelled_df(spark, records + [{"do_min": 2.0, LABEL: 1}] * 100),
        TreeLearner(),
    )
    assert [tree.nodes[node_id].threshold for node_id in (1, 2)] == [1.5, 0.5]
    assert tree.nodes[4].prediction == tree.nodes[5].prediction == 0


def test_zero_gain_ties_select_first_feature_and_lowest_threshold(spark, as_if_large):
    records = [
        {"temp_max": float(x), "ph_min": float(-x), LABEL: label}
        for x in range(60)
        for label in (0, 2)
    ]
    root = fit_model(make_labelled_df(spark, records), TreeLearner(max_depth=1)).nodes[
        1
    ]
    assert (root.feature.name, root.threshold) == ("temp_max", 2.5)


def test_thresholds_separate_extreme_and_adjacent_floats(spark):
    next_after_one = math.nextafter(1.0, 2.0)
    pairs = {
        "near": (next_after_one, math.nextafter(next_after_one, 2.0)),
        "huge": (-1.7e308, 1.7e308),
        "zero": (-0.0, 5e-324),
    }
    records = [
        {"state_name": name, "ph_min": value, LABEL: label}
        for name, values in pairs.items()
        for label, value in enumerate(values)
    ]
    trees = fit_per_group(
        make_labelled_df(spark, records * 5), "state_name", TreeLearner()
    )
    for name, (low, high) in pairs.items():
        assert low <= trees[name].nodes[1].threshold < high


def test_split_search_covers_skewed_values_outside_grid_range(spark, as_if_large):
    rng = random.Random(1)
    values = [7.0] * 300 + [10 ** rng.uniform(3, 12) for _ in range(60)]
    samples_df = make_labelled_df(
        spark, ({"do_min": value, LABEL: int(1e6 < value < 1e9)} for value in values)
    )
    tree = fit_model(samples_df, TreeLearner(tolerance=growing.APPROXIMATE_TOLERANCE))
    assert_same_rows(tree_to_rows(tree), brute_force.fit_tree(samples_df.collect()))


def test_all_null_features_produce_single_leaf(spark):
    samples_df = make_labelled_df(spark, [{LABEL: 0}, {LABEL: 2}] * 10)
    tree = fit_model(samples_df, TreeLearner())
    assert tree_to_rows(tree) == [(1, None, None, 20, 0.5, 0.0, 0.5)]
    assert {
        (row.y_pred, row.y_pred_confidence)
        for row in tree.predict(samples_df).collect()
    } == {(0, 0.5)}


def test_empty_input_raises_value_error(spark):
    with pytest.raises(ValueError, match="no rows"):
        fit_model(make_labelled_df(spark, []), TreeLearner())
