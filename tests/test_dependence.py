"""Tests comparing partial dependence and permutation importance with brute-force tree traversal for every row."""

import math
from collections import Counter

import numpy as np
import pytest

from aquagrade.models.dependence import (
    compute_partial_dependence,
    compute_permutation_importance,
)
from aquagrade.models.nodes import Node
from aquagrade.models.tree import TreeModel
from aquagrade.operators.encoding import Feature
from aquagrade.queries import explanation
from aquagrade.queries.inputs import read_labelled_samples, load_saved_trees
from aquagrade.water import CATEGORIES, LABEL
from tests.building import make_labelled_df
from tests.comparing import assert_same_rows

OXYGEN = Feature("do_min")
STUMP = {
    "stump": TreeModel(
        {OXYGEN: 9.0},
        {1: Node((1, 0, 1), OXYGEN, 5.0), 2: Node((1, 0, 0)), 3: Node((0, 0, 1))},
    )
}


def probabilities(tree, columns, node_id=1):
    """Return class probabilities for every row. Each column is an array or a scalar applied to all rows."""
    node = tree.nodes[node_id]
    if node.is_leaf:
        return np.tile(node.probabilities, (len(columns[LABEL]), 1))
    values = columns[node.feature.column]
    if node.feature.is_indicator:
        values = values == node.feature.category
    else:
        values = np.where(np.isnan(values), tree.fills[node.feature], values)
    left, right = (probabilities(tree, columns, 2 * node_id + side) for side in (0, 1))
    return np.where(np.reshape(values > node.threshold, (-1, 1)), right, left)


def iter_column_tree_cases(spark, data_dir):
    samples = read_labelled_samples(spark, data_dir).toArrow()
    columns = {name: samples[name].to_numpy() for name in samples.column_names}
    for model_name, tree in load_saved_trees(spark, data_dir).items():
        for column in {feature.column for feature in tree.used_features}:
            splits = [
                node
                for node in tree.nodes.values()
                if node.feature and node.feature.column == column
            ]
            yield columns, model_name, tree, column, splits


def balanced_accuracy(tree, columns):
    is_correct = probabilities(tree, columns).argmax(axis=1) == columns[LABEL]
    return float(
        np.mean(
            [
                is_correct[columns[LABEL] == label].mean()
                for label in np.unique(columns[LABEL])
            ]
        )
    )


def test_decision_stump_matches_hand_computed_values(spark):
    samples_df = make_labelled_df(
        spark, [{"do_min": 5.0}, {"do_min": 1.0}, {"do_min": 6.0}, {LABEL: 2}]
    )
    assert_same_rows(
        compute_partial_dependence(samples_df, STUMP).drop(
            "model_name", "source_column", "category"
        ),
        [(None, 5.0, 2, 1.0, 0.0, 0.0), (5.0, None, 2, 0.0, 0.0, 1.0)],
    )
    assert_same_rows(
        compute_permutation_importance(samples_df, STUMP),
        [("stump", "do_min", 5 / 6, 0.5, 1 / 3)],
    )


def test_permutation_importance_returns_no_rows_for_empty_input(spark):
    assert (
        compute_permutation_importance(make_labelled_df(spark, []), STUMP).collect()
        == []
    )


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_partial_dependence_matches_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = []
    for columns, model_name, tree, column, splits in iter_column_tree_cases(
        spark, data_dir
    ):
        if column in CATEGORIES:
            split_categories = {node.feature.category for node in splits}
            counts = Counter(
                value if value in split_categories else None
                for value in columns[column]
            )
            levels = [
                (category, (None, None, category, counts[category]))
                for category in [*split_categories, None]
            ]
        else:
            edges = sorted({node.threshold for node in splits})
            imputed = np.nan_to_num(columns[column], nan=tree.fills[Feature(column)])
            counts = np.bincount(
                np.searchsorted(edges, imputed), minlength=len(edges) + 1
            ).tolist()
            levels = zip(
                [*edges, math.inf],
                zip([None, *edges], [*edges, None], [None] * len(counts), counts),
            )
        for value, level in levels:
            mean_probabilities = (
                probabilities(tree, columns | {column: value}).mean(axis=0).tolist()
            )
            expected.append((model_name, column, *level, *mean_probabilities))
    assert_same_rows(explanation.partial_dependence(spark, data_dir), expected)


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_permutation_importance_matches_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = []
    for columns, model_name, tree, column, _ in iter_column_tree_cases(spark, data_dir):
        counts = Counter(columns[column].tolist())
        scores = [
            balanced_accuracy(tree, columns | {column: value}) for value in counts
        ]
        baseline = balanced_accuracy(tree, columns)
        permuted = float(np.average(scores, weights=[*counts.values()]))
        expected.append((model_name, column, baseline, permuted, baseline - permuted))
    assert_same_rows(explanation.permutation_importance(spark, data_dir), expected)
