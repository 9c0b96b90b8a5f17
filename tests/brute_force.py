"""Brute-force, in-memory reference implementations of the model computations."""

import math
import statistics
from itertools import combinations

import numpy as np

from aquagrade.water import CATEGORIES, CLASSES, LABEL, MEASURED_COLUMNS, MEASUREMENTS


def compute_fill_values(rows, measurements=MEASUREMENTS) -> dict[str, float]:
    """Return the imputation value for each feature, in vocabulary order."""
    non_null = {
        name: [row[name] for row in rows if row[name] is not None]
        for name in (*measurements, *CATEGORIES)
    }
    medians = {
        name: statistics.median(non_null[name])
        for name in measurements
        if non_null[name]
    }
    return medians | {
        f"{name}_{value}": 0.0
        for name in CATEGORIES
        for value in sorted(set(non_null[name]))
    }


def feature_value(row, name: str, fill_values: dict[str, float]) -> float:
    if name in MEASURED_COLUMNS:
        return fill_values[name] if row[name] is None else row[name]
    return float(
        any(
            row[column] is not None and name == f"{column}_{row[column]}"
            for column in CATEGORIES
        )
    )


def class_weights_by_row(rows) -> np.ndarray:
    """Return the one-hot label matrix scaled by balanced class weights."""
    one_hot = np.array(
        [[row[LABEL] == label for label in CLASSES] for row in rows], float
    )
    counts = one_hot.sum(axis=0)
    return one_hot * len(rows) / (np.count_nonzero(counts) * np.maximum(counts, 1))


def gain(weights: np.ndarray, left_mask: np.ndarray) -> float:
    def weighted_impurity(node_weights: np.ndarray) -> float:
        return node_weights.sum() * (
            1 - ((node_weights.sum(axis=0) / node_weights.sum()) ** 2).sum()
        )

    child_impurity = weighted_impurity(weights[left_mask]) + weighted_impurity(
        weights[~left_mask]
    )
    return float((weighted_impurity(weights) - child_impurity) / weights.sum())


def candidates(
    values: np.ndarray, weights: np.ndarray, min_leaf: int = 5
) -> list[tuple[float, float]]:
    """Return (threshold, gain) for every valid midpoint split, in ascending threshold order."""
    distinct = np.unique(values)
    return [
        (threshold, gain(weights, values <= threshold))
        for threshold in ((distinct[:-1] + distinct[1:]) / 2).tolist()
        if min_leaf <= np.count_nonzero(values <= threshold) <= len(values) - min_leaf
    ]


def sorted_candidates(
    values: np.ndarray, weights: np.ndarray, min_leaf: int = 5
) -> list[tuple[float, float]]:
    """Return splits with near-maximal gain, using cumulative sums to handle inputs too large for `candidates`."""

    def purity(sums: np.ndarray) -> np.ndarray:
        return (sums**2).sum(axis=-1) / sums.sum(axis=-1)

    order = np.argsort(values)
    values = values[order]
    cumsums = np.cumsum(weights[order] > 0, axis=0) * weights.max(axis=0)
    splits = np.flatnonzero(values[:-1] < values[1:])
    splits = splits[(splits + 1 >= min_leaf) & (splits < len(values) - min_leaf)]
    gains = (
        purity(cumsums[splits])
        + purity(cumsums[-1] - cumsums[splits])
        - purity(cumsums[-1])
    ) / cumsums[-1].sum()
    near_best = gains >= gains.max(initial=0.0) - 1e-9
    return list(
        zip(
            ((values[splits] + values[splits + 1]) / 2)[near_best].tolist(),
            gains[near_best].tolist(),
        )
    )


def select_best_split(splits: list[tuple]) -> tuple | None:
    """Return the first split whose gain (its last element) is within tolerance of the maximum."""
    max_gain = max((split[-1] for split in splits), default=0.0)
    return next((split for split in splits if split[-1] >= max_gain - 1e-12), None)


def fit_tree(
    rows,
    max_depth: int = 6,
    min_leaf: int = 5,
    only: set[str] | None = None,
    min_split: int = 2,
    balanced: bool = True,
    measurements=MEASUREMENTS,
    candidates=candidates,
) -> list[tuple]:
    """Fit a decision tree and return its nodes as (node, feature, threshold, n_rows, *probabilities)."""
    fill_values, weights = compute_fill_values(
        rows, measurements
    ), class_weights_by_row(rows)
    weights = weights if balanced else np.sign(weights)
    names = [name for name in fill_values if only is None or name in only]
    columns = {
        name: np.array([feature_value(row, name, fill_values) for row in rows])
        for name in names
    }

    def grow(node_id: int, indices: np.ndarray) -> list[tuple]:
        totals = weights[indices].sum(axis=0)
        stats = (len(indices), *(totals / totals.sum()).tolist())
        best = None
        if (
            node_id < 2**max_depth
            and np.count_nonzero(totals) > 1
            and len(indices) >= min_split
        ):
            feature_splits = {
                name: candidates(columns[name][indices], weights[indices], min_leaf)
                for name in names
            }
            best = select_best_split(
                [(name, *split) for name in names for split in feature_splits[name]]
            )
        if best is None:
            return [(node_id, None, None, *stats)]
        left = columns[best[0]][indices] <= best[1]
        return [
            (node_id, *best[:2], *stats),
            *grow(2 * node_id, indices[left]),
            *grow(2 * node_id + 1, indices[~left]),
        ]

    return grow(1, np.arange(len(rows)))


def predict_tree_probabilities(
    nodes: list[tuple], fill_values: dict[str, float], row
) -> tuple[float, ...]:
    nodes_by_id = {node[0]: node for node in nodes}
    node_id = 1
    while (feature := nodes_by_id[node_id][1]) is not None:
        node_id = 2 * node_id + (
            feature_value(row, feature, fill_values) > nodes_by_id[node_id][2]
        )
    return nodes_by_id[node_id][4:]


def shapley_values(
    nodes: list[dict], values: dict[str, float]
) -> dict[str, np.ndarray]:
    """Compute exact Shapley values per split feature and class by enumerating all coalitions."""
    nodes_by_id = {node["node"]: node for node in nodes}
    features = sorted({node["feature"] for node in nodes} - {None})

    def evaluate(coalition: tuple[str, ...], node_id: int = 1) -> np.ndarray:
        node = nodes_by_id[node_id]
        if node["feature"] is None:
            return np.array(node["weights"]) / sum(node["weights"])
        if node["feature"] in coalition:
            return evaluate(
                coalition, 2 * node_id + (values[node["feature"]] > node["threshold"])
            )
        weighted_values = (
            sum(nodes_by_id[child]["weights"]) * evaluate(coalition, child)
            for child in (2 * node_id, 2 * node_id + 1)
        )
        return sum(weighted_values) / sum(node["weights"])

    payoffs = {
        frozenset(c): evaluate(c)
        for size in range(len(features) + 1)
        for c in combinations(features, size)
    }
    return {
        feature: sum(
            (payoffs[coalition | {feature}] - payoff)
            / (len(features) * math.comb(len(features) - 1, len(coalition)))
            for coalition, payoff in payoffs.items()
            if feature not in coalition
        )
        for feature in features
    }


def build_weighted_nodes(tree: list[tuple], rows) -> list[dict]:
    """Convert `fit_tree` output to the saved-tree format, summing the class weights of `rows` at each node."""
    fill_values = compute_fill_values(rows)
    nodes = {
        n: {"node": n, "feature": f, "threshold": t, "weights": np.zeros(len(CLASSES))}
        for n, f, t, *_ in tree
    }
    for row, weights in zip(rows, class_weights_by_row(rows)):
        node = nodes[1]
        while node:
            node["weights"] += weights
            goes_right = (
                node["feature"]
                and feature_value(row, node["feature"], fill_values) > node["threshold"]
            )
            node = node["feature"] and nodes[2 * node["node"] + goes_right]
    return list(nodes.values())


def explain(
    nodes: list[dict], fill_values: dict[str, float], rows
) -> list[dict[str, np.ndarray]]:
    """Return `shapley_values` for each row, reusing the result for rows with the same outcome at every split."""
    cache, explanations = {}, []
    for row in rows:
        values = {name: feature_value(row, name, fill_values) for name in fill_values}
        split_outcomes = tuple(
            values[node["feature"]] > node["threshold"]
            for node in nodes
            if node["feature"]
        )
        if split_outcomes not in cache:
            cache[split_outcomes] = shapley_values(nodes, values)
        explanations.append(cache[split_outcomes])
    return explanations


def mean_absolute_shapley_values(
    nodes: list[dict], fill_values: dict[str, float], rows, label: int
) -> dict[str, float]:
    explanations = explain(nodes, fill_values, rows)
    return {
        name: statistics.fmean(abs(values[name][label]) for values in explanations)
        for name in explanations[0]
    }


def compute_metrics(
    true_labels: list[int], probabilities: list, tie: float = 0.0
) -> dict[str, float]:
    y_true = np.array(true_labels)
    y_proba = np.array(probabilities)
    y_pred = (y_proba >= y_proba.max(axis=1, keepdims=True) - tie).argmax(axis=1)
    support, n_predicted, true_positives = (
        np.array([np.count_nonzero(labels == label) for label in np.unique(y_true)])
        for labels in (y_true, y_pred, y_true[y_true == y_pred])
    )
    scores = {
        "f1_weighted": np.average(
            2 * true_positives / (support + n_predicted), weights=support
        ),
        "precision_weighted": np.average(
            true_positives / np.maximum(n_predicted, 1), weights=support
        ),
        "recall_weighted": np.average(true_positives / support, weights=support),
        "balanced_accuracy": np.mean(true_positives / support),
        "log_loss": -np.log(
            y_proba[np.arange(len(y_true)), y_true].clip(2.0**-52, 1 - 2.0**-52)
        ).mean(),
    }
    return {name: float(value) for name, value in scores.items()}
