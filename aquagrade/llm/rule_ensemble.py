"""A sparse rule ensemble (Friedman and Popescu, 2008) scored as a single Spark column expression.

Candidate rules come from shallow boosted trees, where each path from the root is a conjunction of threshold conditions.
Lasso logistic regression then fits the rule weights, shrinking most to zero. Training runs in memory on a bounded sample.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_LEARNING_RATE = 2.0
_MAX_SWEEPS = 200
_TOLERANCE = 1e-4


@dataclass(frozen=True)
class Condition:
    feature: str
    is_above: bool
    threshold: float

    def holds(self, values: Column | np.ndarray) -> Column | np.ndarray:
        return values > self.threshold if self.is_above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.is_above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Binary classifier whose log-odds for label 1 are the intercept plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    @property
    def features(self) -> list[str]:
        return sorted(
            {condition.feature for rule in self.weights for condition in rule}
        )

    def probability(self, features: Column) -> Column:
        """Build an expression for the probability of label 1 from a struct with one field per model feature."""
        terms = [
            F.when(
                reduce(and_, (cond.holds(features[cond.feature]) for cond in rule)),
                weight,
            ).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))

    def __str__(self) -> str:
        lines = [
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in self.weights.items()
        ]
        return "\n".join([f"{self.intercept:+.3f}", *lines])


@dataclass(frozen=True)
class RuleLearner:
    """Trainer for `RuleEnsemble`. `penalty` is the L1 regularisation strength, relative to the mean log loss."""

    n_trees: int = 40
    max_depth: int = 3
    min_leaf_rows: int = 2
    penalty: float = 0.001
    seed: int = 42

    def fit(
        self, feature_names: Sequence[str], features: np.ndarray, labels: np.ndarray
    ) -> RuleEnsemble:
        """Fit the ensemble. If either class is absent, it has no rules and predicts the smoothed positive rate."""
        n_positive = int(labels.sum())
        prior = float(np.log((n_positive + 0.5) / (len(labels) - n_positive + 0.5)))
        columns = dict(zip(feature_names, features.T))
        rules = {}
        for rule in (
            sorted(self._boost(columns, labels, prior), key=len)
            if 0 < n_positive < len(labels)
            else ()
        ):
            # Deduplicate rules that match the same rows, keeping the shortest.
            rules.setdefault(np.packbits(_evaluate_rule(rule, columns)).tobytes(), rule)
        if not rules:
            return RuleEnsemble(prior, {})
        rule_matrix = np.array(
            [_evaluate_rule(rule, columns) for rule in rules.values()]
        )
        intercept, weights = fit_lasso_logistic(rule_matrix, labels, self.penalty)
        return RuleEnsemble(
            intercept,
            {
                rule: float(weight)
                for rule, weight in zip(rules.values(), weights)
                if weight
            },
        )

    def _boost(
        self, columns: dict[str, np.ndarray], labels: np.ndarray, prior: float
    ) -> Iterator[Rule]:
        """Yield the paths of gradient-boosted trees, each fitted on a random half of the rows and features."""
        rng = np.random.default_rng(self.seed)
        log_odds = np.full(len(labels), prior)
        for _ in range(self.n_trees):
            residuals = labels - _sigmoid(log_odds)
            sampled_columns = {
                str(name): columns[name]
                for name in rng.permutation(list(columns))[len(columns) // 2 :]
            }
            stack = [((), np.flatnonzero(rng.random(len(labels)) < 0.5))]
            while stack:
                path, rows = stack.pop()
                split = (
                    self._best_split(sampled_columns, residuals, rows)
                    if len(path) < self.max_depth
                    else None
                )
                if split is None and path:
                    log_odds[_evaluate_rule(path, columns)] += (
                        _LEARNING_RATE * residuals[rows].mean()
                    )
                for is_above in (False, True) if split else ():
                    condition = Condition(split[0], is_above, split[1])
                    stack.append(
                        (
                            (*path, condition),
                            rows[condition.holds(columns[condition.feature][rows])],
                        )
                    )
                    yield (*path, condition)

    def _best_split(
        self, columns: dict[str, np.ndarray], residuals: np.ndarray, rows: np.ndarray
    ) -> tuple[str, float] | None:
        if len(rows) < 2 * self.min_leaf_rows:
            return None
        centred = residuals[rows] - residuals[rows].mean()
        n_left = np.arange(1, len(rows))
        meets_min_leaf_size = (
            np.minimum(n_left, len(rows) - n_left) >= self.min_leaf_rows
        )
        best, best_gain = None, 1e-12
        for name, column in columns.items():
            order = np.argsort(column[rows], kind="stable")
            values = column[rows][order]
            gains = np.cumsum(centred[order])[:-1] ** 2 / (
                n_left * (len(rows) - n_left)
            )
            gains *= meets_min_leaf_size & (values[:-1] < values[1:])
            idx = gains.argmax()
            if gains[idx] > best_gain:
                midpoint = (values[idx] + values[idx + 1]) / 2
                best = (
                    name,
                    float(midpoint if midpoint < values[idx + 1] else values[idx]),
                )
                best_gain = gains[idx]
        return best


def fit_lasso_logistic(
    rule_matrix: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Fit the intercept and weights by coordinate descent on a boolean matrix of shape (n_rules, n_rows)."""
    matched_rows = [np.arange(len(labels)), *map(np.flatnonzero, rule_matrix)]
    l1_penalties = [0.0, *[penalty * len(labels)] * len(rule_matrix)]
    weights = np.zeros(len(matched_rows))
    log_odds = np.zeros(len(labels))
    for sweep in range(_MAX_SWEEPS):
        is_full_sweep, max_step = sweep % 10 == 0, 0.0
        for idx in (
            range(len(matched_rows)) if is_full_sweep else np.flatnonzero(weights)
        ):
            rows = matched_rows[idx]
            probabilities = _sigmoid(log_odds[rows])
            curvature = (probabilities * (1 - probabilities)).sum() + 1e-9
            linear_term = (
                curvature * weights[idx] + (labels[rows] - probabilities).sum()
            )
            target_weight = (
                np.sign(linear_term)
                * max(abs(linear_term) - l1_penalties[idx], 0.0)
                / curvature
            )
            # Clip the step because the quadratic approximation of the loss is only valid locally.
            step = np.clip(target_weight - weights[idx], -1.0, 1.0)
            weights[idx] += step
            log_odds[rows] += step
            max_step = max(max_step, abs(step))
        if is_full_sweep and max_step < _TOLERANCE:
            break
    return float(weights[0]), weights[1:]


def _evaluate_rule(rule: Rule, columns: dict[str, np.ndarray]) -> np.ndarray:
    return reduce(
        and_, (condition.holds(columns[condition.feature]) for condition in rule)
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
