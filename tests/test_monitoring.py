"""Compare ranking metrics, decision thresholds, drift and leakage against reference implementations."""

from bisect import bisect_left
from collections import Counter, defaultdict
from statistics import fmean

import numpy as np
import pytest

from aquagrade.operators import ordering
from aquagrade.queries import evaluation, features
from aquagrade.queries.inputs import read_cleaned_samples, read_raw_samples, readings
from aquagrade.sources.tables import read_table
from aquagrade.water import CATEGORIES, CLASSES, LABEL, MEASUREMENTS, RECORD_COLUMNS
from tests.comparing import assert_same_rows


def load_logged_predictions(spark, data_dir):
    """Return one-vs-rest (probability, is_positive) pairs, grouped by (run_id, variant_name, label, is_holdout)."""
    predictions = defaultdict(list)
    for row in (
        read_table(spark, data_dir, "prediction_log")
        .filter(f"y_true IN {CLASSES}")
        .collect()
    ):
        for label in CLASSES:
            proba = float(np.nan_to_num(row[f"proba_{label}"] or 0.0))
            predictions[row.run_id, row.variant_name, label, row.fold == 0].append(
                (proba, row.y_true == label)
            )
    return predictions


def precision_at_threshold(threshold, predictions):
    return fmean(
        is_positive for proba, is_positive in predictions if proba >= threshold
    )


@pytest.mark.parametrize("window_rows", [ordering.WINDOW_ROWS, 30])
def test_roc_auc_and_average_precision_match_brute_force(
    spark, medium_dir, monkeypatch, window_rows
):
    monkeypatch.setattr(ordering, "WINDOW_ROWS", window_rows)
    expected = []
    for (*key, is_holdout), predictions in load_logged_predictions(
        spark, medium_dir
    ).items():
        positives, negatives = (
            [proba for proba, y_true in predictions if y_true == flag]
            for flag in (True, False)
        )
        if is_holdout:
            auc = (
                fmean((a > b) + (a == b) / 2 for a in positives for b in negatives)
                if positives and negatives
                else None
            )
            avg_precision = (
                fmean(precision_at_threshold(p, predictions) for p in positives)
                if positives
                else None
            )
            expected.append((*key, len(positives), len(negatives), auc, avg_precision))
    assert_same_rows(evaluation.class_ranking_scores(spark, medium_dir), expected)


def test_drinkable_threshold_is_selected_on_folds_and_evaluated_on_holdout(
    spark, medium_dir
):
    predictions = load_logged_predictions(spark, medium_dir)
    expected = []
    for (*key, label, is_holdout), holdout in predictions.items():
        if label == 2 and is_holdout and (folds := predictions.get((*key, 2, False))):
            threshold = min(
                (p for p, _ in set(folds) if precision_at_threshold(p, folds) >= 0.5),
                default=None,
            )
            accepted = [
                is_positive
                for proba, is_positive in holdout
                if threshold is not None and proba >= threshold
            ]
            n_drinkable = sum(is_positive for _, is_positive in holdout)
            metrics = (
                fmean(accepted) if accepted else None,
                sum(accepted) / n_drinkable if n_drinkable else None,
            )
            expected.append((*key, threshold, len(accepted), *metrics))
    assert any(row[3] for row in expected)
    assert_same_rows(
        evaluation.safe_drinkable_cut(spark, medium_dir, min_precision=0.5), expected
    )


def test_monthly_feature_drift_matches_reference_psi(spark, small_dir):
    samples = read_cleaned_samples(spark, small_dir).collect()
    readings_by_month = defaultdict(list)
    expected = []
    for row in (
        readings(spark, small_dir, ["reading_id", "received_at"]).toArrow().to_pylist()
    ):
        readings_by_month[row["received_at"].date().replace(day=1)].append(row)
    for name in MEASUREMENTS + CATEGORIES:
        baseline_values = [row[name] for row in samples if row[name] is not None]
        edges = (
            sorted(set(np.quantile(baseline_values, np.arange(1, 10) / 10)))
            if name in MEASUREMENTS
            else None
        )
        bins = (
            [None, *range(len(edges) + 1)]
            if edges
            else [None, False, *set(baseline_values)]
        )

        def bin_shares(rows):
            values = [row[name] for row in rows]
            counts = Counter(
                v if v is None else bisect_left(edges, v) if edges else v in bins and v
                for v in values
            )
            return np.array([counts[b] + 0.5 for b in bins]) / (
                len(rows) + len(bins) / 2
            )

        for month, rows in readings_by_month.items():
            psi = float(
                (bin_shares(rows) - bin_shares(samples))
                @ np.log(bin_shares(rows) / bin_shares(samples))
            )
            expected.append(
                (month, name, len(rows), sum(row[name] is None for row in rows), psi)
            )
    assert_same_rows(features.feature_drift(spark, small_dir), expected)


def test_holdout_leakage_counts_duplicates_of_training_records(spark, medium_dir):
    rows = (
        features.stratified_split(spark, medium_dir)
        .join(read_raw_samples(spark, medium_dir), "sample_id")
        .collect()
    )
    records = [
        (row.split_name, row[LABEL], repr([row[name] for name in RECORD_COLUMNS]))
        for row in rows
    ]
    train_records = {record for split, _, record in records if split == "train"}
    leak_flags = defaultdict(list)
    for split, label, record in records:
        leak_flags[label] += [record in train_records] * (split == "test")
    assert any(map(any, leak_flags.values()))
    expected = [
        (label, len(flags), sum(flags), fmean(flags))
        for label, flags in leak_flags.items()
    ]
    assert_same_rows(features.holdout_leakage(spark, medium_dir), expected)
