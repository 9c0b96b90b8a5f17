"""Tests for model selection, feature set comparison, hyperparameter search and retraining backtests."""

from collections import defaultdict
from statistics import fmean, pstdev

import numpy as np
import pytest

from aquagrade.functions.classes import PROBABILITY_COLUMNS
from aquagrade.models.growing import TreeLearner
from aquagrade.operators.labelling import labelled_inputs
from aquagrade.operators.sampling import assign_holdout_and_folds
from aquagrade.plans import backtest
from aquagrade.plans.backtest import backtest_retraining
from aquagrade.queries import studies
from aquagrade.queries.inputs import read_raw_samples
from aquagrade.sources.saved_models import load_models
from aquagrade.sources.versions import VersionedFolder
from aquagrade.water import CATEGORIES, LABEL, MEASUREMENTS, SAMPLE_KEY
from tests import brute_force
from tests.awkward import START_TIME
from tests.building import DRINKABLE, POLLUTED, make_raw_df
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def rows(spark, small_dir):
    samples_df = read_raw_samples(spark, small_dir)
    inputs_df = labelled_inputs(
        samples_df,
        [*SAMPLE_KEY, "received_at"],
        features=studies.FEATURE_SETS["extended"],
    )
    return assign_holdout_and_folds(inputs_df, SAMPLE_KEY).toArrow().to_pylist()


def fit_and_predict(train_rows, test_rows, measurements=MEASUREMENTS, **tree_params):
    """Fit a tree on `train_rows`; return its leaf count and the labels and predicted probabilities of `test_rows`."""
    candidates_fn = brute_force.sorted_candidates
    nodes = brute_force.fit_tree(
        train_rows, measurements=measurements, candidates=candidates_fn, **tree_params
    )
    fill_values = brute_force.compute_fill_values(train_rows, measurements)
    probabilities = np.array(
        [
            brute_force.predict_tree_probabilities(nodes, fill_values, row)
            for row in test_rows
        ]
    )
    return (
        (len(nodes) + 1) // 2,
        np.array([row[LABEL] for row in test_rows]),
        probabilities,
    )


def fit_and_predict_folds(rows, **params):
    """Run `fit_and_predict` for the holdout set, then for each validation fold."""
    return [
        fit_and_predict(
            [r for r in rows if r["fold"] not in (0, fold)],
            [r for r in rows if r["fold"] == fold],
            **params,
        )
        for fold in range(6)
    ]


def compute_search_metrics(y_true, probabilities):
    y_pred = probabilities.argmax(axis=1)
    base_metrics = brute_force.compute_metrics(y_true, probabilities)
    f1 = [
        2 * np.sum((y_true == k) & (y_pred == k)) / np.sum([y_true == k, y_pred == k])
        for k in {*y_true, *y_pred}
    ]
    return {
        "balanced_accuracy": base_metrics["balanced_accuracy"],
        "log_loss": base_metrics["log_loss"],
        "accuracy": fmean(y_true == y_pred),
        "f1_macro": fmean(f1),
        "precision_a": fmean(y_true[y_pred == 2] == 2) if 2 in y_pred else 0.0,
    }


def test_feature_set_study_matches_brute_force(spark, small_dir, rows):
    n_test = sum(not row["fold"] for row in rows)
    expected = []
    for name, feature_set in studies.FEATURE_SETS.items():
        fits = fit_and_predict_folds(rows, measurements=feature_set.measurements)
        holdout_scores, *fold_scores = (
            brute_force.compute_metrics(*fit[1:]) for fit in fits
        )
        for metric, value in holdout_scores.items():
            cv_values = [scores[metric] for scores in fold_scores]
            expected.append(
                (
                    name,
                    metric,
                    len(rows) - n_test,
                    n_test,
                    fmean(cv_values),
                    pstdev(cv_values),
                    value,
                )
            )
    assert_same_rows(studies.feature_set_study(spark, small_dir), expected)


def test_hyperparameter_search_matches_brute_force_and_saves_best_model(
    spark, small_dir, rows, tmp_path
):
    fits = {
        (weighting, depth, split): fit_and_predict_folds(
            rows, max_depth=depth, min_split=split, balanced=weighting == "balanced"
        )
        for depth in (4, 6)
        for split in (200, 2)
        for weighting in ("balanced", "none")
    }
    results = {
        params: [compute_search_metrics(*fit[1:]) for fit in fold_fits]
        for params, fold_fits in fits.items()
    }
    best_params = max(
        fits,
        key=lambda params: round(
            fmean(s["balanced_accuracy"] for s in results[params][1:]), 12
        ),
    )
    expected = [
        (
            *params,
            metric,
            sum(row["fold"] > 0 for row in rows),
            fmean(cv_values),
            pstdev(cv_values),
        )
        + (
            fmean(fit[0] for fit in fits[params][1:]),
            params == best_params,
            value if params == best_params else None,
        )
        for params, (holdout_scores, *fold_scores) in results.items()
        for metric, value in holdout_scores.items()
        for cv_values in [[scores[metric] for scores in fold_scores]]
    ]
    assert_same_rows(
        studies.tree_settings_search(spark, small_dir, str(tmp_path)), expected
    )
    saved_df = spark.read.parquet(VersionedFolder(spark, str(tmp_path)).latest())
    assert saved_df.select("weighting", "max_depth", "min_split").collect() == [
        best_params
    ]
    assert [
        len(tree.leaves) for tree in load_models(spark, str(tmp_path)).values()
    ] == [fits[best_params][0][0]]


def test_backtest_matches_brute_force(spark, small_dir, rows):
    rows_by_month, expected = defaultdict(list), []
    for row in rows:
        rows_by_month[
            row["received_at"].astimezone(START_TIME.tzinfo).date().replace(day=1)
        ].append(row)
    for year in sorted({month.year for month in rows_by_month})[:-1]:
        train = [
            row
            for month, month_rows in rows_by_month.items()
            if month.year <= year
            for row in month_rows
        ]
        nodes, fill_values = brute_force.fit_tree(
            train
        ), brute_force.compute_fill_values(train)
        for month, month_rows in rows_by_month.items():
            n_unseen = sum(
                any(row[c] and f"{c}_{row[c]}" not in fill_values for c in CATEGORIES)
                for row in month_rows
            )
            probabilities = [
                brute_force.predict_tree_probabilities(nodes, fill_values, row)
                for row in month_rows
            ]
            scores = brute_force.compute_metrics(
                [row[LABEL] for row in month_rows], probabilities, tie=1e-12
            )
            expected += [
                (year, month, len(train), len(month_rows), n_unseen, *scores.values())
            ] * (month.year > year)
    assert any(row[4] for row in expected)
    assert_same_rows(studies.retraining_backtest(spark, small_dir), expected)


def test_backtest_returns_no_rows_for_single_year(spark):
    assert (
        backtest_retraining(
            make_raw_df(spark, [DRINKABLE | {"received_at": START_TIME}] * 9)
        ).collect()
        == []
    )


def make_two_year_samples():
    """Build samples for two non-consecutive years, with duplicate and null IDs and missing values and timestamps."""
    early, late = (
        {"received_at": START_TIME.replace(year=year, month=6, day=15)}
        for year in (2020, 2022)
    )
    return [
        *[
            DRINKABLE | early | {"sample_id": 1, "water_body": "POND"},
            POLLUTED | early | {"sample_id": None},
        ]
        * 6,
        *[DRINKABLE | late | {"sample_id": 1, "water_body": "LAKE"}] * 2,
        POLLUTED | late | {"water_body": "POND"},
        POLLUTED | late,
        DRINKABLE | {"water_body": "LAKE"},
        {},
    ]


def test_backtest_finds_years_without_extra_collect(spark, monkeypatch):
    df_class, collect_calls = type(spark.range(0)), []
    original_collect = df_class.collect
    monkeypatch.setattr(
        df_class, "collect", lambda df: collect_calls.append(df) or original_collect(df)
    )
    backtest_retraining(
        make_raw_df(spark, make_two_year_samples()), TreeLearner(max_depth=0)
    )
    # One collect for categories and classes, and two for the quartiles.
    assert len(collect_calls) == 3


def test_backtest_handles_edge_cases(spark, monkeypatch):
    samples_df = make_raw_df(spark, make_two_year_samples())
    select_exprs = [
        "train_through",
        "string(test_month)",
        "n_train",
        "n_test",
        "n_unseen",
        "f1_weighted",
    ]
    assert_same_rows(
        backtest_retraining(samples_df).selectExpr(select_exprs),
        [(2020, "2022-06-01", 12, 4, 2, 1.0)],
    )
    assert backtest_retraining(samples_df.drop(*CATEGORIES)).select(
        "n_test", "n_unseen"
    ).collect() == [(4, 0)]
    assert backtest_retraining(samples_df.where("received_at IS NULL")).collect() == []
    assert backtest_retraining(make_raw_df(spark, [])).collect() == []
    monkeypatch.setattr(backtest, "MAX_YEARS", 1)
    with pytest.raises(ValueError, match="more than 1 years"):
        backtest_retraining(samples_df)


def test_random_forest_is_accurate_out_of_sample_and_independent_of_partitioning(
    spark, medium_dir, tmp_path
):
    actual = (
        studies.custom_classifier_study(spark, medium_dir, f"{tmp_path}/out")
        .orderBy("sample_id")
        .toPandas()
    )
    probabilities = actual[list(PROBABILITY_COLUMNS)]
    fold_sizes = actual.fold.value_counts()
    assert (
        actual.sample_id.is_unique
        and len(actual) == read_raw_samples(spark, medium_dir).count()
    )
    assert (
        actual.n_fit
        == len(actual) - fold_sizes[0] - actual.fold.map(fold_sizes) * (actual.fold > 0)
    ).all()
    assert (
        np.allclose(probabilities.sum(axis=1), 1)
        and (actual.y_pred == probabilities.to_numpy().argmax(axis=1)).all()
    )
    assert (
        actual.drop_duplicates(["fold", *PROBABILITY_COLUMNS]).fold.value_counts().min()
        > 64
    )
    assert (
        brute_force.compute_metrics(actual.y_true, probabilities)["balanced_accuracy"]
        >= 0.7
    )

    output_dir = f"{VersionedFolder(spark, f'{tmp_path}/out').latest()}/random_forest"
    assert [
        spark.read.parquet(f"{output_dir}/{name}_full").count()
        for name in ("cv", "holdout")
    ] == [25, 5]
    assert (
        spark.read.csv(f"{output_dir}/predictions_full", header=True).count()
        == fold_sizes[0]
    )
    read_raw_samples(spark, medium_dir).repartition(7).write.parquet(
        f"{tmp_path}/water_samples.parquet"
    )
    assert (
        studies.custom_classifier_study(spark, str(tmp_path))
        .orderBy("sample_id")
        .toPandas()
        .equals(actual)
    )
