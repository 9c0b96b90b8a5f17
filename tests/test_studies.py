import statistics

import pytest
from aquagrade.operators.sampling import assign_holdout_and_folds
from aquagrade.queries import storage, studies, training
from aquagrade.queries.inputs import read_labelled_samples, readings
from aquagrade.sources.files import list_names
from aquagrade.sources.versions import VersionedFolder
from aquagrade.water import LABEL, MEASUREMENTS, SAMPLE_KEY
from tests import brute_force
from tests.comparing import assert_same_rows


class ReferenceStudy:
    """In-memory reference implementation of the study that reuses only the library's fold assignments."""

    def __init__(self, rows):
        self.rows = rows
        self.train = [row for row in rows if row.fold]
        self.nodes = brute_force.fit_tree(self.train)

    def predictions(self, fold, feature_subset=None):
        train_rows = [row for row in self.train if row.fold != fold]
        nodes = brute_force.fit_tree(train_rows, only=feature_subset)
        fill_values = brute_force.compute_fill_values(train_rows)
        return {
            row: brute_force.predict_tree_probabilities(nodes, fill_values, row)
            for row in self.rows
            if row.fold == fold
        }

    def scores(self, fold, feature_subset=None):
        predictions = self.predictions(fold, feature_subset)
        return brute_force.compute_metrics(
            [row[LABEL] for row in predictions], list(predictions.values())
        )


@pytest.fixture(scope="module")
def by_hand(spark, small_dir):
    return ReferenceStudy(
        assign_holdout_and_folds(
            read_labelled_samples(spark, small_dir), SAMPLE_KEY
        ).collect()
    )


@pytest.fixture(scope="module")
def pruned(spark, small_dir):
    return studies.explain_and_prune(spark, small_dir).collect()


@pytest.fixture(scope="module")
def kept(pruned):
    return {row.feature for row in pruned if row.kept}


def predict_class(probs):
    return probs.index(max(probs))


def test_holdout_predictions(spark, small_dir, by_hand):
    expected = [
        (row.sample_id, "train", row[LABEL], *[None] * 5) for row in by_hand.train
    ] + [
        (row.sample_id, "test", row[LABEL], *probs, predict_class(probs), max(probs))
        for row, probs in by_hand.predictions(0).items()
    ]
    assert_same_rows(studies.holdout_predictions(spark, small_dir), expected)


def test_cross_validation(spark, small_dir, by_hand):
    expected = [
        (fold, metric, len(by_hand.train) - fold_size, fold_size, value)
        for fold in range(1, 6)
        for fold_size in [sum(row.fold == fold for row in by_hand.train)]
        for metric, value in by_hand.scores(fold).items()
    ]
    assert_same_rows(studies.cross_validate(spark, small_dir), expected)


def test_pruning_matches_reference_tree_and_lists_all_features(by_hand, pruned):
    train_features = brute_force.compute_fill_values(by_hand.train)
    ranked = sorted(
        (row for row in pruned if row.feature in train_features),
        key=lambda row: (-row.mean_abs_shap, row.feature),
    )
    assert {row.feature for row in pruned} == set(
        brute_force.compute_fill_values(by_hand.rows)
    )
    assert [row.importance_rank for row in ranked] == list(
        range(1, len(train_features) + 1)
    )
    assert ranked[0].feature == "do_min"
    for row in pruned:
        assert row.n_splits == sum(node[1] == row.feature for node in by_hand.nodes)
        assert row.n_splits or not row.mean_abs_shap
        assert row.kept == (
            row.feature in train_features
            and (row.mean_abs_shap > 0 or row.importance_rank <= 25)
        )


def test_importances_are_mean_abs_shap_over_all_training_rows(spark, awkward_dir):
    rows = (
        assign_holdout_and_folds(read_labelled_samples(spark, awkward_dir), SAMPLE_KEY)
        .filter("fold > 0")
        .collect()
    )
    nodes = brute_force.build_weighted_nodes(brute_force.fit_tree(rows), rows)
    fill_values = brute_force.compute_fill_values(rows)
    actual_df = (
        studies.explain_and_prune(spark, awkward_dir)
        .filter("n_splits > 0")
        .select("feature", "mean_abs_shap")
    )
    assert_same_rows(
        actual_df,
        brute_force.mean_absolute_shapley_values(
            nodes, fill_values, rows, label=2
        ).items(),
    )


def test_reduced_refit(spark, small_dir, by_hand, kept):
    full_probs = by_hand.predictions(0)
    expected = [
        (row.sample_id, "train", row[LABEL], len(kept), *[None] * 6)
        for row in by_hand.train
    ] + [
        (
            row.sample_id,
            "test",
            row[LABEL],
            len(kept),
            *probs,
            predict_class(probs),
            max(probs),
            predict_class(full_probs[row]),
        )
        for row, probs in by_hand.predictions(0, kept).items()
    ]
    assert_same_rows(studies.reduced_refit(spark, small_dir), expected)


def test_model_report(spark, small_dir, by_hand, kept):
    n_train, expected = len(by_hand.train), []
    for variant, feature_subset in [("full", None), ("reduced", kept)]:
        holdout_scores, *cv_scores = (
            by_hand.scores(fold, feature_subset) for fold in range(6)
        )
        for metric, value in holdout_scores.items():
            cv_values = [scores[metric] for scores in cv_scores]
            expected += [
                (variant, "cv_mean", metric, n_train, statistics.mean(cv_values)),
                (variant, "cv_std", metric, n_train, statistics.pstdev(cv_values)),
                (variant, "holdout", metric, len(by_hand.rows) - n_train, value),
            ]
    assert_same_rows(studies.model_report(spark, small_dir), expected)


def test_reloaded_tree_classifies_readings(spark, awkward_dir):
    samples = read_labelled_samples(spark, awkward_dir).collect()
    nodes = brute_force.fit_tree(samples)
    fill_values = brute_force.compute_fill_values(samples)
    expected = []
    for row in readings(spark, awkward_dir).collect():
        probs = brute_force.predict_tree_probabilities(nodes, fill_values, row)
        n_missing = sum(row[name] is None for name in MEASUREMENTS)
        expected.append(
            (row.reading_id, n_missing, *probs, predict_class(probs), max(probs))
        )
    assert_same_rows(training.fit_save_score(spark, awkward_dir), expected)
    assert_same_rows(
        training.spark_ml_fit_score(spark, awkward_dir),
        [(row[0], *row[2:]) for row in expected],
    )


def test_both_models_meet_minimum_holdout_accuracy(spark, medium_dir, tmp_path):
    comparison_rows = studies.model_comparison(
        spark, medium_dir, str(tmp_path)
    ).collect()
    accuracy = {
        row.model_name: row
        for row in comparison_rows
        if row.metric == "balanced_accuracy"
    }
    assert len(comparison_rows) == 10
    assert (
        min(accuracy["Decision Tree"].holdout, accuracy["Decision Tree"].cv_mean) >= 0.7
    )
    assert accuracy["Linear Model"].holdout >= 0.62
    assert list_names(spark, VersionedFolder(spark, str(tmp_path)).latest()) == [
        "decision_tree",
        "linear_model",
    ]


def test_full_study_lists_all_outputs(spark, awkward_dir):
    n = storage.csv_scan(spark, awkward_dir).count()
    n_test = -(-n // 5)
    outputs = {
        row.output_name: row[1:]
        for row in studies.full_study_run(spark, awkward_dir).collect()
    }
    assert len(outputs) == 20
    assert outputs["cleaned"] == ("model", n, n)
    assert outputs["cv_full"] == outputs["cv_reduced"] == ("model", n - n_test, 25)
    assert (
        outputs["predictions_full"]
        == outputs["predictions_reduced"]
        == ("model", n_test, n_test)
    )
    assert outputs["attributions"] == ("model", n - n_test, 20 * (n - n_test))
    assert outputs["histogram"] == ("model", n_test, 20)
    assert (outputs["figure_1"], outputs["figure_5"]) == (
        ("explore", n, 3),
        ("explore", n, 16),
    )
