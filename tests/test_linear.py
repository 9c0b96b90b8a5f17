import numpy as np
import pytest

from aquagrade.functions.classes import PROBABILITY_COLUMNS
from aquagrade.models.fitting import fit_model
from aquagrade.models.linear import LinearLearner
from aquagrade.queries import training
from aquagrade.queries.inputs import read_labelled_samples
from aquagrade.sources.saved_models import load_models
from aquagrade.water import LABEL
from tests import brute_force
from tests.building import make_labelled_df


def softmax(logits):
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def weighted_log_loss(probabilities, weights):
    return -(weights * np.log(probabilities.clip(1e-300))).sum() / weights.sum()


def minimise_log_loss(feature_matrix, weights):
    """Approximate the minimum unregularised log loss using Newton steps with a fixed upper bound on the Hessian."""
    design_matrix = np.column_stack([np.ones(len(feature_matrix)), feature_matrix])
    row_weights = weights.sum(axis=1, keepdims=True)
    update_matrix = (
        2
        * np.linalg.pinv(design_matrix.T @ (design_matrix * row_weights))
        @ design_matrix.T
    )
    coefficients = np.zeros((design_matrix.shape[1], weights.shape[1]))
    for _ in range(500):
        coefficients += update_matrix @ (
            weights - row_weights * softmax(design_matrix @ coefficients)
        )
    return weighted_log_loss(softmax(design_matrix @ coefficients), weights)


def test_fit_is_near_optimal_and_saved_model_reproduces_predictions(
    spark, medium_dir, tmp_path
):
    predictions = (
        training.linear_model_fit(spark, medium_dir, str(tmp_path))
        .orderBy("sample_id")
        .toPandas()
    )
    [model] = load_models(spark, str(tmp_path)).values()
    rows = read_labelled_samples(spark, medium_dir).orderBy("sample_id").collect()
    fill_values = brute_force.compute_fill_values(rows)
    weights = brute_force.class_weights_by_row(rows)
    matrix = np.array(
        [
            [brute_force.feature_value(row, name, fill_values) for name in fill_values]
            for row in rows
        ]
    )
    probabilities = predictions[list(PROBABILITY_COLUMNS)].to_numpy()

    assert {
        feature.name: fill_value for feature, fill_value in model.fills.items()
    } == fill_values
    assert np.allclose(
        probabilities,
        softmax(matrix @ list(model.coefficients.values()) + model.intercepts),
    )
    assert (
        weighted_log_loss(probabilities, weights)
        <= minimise_log_loss(matrix, weights) + 0.01
    )
    assert (
        brute_force.compute_metrics(predictions.y_true, probabilities)[
            "balanced_accuracy"
        ]
        >= 0.65
    )


def test_class_absent_from_training_has_zero_probability(spark):
    samples = make_labelled_df(
        spark, ({"do_min": float(x), LABEL: 2 * (x > 9)} for x in range(20))
    )
    for row in fit_model(samples, LinearLearner()).predict(samples).collect():
        assert (row.proba_1, row.y_pred) == (0.0, row[LABEL])


def test_single_class_is_predicted_with_probability_one(spark):
    samples = make_labelled_df(
        spark, [{"do_min": 1.0, LABEL: 1}, {"water_body": "POND", LABEL: 1}]
    )
    predictions = fit_model(samples, LinearLearner()).predict(samples)
    assert set(predictions.select(*PROBABILITY_COLUMNS).collect()) == {(0.0, 1.0, 0.0)}
