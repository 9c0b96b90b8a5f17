import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from aquagrade.llm import queries
from aquagrade.llm.quality_classifier import (
    drop_low_quality,
    fit_quality_model,
    score_quality,
)
from aquagrade.llm.rule_ensemble import RuleLearner, fit_lasso_logistic
from aquagrade.runtime import create_small_dataframe
from aquagrade.sources.tables import read_table
from tests.llm.building import (
    assert_colliding_columns_preserved,
    make_documents_df,
    junk,
    make_edge_case_rows,
    get_executed_plan,
    prose,
    with_colliding_columns,
)


def make_labels_df(spark, labels):
    return create_small_dataframe(spark, labels, "doc_id long, quality int")


@pytest.fixture(scope="module")
def training(spark):
    texts = [prose(n, 40 + n) if n % 3 else junk(n, 40 + n) for n in range(150)]
    labels = [(n, int(n % 3 > 0)) for n in range(150)] + [
        (900, None),
        (None, 1),
        (5_000, 0),
        (906, 1),
        (901, 7),
    ]
    return make_documents_df(spark, [*texts, *make_edge_case_rows()]), make_labels_df(
        spark, labels
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_quality_model(*training)


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    rules = rng.random((30, 2_000)) < 0.3
    labels = (rng.random(2_000) < 0.2 + 0.6 * rules[0] - 0.15 * rules[1]).astype(float)
    intercept, weights = fit_lasso_logistic(rules, labels, penalty=0.01)
    residuals = labels - 1 / (1 + np.exp(-intercept - weights @ rules))
    gradient = rules @ residuals / len(labels)
    assert (
        residuals.mean() == pytest.approx(0, abs=1e-4)
        and np.abs(gradient).max() <= 0.0101
    )
    assert gradient[weights != 0] == pytest.approx(
        0.01 * np.sign(weights[weights != 0]), abs=1e-4
    )
    assert weights[0] > 0 > weights[1] and np.count_nonzero(weights) < 6


def test_learns_conjunction_and_compiles_to_spark_expression(spark):
    features = np.random.default_rng(1).random((1_500, 3))
    labels = ((features[:, 0] > 0.5) & (features[:, 1] <= 0.4)).astype(float)
    ensemble = RuleLearner().fit(list("xyz"), features[:1_000], labels[:1_000])
    held_out_df = create_small_dataframe(
        spark, features[1_000:].tolist(), "x double, y double, z double"
    )
    scores = np.array(
        held_out_df.select(ensemble.probability(F.struct("*"))).collect()
    ).ravel()
    assert np.mean((scores > 0.5) == labels[1_000:]) > 0.98
    assert len(ensemble.weights) < 20 and "x > " in str(ensemble)


def test_held_out_accuracy_on_sample_data(spark, medium_dir):
    rows = (
        queries.quality_scores(spark, medium_dir)
        .join(read_table(spark, medium_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    assert (
        np.mean([row.predicted == row.quality for row in rows if row.held_out]) >= 0.95
    )


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    flipped_label = F.when(queries.is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    read_table(spark, small_dir, "labels").withColumn(
        "quality", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, small_dir, "documents").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert queries.quality_model(spark, str(tmp_path)) == queries.quality_model(
        spark, small_dir
    )


def test_drops_unseen_low_quality_text_and_preserves_colliding_columns(spark, model):
    docs_df = with_colliding_columns(
        make_documents_df(
            spark,
            [make_text(n, 100) for make_text in (prose, junk) for n in range(500, 520)],
        )
    )
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.collect() == docs_df.filter("doc_id < 20").collect()
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(filtered_df))
    assert_colliding_columns_preserved(
        score_quality(docs_df, model), replaced=["score", "predicted"]
    )


def test_edge_case_scores_are_valid_and_depend_only_on_text(spark, model):
    scored_rows = score_quality(
        make_documents_df(spark, make_edge_case_rows()), model
    ).collect()
    assert len(scored_rows) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert len({row.score for row in scored_rows if not row.text}) == 1


def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, training):
    docs_df, labels_df = training
    assert (
        score_quality(
            docs_df, fit_quality_model(make_documents_df(spark, []), labels_df)
        )
        .first()
        .score
        == 0.5
    )
    assert (
        score_quality(
            docs_df, fit_quality_model(docs_df, make_labels_df(spark, [(1, 1)]))
        )
        .first()
        .score
        == 0.75
    )
    assert not fit_quality_model(docs_df, labels_df, max_training_rows=1).weights


def test_empty_table(spark, model):
    assert score_quality(make_documents_df(spark, []), model).collect() == []
