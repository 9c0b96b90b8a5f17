from collections import Counter

import numpy as np
import pytest

from aquagrade.operators import ordering
from aquagrade.operators.sampling import (
    compute_balanced_class_weights,
    assign_folds,
    allocate_fold_sizes,
    assign_holdout_and_folds,
    sample_per_class,
    split_train_test,
    allocate_train_sizes,
)
from aquagrade.queries import exploration, features
from aquagrade.water import LABEL, SAMPLE_KEY
from tests.building import make_labelled_df


def classes(spark, *counts):
    return make_labelled_df(
        spark,
        [{LABEL: label} for label, count in enumerate(counts) for _ in range(count)],
    )


def collect_by_id(df, column):
    return dict(df.select("sample_id", column).collect())


def max_distribution_difference(sample, population):
    sample, population = np.sort(sample), np.sort(population)
    ecdfs = [
        np.searchsorted(values, population, side="right") / len(values)
        for values in (sample, population)
    ]
    return np.abs(ecdfs[0] - ecdfs[1]).max()


def test_class_weights_balance_observed_classes():
    assert compute_balanced_class_weights([67, 82, 6]) == pytest.approx(
        [0.771144, 0.630081, 8.611111], abs=1e-6
    )
    assert compute_balanced_class_weights([1, 0, 4]) == (2.5, 0.0, 0.625)


@pytest.mark.parametrize(
    ("counts", "quotas"),
    [
        ([84, 102, 8], [67, 82, 6]),
        ([1, 1, 1], [1, 1, 0]),
        ([0, 15, 0], [0, 12, 0]),
        ([0, 0, 0], [0, 0, 0]),
    ],
)
def test_allocates_train_sizes_per_class(counts, quotas):
    assert allocate_train_sizes(counts) == quotas


def test_round_robin_fold_allocation_continues_across_classes():
    assert list(zip(*allocate_fold_sizes([67, 82, 6]))) == [
        (14, 16, 1),
        (14, 16, 1),
        (13, 17, 1),
        (13, 17, 1),
        (13, 16, 2),
    ]


@pytest.mark.parametrize("counts", [(840, 1020, 8), (3, 0, 1), (0, 0, 1), (0, 0, 0)])
def test_holdout_and_folds_match_allocated_sizes(spark, counts):
    actual = Counter(
        assign_holdout_and_folds(classes(spark, *counts), SAMPLE_KEY)
        .select(LABEL, "fold")
        .collect()
    )
    train_sizes = allocate_train_sizes(counts)
    for label, fold_sizes in enumerate(allocate_fold_sizes(train_sizes)):
        assert [actual[label, fold] for fold in range(6)] == [
            counts[label] - train_sizes[label],
            *fold_sizes,
        ]


def test_combined_assignment_matches_split_then_assign_folds(spark):
    df = classes(spark, 300, 200, 9)
    split_df = split_train_test(df, SAMPLE_KEY)
    train_folds = collect_by_id(
        assign_folds(split_df.where("split_name = 'train'"), SAMPLE_KEY), "fold"
    )
    assert (
        collect_by_id(assign_holdout_and_folds(df, SAMPLE_KEY), "fold")
        == dict.fromkeys(range(509), 0) | train_folds
    )


def test_fold_assignment_depends_on_seed_but_not_partitioning(spark, monkeypatch):
    df = classes(spark, 3000, 500, 9)
    folds = collect_by_id(assign_folds(df, SAMPLE_KEY), "fold")
    assert collect_by_id(assign_folds(df, SAMPLE_KEY, seed=1), "fold") != folds
    monkeypatch.setattr(ordering, "WINDOW_ROWS", 2)
    assert collect_by_id(assign_folds(df.repartition(7), SAMPLE_KEY), "fold") == folds


def test_split_rejects_null_labels(spark):
    with pytest.raises(ValueError, match="must be one of"):
        split_train_test(make_labelled_df(spark, [{LABEL: None}]), SAMPLE_KEY)


def test_stratified_split_matches_allocated_sizes_and_ignores_id_order(
    spark, medium_dir
):
    split_pdf = features.stratified_split(spark, medium_dir).toPandas()
    test_pdf = split_pdf[split_pdf.split_name == "test"]
    assert len(test_pdf) == -(-len(split_pdf) // 5)
    assert max_distribution_difference(test_pdf.sample_id, split_pdf.sample_id) < 0.04
    for _, group in split_pdf.groupby(LABEL):
        assert set(zip(group.class_test, group.class_train)) == {
            tuple(group.groupby("split_name").size())
        }


def test_stratified_kfold_matches_allocated_sizes(spark, awkward_dir):
    for _, group in (
        features.stratified_kfold(spark, awkward_dir).toPandas().groupby(LABEL)
    ):
        assert set(map(tuple, group.class_fold_sizes)) == {
            tuple(np.bincount(group.fold - 1, minlength=5))
        }


def test_sample_per_class_keeps_all_rows_of_small_classes(spark):
    sampled = sample_per_class(classes(spark, 500, 0, 3), SAMPLE_KEY, 10).select(
        LABEL, "slot", "class_size"
    )
    assert sorted(sampled.collect()) == [(0, slot, 500) for slot in range(1, 11)] + [
        (2, slot, 3) for slot in (1, 2, 3)
    ]


def test_scatter_sample_is_representative_of_each_class(spark, medium_dir):
    points = exploration.class_scatter(spark, medium_dir).toPandas()
    for label, sampled in (
        exploration.scatter_sample(spark, medium_dir).toPandas().groupby(LABEL)
    ):
        population = points[points[LABEL] == label]
        assert set(sampled.n_points) == {len(population)}
        assert sorted(sampled.slot) == list(range(1, min(1000, len(population)) + 1))
        assert sampled.merge(population).sample_id.nunique() == len(sampled)
        assert all(
            max_distribution_difference(sampled[c], population[c]) <= 0.08
            for c in ("do_min", "temp_max", "sample_id")
        )
