import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from aquagrade.operators import ordering
from aquagrade.operators.boxes import compute_box_stats, compute_exact_quartiles
from aquagrade.operators.density import compute_density_curves
from aquagrade.operators.imputation import compute_exact_medians, impute_missing_values
from aquagrade.operators.ordering import rank_by_size, add_running_totals
from aquagrade.operators.pairs import compute_correlations, count_by_grid_cell
from aquagrade.operators.quantiles import compute_exact_quantiles
from aquagrade.operators.shares import (
    compute_class_totals,
    compute_decoded_class_shares,
)
from aquagrade.queries import cleaning, exploration, features
from aquagrade.queries.inputs import read_labelled_samples
from aquagrade.queries.inputs_sql import null_if_missing
from aquagrade.runtime import session_settings, create_small_dataframe
from aquagrade.sources.versions import VersionedFolder
from aquagrade.water import LABEL
from tests.building import make_labelled_df
from tests.comparing import assert_same_rows, run_sql


def make_temperature_df(spark, *values):
    return make_labelled_df(spark, ({"temp_max": value} for value in values))


@pytest.mark.parametrize("window_rows", [1000, 40])
def test_running_totals_continue_across_slices_of_skewed_group(
    spark, monkeypatch, window_rows
):
    monkeypatch.setattr(ordering, "WINDOW_ROWS", window_rows)
    sizes = {"hot": 300, None: 50, "lone": 1}
    df = create_small_dataframe(
        spark,
        [(group, x) for group, n in sizes.items() for x in range(n)],
        "g string, x int",
    )
    actual = add_running_totals(
        df.repartition(5),
        ["g"],
        ["x"],
        {"total": "x"},
        list(sizes.values()),
        {"after": "x"},
    )
    expected = [
        (group, x, total, x + 1 if x + 1 < n else None)
        for group, n in sizes.items()
        for x, total in enumerate(accumulate(range(n)))
    ]
    assert_same_rows(actual.drop("slice"), expected)
    assert (
        actual.groupBy("g", "slice").count().agg(F.max("count")).first()[0]
        <= 2 * window_rows
    )


def test_ranks_are_consecutive_across_partitions(spark):
    groups = [(f"station {i}", i % 3) for i in range(200)]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ranked_df = rank_by_size(
            create_small_dataframe(spark, groups, "name string, n int"), "name"
        )
    sorted_groups = sorted(groups, key=lambda group: (-group[1], group[0]))
    assert ranked_df.rdd.getNumPartitions() > 1
    assert_same_rows(
        ranked_df, [(*group, rank) for rank, group in enumerate(sorted_groups, start=1)]
    )


@pytest.mark.parametrize("window_rows", [1000, 50])
def test_exact_quantiles_match_numpy_across_distributions(
    spark, monkeypatch, window_rows
):
    monkeypatch.setattr(ordering, "WINDOW_ROWS", window_rows)
    rng = random.Random(0)
    series = {
        "one cell": [1e12 + rng.random() for _ in range(200)],
        "both signs": [
            rng.gauss(0, 1) * 10 ** rng.randrange(-9, 9) for _ in range(201)
        ],
        "mostly equal": [0.0, -0.0] * 60 + [rng.random() for _ in range(50)],
        None: [3.0],
    }
    records = [
        {"state_name": name, "do_min": value}
        for name, values in series.items()
        for value in [None, *values]
    ]
    probs = [0, 0.25, 0.5, 0.9, 1]
    actual = compute_exact_quantiles(
        make_labelled_df(spark, records), ["do_min", "ph_min"], probs, by="state_name"
    )
    assert actual == {
        name: {"do_min": pytest.approx(np.quantile(v, probs), rel=1e-14)}
        for name, v in series.items()
    }


def test_median_imputation_averages_middle_values_for_even_counts(spark):
    medians = compute_exact_medians(
        make_temperature_df(spark, 1.0, 2.0, 3.0, 10.0, None)
    )
    imputed_row = impute_missing_values(
        make_labelled_df(spark, [{"ph_min": 7.0}]), medians
    ).first()
    assert medians == {"temp_max": 2.5}
    assert (imputed_row.temp_max, imputed_row.ph_min, imputed_row.n_filled) == (
        2.5,
        None,
        1,
    )


def test_box_stats_match_known_values(spark):
    df = make_temperature_df(spark, 1.0, 2.0, 3.0, 4.0, 5.0, 100.0, None)
    stats_df = compute_box_stats(
        df, ["temp_max"], compute_exact_quartiles(df, ["temp_max"])
    )
    assert_same_rows(stats_df, [("temp_max", 0, 6, 2.25, 3.5, 4.75, 1.0, 5.0, 1)])


def test_density_matches_known_values_and_skips_constant_features(spark):
    df = make_temperature_df(spark, 1.0, 2.0, 3.0).withColumn("ph_min", F.lit(7.0))
    _, midpoint, _ = (
        compute_density_curves(df, ["temp_max", "ph_min"], points=3)
        .orderBy("point_no")
        .collect()
    )
    assert (midpoint.x, midpoint.bandwidth, midpoint.density) == pytest.approx(
        (2, 0.802742, 0.318156), abs=1e-6
    )


def test_correlation_is_pairwise_and_null_where_undefined(spark):
    pairs = [(1.0, 2.0), (2.0, 4.0), (3.0, 7.0), (None, 100.0)]
    df = make_labelled_df(
        spark, ({"do_min": x, "temp_max": y, "ph_min": 0.1} for x, y in pairs)
    )
    actual = {
        row[:2]: row[2:]
        for row in compute_correlations(
            df, ["do_min", "temp_max", "ph_min", "ph_max"]
        ).collect()
    }
    assert len(actual) == 16
    assert actual["temp_max", "do_min"] == (3, pytest.approx(0.993399, abs=1e-6))
    assert actual["temp_max", "temp_max"] == (4, 1.0)
    assert actual["ph_min", "temp_max"] == (4, None)
    assert actual["ph_max", "do_min"] == (0, None)


def test_grid_counts_handle_boundary_negative_and_large_values(spark):
    df = make_labelled_df(
        spark, ({"do_min": x, "temp_max": 1e300} for x in (-0.25, -0.1, -0.0, 0.2))
    )
    cells = count_by_grid_cell(df, ["do_min", "temp_max"]).select("x_low", "y_low", "n")
    assert_same_rows(cells, [(-0.25, 1e300, 2), (0.0, 1e300, 2)])


def test_class_aggregates_handle_null_categories_and_empty_input(spark):
    df = make_labelled_df(spark, [{LABEL: 2}, {LABEL: 0}])
    assert_same_rows(
        compute_decoded_class_shares(df, "water_body"), [(None, 2, 2, 0.5, 0.0, 0.5, 1)]
    )
    assert_same_rows(
        compute_class_totals(make_labelled_df(spark, [])),
        [(2, "A", 1, 0), (1, "C", 2, 0), (0, "Other", 3, 0)],
    )


def test_approx_density_error_is_within_one_percent_of_peak(spark, medium_dir):
    exact_pdf = exploration.class_density(spark, medium_dir).toPandas()
    approx_pdf = exploration.approx_class_density(spark, medium_dir).toPandas()
    joined_pdf = exact_pdf.merge(
        approx_pdf, on=["feature", LABEL, "point_no"], suffixes=("", "_pooled")
    )
    assert len(joined_pdf) == len(approx_pdf) == 2400
    for _, curve in joined_pdf.groupby(["feature", LABEL]):
        assert np.allclose(curve.x, curve.x_pooled)
        assert (
            curve.density - curve.density_pooled
        ).abs().max() <= 0.01 * curve.density.max()


def test_approx_box_stats_have_bounded_rank_error_and_exact_whiskers(spark, medium_dir):
    samples = read_labelled_samples(spark, medium_dir).toPandas()
    box_stats = exploration.approx_box_stats(spark, medium_dir).collect()
    assert len(box_stats) == 15
    for stats in box_stats:
        values = samples[samples[LABEL] == stats[LABEL]][stats.feature].dropna()
        for p, quantile in [(0.25, stats.q1), (0.5, stats.median), (0.75, stats.q3)]:
            assert (values < quantile).sum() <= (p + 0.001) * len(values) + 1
            assert (values > quantile).sum() <= (1.001 - p) * len(values) + 1
        iqr_margin = 1.5 * (stats.q3 - stats.q1) + 1e-9
        inliers = values[values.between(stats.q1 - iqr_margin, stats.q3 + iqr_margin)]
        assert (stats.n, stats.n_outliers) == (len(values), len(values) - len(inliers))
        assert (stats.whisker_low, stats.whisker_high) == (inliers.min(), inliers.max())


def test_output_table_is_imputed_with_approx_medians(spark, medium_dir, tmp_path):
    samples = read_labelled_samples(spark, medium_dir).orderBy("sample_id").toPandas()
    estimates = features.approx_feature_medians(
        spark, medium_dir, str(tmp_path)
    ).collect()
    imputed_pdf = (
        spark.read.parquet(VersionedFolder(spark, str(tmp_path)).latest())
        .orderBy("sample_id")
        .toPandas()
    )
    assert len(estimates) == 5
    for feature, n_present, n_filled, fill_value in estimates:
        values = samples[feature]
        assert (n_present, n_filled) == (values.count(), values.isna().sum())
        assert (
            max((values < fill_value).sum(), (values > fill_value).sum())
            <= 0.501 * n_present + 1
        )
        assert imputed_pdf[feature].equals(values.fillna(fill_value))


def test_approx_cardinality_is_within_five_percent(spark, medium_dir):
    estimates = cleaning.approx_column_cardinality(spark, medium_dir).collect()
    assert len(estimates) == 5
    for name, n_present, n_distinct in estimates:
        value_expr = null_if_missing(f"{name}::VARCHAR")
        count_sql = f"SELECT count({value_expr}) AS n, count(DISTINCT {value_expr}) AS d FROM water_samples"
        [exact] = run_sql(count_sql, medium_dir).to_pylist()
        assert (n_present, n_distinct) == (
            exact["n"],
            pytest.approx(exact["d"], rel=0.05),
        )
