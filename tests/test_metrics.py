import pytest

from aquagrade.operators import metrics, reshape
from aquagrade.queries import evaluation, evaluation_sql
from aquagrade.runtime import create_small_dataframe
from aquagrade.sources.versions import VersionedFolder
from tests.comparing import assert_matches_sql, assert_same_rows

SCHEMA = "run int, proba_0 double, proba_1 double, proba_2 double, y_true int"

# A 39-row holdout set with known metrics. One entry per leaf: (class probabilities, row counts per true class).
KNOWN_HOLDOUT = [
    ((1, 0, 0), (10, 0, 0)),
    ((0.709957, 0.290043, 0), (1, 1, 0)),
    ((0.620038, 0.379962, 0), (2, 1, 0)),
    ((0.344056, 0.655944, 0), (2, 5, 0)),
    ((0.328657, 0.671343, 0), (1, 1, 0)),
    ((0.169421, 0.830579, 0), (1, 1, 0)),
    ((0.092551, 0.907449, 0), (0, 2, 0)),
    ((0, 1, 0), (0, 9, 0)),
    ((0, 0.017964, 0.982036), (0, 0, 2)),
]


@pytest.fixture(scope="module")
def holdout(spark):
    rows = [
        (1, *probas, label)
        for probas, counts in KNOWN_HOLDOUT
        for label, n in enumerate(counts)
        for _ in range(n)
    ]
    return create_small_dataframe(spark, rows, SCHEMA)


def test_scores_match_known_values(holdout):
    actual = metrics.scores(holdout, []).select(*metrics.METRICS).first()
    assert tuple(actual) == pytest.approx(
        (0.845009, 0.848640, 0.846154, 0.888235, 0.293562), abs=1e-5
    )


def test_confusion_matrix_matches_known_values(holdout):
    cells = (
        metrics.compute_confusion_matrix(holdout, [])
        .orderBy("y_true", "y_pred")
        .collect()
    )
    assert [cell.n for cell in cells] == [13, 4, 0, 2, 18, 0, 0, 0, 2]


def test_classification_report_matches_known_values(holdout):
    report = {
        row.row_name: row[1:]
        for row in metrics.build_classification_report(holdout, []).collect()
    }
    assert report["0"] == pytest.approx((0.866667, 0.764706, 0.8125, 17), abs=1e-5)
    assert report["macro avg"] == pytest.approx(
        (0.894949, 0.888235, 0.889881, 39), abs=1e-5
    )


def test_calibration_matches_known_values(holdout):
    expected = [
        (6, 12, 0.649534, 0.666667),
        (7, 2, 0.709957, 0.5),
        (8, 2, 0.830579, 0.5),
        (9, 23, 0.990390, 1),
    ]
    actual = sorted(map(tuple, metrics.calibration(holdout, []).collect()))
    assert actual == [pytest.approx(row, abs=1e-5) for row in expected]


def test_ties_resolve_to_lowest_class_and_calibration_bins_are_right_closed(spark):
    df = create_small_dataframe(
        spark, [(1, 0.5, 0.5, None, 0), (1, 0.0, 0.0, 1.0, 0)], SCHEMA
    )
    assert_same_rows(metrics.calibration(df, []), [(4, 1, 0.5, 1.0), (9, 1, 1.0, 0.0)])


def test_histogram_includes_max_in_last_bin_and_expands_zero_width_range(spark):
    confidences = [(1, 0.5), (1, 0.75), (1, 1.0), (1, 1.0), (None, 1.0), (None, 1.0)]
    df = create_small_dataframe(
        spark, [(run, value, None, None, None) for run, value in confidences], SCHEMA
    )
    assert_same_rows(
        metrics.compute_confidence_histogram(df, ["run"], bins=2),
        [
            (1, 0, 0.5, 0.75, 1),
            (1, 1, 0.75, 1.0, 3),
            (None, 0, 0.5, 1.0, 0),
            (None, 1, 1.0, 1.5, 2),
        ],
    )


def test_histogram_with_too_many_experiments_to_broadcast(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(reshape, "BROADCAST_ROWS", 0)
    actual = evaluation.confidence_histogram(spark, awkward_dir)
    assert_matches_sql(actual, evaluation_sql.CONFIDENCE_HISTOGRAM, awkward_dir)


def test_report_writes_all_diagnostics(spark, awkward_dir, tmp_path):
    evaluation.evaluation_report(spark, awkward_dir, str(tmp_path))
    output_dir = VersionedFolder(spark, str(tmp_path)).latest()
    sql_by_output = {
        "confusion": evaluation_sql.CONFUSION_MATRIX,
        "report": evaluation_sql.CLASSIFICATION_REPORT,
        "calibration": evaluation_sql.CALIBRATION_CURVE,
        "histogram": evaluation_sql.CONFIDENCE_HISTOGRAM,
    }
    for name, sql in sql_by_output.items():
        assert_matches_sql(spark.read.parquet(f"{output_dir}/{name}"), sql, awkward_dir)
