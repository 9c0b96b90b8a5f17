"""Test queries on small synthetic datasets against manually calculated results."""

from math import log

import pytest

from aquagrade.queries import (
    cleaning,
    evaluation,
    exploration,
    features,
    scoring,
    storage,
)
from aquagrade.sources.saved_models import TREE_SCHEMA
from tests.awkward import START_TIME
from tests.building import DRINKABLE, HEADER, POLLUTED, TREATABLE, make_df
from tests.comparing import assert_same_rows

NORTH, SOUTH = (
    {"state_name": state, "water_body": "POND", "sample_year": 2024}
    for state in ("N", "S")
)
SAMPLES = [
    DRINKABLE | NORTH,
    TREATABLE | NORTH | {"temp_max": 90.0},
    DRINKABLE | NORTH | {"bod_max": "NA", "temp_max": 10.0},
    POLLUTED | SOUTH | {"temp_max": 11.0},
    POLLUTED | SOUTH | {"temp_max": 12.0, "do_min": "BDL", "coliform_max": "many"},
    POLLUTED | SOUTH | {"temp_max": 13.0, "do_min": "BDL"},
    POLLUTED | SOUTH | {"temp_max": 16.5, "do_min": "<1", "ph_max": 9.5},
]
READINGS = [
    {
        "reading_id": reading_id,
        "water_body": water_body,
        "state_name": "N",
        "received_at": START_TIME,
    }
    for reading_id, water_body in [
        (1, "POND"),
        (2, "Pond"),
        (2, "Pond"),
        (3, "Pond"),
        (4, "NA"),
    ]
]
CSV_FILES = [
    [
        f"{HEADER},Remark",
        "7,8.5,BDL,1,10,POND,",
        "6,8,7,,20",
        "",
        '7,"8',
        "1,2,3,4,5,6,7,8",
    ],
    ["Year"],
]
PREDICTION_LOG = [
    {"run_id": 1, "model_name": "m", "fold": 0, "y_true": 1}
    | {"variant_name": variant, "row_no": row_no, f"proba_{k}": 1.0}
    for row_no, predicted_classes in enumerate(
        [(1, 1), (1, 0), (0, 1), (2, 1), (0, 2), (1,)]
    )
    for variant, k in zip(("full", "reduced"), predicted_classes)
]
STUMP = {
    "model_name": "Stump",
    "features": [{"name": "do_min", "fill": 6.0}],
    "nodes": [
        {"node": 1, "feature": "do_min", "threshold": 4.0, "weights": [5.0, 0.0, 3.0]},
        {"node": 2, "weights": [4.0, 0.0, 0.0]},
        {"node": 3, "weights": [1.0, 0.0, 3.0]},
    ],
}
GRADE_LIMITS = [
    {"rule_set": "fish", "grade": 1, "measure_name": "do_min", "lower_limit": 1.0},
    {"rule_set": "fish", "grade": 5, "measure_name": "do_min", "lower_limit": 7.0},
    {"rule_set": "fish", "grade": 5, "measure_name": "bod_max", "upper_limit": 1.0},
]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("worked")
    lines = [
        {"file_id": file_id, "line_no": line_no, "line_text": line}
        for file_id, file_lines in enumerate(CSV_FILES)
        for line_no, line in enumerate(file_lines)
    ]
    tables = {
        "water_samples": SAMPLES,
        "field_readings": READINGS,
        "sample_csv_lines": lines,
        "prediction_log": PREDICTION_LOG,
    }
    dataframes = {
        name: make_df(spark, records, name) for name, records in tables.items()
    }
    dataframes["tree_models"] = make_df(spark, [STUMP], TREE_SCHEMA)
    dataframes["grade_limits"] = make_df(
        spark,
        GRADE_LIMITS,
        "rule_set string, grade int, measure_name string, lower_limit double, upper_limit double",
    )
    for name, df in dataframes.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return lambda query: query(spark, str(data_dir))


def test_text_column_profile(run):
    actual_df = run(cleaning.text_column_profile).filter(
        "column_name IN ('do_min', 'bod_max', 'do_max')"
    )
    expected = [
        ("do_min", 0, 4, 3, 2, True, "BDL"),
        ("bod_max", 1, 6, 0, 0, False, None),
        ("do_max", 7, 0, 0, 0, False, None),
    ]
    assert_same_rows(actual_df, expected)


def test_threshold_predicate(run):
    actual_by_id = {
        row[0]: row[1:] for row in run(cleaning.threshold_predicate).collect()
    }
    assert actual_by_id[0] == (True, True, [], [])
    assert actual_by_id[1] == (False, True, ["coliform_max"], [])
    assert actual_by_id[2] == (False, False, ["bod_max"], ["bod_max"])
    assert actual_by_id[6] == (False, False, ["ph_max", "do_min"], ["ph_max", "do_min"])


def test_rule_table_label(run):
    expected = [(5, 2), (5, 2), (1, 1), (1, 1), (0, 0), (0, 0), (0, 0)]
    assert_same_rows(
        run(cleaning.rule_table_label),
        [(sample_id, "fish", *values) for sample_id, values in enumerate(expected)],
    )


def test_label_gap_audit(run):
    assert_same_rows(
        run(cleaning.label_gap_audit),
        [("N", 2024, 3, 1, 0, 1, 1.0), ("S", 2024, 4, 4, 4, 0, 0.0)],
    )


def test_csv_file_validation(run):
    actual_df = (
        run(storage.csv_file_validation)
        .selectExpr("*", "size(missing_columns)")
        .drop("missing_columns")
    )
    assert_same_rows(
        actual_df,
        [
            (0, 7, ["Remark"], True, 1, 1, 1, 1, 1, 17),
            (1, 1, [], False, 0, 0, 0, 0, 0, 22),
        ],
    )


def test_csv_type_inference(run):
    actual_rows = (
        run(storage.csv_type_inference).orderBy("file_id", "column_no").collect()
    )
    assert [
        row.inferred_type for row in actual_rows
    ] == "bigint double string double bigint string double string".split()
    assert [row[-3:] for row in actual_rows[2:4]] == [(0, 1, 1), (1, 1, 0)]


def test_cleaned_scan(run):
    assert_same_rows(
        run(storage.cleaned_scan).filter("column_no IN (1, 3) OR column_no > 7"),
        [
            (1, "temp_min", "double", 7, 7, None, None, None),
            (3, "do_min", "double", 7, 1, 0.15, 7.0, 22.3),
            (8, "state_name_S", "int", 7, 0, 0.0, 1.0, 4.0),
            (9, "water_quality", "int", 7, 0, 0.0, 2.0, 3.0),
        ],
    )


def test_leaf_class_counts(run):
    expected = [
        ("Stump", 2, 0, 1.0, 3, 0, 0, 1.0),
        ("Stump", 3, 2, 0.75, 2, 1, 1, 0.25),
    ]
    assert_same_rows(run(scoring.leaf_class_counts), expected)


def test_saved_tree_scores_by_state(run):
    north = ("Stump", "N", 3, 1 / 3, 1 / 6, 1 / 3, -log(0.75 * 2**-52 * 0.25) / 3, 2)
    south = ("Stump", "S", 4, 0.75, 6 / 7, 0.75, log(4) / 4, 1)
    assert_same_rows(run(scoring.saved_tree_scores_by_state), [north, south])


def test_box_outliers(run):
    assert_same_rows(run(exploration.box_outliers), [(6, None, 0, 16.5, "high", 16.0)])


def test_unseen_categories(run):
    assert_same_rows(
        run(features.unseen_categories),
        [("water_body", "Pond", 2, 0.5, START_TIME.date())],
    )


def test_variant_agreement(run):
    assert [row[-5:] for row in run(evaluation.variant_agreement).collect()] == [
        (5, 1, 1, 2, 0.2)
    ]


def test_pairwise_points(run):
    actual_df = (
        run(exploration.pairwise_points).filter("sample_id = 6").drop("sample_id")
    )
    pairs = [
        ("temp_max", "ph_min", 16.5, 7.0),
        ("temp_max", "ph_max", 16.5, 9.5),
        ("ph_min", "ph_max", 7.0, 9.5),
    ]
    assert_same_rows(actual_df, [(*pair, "Other") for pair in pairs])
