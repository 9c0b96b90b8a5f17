import math
import random

import pytest

from aquagrade.functions.rules import Limit, Rule
from aquagrade.operators import encoding
from aquagrade.operators.cleaning import model_inputs, parse_numeric_columns
from aquagrade.operators.encoding import (
    Feature,
    align_to_vocabulary,
    decode,
    fit_vocabulary,
    encode_one_hot,
)
from aquagrade.operators.labelling import grade_by_rule_sets, with_label
from aquagrade.runtime import create_small_dataframe
from aquagrade.water import LABEL, LABEL_INPUTS, SAMPLE_KEY
from tests.building import DRINKABLE, make_labelled_df, make_raw_df
from tests.comparing import assert_same_rows


def test_parses_valid_numbers_and_returns_null_for_invalid_text(spark):
    valid = {
        " 5 ": 5.0,
        "5.": 5.0,
        "-.5": -0.5,
        "1e3": 1000.0,
        "\v+INF\f": math.inf,
        "-1e999": -math.inf,
    }
    invalid = dict.fromkeys(
        [
            "1d",
            "2f",
            "0x1p3",
            "1_000",
            "1,000",
            "-",
            ".",
            "NaN",
            "",
            "BDL",
            "５",
            "5\x00",
            None,
        ]
    )
    text_df = create_small_dataframe(
        spark, [(text, text) for text in valid | invalid], "text string, value string"
    )
    assert dict(parse_numeric_columns(text_df, ["value"]).collect()) == valid | invalid


def test_numeric_parsing_matches_python_reference_on_random_text(spark):
    def parse_plain_number(text):
        try:
            return (
                float(text) if text.isascii() and not {"_", "a"} & set(text) else None
            )
        except ValueError:
            return None

    rng = random.Random(0)
    tokens = [*"0011579..eE+- \t\n\x01xXpdDf_,٣", "inf", "INITY", "NaN", "0x", "0."]
    texts = {"".join(rng.choices(tokens, k=rng.randrange(1, 6))) for _ in range(30_000)}
    parsed_df = parse_numeric_columns(
        create_small_dataframe(spark, zip(texts, texts), "text string, value string"),
        ["value"],
    )
    assert dict(parsed_df.collect()) == {
        text: parse_plain_number(text) for text in texts
    }


def test_labels_at_rule_boundaries(spark):
    cases = [
        ((6.5, 8.5, "6", "2", "50"), 2),
        ((6.5, 8.5, "6", "2", "51"), 1),
        ((6.0, 9.0, "4", "3", "5000"), 1),
        ((6.0, 9.0, "4", "3", "5001"), 0),
        ((7.0, 8.0, "7", "BDL", "10"), 2),
        ((7.0, 8.0, "BDL", "1", "10"), 0),
        ((7.0, 8.0, "7", "1", "BDL"), 0),
        ((7.0, 8.0, "7", "bdl", "10"), 0),
        ((None, 8.0, "7", "1", "10"), 0),
        ((math.nan, 8.0, "7", "1", "10"), 0),
        ((7.0, 8.0, "NaN", "1", "10"), 0),
        ((7.0, 8.0, "inf", "1", "10"), 2),
    ]
    labelled_df = with_label(
        make_raw_df(spark, (dict(zip(LABEL_INPUTS, values)) for values, _ in cases))
    )
    assert [row[LABEL] for row in labelled_df.orderBy("sample_id").collect()] == [
        label for _, label in cases
    ]


def test_labelling_raises_on_missing_input_column(spark):
    with pytest.raises(ValueError, match="bod_max"):
        with_label(make_raw_df(spark, [DRINKABLE]).drop("bod_max"))


def test_custom_rules_support_special_characters_in_column_names(spark):
    df = create_small_dataframe(
        spark, [("0.2",), ("0.9",), ("n/a",)], "`lead (mg.L)` string"
    )
    labelled_df = with_label(df, [Rule(1, (Limit("lead (mg.L)", upper=0.5),))])
    assert_same_rows(labelled_df, [(0.2, 1), (0.9, 0), (None, 0)])


def test_grading_without_rule_sets_returns_no_rows(spark):
    assert grade_by_rule_sets(make_raw_df(spark, [DRINKABLE]), {}).collect() == []


def test_model_inputs_allows_missing_columns(spark):
    df = create_small_dataframe(
        spark, [(1, "BDL", " NA")], "sample_id int, do_min string, water_body string"
    )
    assert model_inputs(df).first().asDict() == {
        "sample_id": 1,
        "water_body": " NA",
        "do_min": 0.15,
    }


@pytest.fixture(scope="module")
def vocabulary(spark):
    train_df = make_labelled_df(
        spark, ({"water_body": body} for body in ("b", "a", None))
    )
    return fit_vocabulary(train_df, measurements=["ph_min"])


def test_new_rows_are_aligned_to_fitted_vocabulary(spark, vocabulary):
    df = make_labelled_df(
        spark, ({"water_body": body} for body in ("a", "b", "z", None))
    )
    assert_same_rows(
        align_to_vocabulary(df, vocabulary, SAMPLE_KEY),
        [
            (0, [None, 1.0, 0.0], 0),
            (1, [None, 0.0, 1.0], 0),
            (2, [None, 0.0, 0.0], 1),
            (3, [None, 0.0, 0.0], 0),
        ],
    )


def test_missing_vocabulary_column_defaults_to_zero_unless_strict(spark, vocabulary):
    df = create_small_dataframe(
        spark, [(1, "never learned")], "sample_id int, state_name string"
    )
    assert_same_rows(
        align_to_vocabulary(df, vocabulary, SAMPLE_KEY), [(1, [0.0, 0.0, 0.0], 1)]
    )
    with pytest.raises(ValueError, match="ph_min, water_body"):
        align_to_vocabulary(df, vocabulary, SAMPLE_KEY, strict=True)


def test_select_preserves_requested_order_and_skips_unknown_features(vocabulary):
    requested = [
        Feature.named(name) for name in ("water_body_b", "water_body_z", "ph_min")
    ]
    assert [feature.name for feature in vocabulary.select(requested).features] == [
        "water_body_b",
        "ph_min",
    ]
    assert vocabulary.select(None) is vocabulary


def test_decode_maps_all_zeros_to_first_category_and_missing_columns_to_null(
    spark, vocabulary
):
    encoded_df = encode_one_hot(
        make_labelled_df(spark, [{"water_body": "b"}, {}]),
        vocabulary,
        before=SAMPLE_KEY,
    )
    assert_same_rows(
        decode(encoded_df).drop("ph_min"),
        [(0, "b", True, None, False), (1, "a", False, None, False)],
    )


def test_too_many_categories_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(encoding, "MAX_CATEGORIES", 2)
    with pytest.raises(ValueError, match="more than 2 categories"):
        fit_vocabulary(
            make_labelled_df(spark, ({"water_body": body} for body in "abc"))
        )
