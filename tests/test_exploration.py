"""Tests for the exploration stage using synthetic samples."""

from collections import Counter

import pytest

from aquagrade.operators.shares import (
    compute_class_totals,
    compute_decoded_class_shares,
)
from aquagrade.plans.exploration import summarise_figures, run_exploration
from aquagrade.plans.ingest import get_cleaned_location
from aquagrade.sources.cleaned import write_cleaned_table
from aquagrade.sources.files import list_names
from aquagrade.sources.versions import VersionedFolder
from aquagrade.water import KEY_FEATURES, LABEL
from tests.building import make_labelled_df
from tests.comparing import assert_same_rows

COMPLETE_SAMPLE = dict.fromkeys(KEY_FEATURES, 7.0) | {
    "water_body": "POND",
    "state_name": "North",
    LABEL: 2,
}
EDGE_CASE_SAMPLES = [
    *[COMPLETE_SAMPLE | {"sample_id": 1}] * 3,
    *(COMPLETE_SAMPLE | {name: None} for name in COMPLETE_SAMPLE),
    COMPLETE_SAMPLE
    | {
        "sample_id": None,
        "water_body": "LAKE",
        "state_name": "north",
        "do_min": 0.0,
        LABEL: 0,
    },
    {},
]


def run_exploration_on_samples(spark, samples, output_dir):
    write_cleaned_table(
        make_labelled_df(spark, samples), get_cleaned_location(str(output_dir))
    )
    return run_exploration(spark, str(output_dir))


@pytest.mark.parametrize(
    "samples", [EDGE_CASE_SAMPLES, [{}] * 2, []], ids=["odd", "blank", "empty"]
)
def test_counts_match_input_samples_and_saved_figure_data(spark, tmp_path, samples):
    summary_rows = summarise_figures(
        run_exploration_on_samples(spark, samples, tmp_path)
    ).collect()
    version_dir = VersionedFolder(spark, f"{tmp_path}/explore").latest()
    saved_tables = {
        name: spark.read.parquet(f"{version_dir}/{name}")
        for name in list_names(spark, version_dir)
    }
    assert len(saved_tables) == 9
    assert_same_rows(summary_rows, summarise_figures(saved_tables))
    row_counts = Counter(
        row.figure for row in summary_rows if row.group_name and row.item
    )
    assert (row_counts[1], row_counts[4], row_counts[6]) == (3, 18, 3)

    samples_df = make_labelled_df(spark, samples)
    assert_same_rows(saved_tables["figure_1"], compute_class_totals(samples_df))
    assert_same_rows(
        saved_tables["figure_3"], compute_decoded_class_shares(samples_df, "water_body")
    )
    assert_same_rows(
        saved_tables["figure_7"], compute_decoded_class_shares(samples_df, "state_name")
    )
