import csv
from datetime import timedelta
from pathlib import Path

import pytest

from aquagrade.operators.wide import count_indicators_by_period, list_indicators
from aquagrade.queries.inputs import load_saved_trees
from aquagrade.runtime import create_small_dataframe
from aquagrade.sources import cleaned, files, keyed
from aquagrade.sources.cleaned import (
    DELIVERY_COLUMN,
    IncrementalCleanedTable,
    read_cleaned_table,
    write_cleaned_table,
)
from aquagrade.sources.keyed import KeyedTable
from aquagrade.sources.outputs import (
    read_holdout_predictions,
    write_holdout_predictions,
)
from aquagrade.sources.sample_store import SampleStore
from aquagrade.sources.saved_models import load_models, save_models
from aquagrade.sources.versions import VersionedFolder
from aquagrade.water import LABEL, MEASUREMENTS
from tests.awkward import START_TIME
from tests.building import (
    DRINKABLE,
    POLLUTED,
    TREATABLE,
    make_df,
    make_labelled_df,
    make_raw_df,
)
from tests.comparing import assert_same_rows


def test_failed_write_is_not_visible_and_existing_files_are_preserved(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    folder = VersionedFolder(spark, str(tmp_path))
    with folder.new_version() as first_version:
        spark.range(1).write.parquet(first_version)
    with pytest.raises(RuntimeError), folder.new_version() as failed_version:
        spark.range(2).write.parquet(failed_version)
        raise RuntimeError
    assert folder.latest() == first_version
    with folder.new_version() as third_version:
        spark.range(3).write.parquet(third_version)
    assert folder.history() == [first_version, third_version]
    assert (tmp_path / "notes.txt").exists()


def test_cleaned_table_is_plain_csv_and_replaces_previous_version(spark, tmp_path):
    table_path = str(tmp_path)
    write_cleaned_table(
        make_labelled_df(spark, [{"water_body": "OLD"}] * 3), table_path
    )
    samples = [
        {"water_body": "a", "do_min": 0.1 + 0.2, LABEL: 2},
        {"water_body": "A", "state_name": ' "x", y '},
    ]
    write_cleaned_table(make_labelled_df(spark, samples).coalesce(1), table_path)

    [part_file] = Path(VersionedFolder(spark, table_path).latest()).glob("part-*.csv")
    header = [
        "sample_id",
        *MEASUREMENTS,
        "water_body_A",
        "water_body_a",
        'state_name_ "x", y ',
        LABEL,
    ]
    assert list(csv.reader(part_file.read_text().splitlines())) == [
        header,
        ["0", "", "", "0.30000000000000004", "", "", "0", "1", "0", "2"],
        ["1", "", "", "", "", "", "1", "0", "1", "0"],
    ]
    actual = read_cleaned_table(spark, table_path)
    assert (actual.columns, actual.count()) == (header, 2)
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_categories_with_line_breaks_round_trip_through_csv_header(spark, tmp_path):
    water_bodies = ["a\nb", "a\rb", "a\r\nb", "end\\", "#"]
    write_cleaned_table(
        make_labelled_df(spark, ({"water_body": body} for body in water_bodies)),
        str(tmp_path),
    )
    actual = list_indicators(read_cleaned_table(spark, str(tmp_path))).select(
        "sample_id", "indicators"
    )
    assert_same_rows(
        actual,
        [
            (sample_id, [f"water_body_{body}"])
            for sample_id, body in enumerate(water_bodies)
        ],
    )


def test_read_cleaned_table_allows_empty_table_and_raises_if_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_cleaned_table(spark, str(tmp_path))
    write_cleaned_table(make_labelled_df(spark, []), str(tmp_path))
    assert read_cleaned_table(spark, str(tmp_path)).collect() == []


def test_incremental_table_evolves_schema_and_matches_full_rebuild(spark, tmp_path):
    first_batch = [
        {"sample_id": 1, "water_body": "pond"},
        {"sample_id": 2, "ph_min": 7.0},
    ]
    second_batch = [
        {"sample_id": 3, "water_body": "POND", "state_name": "NORTH", LABEL: 1}
    ]
    table = IncrementalCleanedTable(spark, f"{tmp_path}/growing")
    for name, records in [
        ("2023", first_batch),
        ("2024", second_batch),
        ("2024", second_batch),
    ]:
        table.deliver(name, make_labelled_df(spark, records))
    write_cleaned_table(
        make_labelled_df(spark, first_batch + second_batch), f"{tmp_path}/rebuilt"
    )
    rebuilt_df = read_cleaned_table(spark, f"{tmp_path}/rebuilt")

    assert table.read().columns == [*rebuilt_df.columns, DELIVERY_COLUMN]
    assert_same_rows((row[:-1] for row in table.read().collect()), rebuilt_df.collect())
    history = (
        count_indicators_by_period(table.read(), DELIVERY_COLUMN)
        .filter("feature = 'water_body_POND'")
        .drop("feature")
    )
    assert_same_rows(history, [("2023", 0, 2, False), ("2024", 1, 0, True)])
    with pytest.raises(ValueError, match="delivery name"):
        table.deliver("../up", make_labelled_df(spark, second_batch))


def test_incremental_table_reads_one_header_per_schema_and_ignores_failed_delivery(
    spark, tmp_path, monkeypatch
):
    table = IncrementalCleanedTable(spark, str(tmp_path))
    open_calls = []
    for i, (name, body) in enumerate(
        [("a", "pond"), ("b", "pond"), ("c", None), ("a", "lake"), ("d", "pond")]
    ):
        table.deliver(
            name, make_labelled_df(spark, [{"sample_id": i, "water_body": body}])
        )
    monkeypatch.setattr(cleaned, "write_text", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        table.deliver("b", make_labelled_df(spark, [{"water_body": "well"}]))
    monkeypatch.setattr(
        cleaned,
        "open_text",
        lambda *args: open_calls.append(args) or files.open_text(*args),
    )

    actual = table.read().select(
        "sample_id", DELIVERY_COLUMN, "water_body_lake", "water_body_pond"
    )
    assert_same_rows(
        actual, [(3, "a", 1, 0), (1, "b", 0, 1), (2, "c", 0, 0), (4, "d", 0, 1)]
    )
    assert [Path(path).suffix for _, path in open_calls] == [".json", ".csv", ".csv"]


def test_overwriting_one_prediction_output_preserves_others(spark, tmp_path):
    def make_log_df(*entries):
        defaults = {"run_id": 1, "model_name": "Decision Tree", "row_no": 1}
        rows = (
            defaults | {"variant_name": variant, "fold": fold, "proba_1": p}
            for variant, fold, p in entries
        )
        return make_df(spark, rows, "prediction_log")

    write_holdout_predictions(
        make_log_df(("full", 0, 1 / 3), ("full", 1, 0.9), ("reduced", 0, 0.5)),
        str(tmp_path),
    )
    write_holdout_predictions(make_log_df(("reduced", 0, 0.75)), str(tmp_path))
    assert_same_rows(
        read_holdout_predictions(spark, str(tmp_path)).select("output_name", "proba_1"),
        [
            ("test_pred_proba_decision_tree", 1 / 3),
            ("test_pred_proba_reduced_decision_tree", 0.75),
        ],
    )


def test_upsert_keeps_highest_precedence_row_across_snapshots(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "UPSERTS_PER_SNAPSHOT", 2)
    table = KeyedTable(spark, str(tmp_path), ["key"], ["stamp"])
    for rows in [
        [("a", 5), (None, 1)],
        [("b", 1)],
        [("a", 3), (None, 2)],
        [("b", 2), ("b", 2), ("a", 4)],
    ]:
        table.upsert(create_small_dataframe(spark, rows, "key string, stamp int"))
    assert_same_rows(table.read(), [("a", 5), ("b", 2), (None, 2)])


def test_failed_merge_leaves_store_unchanged_and_retry_is_idempotent(spark, tmp_path):
    store = SampleStore(spark, str(tmp_path))
    store.load(make_raw_df(spark, [DRINKABLE | {"temp_min": 20.0}, DRINKABLE]))
    revisions = [
        POLLUTED
        | {"sample_id": 0, "revision_id": 1, "revised_at": START_TIME + timedelta(1)},
        TREATABLE | {"sample_id": 0, "revision_id": 2, "revised_at": START_TIME},
        TREATABLE | {"sample_id": 9, "revision_id": 3, "revised_at": START_TIME},
    ]
    revisions = make_df(spark, revisions, "sample_revisions")
    failing_df = revisions.filter("assert_true(revision_id < 3) IS NULL")

    def read_store():
        return store.read().select(
            "sample_id", "revision_id", "temp_min", LABEL, "previous_quality"
        )

    with pytest.raises(Exception, match="is not true"):
        store.merge(failing_df)
    assert_same_rows(read_store(), [(0, None, 20.0, 2, 2), (1, None, None, 2, 2)])
    for _ in range(2):
        store.merge(revisions)
        assert_same_rows(
            read_store(),
            [(0, 1, None, 0, 2), (1, None, None, 2, 2), (9, 3, None, 1, None)],
        )


def test_trees_round_trip_through_save_and_load(spark, awkward_dir, tmp_path):
    trees = load_saved_trees(spark, awkward_dir)
    save_models(spark, trees, str(tmp_path))
    loaded = load_models(spark, str(tmp_path))
    assert loaded == trees
    assert [tree.features for tree in loaded.values()] == [
        tree.features for tree in trees.values()
    ]
