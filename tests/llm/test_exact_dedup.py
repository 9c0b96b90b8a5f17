import re

import pytest
from pyspark.sql import functions as F

from aquagrade.llm import queries
from aquagrade.llm.exact_dedup import MergeTree, drop_copies, mark_duplicates
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.building import (
    assert_colliding_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    get_executed_plan,
    with_colliding_columns,
)

DEDUP_COLUMNS = ["doc_id", "keep_id", "group_size", "kept", "text_digest"]


def test_matches_brute_force_on_sample_data(spark, small_dir, supplied_rows):
    assert_same_rows(
        queries.exact_duplicate_groups(spark, small_dir),
        brute_force.find_exact_duplicates(supplied_rows),
    )


def test_keeps_longest_raw_text_and_breaks_ties_by_smallest_id(spark):
    marked_df = mark_duplicates(
        make_documents_df(spark, ["ab", "a\tb", "a b", "a b", "AB"])
    )
    assert_same_rows(
        marked_df.select("doc_id", "keep_id"), [(0, 1), (1, 1), (2, 1), (3, 3), (4, 4)]
    )


def test_deep_merge_tree_handles_edge_cases_and_hot_key(spark, nothing_broadcast):
    rows = make_edge_case_rows() + [
        (doc_id, "hot" + " " * (doc_id % 7), "en", "a") for doc_id in range(600)
    ]
    marked_df = mark_duplicates(
        make_documents_df(spark, rows), MergeTree(fan_in=2, rounds=5)
    )
    assert_same_rows(
        marked_df.select(DEDUP_COLUMNS), brute_force.find_exact_duplicates(rows)
    )
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(marked_df))
    deduped_df = drop_copies(make_documents_df(spark, rows))
    assert (
        get_executed_plan(deduped_df).count("hashpartitioning(range")
        == MergeTree.rounds
    )
    assert_same_rows(deduped_df, marked_df.where("kept").select(deduped_df.columns))


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    marked_df = mark_duplicates(
        make_documents_df(spark, ["ab", "cd", "c d", "efg"]),
        MergeTree(digest=lambda text: F.lit(b"same")),
    )
    assert_same_rows(
        marked_df.select("doc_id", "keep_id"), [(0, 0), (1, 2), (2, 2), (3, 3)]
    )


def test_preserves_colliding_columns(spark):
    docs_df = with_colliding_columns(
        make_documents_df(spark, ["a", "a", (1, "a", "en", "a")])
    )
    assert_colliding_columns_preserved(mark_duplicates(docs_df), replaced=["kept"])
    assert drop_copies(docs_df).collect() == docs_df.where("doc_id = 0").collect()


def test_empty_table(spark):
    assert mark_duplicates(make_documents_df(spark, [])).collect() == []


def test_merge_tree_rejects_fan_in_of_one():
    with pytest.raises(ValueError, match="fan-in"):
        MergeTree(fan_in=1)
