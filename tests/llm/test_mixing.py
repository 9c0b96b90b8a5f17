from collections import Counter

import pytest

from aquagrade.llm import queries
from aquagrade.llm.mixing import mix_sources, plan_mix, allocate_targets
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.building import (
    assert_colliding_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    get_executed_plan,
    with_colliding_columns,
)


def assert_meets_targets(plan_rows, input_rows):
    sizes = Counter()
    for row in input_rows:
        sizes[row[3]] += len(brute_force.words(row[1]))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = brute_force.compute_capped_targets(
        sizes, {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    )
    assert_same_rows(
        [(row.doc_id, row.size, row.source_size, row.target) for row in plan_rows],
        [
            (
                row[0],
                len(brute_force.words(row[1])),
                sizes[row[3]],
                float(targets[row[3]]),
            )
            for row in input_rows
        ],
    )
    for source, target in targets.items():
        source_rows = [row for row in plan_rows if row.source == source]
        max_tie_size = max(
            row.size * count for row, count in Counter(source_rows).items()
        )
        assert (
            abs(sum(row.size * row.copies for row in source_rows) - target)
            <= max_tie_size / 2
        )
        assert all(
            row.copies <= 3 and abs(row.copies - target / sizes[source]) < 1
            for row in source_rows
            if row.size
        )


def test_redistributes_excess_from_capped_sources():
    sizes = {"a": 100, "b": 1, "c": 14, "d": 0, "e": 5}
    weights = {"a": 1, "b": 2, "c": 1, "d": 3}
    assert allocate_targets(sizes, weights, 120, max_copies=3) == {
        "a": 75,
        "b": 3,
        "c": 42,
        "d": 0,
        "e": 0,
    }


def test_meets_targets_on_sample_data(spark, small_dir, supplied_rows):
    plan_rows = queries.source_mix(spark, small_dir).collect()
    assert_meets_targets(plan_rows, supplied_rows)
    assert all(row.taken == row.size * row.copies for row in plan_rows)


def test_handles_edge_cases_and_skewed_source_regardless_of_partitioning(spark):
    rows = make_edge_case_rows() + [
        (n, "w " * (n % 50), "en", ["hot", "hot", "É", None, "Z"][n % 5])
        for n in range(800)
    ]
    plan_df = plan_mix(make_documents_df(spark, rows), queries.alternating_weights)
    assert_meets_targets(plan_df.collect(), rows)
    assert "hashpartitioning" not in get_executed_plan(plan_df)
    assert_same_rows(
        plan_mix(
            make_documents_df(spark, rows[::-1]).repartition(5),
            queries.alternating_weights,
        ),
        plan_df,
    )


def test_inclusion_probability_is_proportional_to_size_and_capped_at_one(spark):
    sizes = [1] * 4_000 + [3] * 2_000 + [100] * 20
    plan_df = plan_mix(
        make_documents_df(spark, ["w " * size for size in sizes]),
        {"a": 1},
        6_400 / 12_000,
        size_power=1,
    )
    inclusion_rates = dict(plan_df.groupBy("size").avg("copies").collect())
    assert inclusion_rates == {
        1: pytest.approx(0.2, abs=0.02),
        3: pytest.approx(0.6, abs=0.02),
        100: 1.0,
    }


def test_upsamples_full_rows_and_preserves_colliding_columns(spark):
    docs_df = with_colliding_columns(
        make_documents_df(
            spark,
            [(1, "a b", "en", "x"), (2, "c d e f", "en", "y"), (3, None, "en", "x")],
        )
    )
    assert (
        mix_sources(docs_df, {"x": 1}).collect()
        == docs_df.filter("doc_id = 1").collect() * 3
    )
    assert_colliding_columns_preserved(
        plan_mix(docs_df, {"x": 1}), replaced=["size", "copies"]
    )


def test_empty_table(spark):
    assert (
        plan_mix(make_documents_df(spark, []), queries.alternating_weights).collect()
        == []
    )
