import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from aquagrade.llm import jaccard_join, queries, shingles
from aquagrade.llm.components import find_connected_components
from aquagrade.llm.jaccard_join import (
    drop_near_copies,
    mark_near_duplicates,
    find_similar_pairs,
)
from aquagrade.llm.signatures import build_index_entry
from aquagrade.runtime import create_small_dataframe
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.building import (
    assert_colliding_columns_preserved,
    make_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    prose,
    with_colliding_columns,
)

RESULT_COLUMNS = ["doc_id", "n_shingles", "component_id"]


def make_near_duplicate_clusters() -> list[tuple]:
    """Build a large cluster near the similarity threshold, a smaller cluster and a long chain of cumulative edits."""
    texts = [
        apply_random_edits(prose(1, 80), seed, seed % 4 + 1) for seed in range(330)
    ]
    texts += [apply_random_edits(prose(2, 120), seed, seed % 5) for seed in range(40)]
    texts.append(prose(3, 150))
    for seed in range(25):
        texts.append(apply_random_edits(texts[-1], seed, 1))
    texts += ["One two", "one  TWO", "one", "É é é", "é é é", "a b c d"]
    random.Random(0).shuffle(texts)
    return [(doc_id, text, "en", "a") for doc_id, text in enumerate(texts)]


def test_matches_brute_force_on_sample_data(spark, small_dir, supplied_rows):
    assert_same_rows(
        queries.near_duplicate_groups(spark, small_dir),
        brute_force.find_near_duplicates(supplied_rows, 3, 90),
    )


@pytest.mark.parametrize(
    ("n_words", "percent", "lists"), [(3, 90, 4096), (5, 80, 4096), (3, 90, 2)]
)
def test_clusters_across_many_blocks_counters_and_tiles(
    spark, monkeypatch, nothing_broadcast, n_words, percent, lists
):
    monkeypatch.setattr(shingles, "MAX_LISTS", lists)
    monkeypatch.setattr(shingles, "BLOCK_BYTES", 60_000)
    monkeypatch.setattr(shingles, "COUNTER_BYTES", 150_000)
    monkeypatch.setattr(jaccard_join, "TILE_ROWS", 60)
    rows = make_near_duplicate_clusters() + make_edge_case_rows()
    expected = brute_force.find_near_duplicates(rows, n_words, percent)
    assert 50 < len({row[2] for row in expected}) < len(rows) - 50
    assert_same_rows(
        mark_near_duplicates(make_documents_df(spark, rows), n_words, percent).select(
            RESULT_COLUMNS
        ),
        expected,
    )


@pytest.mark.parametrize("max_lists", [4096, 4, 3])
def test_shingle_frequency_levels_are_independent_of_hop_count(
    spark, monkeypatch, max_lists
):
    rows = make_near_duplicate_clusters() + [
        (None, None, None, None),
        (-1, " ", "en", "a"),
    ]
    n_bytes = sum(len((row[1] or "").encode()) for row in rows)
    monkeypatch.setattr(shingles, "BLOCK_BYTES", n_bytes // 30)
    monkeypatch.setattr(shingles, "COUNTER_BYTES", n_bytes // 10)
    monkeypatch.setattr(shingles, "MAX_LISTS", max_lists)
    shingle_sets = {
        text: brute_force.shingles(text, 3) for text in {row[1] or "" for row in rows}
    }
    doc_freqs = Counter(
        shingle for shingle_set in shingle_sets.values() for shingle in shingle_set
    )
    expected = [
        (
            brute_force.sha256(text),
            sorted((doc_freqs[shingle] - 1).bit_length() for shingle in shingle_set),
        )
        for text, shingle_set in shingle_sets.items()
    ]
    levels_df = shingles.map_shingle_sets(
        make_documents_df(spark, rows),
        3,
        lambda _, levels: (sorted(levels.tolist()),),
        "levels array<int>",
    )
    assert_same_rows(levels_df.selectExpr("lower(hex(digest))", "levels"), expected)


def test_fan_in_per_task_is_bounded_for_hot_shingle(monkeypatch):
    monkeypatch.setattr(shingles, "MAX_LISTS", 16)
    n_blocks = 4_000
    n_counters = 1_000
    hot_shingle = np.array([2**63 + 5], np.uint64)
    hop = shingles._Hop.first(n_counters)
    counts_by_task = dict.fromkeys(range(n_blocks), 1)
    while hop.span:
        received_counts = {}
        for sender, n in counts_by_task.items():
            received_counts.setdefault(
                hop.tallies(sender, hot_shingle, np.array([n]))["receiver"][0].as_py(),
                [],
            ).append(n)
        assert max(map(len, received_counts.values())) <= 16 * n_blocks / n_counters
        hop = hop.following()
        counts_by_task = {
            receiver: sum(counts) for receiver, counts in received_counts.items()
        }
    assert counts_by_task == {n_counters // 2: n_blocks}


def test_finds_all_similar_pairs_of_distinct_texts(spark):
    rows = make_near_duplicate_clusters()
    shingle_sets = {
        row[0]: brute_force.shingles(row[1], 2)
        for row in {row[1]: row for row in reversed(rows)}.values()
    }
    expected = [
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in combinations(sorted(shingle_sets), 2)
        if brute_force.are_similar(shingle_sets[a], shingle_sets[b], 85)
    ]
    assert_same_rows(
        find_similar_pairs(make_documents_df(spark, rows), 2, 85), expected
    )


@pytest.mark.parametrize("percent", [30, 60, 67, 75, 76, 80, 90, 100])
def test_similar_sets_share_signature_that_passes_positional_filter(percent):
    rng, n_similar = np.random.default_rng(percent), 0
    for _ in range(1_500):
        tokens = np.sort(rng.integers(1, 2**63, rng.integers(1, 60), np.uint64))
        levels = rng.choice(
            [[1, 6, 12], [6, 12, 12], [12, 12, 12]][rng.integers(3)], len(tokens)
        )
        mask_a, mask_b = rng.random((2, len(tokens))) > (100 - percent) / 200
        if (mask_a & mask_b).any() and 100 * (mask_a & mask_b).sum() >= percent * (
            mask_a | mask_b
        ).sum():
            entries = [
                build_index_entry(tokens[mask], levels[mask], percent)
                for mask in (mask_a, mask_b)
            ]
            sigs_a, sigs_b = (
                {posting[0]: posting[1:] for posting in zip(*entry[-3:])}
                for entry in entries
            )
            bounds = [
                sigs_a[s][0] + sigs_b[s][0] + max(sigs_a[s][1], sigs_b[s][1])
                for s in sigs_a.keys() & sigs_b.keys()
            ]
            assert min(bounds) <= (mask_a ^ mask_b).sum()
            n_similar += 1
    assert n_similar > 300


@pytest.mark.parametrize(("n_filled_in", "n_groups"), [(1, 1), (8, 3_000)])
def test_templated_documents_skip_pairwise_comparison(
    spark, monkeypatch, n_filled_in, n_groups
):
    unresolved_group_counts = []
    original_pairs_across_groups = jaccard_join._pairs_across_groups

    def spy_pairs_across_groups(postings, percent):
        unresolved_group_counts.append(postings.select("root").distinct().count())
        return original_pairs_across_groups(postings, percent)

    monkeypatch.setattr(jaccard_join, "_pairs_across_groups", spy_pairs_across_groups)
    template = prose(1, 100)
    docs_df = make_documents_df(
        spark,
        [
            " ".join([template, *(f"{n}-{k}" for k in range(n_filled_in))])
            for n in range(3_000)
        ],
    )
    assert (
        mark_near_duplicates(docs_df, 3, 90).select("component_id").distinct().count()
        == n_groups
    )
    assert unresolved_group_counts[0] <= 1


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(12)]
    docs_df = make_documents_df(
        spark, [" ".join(words), " ".join(words[:11]), " ".join(words[2:])]
    )
    assert_same_rows(
        mark_near_duplicates(docs_df, 3, 90).select(RESULT_COLUMNS),
        [(0, 10, 0), (1, 9, 0), (2, 8, 2)],
    )


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(200, 400)),
        (500, 500),
    ]
    expected = [(node, 0) for node in range(1, 100)] + [
        (node, 200) for node in [*range(201, 400), 999]
    ]
    assert_same_rows(
        find_connected_components(
            create_small_dataframe(spark, edges, "a long, b long")
        ),
        expected,
    )


def test_keeps_one_row_per_cluster_and_preserves_colliding_columns(spark):
    text = prose(5, 200)
    rows = [(3, text, "en", "a")] * 2 + [
        (4, apply_random_edits(text, 1, 1), "en", "a"),
        (None, text, None, None),
        "",
        None,
    ]
    docs_df = with_colliding_columns(make_documents_df(spark, rows))
    deduped_df = drop_near_copies(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text"), [(3, text), (4, ""), (5, None)]
    )
    assert_colliding_columns_preserved(deduped_df)
    assert_colliding_columns_preserved(
        mark_near_duplicates(docs_df), replaced=["component_id"]
    )


def test_empty_table(spark):
    assert mark_near_duplicates(make_documents_df(spark, [])).collect() == []
