import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aquagrade.llm import queries
from aquagrade.llm.line_dedup import MIN_BLOCK_CHARS, remove_aligned_blocks
from aquagrade.llm.patience import align
from tests.comparing import assert_same_rows
from tests.llm.building import (
    assert_colliding_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    with_colliding_columns,
)


def text_of(names: str) -> str:
    """Expand each letter into a 40-character line and each space into an empty line."""
    return "\n".join((char * 40).strip() for char in names)


def test_patience_diff_prefers_unique_lines_over_longest_match():
    assert align("}}}ab", "ab}}}") == [(3, 0), (4, 1)]
    assert align("axbycz", "abcxyz") in (
        [(0, 0), (2, 1), (4, 2), (5, 5)],
        [(0, 0), (1, 3), (3, 4), (5, 5)],
    )


@given(st.text("abcdef", max_size=30), st.text("abcdef", max_size=30))
@settings(database=None, deadline=None)
def test_alignment_is_a_maximal_common_subsequence(left, right):
    boundaries = [(-1, -1), *align(left, right), (len(left), len(right))]
    assert all(left[i] == right[j] for i, j in boundaries[1:-1])
    for start, end in zip(boundaries, boundaries[1:]):
        assert start[0] < end[0] and start[1] < end[1]
        assert not set(left[start[0] + 1 : end[0]]) & set(right[start[1] + 1 : end[1]])


def test_removes_isolated_duplicate_line_but_keeps_short_match(spark):
    texts = [f"own {doc_id}\n{'f' * 50}\nend {doc_id}" for doc_id in range(5)] + [
        "Yes.\none",
        "Yes.\nother",
    ]
    expected = [
        texts[0],
        *(f"own {doc_id}\nend {doc_id}" for doc_id in range(1, 5)),
        *texts[5:],
    ]
    assert [
        row.text
        for row in remove_aligned_blocks(make_documents_df(spark, texts))
        .orderBy("doc_id")
        .collect()
    ] == expected


def test_removes_short_shared_blocks_from_overlapping_documents(spark):
    texts = [
        f"{text_of('abc')}\nown {doc_id}\nYes.\nend {doc_id}" for doc_id in range(2)
    ]
    assert (
        remove_aligned_blocks(make_documents_df(spark, texts))
        .filter("doc_id = 1")
        .first()
        .text
        == "own 1\nend 1"
    )


def test_removes_non_contiguous_and_short_blocks_from_later_documents(spark):
    cases = {
        "abcdef": "abcdef",
        "xbcdy": "xy",
        "azcwe": "zw",
        "ef": "",
        "qab cr": "qr",
        "defxbcdyk": "k",
    }
    deduped_rows = (
        remove_aligned_blocks(make_documents_df(spark, map(text_of, cases)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in deduped_rows] == list(map(text_of, cases.values()))
    assert (
        deduped_rows[4].removed_lines,
        deduped_rows[4].source_ids,
        deduped_rows[5].source_ids,
    ) == ([1, 2, 3, 4], [0], [0, 1])


@pytest.mark.parametrize(("n_chars", "n_lines"), [(MIN_BLOCK_CHARS, 1), (100, 3)])
def test_removes_duplicate_blocks_even_if_all_lines_are_frequent(
    spark, n_chars, n_lines
):
    rng = random.Random(0)
    patterns = [
        "".join(rng.sample("abcdefghijkl", rng.randint(1, 9))) for _ in range(200)
    ]
    expected = []
    for doc_id, pattern in enumerate(patterns):
        blocks = [
            pattern[pos : pos + n_lines] for pos in range(len(pattern) - n_lines + 1)
        ]
        source_lines = "".join(
            next((earlier for earlier in patterns[:doc_id] if block in earlier), "")
            for block in blocks
        )
        expected.append(
            (doc_id, [pos for pos, line in enumerate(pattern) if line in source_lines])
        )
    deduped_df = remove_aligned_blocks(
        make_documents_df(spark, map(text_of, patterns)), n_chars
    )
    assert sum(bool(removed) for _, removed in expected) > 50
    assert_same_rows(deduped_df.select("doc_id", "removed_lines"), expected)


def test_keeps_boilerplate_only_in_first_document(spark, nothing_broadcast):
    texts = [
        f"own {doc_id}\n {text_of('abc')}\r\nend {doc_id}" for doc_id in range(300)
    ]
    expected = [(0, texts[0])] + [
        (doc_id, f"own {doc_id}\nend {doc_id}") for doc_id in range(1, 300)
    ]
    assert_same_rows(
        remove_aligned_blocks(make_documents_df(spark, texts)).select("doc_id", "text"),
        expected,
    )


def test_preserves_edge_case_rows_and_empties_later_duplicates(spark):
    rows = make_edge_case_rows()
    duplicates = [(1000, rows[3][1], "en", "a"), (None, rows[6][1], "de", "a")]
    deduped_df = remove_aligned_blocks(
        make_documents_df(spark, rows + duplicates)
    ).select("doc_id", "text", "lang", "source")
    assert_same_rows(deduped_df, [*rows, (1000, "", "en", "a"), (None, "", "de", "a")])


def test_removes_only_previously_seen_lines_from_sample_data(
    spark, small_dir, supplied_rows
):
    lines_by_doc = {doc_id: text.split("\n") for doc_id, text, *_ in supplied_rows}
    deduped_rows = (
        queries.aligned_line_dedup(spark, small_dir).orderBy("doc_id").collect()
    )
    seen_long_lines = set()
    assert len(deduped_rows) == len(lines_by_doc) and any(
        row.removed_lines for row in deduped_rows
    )
    for row in deduped_rows:
        remaining_lines = [
            line
            for i, line in enumerate(lines_by_doc[row.doc_id])
            if i not in row.removed_lines
        ]
        source_lines = {
            line.strip()
            for source_id in row.source_ids
            if source_id < row.doc_id
            for line in lines_by_doc[source_id]
        }
        assert row.text == "\n".join(remaining_lines)
        assert {
            lines_by_doc[row.doc_id][i].strip() for i in row.removed_lines
        } <= source_lines | {""}
        assert not seen_long_lines & set(remaining_lines)
        seen_long_lines |= {line for line in remaining_lines if len(line.strip()) >= 10}


def test_handles_colliding_columns_and_empty_table(spark):
    assert_colliding_columns_preserved(
        remove_aligned_blocks(
            with_colliding_columns(make_documents_df(spark, [text_of("abc")] * 2))
        )
    )
    assert remove_aligned_blocks(make_documents_df(spark, [])).collect() == []
