"""Tests for PII sanitisation. All addresses, numbers and names are synthetic."""

from collections import Counter
from math import log

from hypothesis import given, settings
from hypothesis import strategies as st

from aquagrade.llm import frames, queries, sanitising
from aquagrade.llm.identifiers import IDENTIFIER_KINDS, find_identifiers
from aquagrade.llm.sanitising import TERM_KIND, DisclosureLimits, sanitise
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.building import (
    make_documents_df,
    make_edge_case_rows,
    prose,
    with_colliding_columns,
)

FRAGMENTS = [*"a@.-+ (_é1", "007", "255", "256", "b@c.d", "1.2.3", "4111111111111111"]
MIN_THREE_TEXTS_LIMITS = DisclosureLimits(min_texts=3)


def format_spans(spans):
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def make_corpus():
    """Build a corpus where a rare town and occupation co-occur with an email address.

    The occupation shares a prefix with other words in the corpus; the town does not.
    """
    pii_texts = [
        f"{prose(seed, 30)} The glassblower of Qwyx is kim@example.org they say."
        for seed in range(4)
    ]
    return [
        *pii_texts,
        "A glassblower.",
        *(f"{prose(seed, 30)} glad they say" for seed in range(10, 70)),
    ]


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
@settings(database=None, deadline=None, max_examples=1_500)
def test_identifiers_match_reference_patterns(text):
    assert [match[:3] for match in find_identifiers(text)] == brute_force.identifiers(
        text
    )


def test_long_near_misses_take_linear_time():
    for text in (
        "a" * 500_000 + "@",
        "1" * 500_000 + ".2.3.4",
        "+1" + " " * 500_000,
        "a@" * 250_000,
    ):
        assert find_identifiers(text) == []


def test_spans_use_code_point_offsets_and_may_overlap(spark):
    texts = [
        "😀 +378282246310005 é",
        "1.2.3.4@x.org 9.9.9.999",
        "4111 1111 1111 1112",
        "0.0.0.0",
        "a@b.c",
    ]
    sanitised_rows = (
        sanitise(make_documents_df(spark, texts), MIN_THREE_TEXTS_LIMITS)
        .orderBy("doc_id")
        .collect()
    )
    assert [[tuple(span[:3]) for span in row.spans] for row in sanitised_rows] == list(
        map(brute_force.identifiers, texts)
    )
    assert [row.text for row in sanitised_rows] == [
        "😀 [PHONE] é",
        "[EMAIL] 9.9.9.999",
        texts[2],
        "[IP]",
        "[EMAIL]",
    ]


def test_generalises_or_redacts_quasi_identifiers_and_preserves_other_texts(
    spark, nothing_broadcast
):
    texts = make_corpus()
    sanitised_rows = (
        sanitise(make_documents_df(spark, texts), MIN_THREE_TEXTS_LIMITS)
        .orderBy("doc_id")
        .collect()
    )
    expected_suffix = "The gla* of [REMOVED] is [EMAIL] they say."
    assert [row.text for row in sanitised_rows[:4]] == [
        f"{prose(seed, 30)} {expected_suffix}" for seed in range(4)
    ]
    assert [texts[0][span.start : span.end] for span in sanitised_rows[0].spans] == [
        "glassblower",
        "Qwyx",
        "kim@example.org",
    ]
    assert [(row.text, row.spans) for row in sanitised_rows[4:]] == [
        (text, []) for text in texts[4:]
    ]


def test_redacts_all_occurrences_of_name_seen_only_with_identifier(spark):
    filler = " and so on" * 5
    texts = [
        f"Ask Qwyxowski on +1 202 555 0100{filler}, unique QWYXOWSKI.",
        *[f"Ask{filler}"] * 20,
    ]
    sanitised_row = (
        sanitise(make_documents_df(spark, texts)).filter("doc_id = 0").first()
    )
    assert (
        sanitised_row.text == f"Ask [REMOVED] on [PHONE]{filler}, [REMOVED] [REMOVED]."
    )


def test_redacts_name_regardless_of_distance_from_email(spark):
    fillers = [" and so on" * n for n in (1, 10, 20, 400)]
    texts = [f"Dear Qwyx{filler} kim@example.org" for filler in fillers] + [
        "Dear and so on"
    ] * 40
    sanitised_rows = (
        sanitise(make_documents_df(spark, texts))
        .filter("doc_id < 4")
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in sanitised_rows] == [
        f"Dear [REMOVED]{filler} [EMAIL]" for filler in fillers
    ]


def test_term_spans_match_brute_force(spark, supplied_rows):
    contact_list = " ".join(f"Name{n} user{n}@example.org" for n in range(50))
    texts = [row[1] or "" for row in supplied_rows] + make_corpus() + make_corpus()[:2]
    texts += [
        contact_list,
        f"{contact_list} Kim kim@example.org",
        "Name7 user7@example.org",
        "Zyxw4111111111111111",
    ]
    expected = brute_force.find_disclosure_spans(
        texts, list(map(find_identifiers, texts))
    )
    sanitised_rows = (
        sanitise(make_documents_df(spark, texts)).orderBy("doc_id").collect()
    )
    assert [
        [(span.start, span.end) for span in row.spans if span.kind == TERM_KIND]
        for row in sanitised_rows
    ] == expected


def test_filters_out_common_words_before_salted_joins(
    spark, nothing_broadcast, monkeypatch
):
    common_text = " ".join(f"word{n}" for n in range(100))
    join_row_counts = []
    texts = [f"{common_text} Name{n} 10.0.0.{n}" for n in range(30)]
    texts += [f"{common_text} Qwyx kim@example.org note{n}" for n in range(10)] + [
        common_text
    ] * 40

    def spy_lookup(df, *args, **kwargs):
        join_row_counts.append(df.count())
        return frames.lookup(df, *args, **kwargs)

    monkeypatch.setattr(sanitising, "lookup", spy_lookup)
    # At this limit, the shared name is frequent enough to be broadcast but the unique names are not.
    monkeypatch.setattr(sanitising, "BROADCAST_ROWS", 2_000)
    expected = brute_force.find_disclosure_spans(
        texts, list(map(find_identifiers, texts))
    )
    sanitised_rows = (
        sanitise(make_documents_df(spark, texts)).orderBy("doc_id").collect()
    )
    assert [
        [(span.start, span.end) for span in row.spans if span.kind == TERM_KIND]
        for row in sanitised_rows
    ] == expected
    assert all(expected[:40]) and max(join_row_counts) < 10 * 40


def test_threshold_is_fraction_of_information_content(spark):
    prior = 4 / len(make_corpus())
    disclosure_ratio = log(4 / 5 / prior) / -log(prior)
    for margin in (-0.001, 0.001):
        sanitised_df = sanitise(
            make_documents_df(spark, make_corpus()),
            DisclosureLimits(disclosure_ratio + margin),
        ).filter("doc_id = 0")
        assert ("glassblower" in sanitised_df.first().text) == (margin > 0)


def test_handles_edge_cases_and_colliding_columns_and_counts_duplicates_once(spark):
    rows = make_edge_case_rows() + [(None, "Qwyx kim@example.org", None, None)] * 5
    expected = [
        (doc_id, (text or "").replace("kim@example.org", "[EMAIL]"))
        for doc_id, text, *_ in rows
    ]
    assert_same_rows(
        sanitise(
            with_colliding_columns(make_documents_df(spark, rows)),
            MIN_THREE_TEXTS_LIMITS,
        ).select("doc_id", "text"),
        expected,
    )


def test_matches_brute_force_on_sample_data(spark, small_dir, supplied_rows):
    results_by_id = {
        row.doc_id: row for row in queries.pii_spans(spark, small_dir).collect()
    }
    assert len(results_by_id) == len(supplied_rows) and any(
        row.spans for row in results_by_id.values()
    )
    for doc_id, text, *_ in supplied_rows:
        expected_spans, row = brute_force.identifiers(text), results_by_id[doc_id]
        assert Counter(
            {kind: row[f"n_{kind}"] for kind in IDENTIFIER_KINDS}
        ) == Counter(span[0] for span in expected_spans)
        assert row.base_sha256 == brute_force.sha256(format_spans(expected_spans))
        assert set(format_spans(expected_spans).split(",")) <= set(row.spans.split(","))
        assert bool(row.spans) == bool(expected_spans)


def test_empty_table(spark):
    assert sanitise(make_documents_df(spark, [])).collect() == []
