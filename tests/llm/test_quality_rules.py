import random
import re
from collections import Counter
from math import log2, sqrt

import pytest

from aquagrade.llm import quality_rules, queries
from aquagrade.llm.frames import WORD_PATTERN
from aquagrade.llm.quality_rules import (
    LanguageReference,
    QualityThresholds,
    apply_quality_rules,
    fit_language_references,
)
from aquagrade.runtime import session_settings
from aquagrade.sources.tables import read_table
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.building import (
    assert_colliding_columns_preserved,
    make_documents_df,
    junk,
    make_edge_case_rows,
    get_executed_plan,
    prose,
    with_colliding_columns,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
CORPUS = [
    (n, prose(n, 300, lang), lang, "a") for n, lang in enumerate(["en", "de"] * 20)
]
CORPUS += [(100 + n, junk(n, 300), "en", "a") for n in range(4)] + [
    (200, junk(0, 300), "rare", "a")
]


@pytest.fixture(scope="module")
def references(spark):
    return fit_language_references(make_documents_df(spark, CORPUS), n_common_words=10)


@pytest.fixture
def shuffled_rows(spark, monkeypatch):
    """Yield a list that tracks the number of shuffle records written by each pass over the documents."""
    records_per_pass = []

    def count_shuffle_records(plan):
        metric = plan.metrics().get("shuffleRecordsWritten")
        children = plan.children()
        child_records = sum(
            count_shuffle_records(children.apply(i)) for i in range(children.size())
        )
        return child_records + (metric.get().value() if metric.isDefined() else 0)

    def spy_collect_bounded(df, *_):
        rows = df.collect()
        records_per_pass.append(
            count_shuffle_records(df._jdf.queryExecution().executedPlan())
        )
        return rows

    monkeypatch.setattr(quality_rules, "collect_bounded", spy_collect_bounded)
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield records_per_pass


def assert_common_words_match(references, rows, n_common_words):
    words_by_lang = {row[2]: [] for row in rows}
    for _, text, lang, _ in rows:
        words_by_lang[lang] += re.findall(WORD_PATTERN, text or "")
    assert {reference.lang for reference in references} == {
        lang for lang in words_by_lang if words_by_lang[lang]
    }
    for reference in references:
        words = words_by_lang[reference.lang]
        ranked = sorted(
            Counter(filter(str.isalpha, words)).items(),
            key=lambda pair: (-pair[1], pair[0]),
        )
        expected = [(word, n / len(words)) for word, n in ranked[:n_common_words]]
        assert list(zip(reference.words, reference.word_shares)) == expected


def jensen_shannon_distance(counts, reference_probs):
    observed_probs = [count / sum(counts) for count in counts]
    return sqrt(
        sum(
            p * log2(2 * p / (p + q))
            for pair in zip(observed_probs, reference_probs)
            for p, q in (pair, pair[::-1])
            if p
        )
        / 2
    )


def test_base_counts_for_edge_case_and_repetitive_texts(spark, references):
    rng = random.Random(0)
    unique_words = [f"w{n}" for n in range(100)]
    texts = [
        "".join(rng.choices(["a ", "a\n", "<b>\t", "a ", "\n", " "], k=n))
        for n in range(120)
    ]
    texts += [
        "a " * 8,
        "a " * 9,
        " ".join(unique_words[:19]),
        " ".join(unique_words[:20]),
        "ab c " * 4 + "a bc " * 4,
    ]
    texts += [" ".join(unique_words[:n] + unique_words[:9]) for n in (50, 51)]
    rows = [
        (n, text, "en", "a") for n, text in enumerate(texts)
    ] + make_edge_case_rows()
    result_df = apply_quality_rules(make_documents_df(spark, rows), references)
    assert_same_rows(
        result_df.select(BASE_COLUMNS),
        [(row[0], *brute_force.compute_base_counts(row[1])) for row in rows],
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", get_executed_plan(result_df))


def test_references_use_all_documents_of_languages_with_enough_data(references):
    assert [reference.lang for reference in references] == ["de", "en"]
    words = [word for row in CORPUS if row[2] == "en" for word in row[1].split()]
    common_words = Counter(filter(str.isalpha, words)).most_common(10)
    assert dict(zip(references[1].words, references[1].word_shares)) == {
        word: n / len(words) for word, n in common_words
    }
    assert references[1].characters[-1] == 0


def test_selects_most_frequent_words_regardless_of_length(spark):
    docs_df = make_documents_df(spark, ["nevertheless " * 5 + "because " * 3 + "of a"])
    (reference,) = fit_language_references(docs_df, n_common_words=2, min_words=1)
    assert (reference.words, reference.word_shares) == (
        ["nevertheless", "because"],
        [0.5, 0.3, 0.2],
    )


def test_rare_words_are_not_shuffled(spark, shuffled_rows):
    rows = [(n, prose(n, 1_000), "en", "a") for n in range(300)]
    assert_common_words_match(
        fit_language_references(
            make_documents_df(spark, rows).coalesce(2), n_common_words=10
        ),
        rows,
        10,
    )
    assert len(shuffled_rows) == 2
    assert (
        0
        < sum(shuffled_rows)
        < len({word for row in rows for word in row[1].split()}) / 10
    )


def test_finds_common_words_when_numbers_dominate_top_buckets(spark, shuffled_rows):
    numeric_text = " ".join(map(str, list(range(2)) * 100 + list(range(50)) * 10))
    rows = [*CORPUS, (300, f"{numeric_text} sum sum sum total total of", None, "a")]
    assert_common_words_match(
        fit_language_references(
            make_documents_df(spark, rows), n_common_words=2, min_words=1
        ),
        rows,
        2,
    )
    assert len(shuffled_rows) == 3


def test_uniform_word_frequencies_need_no_extra_pass(spark, shuffled_rows):
    rows = [
        *CORPUS[:10],
        (300, " ".join(dict.fromkeys(prose(300, 40_000).split())), "xx", "a"),
    ]
    assert_common_words_match(
        fit_language_references(
            make_documents_df(spark, rows), n_common_words=5, min_words=1
        ),
        rows,
        5,
    )
    assert len(shuffled_rows) == 2


@pytest.mark.parametrize("n_buckets", [1, 64, 4096])
def test_common_words_with_edge_cases_and_ties_are_independent_of_bucket_count(
    spark, monkeypatch, n_buckets
):
    monkeypatch.setattr(quality_rules, "WORD_BUCKETS", n_buckets)
    tied_text = "1 2 3 " * 50 + " ".join("zyxwvutsrqponmlkjihgfedcba")
    rows = [
        *CORPUS,
        *make_edge_case_rows(),
        (300, tied_text, "tied", "a"),
        (301, " ", "blank", "a"),
        (302, "1 2", "digits", "a"),
    ]
    assert_common_words_match(
        fit_language_references(
            make_documents_df(spark, rows), n_common_words=3, min_words=0
        ),
        rows,
        3,
    )


def test_character_frequencies_are_length_weighted_medians(spark):
    docs_df = make_documents_df(
        spark, ["12", "34", "56", "abcd", "abcd", None, "", " " * 50]
    )
    assert [
        reference.characters
        for reference in fit_language_references(docs_df, min_words=1)
    ] == [[0, 1, 0, 0, 0, 0]]


@pytest.mark.parametrize(
    ("min_expected", "counts", "shares"),
    [(0, [2, 0, 3], [0.3, 0.2, 0.5]), (5, [2, 3], [0.5, 0.5])],
)
def test_distances_match_worked_example(spark, min_expected, counts, shares):
    reference = LanguageReference(
        "xx", [0.2, 0.7, 0.05, 0.0, 0.05, 0.0], ["the", "of"], [0.3, 0.2, 0.5]
    )
    thresholds = QualityThresholds(
        min_judged_chars=1, min_judged_words=1, min_expected=min_expected
    )
    row = apply_quality_rules(
        make_documents_df(spark, ["the Été, the 42 #"]), [reference], thresholds
    ).first()
    assert row.character_distance == pytest.approx(
        jensen_shannon_distance([4, 8, 1, 2, 1, 1], reference.characters)
    )
    assert row.word_distance == pytest.approx(jensen_shannon_distance(counts, shares))


def test_keeps_prose_with_wrong_language_label_and_rejects_junk(spark, references):
    texts = [prose(500 + n, 20 + 10 * n, "de") for n in range(30)] + [
        junk(500 + n, 300) for n in range(12)
    ]
    result_rows = (
        apply_quality_rules(make_documents_df(spark, texts), references)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept for row in result_rows] == [True] * 30 + [False] * 12
    assert {row.nearest_lang for row in result_rows[5:30]} == {"de"}
    assert (
        result_rows[0].word_distance is None
        and result_rows[0].character_distance is None
    )


def test_matches_brute_force_and_labels_on_sample_data(spark, medium_dir):
    tables = [read_table(spark, medium_dir, name) for name in ("documents", "labels")]
    rows = (
        queries.quality_rule_results(spark, medium_dir)
        .join(tables[0], "doc_id")
        .join(tables[1], "doc_id")
        .collect()
    )
    assert all(
        tuple(row[name] for name in BASE_COLUMNS[1:])
        == brute_force.compute_base_counts(row.text)
        for row in rows
    )
    assert all(row.kept != row.base_failed for row in rows if row.quality)
    assert sum(row.kept for row in rows if not row.quality) <= 0.1 * sum(
        not row.quality for row in rows
    )


def test_handles_edge_cases_colliding_columns_and_missing_references(spark):
    assert [
        reference.lang
        for reference in fit_language_references(
            with_colliding_columns(make_documents_df(spark, make_edge_case_rows()))
        )
    ] == [None]
    assert fit_language_references(make_documents_df(spark, [])) == []
    result_df = apply_quality_rules(
        with_colliding_columns(make_documents_df(spark, [junk(0, 100)])), []
    )
    assert_colliding_columns_preserved(result_df, replaced=["kept", "n_words"])
    assert result_df.select("kept", "word_distance").collect() == [(True, None)]
    assert apply_quality_rules(make_documents_df(spark, []), []).collect() == []
