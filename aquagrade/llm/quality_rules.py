"""Quality rules based on distribution divergence, using only built-in DataFrame functions.

Prose in a given language has a stable distribution of character classes and of common words. Both histograms of a
document are compared with each language's reference by Jensen-Shannon distance (0 to 1), and the document passes if
some language is close on both. A check is skipped if its histogram has too few characters or words.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from aquagrade.functions.literals import array_literal
from aquagrade.llm.frames import let, text_or_empty, with_struct_fields, split_words
from aquagrade.llm.text_counts import (
    repeated_line_count,
    repeated_word_count,
    symbol_count,
)
from aquagrade.runtime import collect_bounded

# Inputs with more languages than this are rejected.
MAX_LANGUAGES = 500
# Each language's words are first counted by hash bucket, then the largest buckets are searched for common words.
# These two settings affect performance only, not results.
WORD_BUCKETS = 4096
BUCKETS_PER_COMMON_WORD = 4
CHARACTER_CLASSES = (
    "space",
    "small or uncased letter",
    "capital",
    "digit",
    "punctuation",
    "symbol",
)
_NON_UPPERCASE_LETTERS_PATTERN = r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+"
# Removed in this order after the non-uppercase letters. Any remaining characters count as symbols.
_REMAINING_CLASS_PATTERNS = (r"\p{L}+", r"\p{N}+", r"[\p{P}&&[^!#%&*@\\_{}]]+")
# Sampling noise grows with the bin count. These extra bins allow for its greater variability when there are few bins.
_SPARE_BINS = 6
_REFERENCE_TYPE = "array<struct<lang string, characters array<double>, words array<string>, word_shares array<double>>>"


@dataclass(frozen=True)
class LanguageReference:
    """Reference distributions for one language.

    `characters` holds the relative frequencies of the `CHARACTER_CLASSES`. `word_shares` holds those of the common
    `words`, most frequent first, followed by one entry for all other words.
    """

    lang: str | None
    characters: Sequence[float]
    words: Sequence[str]
    word_shares: Sequence[float]


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the quality rules. The maximum distances are asymptotic limits for infinitely long text.

    Shorter texts may diverge further, by `noise_factor` times the sampling noise for their word count. Common words
    with an expected count below `min_expected` are pooled into one bin to keep that noise low.
    """

    min_words: int = 20
    max_repeated_percent: int = 30
    max_character_distance: float = 0.15
    max_word_distance: float = 0.22
    min_judged_chars: int = 200
    min_judged_words: int = 50
    noise_factor: float = 2.0
    min_expected: float = 5.0


def fit_language_references(
    docs: DataFrame, n_common_words: int = 24, min_words: int = 2_000
) -> list[LanguageReference]:
    """Fit a reference for each `lang`, including null, that has at least `min_words` words across its documents.

    Character shares are length-weighted medians over documents, and common words must be alphabetic, which makes
    the references robust to junk in the corpus.
    """
    medians = [
        F.percentile(
            F.when(F.col("character_class") == class_idx, F.col("share")),
            0.5,
            F.col("n"),
        )
        for class_idx in range(len(CHARACTER_CLASSES))
    ]
    bucket = F.when(F.col("bucket").isNotNull(), F.struct("n", "bucket"))
    n_buckets = BUCKETS_PER_COMMON_WORD * n_common_words
    top_buckets = F.slice(
        F.sort_array(F.collect_list(bucket), asc=False), 1, n_buckets + 1
    ).alias("fullest")
    totals = (
        _build_histograms(docs)
        .groupBy("lang")
        .agg(F.sum(bucket.n).alias("n_words"), F.array(*medians), top_buckets)
    )
    languages = collect_bounded(
        totals.filter(F.col("n_words") >= min_words), MAX_LANGUAGES, "languages"
    )
    top_words = _find_common_words(
        docs, {row.lang: row.fullest for row in languages}, n_buckets, n_common_words
    )
    references = []
    for lang, n_words, shares, _ in sorted(
        languages, key=lambda row: (row.lang is None, row.lang)
    ):
        counts = [*top_words[lang].values(), n_words - sum(top_words[lang].values())]
        char_shares = [share / (sum(shares) or 1) for share in shares]
        references.append(
            LanguageReference(
                lang, char_shares, list(top_words[lang]), [n / n_words for n in counts]
            )
        )
    return references


def apply_quality_rules(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return `docs` with counts, distances and pass/fail flags added. Requires no shuffle.

    The counts are n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words. base_failed flags too few words or
    too much repetition. nearest_lang is the best-matching reference, regardless of `lang`, and character_distance and
    word_distance are measured against it. A distance is null if the text is too short or there are no references.
    kept is true if neither the base rule nor a distance check fails. Null and empty texts have zero counts and fail
    the base rule. Duplicate rows are preserved, and empty input returns an empty result.
    """
    text = text_or_empty()

    def compute_metrics(words: Column, stripped: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(stripped),
            "n_symbols": symbol_count(stripped),
            "n_dup_lines": repeated_line_count(text),
            "n_repeat_words": repeated_word_count(words),
        }
        fit = _nearest_reference(
            words, _character_counts(text, stripped), references, thresholds
        )
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items()),
            fit.alias("fit"),
        )

    def evaluate_rules(metrics: Column) -> Column:
        is_repetitive = (
            100 * metrics.n_repeat_words
            > thresholds.max_repeated_percent * metrics.n_words
        )
        base_failed = (metrics.n_words < thresholds.min_words) | is_repetitive
        return F.struct(
            *(
                metrics[n].alias(n)
                for n in (
                    "n_words",
                    "word_chars",
                    "n_symbols",
                    "n_dup_lines",
                    "n_repeat_words",
                )
            ),
            base_failed.alias("base_failed"),
            (~base_failed & (F.coalesce(metrics.fit.strain, F.lit(0.0)) <= 1)).alias(
                "kept"
            ),
            *(
                metrics.fit[name].alias(name)
                for name in ("nearest_lang", "character_distance", "word_distance")
            ),
        )

    metrics_col = let(
        split_words(text),
        lambda words: let(
            F.array_join(words, ""), lambda stripped: compute_metrics(words, stripped)
        ),
    )
    return with_struct_fields(docs, let(metrics_col, evaluate_rules))


def jensen_shannon_distance(counts: Column, total: Column, reference: Column) -> Column:
    """Return the base-2 Jensen-Shannon distance between `counts`, which sum to `total`, and a distribution."""

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    shares = F.transform(counts, lambda count: count / total)
    terms = F.zip_with(shares, reference, lambda p, q: kl_term(p, q) + kl_term(q, p))
    return F.sqrt(F.greatest(_array_sum(terms) / 2, F.lit(0.0)))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _pooled(bins: Column, n_unpooled: Column) -> Column:
    """Keep the first `n_unpooled` bins and the last bin, and sum those in between into a single bin."""

    def pool(values: Column, n: Column) -> Column:
        middle = F.slice(values, n + 1, F.size(values) - n - 1)
        return F.concat(
            F.slice(values, 1, n), F.array(_array_sum(middle), F.element_at(values, -1))
        )

    return let(bins, lambda values: let(n_unpooled, lambda n: pool(values, n)))


def _character_counts(text: Column, stripped: Column) -> Column:
    """Return the histogram over `CHARACTER_CLASSES`. `stripped` is `text` with all whitespace removed."""

    def lengths_after_removal(remaining: Column) -> Column:
        stages = [text, stripped, remaining]
        for pattern in _REMAINING_CLASS_PATTERNS:
            stages.append(F.regexp_replace(stages[-1], pattern, ""))
        return F.array(*map(F.length, stages))

    return let(
        let(
            F.regexp_replace(stripped, _NON_UPPERCASE_LETTERS_PATTERN, ""),
            lengths_after_removal,
        ),
        lambda lengths: F.transform(
            lengths,
            lambda length, i: length - F.coalesce(F.get(lengths, i + 1), F.lit(0)),
        ),
    )


def _bucket(word: Column) -> Column:
    """Return the word's hash bucket. Each language has its own set of `WORD_BUCKETS` buckets."""
    return F.hash("lang", F.pmod(F.hash(word), WORD_BUCKETS))


def _is_language_in(languages: Collection[str | None]) -> Column:
    is_non_null_match = F.col("lang").isin(
        [lang for lang in languages if lang is not None]
    )
    return is_non_null_match | (F.col("lang").isNull() & F.lit(None in languages))


def _build_histograms(docs: DataFrame) -> DataFrame:
    """Build word and character histograms per `lang` in a single pass, skipping documents without words.

    Each row has either a `bucket`, where `n` is its word count, or a `character_class` and `share`, where `n` is the
    total character count of the documents with that share.
    """
    text = text_or_empty()
    stats_struct = let(
        split_words(text),
        lambda words: F.struct(
            words.alias("words"),
            let(
                F.array_join(words, ""),
                lambda stripped: _character_counts(text, stripped),
            ).alias("counts"),
            F.length(text).cast("long").alias("n_chars"),
        ),
    )
    non_empty_docs = with_struct_fields(
        docs.select("lang", "text"), stats_struct
    ).filter("size(words) > 0")
    # Append a null sentinel to represent the whole document. It is exploded into one row per character class.
    words = non_empty_docs.selectExpr(
        "lang", "counts", "n_chars", "explode(array_append(words, NULL)) AS word"
    )
    entries = words.selectExpr(
        "*",
        "posexplode_outer(IF(word IS NULL, counts, NULL)) AS (character_class, count)",
    )
    bucket = F.when(F.col("word").isNotNull(), _bucket(F.col("word"))).alias("bucket")
    # Round to limit the exact median's memory use to 1,001 distinct values per class.
    bins = entries.groupBy(
        "lang", bucket, "character_class", F.expr("round(count / n_chars, 3) AS share")
    )
    return bins.agg(F.expr("sum(IF(word IS NULL, n_chars, 1)) AS n"))


def _find_common_words(
    docs: DataFrame,
    top_buckets: Mapping[str | None, Sequence[Row]],
    n_buckets: int,
    n_words: int,
) -> dict[str | None, dict[str, int]]:
    """Return each language's most frequent words with exact counts, given its `top_buckets` in descending order.

    A bucket's count is an upper bound for every word in it. Searching the first `n_buckets` buckets is therefore enough
    if `n_words` of their words each exceed the next bucket's count. Otherwise, fall back to counting all words of that
    language.
    """
    # Upper bound on the count of any word outside the searched buckets, for languages that have such words.
    upper_bounds = {
        lang: buckets[n_buckets].n
        for lang, buckets in top_buckets.items()
        if len(buckets) > n_buckets
    }
    # Pruning is ineffective when bucket counts are near-uniform, as in scripts written without spaces.
    pruned_langs = [
        lang
        for lang, bound in upper_bounds.items()
        if top_buckets[lang][n_words - 1].n >= 2 * bound
    ]
    candidate_buckets = [
        row.bucket for lang in pruned_langs for row in top_buckets[lang][:n_buckets]
    ]
    is_candidate = _is_language_in(top_buckets.keys() - pruned_langs) | _bucket(
        F.col("word")
    ).isin(candidate_buckets)
    top_words = _collect_top_words(docs, top_buckets.keys(), is_candidate, n_words)
    fallback_langs = [
        lang
        for lang in pruned_langs
        if sum(n > upper_bounds[lang] for n in top_words[lang].values()) < n_words
    ]
    if fallback_langs:
        top_words |= _collect_top_words(docs, fallback_langs, F.lit(True), n_words)
    return top_words


def _collect_top_words(
    docs: DataFrame,
    languages: Collection[str | None],
    is_candidate: Column,
    n_words: int,
) -> dict[str | None, dict[str, int]]:
    words = docs.filter(_is_language_in(languages)).select(
        "lang", F.explode(split_words(text_or_empty())).alias("word")
    )
    counts = words.filter(is_candidate).groupBy("lang", "word").count()
    # Rank alphabetic words first instead of filtering, so that the regex runs only once per distinct word.
    counts = counts.withColumn(
        "count", F.when(F.col("word").rlike(r"^[\p{L}\p{M}]+\z"), F.col("count"))
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    )
    top_df = counts.withColumn("place", rank).filter(F.col("place") <= n_words)
    top_words = {lang: {} for lang in languages}
    for row in sorted(
        collect_bounded(top_df, len(languages) * n_words, "common words"),
        key=lambda row: row.place,
    ):
        if row["count"]:
            top_words[row.lang][row.word] = row["count"]
    return top_words


def _word_counts(words: Column, vocabulary: Sequence[str]) -> Column:
    """Map each `vocabulary` word present in `words` to its count, by run-length encoding the sorted array."""

    def run_lengths(sorted_words: Column) -> Column:
        ends = F.transform(
            sorted_words,
            lambda word, i: F.when(~word.eqNullSafe(F.get(sorted_words, i + 1)), i + 1),
        )
        lengths = let(
            F.array_compact(ends),
            lambda run_ends: F.transform(
                run_ends,
                lambda end, i: end - F.coalesce(F.get(run_ends, i - 1), F.lit(0)),
            ),
        )
        return F.map_from_arrays(F.array_distinct(sorted_words), lengths)

    return let(
        F.sort_array(F.filter(words, lambda word: word.isin(list(vocabulary)))),
        run_lengths,
    )


def _nearest_reference(
    words: Column,
    char_counts: Column,
    references: Sequence[LanguageReference],
    thresholds: QualityThresholds,
) -> Column:
    """Return the reference match with the lowest `strain`, the larger of its two distance-to-threshold ratios."""

    def adjust_threshold(
        max_distance: float, n_bins: Column, n_samples: Column
    ) -> Column:
        noise = (n_bins + _SPARE_BINS) / (8 * log(2) * F.greatest(n_samples, F.lit(1)))
        return F.sqrt(max_distance**2 + thresholds.noise_factor * noise)

    def count_unpooled(reference: Column) -> Column:
        common_shares = F.slice(reference.word_shares, 1, F.size(reference.words))
        return F.size(
            F.filter(
                common_shares,
                lambda share: share * F.size(words) >= thresholds.min_expected,
            )
        )

    def compute_distances(doc: Column, reference: Column) -> Column:
        top_counts = F.transform(
            reference.words,
            lambda word: F.coalesce(doc.words[word], F.lit(0)).cast("double"),
        )
        observed = let(
            top_counts,
            lambda counts: F.concat(
                counts, F.array(F.size(words) - _array_sum(counts))
            ),
        )
        observed, expected = (
            _pooled(bins, count_unpooled(reference))
            for bins in (observed, reference.word_shares)
        )
        n_chars = _array_sum(doc.characters)
        char_distance = jensen_shannon_distance(
            doc.characters, n_chars, reference.characters
        )
        word_distance = jensen_shannon_distance(observed, F.size(words), expected)
        return F.array(
            F.when(n_chars >= max(1, thresholds.min_judged_chars), char_distance),
            F.when(F.size(words) >= max(1, thresholds.min_judged_words), word_distance),
        )

    def score_match(distances: Column, reference: Column) -> Column:
        # Characters within a word are not independent, so the word count is the sample size for both histograms.
        max_ratio = F.greatest(
            distances[0]
            / adjust_threshold(
                thresholds.max_character_distance,
                F.size(reference.characters),
                F.size(words),
            ),
            distances[1]
            / adjust_threshold(
                thresholds.max_word_distance,
                count_unpooled(reference) + 2,
                F.size(words),
            ),
        )
        return F.struct(
            max_ratio.alias("strain"),
            F.when(max_ratio.isNotNull(), reference.lang).alias("nearest_lang"),
            distances[0].alias("character_distance"),
            distances[1].alias("word_distance"),
        )

    def find_best_match(doc: Column) -> Column:
        refs = array_literal(
            [vars(reference) for reference in references], _REFERENCE_TYPE
        )
        return F.array_min(
            F.transform(
                refs,
                lambda ref: let(
                    compute_distances(doc, ref), lambda dists: score_match(dists, ref)
                ),
            )
        )

    vocabulary = sorted({word for reference in references for word in reference.words})
    return let(
        F.struct(
            char_counts.alias("characters"),
            _word_counts(words, vocabulary).alias("words"),
        ),
        find_best_match,
    )
