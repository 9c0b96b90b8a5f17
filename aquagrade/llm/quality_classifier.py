"""A quality classifier: a sparse rule ensemble over text statistics, scored entirely in the JVM."""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquagrade.llm.frames import (
    apply_preserving_columns,
    let,
    uniform_from_hash,
    text_or_empty,
    with_struct_fields,
    split_words,
)
from aquagrade.llm.rule_ensemble import RuleEnsemble, RuleLearner
from aquagrade.runtime import checkpoint_dataframe, create_small_dataframe


def _safe_ratio(numerator: Column, denominator: Column) -> Column:
    return numerator / F.greatest(denominator, F.lit(1))


def _char_ratio_statistic(pattern: str) -> Callable[[Column, Column], Column]:
    return lambda text, words: _safe_ratio(
        F.regexp_count(text, F.lit(pattern)), F.length(text)
    )


def _count_adjacent_repeats(words: Column) -> Column:
    return F.size(F.filter(words, lambda word, idx: word == F.get(words, idx - 1)))


# Each statistic depends only on the text and its words, never on document metadata.
STATISTICS: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: F.size(words),
    "chars_per_word": lambda text, words: _safe_ratio(F.length(text), F.size(words)),
    "words_per_line": lambda text, words: F.size(words) / F.size(F.split(text, "\n")),
    "distinct_word_share": lambda text, words: _safe_ratio(
        F.size(F.array_distinct(words)), F.size(words)
    ),
    "echoed_word_share": lambda text, words: _safe_ratio(
        _count_adjacent_repeats(words), F.size(words)
    ),
    "capital_share": _char_ratio_statistic(r"\p{Lu}"),
    "digit_share": _char_ratio_statistic("[0-9]"),
    "punctuation_share": _char_ratio_statistic("[.,;:?]"),
    "symbol_share": _char_ratio_statistic(r"[!#$%&*+<=>@^_`{|}~]"),
}


def text_statistics(text: Column, names: Sequence[str] = tuple(STATISTICS)) -> Column:
    """Return a struct of the named `STATISTICS` as doubles. Values are never null or NaN."""
    return let(
        split_words(text),
        lambda words: F.struct(
            *(
                STATISTICS[name](text, words).cast("double").alias(name)
                for name in names
            )
        ),
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    learner: RuleLearner = RuleLearner(),
    max_training_rows: int = 20_000,
) -> RuleEnsemble:
    """Fit a model to `labels` (doc_id, quality) using the text of at most `max_training_rows` labelled documents.

    Sampling is by hash of doc_id, so it is deterministic. Labels other than 0 and 1 and labels with no matching
    document are ignored. Rows are not deduplicated. With no labels, the model scores every text 0.5.
    """
    valid_labels = labels.filter(F.col("quality").isin(0, 1)).select(
        "doc_id", F.col("quality").cast("int")
    )
    valid_labels = checkpoint_dataframe(
        valid_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sample_key = uniform_from_hash(F.lit(learner.seed), F.col("doc_id"))
    # Filter out rows well beyond the expected sample cutoff before sorting.
    candidates = valid_labels.filter(
        sample_key * valid_labels.count() < 2 * max_training_rows + 100
    )
    sampled_rows = candidates.orderBy(sample_key, "doc_id", "quality").take(
        max_training_rows
    )
    sample = F.broadcast(
        create_small_dataframe(
            docs.sparkSession, sampled_rows, "doc_id long, quality int"
        )
    )
    examples = with_struct_fields(
        docs.select("doc_id", "text").join(sample, "doc_id"),
        text_statistics(text_or_empty()),
    )
    examples = (
        examples.orderBy(sample_key, "quality", *STATISTICS)
        .limit(max_training_rows)
        .select("quality", *STATISTICS)
    )
    training_data = np.array(examples.collect(), float).reshape(-1, 1 + len(STATISTICS))
    return learner.fit(list(STATISTICS), training_data[:, 1:], training_data[:, 0])


def score_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float = 0.3
) -> DataFrame:
    """Return `docs` with score (the probability of label 1) and predicted (1 if score >= `threshold`, else 0) added.

    Computes only the statistics used by the model's rules and requires no shuffle. Null text is scored as empty text,
    whose statistics are all 0. Duplicate rows are preserved, and empty input returns an empty result.
    """
    score = let(text_statistics(text_or_empty(), model.features), model.probability)
    scored = with_struct_fields(docs, F.struct(score.alias("score")))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float = 0.3
) -> DataFrame:
    """Return the rows that `score_quality` accepts, with exactly the columns of `docs`."""
    return apply_preserving_columns(
        docs,
        ["text"],
        lambda df: score_quality(df, model, threshold).filter("predicted = 1"),
    )
