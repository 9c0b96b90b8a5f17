"""Column expressions for exact word, symbol and repetition counts in a text."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from aquagrade.llm.frames import WORD_PATTERN, let

SYMBOL_PATTERN = "[#*$%&|<>]"
# Repetition is detected using n-grams of 2 ** 3 words.
WINDOW_DOUBLINGS = 3
WINDOW_WORDS = 2**WINDOW_DOUBLINGS


def symbol_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(SYMBOL_PATTERN))


def repeated_line_count(text: Column) -> Column:
    """Count lines that duplicate an earlier line, ignoring lines without words."""
    lines_with_words = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        lines_with_words, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )


def repeated_word_count(words: Column) -> Column:
    """Count words covered by any repeated n-gram of `WINDOW_WORDS` words, including its first occurrence.

    Most texts have no duplicate n-gram hashes, so n-gram strings are only built and compared for those that do.
    """
    word_hashes = F.transform(words, lambda word: F.crc32(word.cast("binary")))
    ngram_hashes = _build_ngrams(
        word_hashes,
        lambda left, right, width: F.shiftleft(left, 4 * width).bitwiseXOR(right),
    )
    ngram_strings = _build_ngrams(
        words, lambda left, right, width: F.concat(left, F.lit(" "), right)
    )
    return (
        F.when(F.size(words) <= WINDOW_WORDS, 0)
        .when(F.size(F.array_distinct(ngram_hashes)) > F.size(words) - WINDOW_WORDS, 0)
        .otherwise(
            let(_find_repeated_ngram_starts(ngram_strings), _count_covered_words)
        )
    )


def _build_ngrams(
    elements: Column, combine: Callable[[Column, Column, int], Column]
) -> Column:
    """Build n-grams by repeatedly doubling their width: unigrams to bigrams, bigrams to 4-grams, and so on."""

    def double_width(ngrams: Column, width: int) -> Column:
        halves = (
            F.slice(ngrams, start, F.size(ngrams) - width) for start in (1, width + 1)
        )
        return F.zip_with(*halves, lambda left, right: combine(left, right, width))

    for step in range(WINDOW_DOUBLINGS):
        elements = let(elements, lambda ngrams: double_width(ngrams, 2**step))
    return elements


def _find_repeated_ngram_starts(ngrams: Column) -> Column:
    """Return the sorted start offsets of repeated n-grams.

    Sorting makes duplicates adjacent, which keeps the runtime near linear for very long texts.
    """

    def keep_duplicates(sorted_ngrams: Column) -> Column:
        def is_repeated(ngram: Column, idx: Column) -> Column:
            return (ngram.window == F.get(sorted_ngrams, idx - 1).window) | (
                ngram.window == F.get(sorted_ngrams, idx + 1).window
            )

        return F.filter(sorted_ngrams, is_repeated)

    indexed_ngrams = F.transform(
        ngrams,
        lambda ngram, start: F.struct(ngram.alias("window"), start.alias("start")),
    )
    return F.sort_array(let(F.sort_array(indexed_ngrams), keep_duplicates).start)


def _count_covered_words(starts: Column) -> Column:
    increments = F.transform(
        starts,
        lambda start, idx: F.least(F.get(starts, idx + 1) - start, F.lit(WINDOW_WORDS)),
    )
    return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)
