"""Builders for small test corpora. All texts, addresses and numbers are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquagrade.runtime import create_small_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
# Intermediate and output column names used by the operators. Some differ in case to test case-insensitive collisions.
COLLIDING_COLUMNS = (
    "key own group salt plan cut found digest first_id is_first document holder best length size draw slot copy copies"
    " Kept score predicted n_words component_id ids spans terms carried_0 a.b"
).split()
_STOP_WORDS = {
    "en": "the of and to in is that for it with".split(),
    "de": "der die und den von zu das mit sich des".split(),
}


def prose(seed: int, n_words: int, lang: str = "en") -> str:
    """Generate sentences of random words mixed with the language's stop words, with occasional line breaks."""
    rng = random.Random(seed)
    words = []
    stop_words = _STOP_WORDS[lang]
    for _ in range(n_words):
        random_word = "".join(rng.choices("aeinrstlohdmu", k=rng.randint(3, 9)))
        word = (
            rng.choices(stop_words, range(10, 0, -1))[0]
            if rng.random() < 0.35
            else random_word
        )
        word = word.capitalize() if not words or "." in words[-1] else word
        words.append(word + rng.choices([" ", ", ", ". ", ".\n"], [86, 6, 6, 2])[0])
    return "".join(words).strip()


def junk(seed: int, n_words: int) -> str:
    """Generate low-quality text. The seed selects symbol noise, all caps, a keyword list or repeated words."""
    words = prose(seed, n_words).split()
    return [
        " ".join(word + "#$%&"[len(word) % 4] * 3 for word in words),
        " ".join(word.upper() + "!!" for word in words),
        " | ".join(word for word in words if len(word) > 4),
        " ".join(word for word in words[: n_words // 10] for _ in range(10)),
    ][seed % 4]


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    """Apply random word substitutions, deletions and insertions to the text."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice(
            [[], [f"x{rng.randrange(3)}"], [words[pos], "extra"]]
        )
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls in each column, empty, blank and very long texts, a duplicate row and a duplicate ID."""
    duplicate_row = (906, prose(906, 60), "en", "a")
    return [
        (900, None, None, None),
        (901, "", "en", "a"),
        (902, " \t\r\n\v\f", "en", None),
        (903, prose(903, 60_000), None, "b"),
        (904, "x" * 200_000, "en", "b"),
        (905, "naïve 日本語 😀 \x00 end\x1c", "de", "a"),
        duplicate_row,
        duplicate_row,
        (907, prose(907, 40), "en", "a"),
        (907, prose(908, 40), "en", "a"),
        (None, prose(909, 40), "en", "a"),
        (None, None, None, None),
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple | str | None]
) -> DataFrame:
    """Create a documents DataFrame from full rows or bare texts, which get their zero-based position as ID."""
    full_rows = [
        row if isinstance(row, tuple) else (doc_id, row, "en", "a")
        for doc_id, row in enumerate(rows)
    ]
    return create_small_dataframe(spark, full_rows, DOCUMENTS_SCHEMA)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in COLLIDING_COLUMNS))


def assert_colliding_columns_preserved(
    result_df: DataFrame, replaced: Iterable[str] = ()
) -> None:
    row = result_df.first().asDict()
    assert len(row) == len(result_df.columns)
    assert {
        row[name] for name in COLLIDING_COLUMNS if name.lower() not in replaced
    } == {"mine"}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
