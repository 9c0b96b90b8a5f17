"""Information-theoretic sanitisation of personal data (after Sánchez and Batet, 2016).

Masking an address is not enough if other words in the text only ever co-occur with that address. Each identifier
detected by `identifiers.py` is a protected entity c. A term t discloses the fraction PMI(c; t) / IC(c) of the entity's
information content IC(c) = -log p(c), with all probabilities estimated from document frequencies. A term above the
disclosure threshold is generalised to its prefix, or redacted if the prefix also exceeds the threshold.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from aquagrade.llm.frames import (
    valid_utf8_text,
    flat_map,
    lookup,
    iter_row_slices,
    stored,
    text_digest,
    text_or_empty,
)
from aquagrade.llm.identifiers import (
    IDENTIFIER_PREFILTER_PATTERN,
    Identifier,
    find_identifiers,
)
from aquagrade.operators.reshape import BROADCAST_ROWS
from aquagrade.runtime import checkpoint_dataframe

SPANS_TYPE = "array<struct<kind string, start int, end int, replacement string>>"
TERM_KIND = "term"
REDACTION_PLACEHOLDER = "[REMOVED]"
# Prefix length of a generalised term.
STEM_LENGTH = 3
# A task flushes its term counts to Spark once it has buffered more than this many terms.
_MAX_BUFFERED_TERMS = 400_000
_TERM = re.compile(r"\w+")


@dataclass(frozen=True)
class DisclosureLimits:
    """Thresholds for masking terms that disclose an entity.

    A term is masked if it co-occurs with the entity, at any distance, in at least `min_texts` distinct texts and
    discloses more than `max_disclosure` of its information content. `min_texts` defaults to 1 because a name that
    appears only once in the corpus, next to an address, is the clearest case of disclosure.
    """

    max_disclosure: float = 0.8
    min_texts: int = 1


def sanitise(
    docs: DataFrame, limits: DisclosureLimits = DisclosureLimits()
) -> DataFrame:
    """Return (doc_id, text, spans) for each row of `docs`: the sanitised text and the spans replaced in the original.

    Spans use code point offsets and are sorted by start. Identifier spans have their own kind and may overlap.
    Disclosing terms have kind `TERM_KIND` and are masked throughout every text that contains their entity. Texts
    without identifiers are unchanged, and null texts become empty strings. Duplicate rows and null ids are preserved
    and count as documents, but duplicate texts count once towards `min_texts`. Other columns are dropped, and empty
    input returns an empty result.
    """
    is_candidate = text_or_empty().rlike(IDENTIFIER_PREFILTER_PATTERN)
    candidates = docs.filter(is_candidate).select(
        "doc_id", valid_utf8_text().alias("text")
    )
    candidates = stored(
        candidates.withColumn("digest", text_digest(F.col("text"))),
        "texts-with-identifiers",
    )
    texts = _extract_entities_and_terms(candidates)
    to_hide = (
        _find_disclosing_terms(docs, texts, limits)
        .groupBy("text_no")
        .agg(F.collect_set("term_hash").alias("terms"))
    )
    to_hide = to_hide.join(texts.select("text_no", "digest"), "text_no").drop("text_no")
    joined_df = lookup(candidates, to_hide, ["digest"], "doc_id", "left").select(
        "doc_id", "text", "terms"
    )
    sanitised_df = flat_map(
        joined_df,
        lambda: _sanitise_text,
        f"doc_id long, text string, spans {SPANS_TYPE}",
    )
    return sanitised_df.union(
        docs.filter(~is_candidate).select(
            "doc_id", text_or_empty(), F.array().cast(SPANS_TYPE)
        )
    )


def generalised(term: str) -> str | None:
    """Return the term's prefix followed by a wildcard, or None if the term is no longer than `STEM_LENGTH`."""
    return term[:STEM_LENGTH] + "*" if len(term) > STEM_LENGTH else None


def _with_generalisations(raw_terms: Iterable[str]) -> set[str]:
    terms = set(map(str.lower, raw_terms))
    terms.update(list(filter(None, map(generalised, terms))))
    return terms


def _find_terms_outside_identifiers(
    text: str, identifiers: list[Identifier]
) -> list[re.Match]:
    matches, position = [], 0
    for identifier in identifiers:
        matches += _TERM.finditer(text, position, max(position, identifier.start))
        position = max(position, identifier.end)
    return [*matches, *_TERM.finditer(text, position)]


def _extract_terms(text: str, identifiers: list[Identifier]) -> set[str]:
    """Return a text's terms and their generalisations, including the remainder of words that overlap an identifier."""
    raw_terms = set(_TERM.findall(text))
    if identifiers:
        raw_terms.update(
            match[0] for match in _find_terms_outside_identifiers(text, identifiers)
        )
    return _with_generalisations(raw_terms)


def _hash_terms(terms: Iterable[str]) -> list[int]:
    """Hash terms to signed 64-bit integers for use as keys in Spark."""
    return (
        np.fromiter(map(xxh64_intdigest, map(str.encode, terms)), np.uint64)
        .view(np.int64)
        .tolist()
    )


def _extract_entities_and_terms(candidates: DataFrame) -> DataFrame:
    """Return (digest, entities, terms, n_rows, text_no) for each distinct text that contains an identifier."""

    def parse_text(digest: bytes, text: str, n_rows: int) -> list[tuple]:
        identifiers = find_identifiers(text)
        entities = list({identifier.entity for identifier in identifiers})
        return (
            [(digest, entities, _hash_terms(_extract_terms(text, identifiers)), n_rows)]
            if entities
            else []
        )

    schema = "digest binary, entities array<string>, terms array<long>, n_rows long"
    parsed_df = flat_map(
        candidates.groupBy("digest", "text").count(), lambda: parse_text, schema
    )
    return stored(
        parsed_df.withColumn("text_no", F.monotonically_increasing_id()),
        "entities-and-terms",
    )


def _find_entity_mentions(texts: DataFrame, min_texts: int) -> DataFrame:
    """Return (text_no, n_rows, entity, n_entity) per text and entity, for entities in at least `min_texts` texts.

    Entities that occur in exactly the same texts are disclosed by the same terms, so only one representative is kept.
    This avoids a cross product of addresses and words for texts such as address directories.
    """
    mentions = texts.select(
        "text_no", "digest", "n_rows", F.explode("entities").alias("entity")
    )
    mentions = mentions.withColumn("entity", F.xxhash64("entity"))
    entity_stats = mentions.groupBy("entity").agg(
        F.sum("n_rows").alias("n_entity"),
        F.count("*").alias("n_texts"),
        F.bit_xor(F.xxhash64("digest")).alias("holders"),
        F.min("text_no").alias("first_holder"),
    )
    entity_groups = entity_stats.filter(F.col("n_texts") >= min_texts).groupBy(
        "n_entity", "holders", "first_holder"
    )
    deduped_df = checkpoint_dataframe(
        entity_groups.agg(F.min("entity").alias("entity")).select("entity", "n_entity")
    )
    return checkpoint_dataframe(
        lookup(
            mentions.drop("digest"),
            deduped_df,
            ["entity"],
            "text_no",
            n_table_rows=deduped_df.count(),
        )
    )


def _find_disclosing_terms(
    docs: DataFrame, texts: DataFrame, limits: DisclosureLimits
) -> DataFrame:
    """Return (text_no, term_hash) pairs where the term exceeds the disclosure threshold for an entity in that text.

    A co-occurrence count cannot exceed the entity's frequency. Terms too frequent to exceed the threshold even at
    that upper bound are pruned before pairs are counted, which introduces no false negatives.
    """
    n_docs = docs.count()

    def exceeds_threshold(n_both: Column, n_entity: Column) -> Column:
        prior = n_entity / max(n_docs, 1)
        return (
            F.log(n_both / F.col("n_term") / prior)
            > -F.log(prior) * limits.max_disclosure
        )

    mentions = _find_entity_mentions(texts, limits.min_texts)
    n_mentions, max_entity_count = mentions.agg(
        F.count("*"), F.coalesce(F.max("n_entity"), F.lit(1))
    ).first()
    terms = texts.select("text_no", F.explode("terms").alias("term_hash"))
    is_rare = exceeds_threshold(F.lit(max_entity_count), F.lit(max_entity_count))
    terms = stored(
        _join_frequencies(terms, _document_frequencies(docs), is_rare), "rare-terms"
    )

    pairs = lookup(terms, mentions, ["text_no"], "term_hash", n_table_rows=n_mentions)
    pairs = stored(
        pairs.filter(exceeds_threshold(F.col("n_entity"), F.col("n_entity"))),
        "terms-with-entities",
    )
    # An entity found in only one distinct text always co-occurs with its terms, so those pairs need no aggregation.
    is_single_text = F.col("n_rows") == F.col("n_entity")
    single_text_pairs = pairs.filter(is_single_text)
    pairs = pairs.filter(~is_single_text)
    cooccurrences = pairs.groupBy("entity", "term_hash", "n_entity", "n_term").agg(
        F.sum("n_rows").alias("n_both"), F.count("*").alias("n_texts")
    )
    disclosing_df = cooccurrences.filter(
        (F.col("n_texts") >= limits.min_texts)
        & exceeds_threshold(F.col("n_both"), F.col("n_entity"))
    )
    disclosing_df = checkpoint_dataframe(disclosing_df.select("entity", "term_hash"))
    matched_df = lookup(
        pairs,
        disclosing_df,
        ["entity", "term_hash"],
        "text_no",
        n_table_rows=disclosing_df.count(),
    )
    return matched_df.select("text_no", "term_hash").union(
        single_text_pairs.select("text_no", "term_hash")
    )


def _join_frequencies(
    terms: DataFrame, frequencies: DataFrame, predicate: Column
) -> DataFrame:
    """Join the document frequency n_term onto `terms`, keeping rows where it satisfies `predicate`.

    Terms with more than 1 / `BROADCAST_ROWS` of all occurrences make up most rows and are few enough to broadcast at
    any corpus size. Only the remaining terms are shuffled, and none is frequent enough to cause partition skew.
    """
    [n_occurrences] = frequencies.agg(F.coalesce(F.sum("n_term"), F.lit(0))).first()
    is_frequent = F.col("n_term") * BROADCAST_ROWS > n_occurrences
    frequent_df = frequencies.filter(is_frequent)
    infrequent_df = terms.join(F.broadcast(frequent_df), "term_hash", "left_anti")
    infrequent_df = infrequent_df.join(
        frequencies.filter(~is_frequent & predicate), "term_hash"
    )
    return infrequent_df.union(
        terms.join(F.broadcast(frequent_df.filter(predicate)), "term_hash")
    )


def _document_frequencies(docs: DataFrame) -> DataFrame:
    """Return the corpus-wide document frequency n_term of each term_hash."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()

        def flush_counts() -> pa.RecordBatch:
            columns = [
                pa.array(_hash_terms(counts), pa.int64()),
                pa.array(counts.values(), pa.int64()),
            ]
            counts.clear()
            return pa.record_batch(columns, ["term_hash", "n"])

        for rows in iter_row_slices(batches):
            for text, is_candidate in rows:
                counts.update(
                    _extract_terms(text, find_identifiers(text) if is_candidate else [])
                )
            if len(counts) > _MAX_BUFFERED_TERMS:
                yield flush_counts()
        yield flush_counts()

    texts = docs.select(
        valid_utf8_text().alias("text"),
        text_or_empty().rlike(IDENTIFIER_PREFILTER_PATTERN).alias("is_suspect"),
    )
    partial_counts = texts.mapInArrow(count_terms, "term_hash long, n long")
    return stored(
        partial_counts.groupBy("term_hash").agg(F.sum("n").alias("n_term")),
        "term-frequencies",
    )


def _sanitise_text(
    doc_id: int | None, text: str, to_hide: list[int] | None
) -> list[tuple]:
    identifiers = find_identifiers(text)
    hashes = set(to_hide or ())
    terms = _extract_terms(text, identifiers) if hashes else ()
    masked_terms = {
        term
        for term, term_hash in zip(terms, _hash_terms(terms))
        if term_hash in hashes
    }
    spans = [
        (kind, start, end, f"[{kind.upper()}]") for kind, start, end, _ in identifiers
    ]
    for match in (
        _find_terms_outside_identifiers(text, identifiers) if masked_terms else ()
    ):
        if match[0].lower() in masked_terms:
            prefix = generalised(match[0].lower())
            spans.append(
                (
                    TERM_KIND,
                    *match.span(),
                    (
                        prefix
                        if prefix and prefix not in masked_terms
                        else REDACTION_PLACEHOLDER
                    ),
                )
            )
    spans.sort(key=lambda span: span[1])
    parts, position = [], 0
    for _, start, end, replacement in spans:
        if start >= position:
            parts += [text[position:start], replacement]
        position = max(position, end)
    return [(doc_id, "".join([*parts, text[position:]]), spans)]
