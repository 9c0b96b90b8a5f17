"""Brute-force reference implementations of the corpus operators."""

import hashlib
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations
from math import inf, log


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _id_sort_key(doc_id: int | None) -> float:
    return inf if doc_id is None else doc_id


def find_exact_duplicates(rows: list[tuple]) -> list[tuple]:
    """Return (doc_id, keep_id, group_size, kept, digest) for each (doc_id, text, ...) row."""
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups["".join(words(text))].append(
            (-len(text or ""), _id_sort_key(doc_id), doc_id)
        )
    return [
        (member[2], min(group)[2], len(group), rank == 0, sha256(text))
        for text, group in groups.items()
        for rank, member in enumerate(sorted(group))
    ]


def shingles(text: str | None, n_words: int) -> frozenset:
    tokens = words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
    return frozenset(
        tuple(tokens[i : i + n_words])
        for i in range(max(len(tokens) - n_words + 1, bool(tokens)))
    )


def are_similar(left: frozenset, right: frozenset, threshold_pct: int) -> bool:
    overlap = len(left & right)
    return overlap > 0 and 100 * overlap >= threshold_pct * (
        len(left) + len(right) - overlap
    )


def find_near_duplicates(
    rows: list[tuple], n_words: int, threshold_pct: int
) -> list[tuple]:
    """Return (doc_id, n_shingles, component_id) for each row, using all-pairs Jaccard similarity."""
    shingle_sets = [shingles(row[1], n_words) for row in rows]
    components = [{index} for index in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        if j not in components[i] and are_similar(
            shingle_sets[i], shingle_sets[j], threshold_pct
        ):
            merged = components[i] | components[j]
            components = [
                merged if index in merged else component
                for index, component in enumerate(components)
            ]
    min_ids = [
        min((rows[member][0] for member in component), key=_id_sort_key)
        for component in components
    ]
    return [
        (row[0], len(shingle_set), min_id)
        for row, shingle_set, min_id in zip(rows, shingle_sets, min_ids)
    ]


def compute_base_counts(text: str | None) -> tuple:
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed) for a text."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum((text or "").count(symbol) for symbol in "#*$%&|<>")
    failed = len(tokens) < 20 or 100 * n_repeat_words > 30 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def _passes_luhn_check(digits: str) -> bool:
    doubled = "".join(str(2 * int(digit)) for digit in digits[-2::-2])
    return sum(map(int, digits[::-2] + doubled)) % 10 == 0


def identifiers(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(match: str) -> str:
        return re.sub("[^0-9]", "", match)

    rules = [
        (
            "email",
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda match: True,
        ),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 12 <= len(extract_digits(match)) <= 19
            and _passes_luhn_check(extract_digits(match)),
        ),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    ]
    matches = [
        (match.start(), priority, kind, match.end())
        for priority, (kind, pattern, is_valid) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def find_disclosure_spans(
    texts: list[str], pii_spans: list[list[tuple]], max_disclosure: float = 0.8
) -> list[list[tuple]]:
    """Return (start, end) spans of entity-disclosing terms per text, given its PII as (kind, start, end, entity)."""
    context_terms = []
    term_counts = Counter()
    entity_counts = Counter()
    pair_counts = Counter()
    for text, spans in zip(texts, pii_spans):
        masked = text
        for _, start, end, _ in spans:
            masked = masked[:start] + " " * (end - start) + masked[end:]
        context_terms.append(list(re.finditer(r"\w+", masked)) if spans else [])
        terms, entities = set(map(str.lower, re.findall(r"\w+", f"{text} {masked}"))), {
            span[3] for span in spans
        }
        term_counts.update(terms)
        entity_counts.update(entities)
        pair_counts.update((entity, term) for entity in entities for term in terms)

    def is_disclosive(entity: str, term: str) -> bool:
        prior = entity_counts[entity] / len(texts)
        return (
            log(pair_counts[entity, term] / term_counts[term] / prior)
            > -log(prior) * max_disclosure
        )

    return [
        [
            term.span()
            for term in terms
            if any(is_disclosive(span[3], term[0].lower()) for span in spans)
        ]
        for terms, spans in zip(context_terms, pii_spans)
    ]


def compute_capped_targets(sizes: dict, weights: dict, cap: int = 3) -> dict:
    """Allocate the total size by weight, capping each source at `cap` times its size and redistributing the excess."""
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        budget = Fraction(sum(sizes.values()) - sum(capped.values()))
        targets = {
            source: budget * weights[source] / sum(weights[other] for other in uncapped)
            for source in uncapped
        }
        newly_capped = {
            source: cap * sizes[source]
            for source in uncapped
            if targets[source] > cap * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped
