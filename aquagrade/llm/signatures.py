"""Prefix filtering with token combinations: similar shingle sets are guaranteed to share a signature.

Tokens (shingles) are sorted rarest first and bucketed into frequency classes. Each position in a set's prefix produces
one signature: a single rare token, or a class k token combined with the next k - 1 tokens. Combinations generate far
fewer candidate pairs than individual frequent tokens (after Wang et al., 2016). Only adjacent tokens are combined, so
the number of signatures is linear in the set size.

There are no false negatives: when the sorted set is split into disjoint signatures, each token that differs between
two sets invalidates at most one of them. The prefix is therefore extended until it contains one more disjoint
signature than the maximum number of differences between similar sets.
"""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from aquagrade.llm.shingles import extend_hashes

# Maximum frequency level for class 1 (up to 16 texts) and class 2 (up to 256). More frequent tokens are class 3.
CLASS_LEVELS = (4, 8)
PARITY_WORDS = 8

INDEX_SCHEMA = (
    "n_shingles long, n_own long, shared array<long>, parity array<long>,"
    " signatures array<long>, singles_before array<int>, combinations_before array<int>"
)


def build_index_entry(
    tokens: np.ndarray, levels: np.ndarray, threshold_pct: int
) -> tuple:
    """Build a set's `INDEX_SCHEMA` row. The arrays are null if too many tokens are exclusive to it for any match.

    `shared` contains the tokens that also occur in another text. Each of them toggles one bit of the `parity` bitmap.
    """
    size = len(tokens)
    n_exclusive = np.count_nonzero(levels == 0)
    max_missing = size * (100 - threshold_pct) // 100
    if not size or n_exclusive > max_missing:
        return size, n_exclusive, None, None, None, None, None
    order = np.argsort(levels, kind="stable")
    tokens = tokens[order]
    widths = np.minimum(
        1 + np.searchsorted(CLASS_LEVELS, levels[order]),
        _max_combination_width(threshold_pct),
    )
    n_singles = np.count_nonzero(widths == 1)
    starts = _disjoint_combinations(widths, n_singles)
    max_differences = size * (100 - threshold_pct) // threshold_pct
    prefix_end = (
        max_missing if n_singles > max_missing else starts[max_differences - n_singles]
    )

    positions = np.arange(n_exclusive, prefix_end + 1)
    padded = np.concatenate([tokens, np.zeros(len(CLASS_LEVELS), np.uint64)])
    signatures = tokens[positions]
    for offset in range(1, widths[prefix_end]):
        signatures = np.where(
            widths[positions] > offset,
            extend_hashes(signatures, padded[positions + offset]),
            signatures,
        )
    shared = tokens[n_exclusive:].view(np.int64)
    bucket_counts = np.bincount(
        shared % (64 * PARITY_WORDS), minlength=64 * PARITY_WORDS
    )
    return (
        size,
        n_exclusive,
        shared,
        np.packbits(bucket_counts & 1).view(np.int64),
        signatures.view(np.int64),
        np.minimum(positions, n_singles).astype(np.int32),
        np.searchsorted(starts, positions).astype(np.int32),
    )


def is_candidate_pair(left: Column, right: Column, threshold_pct: int) -> Column:
    """Check whether two postings can belong to similar sets, assuming this is the first signature the sets share.

    Tests three lower bounds on the symmetric difference: the size difference, the mismatched signatures preceding
    this one, and the exclusive token counts plus the Hamming distance between the parity bitmaps.
    """
    prefix_mismatches = (
        left.singles_before
        + right.singles_before
        + F.greatest(left.combinations_before, right.combinations_before)
    )
    hamming_distance = sum(
        F.bit_count(left.parity[word].bitwiseXOR(right.parity[word]))
        for word in range(PARITY_WORDS)
    )
    min_differences = F.greatest(
        F.abs(left.n_shingles - right.n_shingles),
        prefix_mismatches,
        left.n_own + right.n_own + hamming_distance,
    )
    return min_differences * (100 + threshold_pct) <= (
        left.n_shingles + right.n_shingles
    ) * (100 - threshold_pct)


def is_candidate_posting(
    posting: Column, min_singles_before: Column, threshold_pct: int
) -> Column:
    """Check whether a posting could meet the threshold against the best-case posting for its signature.

    This prunes the many templated texts that fall just below the threshold without generating pairs for them.
    """
    min_differences = (
        posting.singles_before + min_singles_before + posting.combinations_before
    )
    return min_differences.cast("long") * threshold_pct <= (
        posting.n_shingles - posting.singles_before
    ) * (100 - threshold_pct)


def _max_combination_width(threshold_pct: int) -> int:
    """Return the maximum width at which a set still has more disjoint combinations than allowed differences."""
    return max(1, (threshold_pct - 1) // max(1, 100 - threshold_pct))


def _disjoint_combinations(widths: np.ndarray, position: int) -> np.ndarray:
    """Return the start offsets of consecutive, non-overlapping combinations beginning at `position`."""
    starts = []
    for width in range(2, len(CLASS_LEVELS) + 2):
        starts.append(
            np.arange(position, np.searchsorted(widths, width, side="right"), width)
        )
        position += width * len(starts[-1])
    return np.concatenate(starts)
