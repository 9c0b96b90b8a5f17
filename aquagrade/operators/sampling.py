"""Class weights and deterministic stratified splits, folds and samples with exact sizes.

Each class is ordered pseudo-randomly by a seeded hash of the row's unique key and split at exact ranks.
Only the boundary hashes are looked up; each row is then assigned by comparing its hash with them. The full
table is never sorted or shuffled, and the result does not depend on row order or file layout.
"""

import math
from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquagrade.functions.literals import with_optimizer_barrier, array_literal, quoted
from aquagrade.functions.numeric import total
from aquagrade.operators.ordering import add_running_totals
from aquagrade.runtime import collect_bounded
from aquagrade.water import CLASSES, LABEL

DEFAULT_SEED = 42
DEFAULT_TEST_SHARE = 0.2
DEFAULT_FOLDS = 5
HOLDOUT_FOLD = 0
BUCKET_BITS = 10

_BUCKETS = range(-(2 ** (BUCKET_BITS - 1)), 2 ** (BUCKET_BITS - 1))
_HASHES_TYPE = "struct<_draw: bigint, _tiebreak: bigint>"
_HASH_COLUMNS = ("_draw", "_tiebreak", "_bucket")


def lookup_by_class(values: Sequence, element_type: str) -> Column:
    """Return the element of `values` indexed by the row's class label."""
    return F.get(array_literal(values, f"array<{element_type}>"), LABEL)


def count_classes(df: DataFrame) -> tuple[int, ...]:
    """Count the rows in each class."""
    return tuple(
        df.selectExpr(*(f"count_if({LABEL} = {label})" for label in CLASSES)).first()
    )


def compute_balanced_class_weights(class_counts: Sequence[int]) -> tuple[float, ...]:
    """Compute row weights that give every class the same total weight. Absent classes get 0."""
    n_classes = sum(count > 0 for count in class_counts)
    return tuple(
        sum(class_counts) / (n_classes * count) if count else 0.0
        for count in class_counts
    )


def with_balanced_weights(df: DataFrame) -> DataFrame:
    """Add a `weight` column that corrects for class imbalance during training."""
    return df.withColumn(
        "weight",
        lookup_by_class(compute_balanced_class_weights(count_classes(df)), "double"),
    )


def allocate_train_sizes(
    class_counts: Sequence[int], test_share: float = DEFAULT_TEST_SHARE
) -> list[int]:
    """Allocate training rows per class by the largest remainder method. Ties go to the lower class label."""
    if not 0 < test_share < 1:
        raise ValueError("test_share must lie between 0 and 1")
    n = sum(class_counts)
    n_train = n - math.ceil(n * Fraction(str(test_share)))
    quotas, remainders = zip(
        *(divmod(n_train * count, n or 1) for count in class_counts)
    )
    rounded_up_labels = sorted(
        range(len(quotas)), key=lambda label: -remainders[label]
    )[: n_train - sum(quotas)]
    return [quota + (label in rounded_up_labels) for label, quota in enumerate(quotas)]


def allocate_fold_sizes(
    class_counts: Sequence[int], n_folds: int = DEFAULT_FOLDS
) -> list[list[int]]:
    """Allocate fold sizes per class round-robin, without restarting the rotation between classes."""
    if n_folds < 2:
        raise ValueError("n_folds must be at least 2")
    offsets = [0, *accumulate(class_counts)]
    return [
        [
            len(range(fold, end, n_folds)) - len(range(fold, start, n_folds))
            for fold in range(n_folds)
        ]
        for start, end in zip(offsets, offsets[1:])
    ]


def _hash_sql(key: Sequence[str], *salts: int) -> str:
    return (
        f"xxhash64({', '.join([*(f'{salt}L' for salt in salts), *map(quoted, key)])})"
    )


@dataclass(frozen=True)
class _BucketPosition:
    """A rank within a class, expressed as a hash bucket and a one-based position in that bucket."""

    label: int
    bucket: int
    position: int


class _StratifiedHashOrder:
    """A hash ordering of the rows in each class, with bucket counts computed in a single pass."""

    def __init__(self, df: DataFrame, key: Sequence[str], seed: int):
        self._rows = df.selectExpr(
            "*",
            f"{_hash_sql(key, seed)} AS _draw",
            f"{_hash_sql(key, seed, 1)} AS _tiebreak",
            f"shiftright({_hash_sql(key, seed)}, {64 - BUCKET_BITS}) AS _bucket",
        )
        counts_df = self._rows.groupBy(LABEL, "_bucket").count()
        bucket_counts = collect_bounded(
            counts_df, len(CLASSES) * len(_BUCKETS), "pairs of class and hash bucket"
        )
        self._sizes = {(label, bucket): n for label, bucket, n in bucket_counts}
        if any(label not in CLASSES for label, _ in self._sizes):
            raise ValueError(f"{LABEL} must be one of {CLASSES} in every row")
        self._starts = [
            [0, *accumulate(self._sizes.get((k, b), 0) for b in _BUCKETS)]
            for k in CLASSES
        ]
        self.class_counts = [offsets[-1] for offsets in self._starts]

    def _place(self, label: int, rank: int) -> _BucketPosition:
        offsets = self._starts[label]
        index = bisect_right(offsets, rank) - 1
        return _BucketPosition(label, _BUCKETS[index], rank - offsets[index] + 1)

    def _hashes_at(
        self, positions: set[_BucketPosition]
    ) -> dict[_BucketPosition, dict[str, int]]:
        """Return the hashes at the given positions, sorting only the buckets that contain them."""
        if not positions:
            return {}
        buckets = sorted({(p.label, p.bucket) for p in positions})
        buckets_by_class = [
            [bucket for label, bucket in buckets if label == k] for k in CLASSES
        ]
        # The first filter depends only on the key, so most rows are dropped before their label is computed.
        candidates_df = (
            self._rows.filter(
                f"_bucket IN ({', '.join(str(bucket) for _, bucket in buckets)})"
            )
            .filter(
                F.array_contains(
                    lookup_by_class(buckets_by_class, "array<bigint>"), F.col("_bucket")
                )
            )
            .select(LABEL, *_HASH_COLUMNS)
        )
        sizes = [self._sizes[bucket] for bucket in buckets]
        ranked_df = add_running_totals(
            candidates_df,
            [LABEL, "_bucket"],
            ["_draw", "_tiebreak"],
            {"position": "1"},
            sizes,
        )
        position_filter = " OR ".join(
            f"({LABEL} = {p.label} AND _bucket = {p.bucket} AND position = {p.position})"
            for p in positions
        )
        hashes = {
            (row[LABEL], row["_bucket"], row.position): {
                "_draw": row["_draw"],
                "_tiebreak": row["_tiebreak"],
            }
            for row in collect_bounded(
                ranked_df.filter(position_filter), len(positions), "cuts"
            )
        }
        return {p: hashes[p.label, p.bucket, p.position] for p in positions}

    def cut(self, split_sizes: Sequence[Sequence[int]]) -> DataFrame:
        """Add a zero-based split index `_part`, dividing class k into splits of sizes `split_sizes[k]`."""
        boundaries = [
            [
                self._place(label, rank)
                for rank in accumulate(sizes[:-1])
                if rank < self.class_counts[label]
            ]
            for label, sizes in enumerate(split_sizes)
        ]
        hashes = self._hashes_at({p for positions in boundaries for p in positions})
        cutoffs = lookup_by_class(
            [[hashes[p] for p in positions] for positions in boundaries],
            f"array<{_HASHES_TYPE}>",
        )
        split_index = total(
            f"coalesce(int(struct(_draw, _tiebreak) >= get(_cuts, {i})), 0)"
            for i in range(max(map(len, boundaries)))
        )
        split_df = self._rows.withColumn("_cuts", cutoffs).selectExpr(
            "*", f"{with_optimizer_barrier(split_index)} AS _part"
        )
        return split_df.drop("_cuts", *_HASH_COLUMNS)

    def head(self, size: int) -> DataFrame:
        """Return the first `size` rows of each class in hash order, with their row number in `slot`."""
        last_buckets = [
            self._place(label, min(size, n) - 1).bucket if n else _BUCKETS[0]
            for label, n in enumerate(self.class_counts)
        ]
        candidates_df = self._rows.filter(f"_bucket <= {max(last_buckets)}")
        candidates_df = candidates_df.filter(
            F.col("_bucket") <= lookup_by_class(last_buckets, "bigint")
        )
        sizes = [
            offsets[_BUCKETS.index(bucket) + 1]
            for offsets, bucket in zip(self._starts, last_buckets)
        ]
        ranked_df = add_running_totals(
            candidates_df, [LABEL], ["_draw", "_tiebreak"], {"slot": "1"}, sizes
        )
        return ranked_df.filter(f"slot <= {size}").drop("slice", *_HASH_COLUMNS)


def split_train_test(
    df: DataFrame,
    key: Sequence[str],
    test_share: float = DEFAULT_TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a stratified train/test `split_name` and the per-class split sizes `class_train` and `class_test`."""
    hash_order = _StratifiedHashOrder(df, key, seed)
    train_sizes = allocate_train_sizes(hash_order.class_counts, test_share)
    test_sizes = [
        count - n_train for count, n_train in zip(hash_order.class_counts, train_sizes)
    ]
    split_columns = {
        "split_name": F.expr("IF(_part = 0, 'train', 'test')"),
        "class_train": lookup_by_class(train_sizes, "bigint"),
        "class_test": lookup_by_class(test_sizes, "bigint"),
    }
    return (
        hash_order.cut(list(zip(train_sizes, test_sizes)))
        .withColumns(split_columns)
        .drop("_part")
    )


def assign_folds(
    df: DataFrame,
    key: Sequence[str],
    n_folds: int = DEFAULT_FOLDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a one-based stratified `fold` and the `class_fold_sizes` of the row's class."""
    hash_order = _StratifiedHashOrder(df, key, seed)
    fold_sizes = allocate_fold_sizes(hash_order.class_counts, n_folds)
    fold_columns = {
        "fold": F.expr("_part + 1"),
        "class_fold_sizes": lookup_by_class(fold_sizes, "array<bigint>"),
    }
    return hash_order.cut(fold_sizes).withColumns(fold_columns).drop("_part")


def assign_holdout_and_folds(
    df: DataFrame,
    key: Sequence[str],
    test_share: float = DEFAULT_TEST_SHARE,
    n_folds: int = DEFAULT_FOLDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add `fold`: 0 for the test rows of `split_train_test`, and the `assign_folds` result for its training rows.

    Both steps use the same hash order, so combining them costs no more than running one.
    """
    hash_order = _StratifiedHashOrder(df, key, seed)
    fold_sizes = allocate_fold_sizes(
        allocate_train_sizes(hash_order.class_counts, test_share), n_folds
    )
    split_sizes = [
        [*sizes, count - sum(sizes)]
        for sizes, count in zip(fold_sizes, hash_order.class_counts)
    ]
    fold = F.expr(f"IF(_part = {n_folds}, {HOLDOUT_FOLD}, _part + 1)")
    return hash_order.cut(split_sizes).withColumn("fold", fold).drop("_part")


def sample_per_class(
    df: DataFrame, key: Sequence[str], size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly `size` rows per class, or all rows of a smaller class, adding `slot` and `class_size`."""
    if size < 1:
        raise ValueError("size must be at least 1")
    hash_order = _StratifiedHashOrder(df, key, seed)
    return hash_order.head(size).withColumn(
        "class_size", lookup_by_class(hash_order.class_counts, "bigint")
    )
