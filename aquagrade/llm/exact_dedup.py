"""Exact deduplication by tree-merging sorted runs of digests, using only built-in DataFrame functions.

Rows are hash-partitioned into leaves by id. A run holds one leaf's entries for one digest range, sorted by digest.
Each round of the binomial tree merges the runs of `fan_in` nodes (the `holder` column) into the first of them, keeping
one entry per text. Each digest range has its own tree, so no task processes all entries, and a text contributes at
most `fan_in` entries to a merge regardless of how many duplicates it has.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aquagrade.llm.frames import (
    WHITE_SPACE,
    apply_preserving_columns,
    let,
    sortable_doc_id,
    restore_doc_id,
    unique_column_name,
    stored,
    text_digest,
    text_or_empty,
    with_struct_fields,
)

# Length of the digest prefix that determines its range.
RANGE_BYTES = 2
# Guard against digest collisions by also matching on length and a second, independent hash.
_DEDUP_KEY_COLUMNS = ("digest", "length", "witness")


def without_white_space(text: Column) -> Column:
    return reduce(lambda acc, char: F.replace(acc, F.lit(char)), WHITE_SPACE, text)


@dataclass(frozen=True)
class MergeTree:
    """Configures text normalisation, hashing and the merge tree, which has `fan_in` ** `rounds` leaves."""

    normalise: Callable[[Column], Column] = without_white_space
    digest: Callable[[Column], Column] = text_digest
    fan_in: int = 16
    rounds: int = 3

    def __post_init__(self) -> None:
        if self.fan_in < 2 or self.rounds < 1:
            raise ValueError(
                "The merge tree needs a fan-in of at least 2 and at least one round"
            )


def mark_duplicates(docs: DataFrame, tree: MergeTree = MergeTree()) -> DataFrame:
    """Add keep_id, group_size, kept and text_digest (hex digest of the normalised text) to every row of `docs`.

    Among rows with the same normalised text, keep the one whose original text has the most code points, breaking
    ties by smallest id. Null, empty and blank texts form one group. Identical rows all count towards group_size,
    and exactly one row per group is marked as kept. Empty input produces an empty result.
    """
    leaves = stored(_build_leaf_runs(docs, tree), "digest-runs")
    groups = _merge_to_roots(leaves, tree).filter("n_rows > 1")
    # Join each group back to only the leaves that contain its rows, which avoids skew from large groups.
    return _join_duplicate_groups(
        docs,
        _build_dedup_entry(tree),
        leaves.select("holder", *_DEDUP_KEY_COLUMNS).join(
            groups, list(_DEDUP_KEY_COLUMNS)
        ),
    )


def drop_copies(docs: DataFrame, tree: MergeTree = MergeTree()) -> DataFrame:
    """Return the rows that `mark_duplicates` marks as kept, with the same columns as `docs`.

    The join key includes both digest and id, so a large duplicate group is distributed across all tasks.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        keys = [*_DEDUP_KEY_COLUMNS, "best"]
        canonical_df = _merge_to_roots(_build_leaf_runs(df, tree), tree)
        return (
            with_struct_fields(df, _build_dedup_entry(tree))
            .join(canonical_df, keys, "left_semi")
            .dropDuplicates(keys)
        )

    return apply_preserving_columns(docs, ["doc_id", "text"], deduplicate)


def _build_dedup_entry(tree: MergeTree) -> Column:
    return let(
        tree.normalise(text_or_empty()),
        lambda text: F.struct(
            F.pmod(F.xxhash64(sortable_doc_id()), tree.fan_in**tree.rounds).alias(
                "holder"
            ),
            tree.digest(text).alias("digest"),
            F.octet_length(text).alias("length"),
            F.xxhash64(text).alias("witness"),
            F.struct(
                (-F.length(text_or_empty())).alias("shortness"),
                sortable_doc_id().alias("id"),
            ).alias("best"),
        ),
    )


def _build_leaf_runs(docs: DataFrame, tree: MergeTree) -> DataFrame:
    entries = with_struct_fields(
        docs.select("doc_id", "text"), _build_dedup_entry(tree)
    )
    return _deduplicate_entries(entries.withColumn("n_rows", F.lit(1)), "holder")


def _merge_to_roots(runs: DataFrame, tree: MergeTree) -> DataFrame:
    for level in range(1, tree.rounds + 1):
        runs = _merge_round(runs, span=tree.fan_in**level)
    return runs.drop("holder")


def _deduplicate_entries(df: DataFrame, *run_keys: str) -> DataFrame:
    return df.groupBy(*run_keys, *_DEDUP_KEY_COLUMNS).agg(
        F.min("best").alias("best"), F.sum("n_rows").alias("n_rows")
    )


def _merge_round(runs: DataFrame, span: int) -> DataFrame:
    """Reassign each run to the first node in its block of `span` leaves, then merge each node's runs in one pass."""
    reassigned_df = runs.withColumns(
        {
            "range": F.substring("digest", 1, RANGE_BYTES),
            "holder": F.col("holder") - F.col("holder") % span,
        }
    )
    sorted_df = reassigned_df.repartition("range", "holder").sortWithinPartitions(
        "range", "holder", *_DEDUP_KEY_COLUMNS
    )
    return _deduplicate_entries(sorted_df, "range", "holder").drop("range")


def _join_duplicate_groups(
    docs: DataFrame, entry: Column, leaf_groups: DataFrame
) -> DataFrame:
    key_col, entry_col, group_col = (
        unique_column_name(docs, base_name) for base_name in ("key", "own", "group")
    )
    keyed_df = with_struct_fields(docs, F.struct(entry.alias(entry_col)))
    keyed_df = keyed_df.withColumn(
        key_col,
        F.struct(
            *(
                F.col(entry_col)[name].alias(name)
                for name in ("holder", *_DEDUP_KEY_COLUMNS)
            )
        ),
    )
    groups = leaf_groups.select(
        F.struct("holder", *_DEDUP_KEY_COLUMNS).alias(key_col),
        F.struct("best", "n_rows").alias(group_col),
    )
    canonical = F.coalesce(F.col(group_col).best, F.col(entry_col).best)
    # Identical copies of the canonical row hash to the same leaf, so row_number needs no extra shuffle.
    is_first = (
        F.row_number().over(Window.partitionBy(key_col).orderBy(F.col(entry_col).best))
        == 1
    )
    output_cols = {
        "keep_id": restore_doc_id(canonical.id),
        "group_size": F.coalesce(F.col(group_col).n_rows, F.lit(1)),
        "kept": (canonical == F.col(entry_col).best) & is_first,
        "text_digest": F.lower(F.hex(F.col(entry_col).digest)),
    }
    return (
        keyed_df.join(groups, key_col, "left")
        .withColumns(output_cols)
        .drop(key_col, entry_col, group_col)
    )
