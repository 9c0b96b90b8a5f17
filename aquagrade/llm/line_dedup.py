"""Line deduplication by pairwise alignment.

Line hashes are counted across the corpus. Each window of shared lines just long enough to rule out a chance match
selects a source document (its partner) by its rarest line. If even that line is common, the whole window is hashed, so
the first document containing it is always found. Each pair is aligned with patience diff, and all common blocks are
removed from the later document. The number of pairs is linear, not quadratic, in the documents sharing a passage.
"""

from collections.abc import Iterator
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aquagrade.llm.frames import (
    WHITE_SPACE,
    arrow_schema,
    to_record_batch,
    let,
    lookup,
    sortable_doc_id,
    iter_row_slices,
    unique_column_name,
    stored,
    text_or_empty,
)
from aquagrade.llm.patience import align_with_moves
from aquagrade.runtime import checkpoint_dataframe

# Minimum overlap needed to pair two documents, since unrelated ones can share a one- or two-word line by chance.
MIN_BLOCK_CHARS = 10
_BATCH_ROWS = 1_000


def remove_aligned_blocks(
    docs: DataFrame, min_block_chars: int = MIN_BLOCK_CHARS
) -> DataFrame:
    """Remove duplicate blocks from each text, adding removed_lines (zero-based) and source_ids (where they remain).

    A block is a run of lines that are consecutive in both documents. A document is aligned with the first document
    containing one of its windows of `min_block_chars` characters, and all their blocks are removed, however short.
    Lines are trimmed before comparison; blank lines are ignored and are removed only from inside a block.
    Blocks are removed from the document with the larger id, so rows that share an id, including duplicate rows, do not
    affect each other. All rows are kept, and texts with nothing to remove, including nulls, are returned unchanged.
    Empty input produces an empty result.
    """
    if min_block_chars < 1:
        raise ValueError("A block needs at least one character")
    doc_key = F.struct(
        sortable_doc_id().alias("id"), F.xxhash64(text_or_empty()).alias("version")
    )
    hashed_docs = docs.select(
        doc_key.alias("document"), _hash_lines(text_or_empty()).alias("lines")
    )
    hashed_docs = stored(hashed_docs.dropDuplicates(["document"]), "line-hashes")
    pairs = checkpoint_dataframe(
        _find_candidate_pairs(
            checkpoint_dataframe(
                _build_line_windows(_find_shared_lines(hashed_docs), min_block_chars)
            )
        )
    )
    key_col = unique_column_name(docs, "key")
    removal_col = unique_column_name(docs, "cut")
    removals = _align_candidate_pairs(pairs, hashed_docs, min_block_chars)
    removals = removals.select(
        F.col("document").alias(key_col),
        F.struct("removed_lines", "source_ids").alias(removal_col),
    )

    removal = F.col(removal_col)
    output_cols = {
        "text": F.when(removal.isNull(), F.col("text")).otherwise(
            _remove_lines(text_or_empty(), removal.removed_lines)
        ),
        "removed_lines": F.coalesce(
            removal.removed_lines, F.array().cast("array<int>")
        ),
        "source_ids": F.coalesce(removal.source_ids, F.array().cast("array<long>")),
    }
    return (
        docs.withColumn(key_col, doc_key)
        .join(removals, key_col, "left")
        .withColumns(output_cols)
        .drop(key_col, removal_col)
    )


def _hash_lines(text: Column) -> Column:
    """Hash each trimmed, non-blank line.

    Candidate search uses `hash` and alignment uses the independent `check`, so a single collision cannot remove a line.
    """
    trimmed = F.transform(
        F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE))
    )
    line_structs = F.transform(
        trimmed,
        lambda line, line_number: F.struct(
            line_number.alias("number"),
            F.length(line).alias("chars"),
            F.xxhash64(line).alias("hash"),
            F.xxhash64(F.lit(1), line).alias("check"),
        ),
    )
    return F.filter(line_structs, lambda line: line.chars > 0)


def _find_shared_lines(hashed_docs: DataFrame) -> DataFrame:
    """Return lines found in multiple documents, with their corpus frequency (n_copies) and smallest id (first_id)."""
    lines = hashed_docs.select(
        "document", F.posexplode("lines").alias("position", "line")
    )
    lines = lines.select("document", "position", "line.chars", "line.hash")
    line_stats = lines.groupBy("hash").agg(
        F.count("*").alias("n_copies"),
        F.min("document.id").alias("first_id"),
        F.max("document.id").alias("last_id"),
    )
    return lookup(
        lines,
        line_stats.filter("first_id < last_id").drop("last_id"),
        ["hash"],
        "document",
    )


def _build_line_windows(shared_lines: DataFrame, min_block_chars: int) -> DataFrame:
    """Return joint_hash, n_lines and rarest for the shortest window reaching `min_block_chars` from each shared line."""
    position_window = Window.partitionBy("document").orderBy("position")
    # Each unshared line adds a full block length to the offset, so that no window spans it.
    n_skipped = (F.col("position") - F.row_number().over(position_window)).cast("long")
    offset = (
        F.sum("chars").over(position_window)
        - F.col("chars")
        + n_skipped * min_block_chars
    )
    block_window = (
        Window.partitionBy("document")
        .orderBy("offset")
        .rangeBetween(0, min_block_chars - 1)
    )
    line_windows = shared_lines.withColumn("offset", offset).select(
        "document",
        F.xxhash64(F.collect_list("hash").over(block_window)).alias("joint_hash"),
        F.count("*").over(block_window).alias("n_lines"),
        F.min(F.struct("n_copies", "first_id")).over(block_window).alias("rarest"),
        F.sum("chars").over(block_window).alias("n_chars"),
    )
    return line_windows.filter(F.col("n_chars") >= min_block_chars).drop("n_chars")


def _find_candidate_pairs(line_windows: DataFrame) -> DataFrame:
    """Return the (document, partner) pairs to align. A line that occurs only twice uniquely identifies the partner."""
    is_unambiguous = F.expr("n_lines = 1 OR rarest.n_copies = 2")
    rare_line_pairs = line_windows.filter(is_unambiguous).selectExpr(
        "document", "rarest.first_id AS partner"
    )
    ambiguous_windows = line_windows.filter(~is_unambiguous)
    first_doc_ids = ambiguous_windows.groupBy("joint_hash").agg(
        F.min("document.id").alias("partner")
    )
    joint_hash_pairs = lookup(
        ambiguous_windows, first_doc_ids, ["joint_hash"], "document"
    ).select("document", "partner")
    return (
        rare_line_pairs.union(joint_hash_pairs)
        .filter("partner < document.id")
        .distinct()
    )


def _align_candidate_pairs(
    pairs: DataFrame, hashed_docs: DataFrame, min_block_chars: int
) -> DataFrame:
    """Align each document with its partners and return the lines to remove and their source ids.

    Each document's row is sorted directly before its partners' rows, so a task holds only two documents at a time.
    """
    partner_hashes = hashed_docs.select(
        F.col("document.id").alias("partner"), F.col("lines.check").alias("checks")
    )
    partners = lookup(pairs, partner_hashes, ["partner"], "document")
    combined = hashed_docs.join(pairs, "document", "left_semi").unionByName(
        partners, allowMissingColumns=True
    )
    schema = "document struct<id long, version long>, removed_lines array<int>, source_ids array<long>"
    output_schema = arrow_schema(schema)

    def iter_removals(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for doc_key, group in groupby(
            (row for rows in iter_row_slices(batches) for row in rows),
            lambda row: row[0],
        ):
            lines = next(group)[1]
            removed_lines = set()
            source_ids = set()
            for _, _, partner_id, line_hashes in group:
                for block in _find_common_blocks(lines, line_hashes, min_block_chars):
                    removed_lines.update(block)
                    source_ids.add(partner_id)
            if removed_lines:
                yield doc_key, sorted(removed_lines), sorted(source_ids)

    sorted_df = combined.repartition("document").sortWithinPartitions(
        "document", F.col("partner").asc_nulls_first()
    )
    return sorted_df.select("document", "lines", "partner", "checks").mapInArrow(
        lambda batches: (
            to_record_batch(rows, output_schema)
            for rows in batched(iter_removals(batches), _BATCH_ROWS)
        ),
        schema,
    )


def _find_common_blocks(
    lines: list[dict], partner_hashes: list[int], min_chars: int
) -> Iterator[range]:
    """Yield the line number range of each aligned block, provided that the two documents overlap."""
    if not _has_overlap(lines, partner_hashes, min_chars):
        return
    matches = enumerate(
        align_with_moves([line["check"] for line in lines], partner_hashes)
    )
    # Within a block, both positions stay at a constant offset from the match index.
    keyed_lines = (
        (doc_pos - i, partner_pos - i, lines[doc_pos])
        for i, (doc_pos, partner_pos) in matches
    )
    for _, run in groupby(keyed_lines, lambda entry: entry[:2]):
        block = [line for _, _, line in run]
        yield range(block[0]["number"], block[-1]["number"] + 1)


def _has_overlap(lines: list[dict], partner_hashes: list[int], min_chars: int) -> bool:
    """Return whether the documents share a window of at least `min_chars` characters.

    A partner matched on a single rare line may not contain the rest of the window.
    """
    chars_by_hash = {line["check"]: line["chars"] for line in lines}
    if any(
        chars_by_hash.get(line_hash, 0) >= min_chars for line_hash in partner_hashes
    ):
        return True

    def iter_windows(line_hashes: list[int]) -> Iterator[tuple]:
        for start in range(len(line_hashes)):
            end, n_chars = start, 0
            while (
                n_chars < min_chars
                and end < len(line_hashes)
                and line_hashes[end] in chars_by_hash
            ):
                end, n_chars = end + 1, n_chars + chars_by_hash[line_hashes[end]]
            if n_chars >= min_chars:
                yield tuple(line_hashes[start:end])

    return not set(iter_windows(partner_hashes)).isdisjoint(
        iter_windows([line["check"] for line in lines])
    )


def _remove_lines(text: Column, removed_lines: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_lines
        )
        return F.array_join(
            F.transform(remaining, lambda line_number: F.get(lines, line_number)), "\n"
        )

    return let(F.split(text, "\n"), join_remaining_lines)
