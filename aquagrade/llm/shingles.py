"""Compute the word shingles of each distinct text and their document frequencies.

A corpus has about as many shingles as words, too many to shuffle as individual rows. Instead, texts are
hash-partitioned into blocks. Each block sends every reducer ("counter") one packed list of distinct shingles with
partial counts, and receives a one-byte frequency level per shingle. When there are too many reducers for a single hop,
the lists are routed through a butterfly network of relay tasks that merge and repartition the partial counts. This
keeps lists large at any corpus size and limits skew: a hot shingle reaches a task once per sender, and the number of
senders is bounded. The resulting levels are independent of the routing.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from aquagrade.llm.frames import (
    arrow_schema,
    to_record_batch,
    sortable_doc_id,
    get_shuffle_partitions,
    text_digest,
    text_or_empty,
)

# Target size of a block and of a reducer's share of the shingles, both in bytes of input text.
BLOCK_BYTES = 2 << 20
COUNTER_BYTES = 8 << 20
# Maximum fan-out of a block or relay. One hop supports 32 GiB of text and two hops support 128 TiB.
MAX_LISTS = 4096
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PARTIAL_COUNTS_SCHEMA = "receiver int, sender int, hashes binary, counts binary"
_RESPONSE_SCHEMA = "receiver int, sender int, levels binary"


def extend_hashes(prefix_hashes: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Combine each sequence's 64-bit hash with the hash of its next element."""
    mixed = prefix_hashes * _HASH_MULTIPLIER
    return (mixed ^ (mixed >> np.uint64(29))) + following


def shingle_hashes(text: bytes, n_words: int) -> np.ndarray:
    """Return sorted, distinct shingle hashes after ASCII lowercasing. A text under `n_words` words is one shingle."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    n_shingles = max(1, len(word_hashes) - n_words + 1)
    hashes = word_hashes[:n_shingles]
    for offset in range(1, min(n_words, len(word_hashes))):
        hashes = extend_hashes(hashes, word_hashes[offset : offset + n_shingles])
    hashes = np.sort(hashes)
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def map_shingle_sets(
    docs: DataFrame,
    n_words: int,
    map_func: Callable[[np.ndarray, np.ndarray], tuple],
    schema: str,
) -> DataFrame:
    """Return one row per distinct text: digest, first_id (minimum doc id), and the `schema` columns from `map_func`.

    `map_func` receives the text's shingle hashes and their frequency levels. Level 0 means the shingle is unique to
    the text, and level k means it occurs in at most 2 ** k texts. Shingles are counted by truncated hash. Collisions
    can only increase a level, and do so consistently across texts.
    """
    texts = docs.select(
        text_or_empty().cast("binary").alias("text"),
        sortable_doc_id().alias("first_id"),
    )
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    n_blocks = ceil(n_bytes / BLOCK_BYTES)
    hop = _Hop.first(ceil(n_bytes / COUNTER_BYTES))
    blocks = _deduplicate_into_blocks(texts, n_blocks)

    def build_shingle_sets(block: pa.Table) -> list[np.ndarray]:
        return [shingle_hashes(text.as_py(), n_words) for text in block["text"]]

    result_schema = f"digest binary, first_id long, {schema}"
    result_arrow_schema = arrow_schema(result_schema)

    def count_shingles(block: pa.Table) -> pa.Table:
        return hop.tallies(
            block["block"][0].as_py(),
            *np.unique(np.concatenate(build_shingle_sets(block)), return_counts=True),
        )

    def map_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        shingle_sets = build_shingle_sets(block)
        levels_by_text = np.split(
            _look_up_levels(np.concatenate(shingle_sets), responses),
            np.cumsum([len(hashes) for hashes in shingle_sets]),
        )
        keys = zip(block["digest"].to_pylist(), block["first_id"].to_pylist())
        rows = [
            (*key, *map_func(hashes, levels))
            for key, hashes, levels in zip(keys, shingle_sets, levels_by_text)
        ]
        return pa.table(to_record_batch(rows, result_arrow_schema))

    responses = _compute_level_responses(
        blocks.groupBy("block").applyInArrow(count_shingles, _PARTIAL_COUNTS_SCHEMA),
        hop,
    )
    cogrouped = blocks.groupBy("block").cogroup(
        _repartition_round_robin(responses, "sender", n_blocks).groupBy("sender")
    )
    return cogrouped.applyInArrow(map_block, result_schema)


def _repartition_round_robin(df: DataFrame, key_col: str, n_keys: int) -> DataFrame:
    """Assign integer keys to partitions round-robin. Hash partitioning so few keys would double some tasks' load."""
    return df.repartitionById(min(n_keys, get_shuffle_partitions(df)), key_col)


def _deduplicate_into_blocks(texts: DataFrame, n_blocks: int) -> DataFrame:
    """Deduplicate within each batch, then use a single shuffle to drop the remaining duplicates and form blocks."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            id_order = np.argsort(batch["first_id"].to_numpy())
            _, first_indices = np.unique(
                batch["digest"].dictionary_encode().indices.to_numpy()[id_order],
                return_index=True,
            )
            for row_indices in np.array_split(
                id_order[first_indices], ceil(batch.nbytes / BLOCK_BYTES) or 1
            ):
                yield batch.take(row_indices)

    hashed_df = texts.withColumn("digest", text_digest(F.col("text")))
    batch_deduped_df = hashed_df.mapInArrow(deduplicate_batches, hashed_df.schema)
    partitioned_df = _repartition_round_robin(
        batch_deduped_df.withColumn(
            "block", F.pmod(F.xxhash64("digest"), n_blocks).cast("int")
        ),
        "block",
        n_blocks,
    )
    return partitioned_df.groupBy("block", "digest").agg(
        F.min("first_id").alias("first_id"), F.first("text").alias("text")
    )


@dataclass(frozen=True)
class _Hop:
    """A routing stage that sends each hash to one of the `span` tasks in its reducer's range, chosen by sender id.

    Each hop divides the span by the fan-out `fan`. The final hop has a span of 1.
    """

    n_counters: int
    fan: int
    span: int

    @classmethod
    def first(cls, n_counters: int) -> "_Hop":
        n_hops = next(n for n in count(1) if MAX_LISTS**n >= n_counters)
        fan_out = next(fan_out for fan_out in count(1) if fan_out**n_hops >= n_counters)
        return cls(n_counters, fan_out, fan_out ** (n_hops - 1))

    def following(self) -> "_Hop":
        return replace(self, span=self.span // self.fan)

    def tallies(
        self, sender: int, unique_hashes: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        """Pack a sender's sorted hashes and counts into one row per receiver.

        The upper 32 bits of a hash select the reducer, which receives only the lower 32 bits.
        """
        shift = np.uint64(32)
        reducer_ids = (unique_hashes >> shift) * np.uint64(self.n_counters) >> shift
        span_ids, lengths = np.unique(
            reducer_ids.astype(np.int32) // self.span, return_counts=True
        )
        return pa.table(
            {
                "receiver": span_ids * self.span + sender % self.span,
                "sender": np.full(len(span_ids), sender, np.int32),
                "hashes": _pack_binary(
                    unique_hashes if self.span > 1 else unique_hashes.astype(np.uint32),
                    lengths,
                ),
                "counts": _pack_binary(
                    np.minimum(counts, np.iinfo(np.uint32).max).astype(np.uint32),
                    lengths,
                ),
            }
        )


def _compute_level_responses(partial_counts: DataFrame, hop: _Hop) -> DataFrame:
    """Return the corpus-wide frequency levels of the shingles in each list sent on this hop."""
    by_receiver = _repartition_round_robin(
        partial_counts, "receiver", hop.n_counters
    ).groupBy("receiver")
    if hop.span == 1:
        return by_receiver.applyInArrow(_compute_frequency_levels, _RESPONSE_SCHEMA)
    next_hop = hop.following()

    def forward_counts(lists: pa.Table) -> pa.Table:
        unique_hashes, _, totals = _merge_partial_counts(lists, np.uint64)
        return next_hop.tallies(lists["receiver"][0].as_py(), unique_hashes, totals)

    def relay_responses(lists: pa.Table, responses: pa.Table) -> pa.Table:
        return _build_responses(
            lists,
            _look_up_levels(_unpack_binary(lists["hashes"], np.uint64), responses),
        )

    responses = _compute_level_responses(
        by_receiver.applyInArrow(forward_counts, _PARTIAL_COUNTS_SCHEMA), next_hop
    )
    cogrouped = by_receiver.cogroup(
        _repartition_round_robin(responses, "sender", hop.n_counters).groupBy("sender")
    )
    return cogrouped.applyInArrow(relay_responses, _RESPONSE_SCHEMA)


def _merge_partial_counts(
    lists: pa.Table, hash_dtype: type
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted unique hashes, each input entry's index into them, and the total count per hash."""
    unique_hashes, inverse = np.unique(
        _unpack_binary(lists["hashes"], hash_dtype), return_inverse=True
    )
    return (
        unique_hashes,
        inverse,
        np.bincount(inverse, _unpack_binary(lists["counts"], np.uint32)),
    )


def _compute_frequency_levels(lists: pa.Table) -> pa.Table:
    _, inverse, totals = _merge_partial_counts(lists, np.uint32)
    return _build_responses(lists, np.ceil(np.log2(totals)).astype(np.uint8)[inverse])


def _build_responses(lists: pa.Table, levels: np.ndarray) -> pa.Table:
    lengths = (
        pc.binary_length(lists["counts"]).to_numpy() // np.dtype(np.uint32).itemsize
    )
    return lists.select(["receiver", "sender"]).append_column(
        "levels", _pack_binary(levels, lengths)
    )


def _look_up_levels(hashes: np.ndarray, responses: pa.Table) -> np.ndarray:
    """Return the level of each of a sender's hashes. Responses sorted by receiver align with its sorted unique hashes."""
    _, inverse = np.unique(hashes, return_inverse=True)
    return _unpack_binary(responses.sort_by("receiver")["levels"], np.uint8)[inverse]


def _pack_binary(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Pack `values` into a binary array, with one element per consecutive slice of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths) * values.itemsize]).astype(
        np.int32
    )
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def _unpack_binary(packed: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_numpy()), dtype)
