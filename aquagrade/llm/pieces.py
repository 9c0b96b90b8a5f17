"""SentencePiece encoding and decoding of a corpus, without a shuffle. The vocabulary ships in the task closure."""

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquagrade.llm.frames import iter_batch_slices, valid_utf8_text, flat_map
from aquagrade.llm.piece_vocabulary import PieceVocabulary
from aquagrade.llm.prefix_table import PrefixTableEncoder

# Approximate bytes of text encoded per batch. Larger batches deduplicate more words but use more memory.
ENCODED_BYTES = 2 << 20
# During decoding, lone surrogates act as placeholders for control ids and undecoded bytes.
_CONTROL_SENTINEL = "\ud800"
_RAW_BYTES = re.compile("[\udc00-\udcff]+")
_INVALID_BYTES = dict.fromkeys(range(0xDC80, 0xDD00), "�")


class PieceDecoder:
    """SentencePiece-compatible decoder: drops control ids and replaces each invalid UTF-8 byte with U+FFFD."""

    def __init__(self, vocabulary: PieceVocabulary):
        id_to_piece = {piece_id: piece for piece, piece_id in vocabulary.ids.items()}
        id_to_piece |= {
            piece_id: chr(0xDC00 + byte)
            for byte, piece_id in enumerate(vocabulary.byte_ids)
        }
        for piece_id, text in vocabulary.specials.items():
            id_to_piece[piece_id] = (
                "".join(chr(0xDC00 + byte) for byte in text.encode())
                or _CONTROL_SENTINEL
            )
        self._spellings = np.array(
            [id_to_piece[piece_id] for piece_id in range(vocabulary.size)], object
        )

    def decode(self, ids: Sequence[int]) -> str:
        ids = np.asarray(ids, np.int64)
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self._spellings):
            raise ValueError("An id lies outside the vocabulary")
        raw_text = (
            "".join(self._spellings[ids].tolist())
            .lstrip(_CONTROL_SENTINEL)
            .removeprefix(" ")
        )
        return _RAW_BYTES.sub(_decode_byte_run, raw_text).replace(_CONTROL_SENTINEL, "")


def encode_documents(
    docs: DataFrame, vocabulary: PieceVocabulary, round_trip: bool = False
) -> DataFrame:
    """Encode each row of `docs` to (doc_id, ids). With `round_trip`, also decode the ids into a `decoded` column.

    Null and empty texts produce no ids. Duplicate rows and null doc_ids are preserved, and other columns are
    dropped. Empty input returns an empty result.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PrefixTableEncoder(vocabulary)
        decoder = PieceDecoder(vocabulary)
        for batch in iter_batch_slices(batches, ENCODED_BYTES):
            columns = {
                "doc_id": batch["doc_id"],
                "ids": encoder.encode(batch["text"].to_pylist()),
            }
            if round_trip:
                columns["decoded"] = pa.array(
                    [decoder.decode(ids.values) for ids in columns["ids"]], pa.string()
                )
            yield pa.record_batch(columns)

    texts = docs.select(F.col("doc_id").cast("long"), valid_utf8_text().alias("text"))
    return texts.mapInArrow(
        encode_batches,
        "doc_id long, ids array<int>" + (", decoded string" if round_trip else ""),
    )


def decode_documents(encoded: DataFrame, vocabulary: PieceVocabulary) -> DataFrame:
    """Decode (doc_id, ids) rows to (doc_id, text). Null arrays and null ids produce no text; out-of-range ids raise."""

    def make_row_decoder():
        decoder = PieceDecoder(vocabulary)
        return lambda doc_id, ids: [
            (doc_id, decoder.decode([i for i in ids or () if i is not None]))
        ]

    return flat_map(
        encoded.select("doc_id", "ids"), make_row_decoder, "doc_id long, text string"
    )


def _decode_byte_run(run: re.Match) -> str:
    return (
        bytes(ord(char) & 0xFF for char in run[0])
        .decode(errors="surrogateescape")
        .translate(_INVALID_BYTES)
    )
