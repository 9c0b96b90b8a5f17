"""BPE encoding using a prefix table.

A sequence of pieces is a text's BPE encoding if and only if every adjacent pair is compatible, meaning that encoding
the pair in isolation yields the same two pieces. Each prefix therefore has one possible last piece: the automaton
match ending there that is compatible with the last piece of the preceding prefix. A forward pass fills this table, and
backtracking recovers the ids. Runtime is linear in the text length, even if the text is a single word.
"""

from collections.abc import Sequence
from functools import cache, lru_cache
from math import inf

import numpy as np
import pyarrow as pa

from aquagrade.llm.piece_automaton import NO_PIECE, build_automaton
from aquagrade.llm.piece_vocabulary import SPACE_MARKER, PieceVocabulary

# Words of up to this many bytes use the vectorised path. Longer words are encoded one at a time.
SHORT_WORD_BYTES = 64
# Size of the pair compatibility cache (a prime).
_CACHE_SLOTS = 2_097_143
_SPACE_BYTE = ord(" ")


class PrefixTableEncoder:
    """SentencePiece-compatible encoder, without BOS/EOS ids or sampling."""

    def __init__(self, vocabulary: PieceVocabulary):
        id_to_piece = {piece_id: piece for piece, piece_id in vocabulary.ids.items()}
        self._scores = vocabulary.scores
        self._merges = cache(
            lambda i: vocabulary.merges(id_to_piece[i]) if i in id_to_piece else None
        )
        self._automaton = build_automaton(
            {piece.encode(): piece_id for piece, piece_id in vocabulary.ids.items()}
        )
        self._byte_ids = np.array(vocabulary.byte_ids, np.int32)
        # Byte pieces never merge, so one can serve as the start-of-word sentinel.
        self._nothing = vocabulary.byte_ids[0]
        self._sizes = np.array(
            [
                len(id_to_piece.get(piece_id, "?").encode())
                for piece_id in range(vocabulary.size)
            ]
        )
        self._verdicts = np.full(_CACHE_SLOTS, -1, np.int64)

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """Return the piece ids of each text. Words are deduplicated across texts so that each is encoded once."""
        prefixed = [
            (" " + text.replace(SPACE_MARKER, " ")).encode() if text else b""
            for text in texts
        ]
        text_starts = np.cumsum([0, *map(len, prefixed)])
        data = np.frombuffer(b"".join(prefixed), np.uint8)
        is_start = np.concatenate(
            [[True], (data[1:] == _SPACE_BYTE) & (data[:-1] != _SPACE_BYTE), [True]]
        )[: len(data) + 1]
        is_start[text_starts] = True
        starts = np.flatnonzero(is_start).astype(np.int32)
        words = pa.Array.from_buffers(
            pa.binary(),
            len(starts) - 1,
            [None, pa.py_buffer(starts), pa.py_buffer(data)],
        )
        words = words.dictionary_encode()
        encoded = self._encode_words(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            encoded.offsets.take(np.searchsorted(starts, text_starts)), encoded.values
        )

    def _encode_words(self, words: pa.BinaryArray) -> pa.ListArray:
        if not len(words):
            return pa.array([], pa.list_(pa.int32()))
        offsets = np.frombuffer(words.buffers()[1], np.int32, len(words) + 1).astype(
            np.intp
        )
        data = np.frombuffer(words.buffers()[2], np.uint8, offsets[-1])
        # last_ids[i] is the last piece of the word prefix ending at byte i, or the byte fallback id if none ends there.
        last_ids = self._byte_ids[data]
        is_piece_end = np.zeros(len(data), bool)
        starts, ends = offsets[:-1], offsets[1:]
        is_short = ends - starts <= SHORT_WORD_BYTES
        self._encode_short(
            data, last_ids, is_piece_end, starts[is_short], ends[is_short]
        )
        for start, end in zip(starts[~is_short], ends[~is_short]):
            self._encode_long(
                data[start:end], last_ids[start:end], is_piece_end[start:end]
            )
        piece_ends = np.flatnonzero(is_piece_end)
        return pa.ListArray.from_arrays(
            np.searchsorted(piece_ends, offsets).astype(np.int32), last_ids[piece_ends]
        )

    def _encode_short(
        self,
        data: np.ndarray,
        last_ids: np.ndarray,
        is_piece_end: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> None:
        transitions, longest_match, output_links = self._automaton
        longest_first = np.argsort((starts - ends).astype(np.int16), kind="stable")
        starts = starts[longest_first]
        ends = ends[longest_first]
        states = np.zeros(len(starts), transitions.dtype)
        for depth, n_active in enumerate(
            np.searchsorted(starts - ends, -np.arange(SHORT_WORD_BYTES))
        ):
            pos = starts[:n_active] + depth
            states = transitions[states[:n_active], data[pos]]
            piece_ids = longest_match[states]
            while len(pos := pos[piece_ids != NO_PIECE]):
                piece_ids = piece_ids[piece_ids != NO_PIECE]
                sizes = self._sizes[piece_ids]
                compatible = self._compatible(
                    np.where(sizes > depth, self._nothing, last_ids[pos - sizes]),
                    piece_ids,
                )
                last_ids[pos[compatible]] = piece_ids[compatible]
                pos = pos[~compatible]
                piece_ids = output_links[piece_ids[~compatible]]
        pos = ends - 1
        while len(pos):
            is_piece_end[pos] = True
            pos = pos - self._sizes[last_ids[pos]]
            pos, starts = pos[pos >= starts], starts[pos >= starts]

    def _encode_long(
        self, data: np.ndarray, last_ids: np.ndarray, is_piece_end: np.ndarray
    ) -> None:
        (transitions, longest_match, output_links), size_of = (
            self._automaton,
            self._sizes.item,
        )
        is_compatible = lru_cache(1 << 16)(self._stay_apart)
        state = 0
        for pos, byte in enumerate(data.tobytes()):
            state = transitions.item(state, byte)
            piece_id = longest_match.item(state)
            while piece_id != NO_PIECE:
                if is_compatible(
                    (
                        last_ids.item(pos - size_of(piece_id))
                        if pos >= size_of(piece_id)
                        else self._nothing
                    ),
                    piece_id,
                ):
                    last_ids[pos] = piece_id
                    break
                piece_id = output_links.item(piece_id)
        pos = len(data) - 1
        while pos >= 0:
            is_piece_end[pos] = True
            pos -= size_of(last_ids.item(pos))

    def _compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Apply `_stay_apart` to a batch of pairs. Each cache slot stores 2 * key + result for its most recent pair."""
        keys = left.astype(np.int64) * len(self._sizes) + right
        entries = self._verdicts[keys % _CACHE_SLOTS]
        cache_misses = np.flatnonzero(entries >> 1 != keys)
        new_keys, inverse = np.unique(keys[cache_misses], return_inverse=True)
        new_entries = 2 * new_keys + np.array(
            [
                self._stay_apart(*divmod(key, len(self._sizes)))
                for key in new_keys.tolist()
            ],
            bool,
        )
        self._verdicts[new_keys % _CACHE_SLOTS] = new_entries
        entries[cache_misses] = new_entries[inverse]
        return entries & 1 == 1

    def _stay_apart(self, left: int, right: int) -> bool:
        """Replay both pieces' merges in score order and check that no merge across their boundary takes priority."""
        left_steps = self._merges(left)
        right_steps = self._merges(right)
        if not right_steps[-1].is_whole or left_steps is None:
            return right_steps[-1].is_whole
        left_idx = right_idx = 0
        while True:
            left_step = left_steps[left_idx]
            right_step = right_steps[right_idx]
            boundary_score = self._scores.get(left_step.last + right_step.first, -inf)
            if (
                boundary_score > left_step.next_score
                and boundary_score >= right_step.next_score
            ):
                return False
            if left_step.next_score < right_step.next_score:
                right_idx += 1
            elif left_step.next_score > -inf:
                left_idx += 1
            else:
                return True
