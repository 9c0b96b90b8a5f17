"""The vocabulary of a SentencePiece BPE model, and the merge rule that its scores define."""

import os
import re
from dataclasses import dataclass
from math import inf

from sentencepiece import SentencePieceProcessor

DEFAULT_MODEL = "piece_bpe_32k.model"
# SentencePiece represents a space with this marker. Loaded pieces use a literal space instead.
SPACE_MARKER = "▁"
# Round-trips only if the model adds a leading space, preserves whitespace and does not normalise.
_PROBE_TEXT = " A  ﬁ\t\U0010fffd "


@dataclass(frozen=True)
class Merge:
    """A BPE merge step: the piece's first and last symbols, the next merge's score, and whether it is fully merged."""

    first: str
    last: str
    next_score: float
    is_whole: bool


@dataclass(frozen=True)
class PieceVocabulary:
    """The `ids` and `scores` of regular pieces, the 256 byte fallback ids, and the decoded text of each special id."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: tuple[int, ...]
    specials: dict[int, str]

    @property
    def size(self) -> int:
        return len(self.ids) + len(self.byte_ids) + len(self.specials)

    def merges(self, piece: str) -> list[Merge]:
        """Return the BPE merge steps for `piece` in isolation: highest score first, leftmost on a tie."""
        symbols, steps = list(piece), []
        while True:
            pair_scores = [
                self.scores.get(left + right, -inf)
                for left, right in zip(symbols, symbols[1:])
            ]
            best_score = max(pair_scores, default=-inf)
            steps.append(Merge(symbols[0], symbols[-1], best_score, len(symbols) == 1))
            if best_score == -inf:
                return steps
            idx = pair_scores.index(best_score)
            symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]


def load_vocabulary(model_path: str | None = None) -> PieceVocabulary:
    """Load the vocabulary from a model file, defaulting to `DEFAULT_MODEL` in the TOKENIZER_DIR directory.

    Only the submitting machine needs the file. The model must have byte fallback, must not normalise text, and must
    have no pieces that span a word boundary.
    """
    model = SentencePieceProcessor(
        model_file=model_path
        or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    all_ids = range(model.get_piece_size())
    specials = {
        i: model.decode([i])
        for i in all_ids
        if model.is_control(i) or model.is_unknown(i)
    }
    regular_ids = [i for i in all_ids if i not in specials and not model.is_byte(i)]
    ids = {model.id_to_piece(i).replace(SPACE_MARKER, " "): i for i in regular_ids}
    byte_ids = tuple(model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256))
    is_supported = (
        all(map(model.is_byte, byte_ids))
        and model.decode(model.encode(_PROBE_TEXT)) == _PROBE_TEXT
        and model.encode("a", out_type=str)[0].startswith(SPACE_MARKER)
        and set("".join(ids)) <= ids.keys()
        and not any(re.search("[^ ] ", piece) for piece in ids)
    )
    if not is_supported:
        raise ValueError(
            "Only word-splitting BPE models with byte fallback and no normalisation are supported"
        )
    return PieceVocabulary(
        ids, {piece: model.get_score(i) for piece, i in ids.items()}, byte_ids, specials
    )
