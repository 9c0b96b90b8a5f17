"""An Aho-Corasick automaton over a vocabulary's UTF-8 bytes, stored as arrays for vectorised matching of words."""

from collections import defaultdict
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

NO_PIECE = -1


class PieceAutomaton(NamedTuple):
    """Transition and output tables of the automaton.

    `moves[state, byte]` is the next state, `longest[state]` is the longest piece ending in that state, and
    `shorter[piece_id]` links to the next shorter piece ending at the same position.
    """

    moves: np.ndarray
    longest: np.ndarray
    shorter: np.ndarray


def build_automaton(ids: Mapping[bytes, int]) -> PieceAutomaton:
    """Build one state per piece prefix, breadth-first because each state inherits from its longest proper suffix."""
    prefixes_by_length = defaultdict(list)
    for prefix in {
        piece[:length] for piece in ids for length in range(1, len(piece) + 1)
    }:
        prefixes_by_length[len(prefix)].append(prefix)
    n_states = 1 + sum(map(len, prefixes_by_length.values()))
    transitions = np.zeros((n_states, 256), np.min_scalar_type(n_states))
    longest_match = np.full(n_states, NO_PIECE, np.int32)
    output_links = np.full(max(ids.values()) + 1, NO_PIECE, np.int32)
    state_ids = {b"": 0}
    for _, prefixes in sorted(prefixes_by_length.items()):
        states = np.arange(len(state_ids), len(state_ids) + len(prefixes))
        state_ids.update(zip(prefixes, states.tolist()))
        edges = [state_ids[prefix[:-1]] for prefix in prefixes], [
            prefix[-1] for prefix in prefixes
        ]
        failure_links = transitions[edges]
        transitions[edges] = states
        transitions[states] = transitions[failure_links]
        piece_ids = np.array([ids.get(prefix, NO_PIECE) for prefix in prefixes])
        longest_match[states] = np.where(
            piece_ids == NO_PIECE, longest_match[failure_links], piece_ids
        )
        output_links[piece_ids[piece_ids != NO_PIECE]] = longest_match[
            failure_links[piece_ids != NO_PIECE]
        ]
    return PieceAutomaton(transitions, longest_match, output_links)
