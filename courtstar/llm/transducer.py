"""State machines for byte-level BPE: encoding bytes to tokens and decoding token bytes to text."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import pairwise, takewhile
from math import inf

# A candidate tokenization: (complete token ids not yet emitted, bytes of the partial token).
Hypothesis = tuple[tuple[int, ...], bytes]

_INITIAL_STATE: tuple[Hypothesis, ...] = (((), b""),)

# Well-formed UTF-8 (Unicode standard, table 3-7) as (state, min byte, max byte, next state).
_UTF8_RULES = (
    ("complete", 0xC2, 0xDF, "one more"),
    ("complete", 0xE0, 0xE0, "after E0"),
    ("complete", 0xE1, 0xEC, "two more"),
    ("complete", 0xED, 0xED, "after ED"),
    ("complete", 0xEE, 0xEF, "two more"),
    ("complete", 0xF0, 0xF0, "after F0"),
    ("complete", 0xF1, 0xF3, "three more"),
    ("complete", 0xF4, 0xF4, "after F4"),
    ("one more", 0x80, 0xBF, "complete"),
    ("two more", 0x80, 0xBF, "one more"),
    ("three more", 0x80, 0xBF, "two more"),
    ("after E0", 0xA0, 0xBF, "one more"),
    ("after ED", 0x80, 0x9F, "one more"),
    ("after F0", 0x90, 0xBF, "two more"),
    ("after F4", 0x80, 0x8F, "two more"),
)
_UTF8_TRANSITIONS = {
    (state, byte): next_state
    for state, min_byte, max_byte, next_state in _UTF8_RULES
    for byte in range(min_byte, max_byte + 1)
}


class MergeTransducer:
    """Finite-state transducer that applies ranked BPE merges to map bytes to token ids.

    A token sequence is a valid BPE encoding if and only if every adjacent pair is the encoding
    of its own bytes. This defines a nondeterministic transducer that guesses token boundaries
    and validates each token against the previous one. Subset construction makes it deterministic:
    a state is the set of active hypotheses, and a token is emitted once they all agree on it.
    The lookahead is bounded for a fixed vocabulary (Berglund and van der Merwe,
    "Formalizing BPE Tokenization", 2023).

    Transitions are built lazily and cached. The cache is reset when it reaches ``max_states``,
    which bounds memory without affecting the output.
    """

    def __init__(self, ranks: Mapping[bytes, int], max_states: int = 200_000):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self._ranks = ranks
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._beginnings = {
            token[:end] for token in ranks for end in range(1, len(token))
        }
        self._max_states = max_states
        # State ids are multiples of 256, so state + byte is a unique transition key.
        self._subsets = [_INITIAL_STATE]
        self._states = {_INITIAL_STATE: 0}
        self._arcs: dict[int, tuple[int, tuple[int, ...]]] = {}

    @property
    def state_count(self) -> int:
        return len(self._subsets)

    def encode(self, piece: bytes) -> list[int]:
        """Return the token ids for one pre-tokenized piece, within which any bytes may merge."""
        if (token_id := self._ranks.get(piece)) is not None:
            return [token_id]
        arcs, state, token_ids = self._arcs, 0, []
        for byte in piece:
            state, emitted = arcs.get(state + byte) or self._add_arc(state, byte)
            token_ids += emitted
        pending, _ = self._subsets[state >> 8][0]
        return [*token_ids, *pending]

    def _add_arc(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        """Run one subset construction step. The hypothesis that completes a token comes first."""
        completed, partial = [], []
        for pending, prefix in self._subsets[state >> 8]:
            candidate = prefix + bytes([byte])
            if candidate in self._beginnings:
                partial.append((pending, candidate))
            if (
                not completed
                and candidate in self._ranks
                and self._may_follow(pending[-1:], candidate)
            ):
                completed.append(((*pending, self._ranks[candidate]), b""))
        hypotheses = completed + partial
        aligned_ids = zip(*(pending for pending, _ in hypotheses), strict=False)
        emitted = tuple(
            ids[0] for ids in takewhile(lambda ids: len(set(ids)) == 1, aligned_ids)
        )
        subset = tuple(
            (pending[len(emitted) :], prefix) for pending, prefix in hypotheses
        )

        if subset not in self._states and self.state_count >= self._max_states:
            self._subsets, self._states = [_INITIAL_STATE, subset], {
                _INITIAL_STATE: 0,
                subset: 256,
            }
            self._arcs.clear()
            return 256, emitted
        if subset not in self._states:
            self._states[subset] = len(self._subsets) << 8
            self._subsets.append(subset)
        arc = self._arcs[state + byte] = self._states[subset], emitted
        return arc

    def _may_follow(self, previous_ids: tuple[int, ...], token: bytes) -> bool:
        """Check whether merging the tokens' bytes, lowest rank first, gives the same tokens."""
        tokens = [*(self._tokens[rank] for rank in previous_ids), token]
        parts = [bytes([byte]) for byte in b"".join(tokens)]
        while ranks := [
            self._ranks.get(left + right, inf) for left, right in pairwise(parts)
        ]:
            if (min_rank := min(ranks)) == inf:
                break
            index = ranks.index(min_rank)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts == tokens


class Utf8StreamDecoder:
    """Incremental UTF-8 decoder that buffers characters split across chunks.

    Invalid sequences are replaced with U+FFFD, exactly as when decoding all bytes at once.
    """

    def __init__(self) -> None:
        self._unfinished = b""

    def feed(self, data: bytes) -> str:
        """Decode ``data``, buffering any incomplete trailing character."""
        data = self._unfinished + data
        # An incomplete character has at most three bytes, and its lead byte resets the state.
        state, char_start = "complete", len(data)
        for index in range(max(0, len(data) - 3), len(data)):
            if state == "complete" or (state, data[index]) not in _UTF8_TRANSITIONS:
                state, char_start = "complete", index
            state = _UTF8_TRANSITIONS.get((state, data[index]), "complete")
        end = len(data) if state == "complete" else char_start
        self._unfinished = data[end:]
        return data[:end].decode(errors="replace")

    def finish(self) -> str:
        """Flush the buffer at end of input, replacing an incomplete character with U+FFFD."""
        remaining, self._unfinished = self._unfinished, b""
        return remaining.decode(errors="replace")
