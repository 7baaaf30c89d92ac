"""A byte-level BPE tokenizer compiled into two deterministic transducers.

The first pre-tokenizes text, splitting it into the pieces within which merges apply. The second
consumes the bytes of a piece, and each transition emits the number of tokens it finalizes.
"""

from enum import IntEnum
from functools import reduce
from itertools import accumulate, pairwise
from operator import and_

import numpy as np

from quotelytics.llm.state_scan import START

CUT_HERE, CUT_BEFORE = 1, 2
LAST_OF_PIECE = 256
IDLE = 512

CharClass = IntEnum(
    "Kind", "END SPACE BLANK DIGIT OTHER APOSTROPHE LETTER STMD RV L E", start=0
)
SplitterState = IntEnum(
    "Place",
    "BETWEEN LETTERS DIGITS OTHERS SPACE BLANK LAST_SPACE LAST_BLANK APOSTROPHE NEED_E NEED_L",
    start=START,
)

# Literal characters in the split pattern: the space, and those in 's 't 'm 'd 're 've 'll.
CHAR_CLASS_OVERRIDES = {
    " ": CharClass.SPACE,
    "'": CharClass.APOSTROPHE,
    **dict.fromkeys("stmd", CharClass.STMD),
    **dict.fromkeys("rv", CharClass.RV),
    "l": CharClass.L,
    "e": CharClass.E,
}

_NO_MERGE = 1 << 62
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class PieceSplitter:
    """Pre-tokenizer that marks piece boundaries.

    Emits ``CUT_HERE`` on the first character of a piece, or ``CUT_BEFORE`` on the next character.

    A piece is an English contraction; a run of letters, digits or other non-whitespace characters,
    with an optional leading space; or a run of whitespace, excluding its last character if
    non-whitespace follows.
    """

    def __init__(self) -> None:
        table = [
            _split_transition(state, symbol)
            for state in SplitterState
            for symbol in CharClass
        ]
        self._places, self._cuts = np.array(table, np.uint8).T.copy()

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each ``SplitterState`` by one ``CharClass``; return next states and cut flags."""
        indices = states * len(CharClass) + symbols
        return self._places.take(indices), self._cuts.take(indices)


def _split_transition(
    state: SplitterState, char_class: CharClass
) -> tuple[SplitterState, int]:
    run_states = {
        CharClass.DIGIT: SplitterState.DIGITS,
        CharClass.OTHER: SplitterState.OTHERS,
        CharClass.APOSTROPHE: SplitterState.OTHERS,
    }
    run_state = (
        SplitterState.LETTERS
        if char_class >= CharClass.LETTER
        else run_states.get(char_class)
    )
    in_whitespace = SplitterState.SPACE <= state <= SplitterState.LAST_BLANK
    contractions = {
        (SplitterState.APOSTROPHE, CharClass.STMD): SplitterState.BETWEEN,
        (SplitterState.APOSTROPHE, CharClass.RV): SplitterState.NEED_E,
        (SplitterState.APOSTROPHE, CharClass.L): SplitterState.NEED_L,
        (SplitterState.NEED_E, CharClass.E): SplitterState.BETWEEN,
        (SplitterState.NEED_L, CharClass.L): SplitterState.BETWEEN,
    }
    if (state, char_class) in contractions:
        return contractions[state, char_class], 0
    if in_whitespace and char_class in (CharClass.SPACE, CharClass.BLANK):
        return (
            SplitterState.LAST_SPACE
            if char_class == CharClass.SPACE
            else SplitterState.LAST_BLANK
        ), 0

    # In these states, the current character reveals that the previous one started a new piece.
    fallback_states = {
        SplitterState.NEED_E: SplitterState.LETTERS,
        SplitterState.NEED_L: SplitterState.LETTERS,
    }
    if run_state:
        fallback_states |= {
            SplitterState.LAST_SPACE: SplitterState.SPACE,
            SplitterState.LAST_BLANK: SplitterState.BLANK,
        }
    if state in fallback_states:
        next_state, cut_flags = _split_transition(fallback_states[state], char_class)
        return next_state, cut_flags | CUT_BEFORE

    if run_state and (
        state in (run_state, SplitterState.SPACE)
        or (state, run_state) == (SplitterState.APOSTROPHE, SplitterState.OTHERS)
    ):
        return run_state, 0
    start_states = {
        CharClass.END: SplitterState.BETWEEN,
        CharClass.SPACE: SplitterState.SPACE,
        CharClass.BLANK: SplitterState.BLANK,
        CharClass.APOSTROPHE: SplitterState.APOSTROPHE,
    }
    return start_states.get(char_class, run_state), CUT_HERE


class MergeTransducer:
    """Transducer that counts the BPE tokens ``merges`` produce for each piece.

    A symbol is a byte, plus ``LAST_OF_PIECE`` if it ends a piece. A state represents the pending
    bytes whose tokenization could still change with more input. The tokens before any token
    boundary equal the tokenization of that prefix, so there are few candidate tokenizations: one
    per position where a longer token could still start. Tokens common to all candidates are final.

    There are too many states to enumerate, so transitions are compiled lazily and cached in an
    open-addressing hash table. Token boundaries are stored as a bitmask with one bit per position.
    """

    def __init__(self, merges: list[tuple[bytes, bytes]]) -> None:
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        tokens = [left + right for left, right in merges]
        self._growing = {
            token[:size] for token in tokens for size in range(1, len(token))
        }
        self.forget()

    def __len__(self) -> int:
        return self._transitions

    def forget(self) -> None:
        """Clear the transition cache, invalidating all previously returned state IDs."""
        self._numbers = {b"": START}
        self._pending, self._outcomes = [b""], [(1,)]
        self._transitions = 0
        self._allocate(10)

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one symbol. ``IDLE`` is valid between pieces and emits nothing."""
        keys = states.astype(np.int64) << 8 | symbols & 0xFF
        slots, missing = self._find(keys)
        if len(missing):
            self._learn(np.unique(keys[missing]))
            slots, _ = self._find(keys)
        next_states, finalized, flushed = self._moves.take(slots, axis=0).T
        mid_piece = symbols < LAST_OF_PIECE
        return next_states * mid_piece, np.where(
            mid_piece, finalized, flushed * (symbols < IDLE)
        )

    def _compile(self, state: int, byte: int) -> tuple[int, int, int]:
        """Return the next state, finalized token count, and token count if the piece ends here."""
        text = self._pending[state] + bytes((byte,))
        boundaries = self._boundaries(text)
        candidates = [
            mask
            for mask in self._outcomes[state]
            if text[mask.bit_length() - 1 :] in self._growing
        ]
        candidates.append(boundaries)
        common_boundaries = reduce(and_, candidates)
        pending_start = common_boundaries.bit_length() - 1
        pending = text[pending_start:]
        next_state = self._numbers.setdefault(pending, len(self._pending))
        if next_state == len(self._pending):
            self._pending.append(pending)
            self._outcomes.append(tuple(mask >> pending_start for mask in candidates))
        return next_state, common_boundaries.bit_count() - 1, boundaries.bit_count() - 1

    def _boundaries(self, text: bytes) -> int:
        get_rank = self._ranks.get
        parts = [text[start : start + 1] for start in range(len(text))]
        ranks = [get_rank(pair, _NO_MERGE) for pair in pairwise(parts)]
        while (min_rank := min(ranks, default=_NO_MERGE)) < _NO_MERGE:
            index = ranks.index(min_rank)
            parts[index] += parts.pop(index + 1)
            del ranks[index]
            if index > 0:
                ranks[index - 1] = get_rank((parts[index - 1], parts[index]), _NO_MERGE)
            if index < len(ranks):
                ranks[index] = get_rank((parts[index], parts[index + 1]), _NO_MERGE)
        return sum(1 << end for end in accumulate(map(len, parts), initial=0))

    def _allocate(self, bits: int) -> None:
        self._bits = bits
        self._keys, self._moves = np.full(1 << bits, -1), np.zeros(
            (1 << bits, 3), np.int32
        )

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's slot (its insertion slot if absent) and the indices of absent keys."""
        slots = (keys.view(np.uint64) * _GOLDEN_RATIO >> (64 - self._bits)).view(
            np.int64
        )
        mismatched = probing = np.flatnonzero(self._keys.take(slots) != keys)
        while len(probing):
            stored_keys = self._keys[slots[probing]]
            probing = probing[(stored_keys >= 0) & (stored_keys != keys[probing])]
            slots[probing] = (slots[probing] + 1) % len(self._keys)
        return slots, mismatched[self._keys[slots[mismatched]] < 0]

    def _learn(self, keys: np.ndarray) -> None:
        values = np.array(
            [self._compile(key >> 8, key & 0xFF) for key in keys.tolist()], np.int32
        )
        self._transitions += len(keys)
        if 2 * self._transitions > len(self._keys):
            used = self._keys >= 0
            keys, values = np.append(self._keys[used], keys), np.vstack(
                [self._moves[used], values]
            )
            self._allocate((2 * self._transitions).bit_length())
        while len(keys):
            slots, _ = self._find(keys)
            self._keys[slots] = keys
            inserted = self._keys[slots] == keys
            self._moves[slots[inserted]] = values[inserted]
            keys, values = keys[~inserted], values[~inserted]
