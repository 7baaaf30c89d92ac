"""Run a deterministic finite-state transducer over all chunks of a long input in parallel.

Each chunk is summarised as a transition map from its entry state to its exit state and output
count. These maps compose associatively, so a parallel prefix scan (Hillis and Steele, 1986) gives
the exact state and the cumulative count at every chunk boundary.
"""

from typing import Protocol

import numpy as np

START = 0
CHUNK_SYMBOLS = 128
_WARM_UP_SYMBOLS = 16


class Transducer(Protocol):
    """A deterministic finite-state transducer with initial state ``START``."""

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next state and the output value for each (state, symbol) pair."""


def split_into_chunks(symbols: np.ndarray, pad_value: int) -> np.ndarray:
    """Reshape ``symbols`` into one chunk per column, padding the last with ``pad_value``."""
    padded = np.pad(
        symbols, (0, -len(symbols) % CHUNK_SYMBOLS), constant_values=pad_value
    )
    return np.ascontiguousarray(padded.reshape(-1, CHUNK_SYMBOLS).T)


def scan(transducer: Transducer, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the state and the cumulative output before each chunk and after the last one."""
    entry_states, targets, counts = _build_transition_maps(transducer, chunks)
    stride = 1
    while stride < len(targets):
        indices = targets[:-stride]
        counts[stride:] = counts[:-stride] + np.take_along_axis(
            counts[stride:], indices, 1
        )
        targets[stride:] = np.take_along_axis(targets[stride:], indices, 1)
        stride *= 2
    slots = np.append(0, targets[:, 0])
    return entry_states[np.arange(len(entry_states)), slots], np.append(0, counts[:, 0])


def outputs(transducer: Transducer, chunks: np.ndarray) -> np.ndarray:
    """Return the transducer's output for every symbol, in input order."""
    states = scan(transducer, chunks)[0][:-1]
    emitted = np.empty(chunks.shape, np.uint8)
    for position, symbols in enumerate(chunks):
        states, emitted[position] = transducer.step(states, symbols)
    return emitted.T.ravel()


def _run_transducer(
    transducer: Transducer, states: np.ndarray, chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    totals = np.zeros(len(states), np.int64)
    for symbols in chunks:
        states, emitted = transducer.step(states, symbols)
        totals += emitted
    return states, totals


def _build_transition_maps(
    transducer: Transducer, chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build each chunk's transition map, limited to the states reachable from the previous map.

    ``entry_states`` lists these states per chunk. For each one, ``targets`` holds the index of the
    exit state in the next chunk's list and ``counts`` holds the total output. The lists are seeded
    with a guess from the end of the previous chunk and grow until they cover every exit state, so
    a wrong guess affects only the run time.
    """
    n_chunks = chunks.shape[1]
    guesses, _ = _run_transducer(
        transducer, np.full(n_chunks, START), chunks[-_WARM_UP_SYMBOLS:]
    )
    entry_states = np.append(START, guesses)[:, None]
    n_states = np.ones(n_chunks + 1, np.int64)
    targets, counts = np.zeros((2, n_chunks, 1), np.int64)
    chunk = np.arange(n_chunks)
    slot = np.zeros(n_chunks, np.int64)
    while len(chunk):
        exit_states, emitted = _run_transducer(
            transducer, entry_states[chunk, slot], chunks.take(chunk, axis=1)
        )
        matches = entry_states[chunk + 1] == exit_states[:, None]
        is_new = ~matches.any(axis=1)
        target = np.where(is_new, n_states[chunk + 1], matches.argmax(axis=1))
        if target.max() == entry_states.shape[1]:
            entry_states = np.pad(entry_states, ((0, 0), (0, 1)), constant_values=-1)
            targets, counts = (
                np.pad(table, ((0, 0), (0, 1))) for table in (targets, counts)
            )
        targets[chunk, slot], counts[chunk, slot] = target, emitted
        entry_states[chunk + 1, target] = exit_states
        n_states[chunk + 1] += is_new
        is_new &= chunk + 1 < n_chunks
        chunk, slot = chunk[is_new] + 1, target[is_new]
    return entry_states, targets, counts
