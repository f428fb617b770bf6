"""Compile a SentencePiece BPE vocabulary into a deterministic transducer from characters to token counts.

A state represents consumed text whose tokenization still depends on later input. A transition consumes one
character and emits the number of tokens it finalizes. A corpus visits only a small part of the full state
machine, so transitions are compiled lazily on first use.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import lru_cache
from itertools import pairwise
from os.path import commonprefix

import numpy as np

START_STATE = 0
# End-of-text sentinel that flushes pending text. It is outside the Unicode code point range.
END_SYMBOL = 0x110000

SYMBOL_BITS = 21
COUNT_BITS = 24
TABLE_BITS = 21
MAX_TRANSITIONS = 1_000_000
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class Transducer:
    """Counts tokens using BPE merge scores. Out-of-vocabulary characters count as one token per byte."""

    def __init__(self, scores: Mapping[str, float]) -> None:
        self.longest_piece = max(map(len, scores))
        self._scores = scores
        self._unfinished = {
            piece[:length] for piece in scores for length in range(len(piece))
        }
        self._pieces = lru_cache(1 << 16)(self._merge)
        self._forget()

    def run(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        states: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run slices of `symbols` in lockstep from their initial `states`. Return final states and token counts."""
        order = np.argsort(-sizes)
        starts = starts[order]
        states = states[order]
        counts = np.zeros(len(order), np.int64)
        active_per_step = len(sizes) - np.cumsum(np.bincount(sizes))[:-1]
        for step, n_active in enumerate(active_per_step.tolist()):
            transitions = self._look_up(
                states[:n_active] << SYMBOL_BITS | symbols[starts[:n_active] + step]
            )
            states[:n_active] = transitions >> COUNT_BITS
            counts[:n_active] += transitions & ((1 << COUNT_BITS) - 1)
        inverse_order = np.argsort(order)
        return states[inverse_order], counts[inverse_order]

    def limit_memory(self) -> None:
        """Clear the compiled transitions if they exceed `MAX_TRANSITIONS`. This invalidates existing state ids."""
        if len(self._transitions) > MAX_TRANSITIONS:
            self._forget()

    def _forget(self) -> None:
        self._pending, self._states = [""], {"": START_STATE}
        self._transitions: dict[int, int] = {}
        self._table = np.full((1 << TABLE_BITS, 2), -1, np.int64)

    def _look_up(self, keys: np.ndarray) -> np.ndarray:
        """Look up transitions for packed (state, symbol) keys through a direct-mapped cache."""
        slots = (
            keys.view(np.uint64) * _GOLDEN_RATIO >> np.uint64(64 - TABLE_BITS)
        ).view(np.int64)
        entries = self._table.take(slots, axis=0)
        misses = np.flatnonzero(entries[:, 0] != keys)
        if len(misses):
            entries[misses] = [
                (key, self._transition(key)) for key in keys[misses].tolist()
            ]
            self._table[slots[misses]] = entries[misses]
        return entries[:, 1]

    def _transition(self, key: int) -> int:
        if key not in self._transitions:
            state, symbol = divmod(key, 1 << SYMBOL_BITS)
            pending, count = self._read(self._pending[state], symbol)
            if pending not in self._states:
                self._states[pending] = len(self._pending)
                self._pending.append(pending)
            self._transitions[key] = self._states[pending] << COUNT_BITS | count
        return self._transitions[key]

    def _read(self, pending: str, symbol: int) -> tuple[str, int]:
        """Consume one symbol and return the remaining pending text and the number of tokens emitted.

        BPE encodes the two sides of a token boundary independently. For any continuation, the text after the
        last boundary so far must be a prefix of some piece, so tokens common to all such splits are final.
        """
        if symbol == END_SYMBOL:
            text, finalized = pending, self._pieces(pending)
        else:
            text = pending + chr(symbol)
            split_points = [
                pos for pos in range(len(text) + 1) if text[pos:] in self._unfinished
            ]
            finalized = commonprefix([self._pieces(text[:pos]) for pos in split_points])
        count = sum(
            1 if piece in self._scores else len(piece.encode()) for piece in finalized
        )
        return text[sum(map(len, finalized)) :], count

    def _merge(self, text: str) -> tuple[str, ...]:
        """Merge the highest-scoring adjacent pair (leftmost on ties) until no pair forms a vocabulary piece."""
        pieces = list(text)
        while scores := [
            self._scores.get(left + right, -math.inf)
            for left, right in pairwise(pieces)
        ]:
            if (best_score := max(scores)) == -math.inf:
                break
            idx = scores.index(best_score)
            pieces[idx : idx + 2] = [pieces[idx] + pieces[idx + 1]]
        return tuple(pieces)
