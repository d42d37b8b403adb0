"""Winnowing (Schleimer, Wilkerson and Aiken, 2003): select the minimum-hash n-gram in every window of a text.

The selection depends only on the window's bytes, so identical windows select identical n-grams at any position.
Adjacent windows usually select the same n-gram, which keeps the number of fingerprints small.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from shelfcast.llm.strings import StringBuffer, mix64

_WINDOW_BATCH_SIZE = 1 << 15
_POSITION_MASK = np.uint64((1 << 24) - 1)
_NO_SELECTION = -1


class SelectedGrams(NamedTuple):
    """Runs of ``n_windows`` windows from ``first_window`` that select the n-gram at ``position``, with its ``hash``."""

    first_window: np.ndarray
    n_windows: np.ndarray
    position: np.ndarray
    hash: np.ndarray


def _doubling_steps(length: int) -> list[int]:
    """Return the shifts that grow a sliding aggregate from one item to ``length`` items by repeated doubling."""
    return [
        min(1 << power, length - (1 << power))
        for power in range((length - 1).bit_length())
    ]


def _gram_hashes(data: np.ndarray, gram_size: int) -> np.ndarray:
    hashes = data.astype(np.uint64)
    for step in _doubling_steps(gram_size):
        hashes = mix64(hashes[:-step]) + hashes[step:]
    return mix64(hashes)


def _sliding_argmin(hashes: np.ndarray, span: int) -> np.ndarray:
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(span):
        minima = np.minimum(minima[:-step], minima[step:])
    return (minima & _POSITION_MASK).view(np.int64)


def winnow(texts: StringBuffer, gram_size: int, window_size: int) -> SelectedGrams:
    """Select an n-gram of ``gram_size`` bytes for every ``window_size``-byte window contained in a single text."""
    n_valid = np.maximum(texts.lengths - window_size + 1, 0)
    is_valid = np.repeat(
        np.tile([True, False], len(texts)),
        np.stack([n_valid, texts.lengths - n_valid], 1).ravel(),
    )
    n_windows = max(len(texts.data) - window_size + 1, 0)
    runs = [np.zeros((3, 0), np.int64)]
    previous = _NO_SELECTION
    for start in range(0, n_windows, _WINDOW_BATCH_SIZE):
        hashes = _gram_hashes(
            texts.data[start : start + _WINDOW_BATCH_SIZE + window_size - 1], gram_size
        )
        min_positions = _sliding_argmin(hashes, window_size - gram_size + 1)
        selected = np.where(
            is_valid[start : start + len(min_positions)],
            min_positions + start,
            _NO_SELECTION,
        )
        run_starts = np.flatnonzero(np.diff(selected, prepend=previous) != 0)
        runs.append(
            np.stack(
                [
                    run_starts + start,
                    selected[run_starts],
                    hashes[min_positions[run_starts]].view(np.int64),
                ]
            )
        )
        previous = selected[-1]
    first_windows, positions, hashes = np.concatenate(runs, axis=1)
    has_gram = positions != _NO_SELECTION
    return SelectedGrams(
        first_windows[has_gram],
        np.diff(first_windows, append=n_windows)[has_gram],
        positions[has_gram],
        hashes[has_gram],
    )
