"""Marginalize over all subword segmentations of a word with the forward algorithm (Kudo, 2018).

The computation is vectorized across words, so its cost depends on the longest one. Long words, such as lines in a
script without spaces, are therefore split into parts. Pieces may span part boundaries, so each part is evaluated once
per possible entry position and the partial sums are chained. The result is the same as for the unsplit word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from sentencepiece import SentencePieceProcessor

from shelfcast.llm.strings import StringBuffer, batch_ranges, lengths_to_offsets, ranges

# A term this much smaller in log space does not change a double-precision sum.
_NEGLIGIBLE_LOG_PROB = -40.0
_PART_BYTES = 256
_LATTICE_CELLS = 1 << 21


class _Segments(NamedTuple):
    """Byte ranges within words. A segment's pieces begin in ``[start, stop)`` and end no later than ``end``.

    A path through a word visits one segment per ``rank`` and leaves it at an *exit*, a position in ``[stop, end]``.
    """

    word: np.ndarray
    rank: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    end: np.ndarray

    def take(self, indices: np.ndarray | slice) -> _Segments:
        return _Segments(*(column[indices] for column in self))

    def chunks(self, n_cells: int) -> Iterator[slice]:
        return (
            slice(*bounds)
            for bounds in batch_ranges(
                lengths_to_offsets(self.end - self.start + 1), n_cells
            )
        )

    def exits(self, starts: np.ndarray) -> np.ndarray:
        """Return the concatenated exit states of all segments, given their start states."""
        return ranges(starts + self.stop - self.start, self.end - self.stop + 1)

    def own_starts(self) -> np.ndarray:
        """Return each segment's start state when no states are shared between segments."""
        return lengths_to_offsets(self.end - self.start + 1)[:-1]


class _SegmentLattice:
    """A lattice with arcs from each segment's start to its exits, weighted by the given log probabilities."""

    def __init__(self, segments: _Segments, weights: np.ndarray, word_ends: np.ndarray):
        starts = segments.start + segments.word
        n_exits = segments.end - segments.stop + 1
        self._weights = weights
        states = np.unique(np.concatenate([starts, segments.exits(starts)]))
        self.starts = np.searchsorted(states, starts)
        self.exits = np.searchsorted(states, segments.exits(starts))
        self.word_ends = np.searchsorted(
            states, word_ends[segments.word] + segments.word
        )
        self._word_starts, self._origins = self.starts[segments.rank == 0], np.repeat(
            self.starts, n_exits
        )
        ranks = np.repeat(segments.rank, n_exits)
        self._by_rank = np.split(
            np.argsort(ranks, kind="stable"), np.cumsum(np.bincount(ranks))[:-1]
        )
        self._shape = (len(states), *weights.shape[1:])

    def _sum(
        self,
        initial_states: np.ndarray,
        src: np.ndarray,
        dst: np.ndarray,
        steps: Iterable,
    ) -> np.ndarray:
        totals = np.full(self._shape, -np.inf)
        totals[initial_states] = 0
        for arcs in steps:
            np.logaddexp.at(totals, dst[arcs], totals[src[arcs]] + self._weights[arcs])
        return totals

    def forward(self) -> np.ndarray:
        return self._sum(self._word_starts, self._origins, self.exits, self._by_rank)

    def backward(self) -> np.ndarray:
        return self._sum(
            self.word_ends, self.exits, self._origins, reversed(self._by_rank)
        )


class PieceVocabulary:
    """A subword vocabulary stored as a byte trie. It includes every single byte, so any word can be segmented."""

    def __init__(self, pieces: Iterable[bytes]):
        self.pieces = sorted({*pieces, *(bytes([byte]) for byte in range(256))})
        edges, terminal_nodes = {}, []
        for piece in self.pieces:
            node = 0
            for byte in piece:
                node = edges.setdefault(node << 8 | byte, len(edges) + 1)
            terminal_nodes.append(node)
        self._edges = pd.Index(list(edges))
        self._piece_at = np.full(len(edges) + 1, -1)
        self._piece_at[terminal_nodes] = np.arange(len(terminal_nodes))
        self._overhang = max(map(len, self.pieces)) - 1

    @classmethod
    def from_sentencepiece(cls, path: str) -> PieceVocabulary:
        """Load the non-special pieces of a SentencePiece model, replacing its word-start marker with a space."""
        model = SentencePieceProcessor(model_file=path)
        special_checks = (model.is_control, model.is_unknown, model.is_byte)
        normal_ids = (
            i
            for i in range(len(model))
            if not any(is_special(i) for is_special in special_checks)
        )
        return cls(model.id_to_piece(i).replace("▁", " ").encode() for i in normal_ids)

    def _arcs(
        self, data: np.ndarray, segments: _Segments
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield lattice arcs as batches of (source state, destination state, piece), in topological order.

        Each segment has one state before each of its bytes and one at its end.
        """
        n_starts = segments.stop - segments.start
        lengths = segments.end - segments.start
        start_states = segments.own_starts()
        for offset in range(n_starts.max(initial=0)):
            active = np.flatnonzero(n_starts > offset)
            nodes = np.zeros(len(active), np.int64)
            end = offset
            while len(active):
                nodes = (
                    self._edges.get_indexer(
                        nodes << 8 | data[segments.start[active] + end]
                    )
                    + 1
                )
                pieces, end = self._piece_at[nodes], end + 1
                base_states = start_states[active][pieces >= 0]
                yield base_states + offset, base_states + end, pieces[pieces >= 0]
                can_extend = (nodes > 0) & (lengths[active] > end)
                active = active[can_extend]
                nodes = nodes[can_extend]

    def _legs(self, words: StringBuffer) -> tuple[_Segments, _Segments]:
        """Split words into segments, returning those of short words (one each) and long words separately."""
        part_bytes = max(_PART_BYTES, self._overhang + 1)
        n_parts = -(-words.lengths // part_bytes)
        word = np.repeat(np.arange(len(words)), n_parts)
        rank = ranges(np.zeros_like(n_parts), n_parts)
        start = words.offsets[word] + rank * part_bytes
        word_end = words.offsets[word + 1]
        stop = np.minimum(start + part_bytes, word_end)
        parts = _Segments(
            word, rank, start, stop, np.minimum(stop + self._overhang, word_end)
        )

        splits = np.flatnonzero(stop < word_end)
        overlaps = parts.take(splits)._replace(start=stop[splits] - self._overhang)
        reachable = np.unique(
            np.concatenate(
                [splits[:0], *(dst for _, dst, _ in self._arcs(words.data, overlaps))]
            )
        )
        split_idx = np.searchsorted(overlaps.own_starts(), reachable, "right") - 1
        next_parts = parts.take(splits[split_idx] + 1)
        entry = overlaps.start[split_idx] + reachable - overlaps.own_starts()[split_idx]
        entry_segments = next_parts._replace(start=entry).take(
            (next_parts.start < entry) & (entry < next_parts.stop)
        )
        is_short = n_parts[word] == 1
        return parts.take(is_short), _Segments(
            *map(np.concatenate, zip(parts.take(~is_short), entry_segments))
        )

    @staticmethod
    def _sum_paths(
        segments: _Segments,
        initial_states: np.ndarray,
        values: np.ndarray | int,
        arcs: Iterable,
        log_probs: np.ndarray,
    ) -> np.ndarray:
        totals = np.full(
            ((segments.end - segments.start + 1).sum(), *log_probs.shape[1:]), -np.inf
        )
        totals[initial_states] = values
        for src, dst, pieces in arcs:
            # Equivalent to ``np.logaddexp``, but built from functions that NumPy vectorizes.
            current = totals.take(dst, axis=0)
            incoming = totals.take(src, axis=0) + log_probs.take(pieces, axis=0)
            larger = np.maximum(current, incoming)
            totals[dst] = larger + np.log(
                1
                + np.exp(
                    np.maximum(
                        np.minimum(current, incoming) - larger, _NEGLIGIBLE_LOG_PROB
                    )
                )
            )
        return totals

    def _at_exits(
        self, data: np.ndarray, segments: _Segments, log_probs: np.ndarray
    ) -> np.ndarray:
        """Return the total log probability of all paths from each segment's start to each of its exits."""
        results = [log_probs[:0]]
        for batch in map(
            segments.take, segments.chunks(_LATTICE_CELLS // log_probs[0].size)
        ):
            starts = batch.own_starts()
            results.append(
                self._sum_paths(batch, starts, 0, self._arcs(data, batch), log_probs)[
                    batch.exits(starts)
                ]
            )
        return np.concatenate(results)

    def log_likelihoods(self, words: StringBuffer, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalized over segmentations, for each column of ``log_probs``."""
        (short, long), result = self._legs(words), np.zeros(
            (len(words), *log_probs.shape[1:])
        )
        result[short.word] = self._at_exits(words.data, short, log_probs)
        lattice = _SegmentLattice(
            long, self._at_exits(words.data, long, log_probs), words.offsets[1:]
        )
        result[long.word] = lattice.forward()[lattice.word_ends]
        return result

    def _uses(
        self,
        data: np.ndarray,
        segments: _Segments,
        log_counts: np.ndarray,
        exit_backward: np.ndarray,
        log_probs: np.ndarray,
    ) -> np.ndarray:
        """Return expected piece counts, given each segment's log count and each exit's backward log probability."""
        counts = np.zeros(len(self.pieces))
        exit_offsets = lengths_to_offsets(segments.end - segments.stop + 1)
        for chunk in segments.chunks(_LATTICE_CELLS // 8):
            batch = segments.take(chunk)
            exit_values = exit_backward[
                exit_offsets[chunk.start] : exit_offsets[chunk.stop]
            ]
            starts, arcs = batch.own_starts(), list(self._arcs(data, batch))
            reversed_arcs = ((dst, src, pieces) for src, dst, pieces in reversed(arcs))
            backward = self._sum_paths(
                batch, batch.exits(starts), exit_values, reversed_arcs, log_probs
            )
            forward = self._sum_paths(
                batch, starts, log_counts[chunk] - backward[starts], arcs, log_probs
            )
            src, dst, pieces = map(np.concatenate, zip(*arcs))
            counts += np.bincount(
                pieces,
                np.exp(forward[src] + log_probs[pieces] + backward[dst]),
                len(counts),
            )
        return counts

    def expected_counts(
        self, words: StringBuffer, word_counts: np.ndarray, log_probs: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count over all segmentations of the words, weighted by ``word_counts``."""
        (short, long), log_counts = self._legs(words), np.log(word_counts)
        lattice = _SegmentLattice(
            long, self._at_exits(words.data, long, log_probs), words.offsets[1:]
        )
        forward = lattice.forward()
        backward = lattice.backward()
        log_visits = (
            log_counts[long.word]
            + forward[lattice.starts]
            + backward[lattice.starts]
            - forward[lattice.word_ends]
        )
        short_counts = self._uses(
            words.data,
            short,
            log_counts[short.word],
            np.zeros(len(short.word)),
            log_probs,
        )
        return short_counts + self._uses(
            words.data, long, log_visits, backward[lattice.exits], log_probs
        )
