"""A counting quotient filter (Pandey, Bender, Johnson and Patro, 2017) over 64-bit fingerprints."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

_MAX_LOAD_FACTOR = 0.95


@dataclass(frozen=True, eq=False)
class CountingQuotientFilter:
    """A multiset of fingerprints from which every fingerprint and count can be recovered exactly.

    A fingerprint's high bits (the quotient) determine its home slot, and only the remainder is stored. Remainders
    with the same quotient form a sorted run that starts at the home slot or immediately after the previous run.

    Attributes:
        quotient_bits: Number of bits in a quotient.
        occupied: Whether each slot is the home slot of a run.
        run_ends: Whether each slot holds the last remainder of a run.
        counters: Whether each slot holds the count of the preceding remainder. Counts of 1 are not stored.
        slots: Remainders and counts.
    """

    quotient_bits: int
    occupied: np.ndarray
    run_ends: np.ndarray
    counters: np.ndarray
    slots: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray) -> CountingQuotientFilter:
        """Build the smallest filter that counts the given unsigned fingerprints."""
        return cls._of_sorted(*np.unique(fingerprints, return_counts=True))

    @classmethod
    def _of_sorted(
        cls, fingerprints: np.ndarray, counts: np.ndarray
    ) -> CountingQuotientFilter:
        has_counter = counts > 1
        widths = 1 + has_counter
        quotient_bits = max(int(widths.sum() / _MAX_LOAD_FACTOR).bit_length(), 1)
        quotients, remainders = np.divmod(
            fingerprints, np.uint64(1 << 64 - quotient_bits)
        )
        home_slots = quotients.astype(np.int64)
        packed_offsets = np.cumsum(widths) - widths
        positions = np.maximum.accumulate(home_slots - packed_offsets) + packed_offsets
        n_slots = int((positions + widths).max(initial=1 << quotient_bits))
        occupied, run_ends, counters = np.zeros((3, n_slots), bool)
        slots = np.zeros(n_slots, np.uint64)
        occupied[home_slots] = True
        run_ends[positions[np.diff(home_slots, append=n_slots) != 0]] = True
        counters[positions[has_counter] + 1] = True
        slots[positions], slots[counters] = remainders, counts[has_counter]
        return cls(quotient_bits, occupied, run_ends, counters, slots)

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct fingerprints in ascending order, and their counts."""
        run_indices = np.cumsum(self.run_ends) - self.run_ends
        positions = np.flatnonzero(
            (np.cumsum(self.occupied) > run_indices) & ~self.counters
        )
        quotients = np.flatnonzero(self.occupied)[run_indices[positions]].astype(
            np.uint64
        )
        counts = np.ones(len(positions), np.int64)
        counts[np.roll(self.counters, -1)[positions]] = self.slots[self.counters]
        return (
            quotients << np.uint64(64 - self.quotient_bits) | self.slots[positions],
            counts,
        )

    @classmethod
    def merge(cls, filters: Iterable[CountingQuotientFilter]) -> CountingQuotientFilter:
        """Losslessly merge one or more filters of any size, summing the counts of equal fingerprints."""
        fingerprints, counts = map(
            np.concatenate, zip(*(cqf.items() for cqf in filters))
        )
        order = np.argsort(fingerprints, kind="mergesort")
        fingerprints = fingerprints[order]
        is_first = np.ones(len(order), bool)
        is_first[1:] = fingerprints[1:] != fingerprints[:-1]
        return cls._of_sorted(
            fingerprints[is_first],
            np.add.reduceat(counts[order], np.flatnonzero(is_first)),
        )

    def to_bytes(self) -> bytes:
        """Serialize the filter for a shuffle."""
        header = np.array([self.quotient_bits, len(self.slots)], np.uint64)
        flags = np.packbits([self.occupied, self.run_ends, self.counters])
        return (
            np.concatenate([header, self.slots]).astype("<u8").tobytes()
            + flags.tobytes()
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> CountingQuotientFilter:
        """Deserialize a filter produced by ``to_bytes``."""
        quotient_bits, n_slots = np.frombuffer(data, "<u8", 2).tolist()
        flags = np.unpackbits(
            np.frombuffer(data, np.uint8, offset=16 + 8 * n_slots), count=3 * n_slots
        )
        return cls(
            quotient_bits,
            *flags.astype(bool).reshape(3, n_slots),
            np.frombuffer(data, "<u8", n_slots, 16),
        )
