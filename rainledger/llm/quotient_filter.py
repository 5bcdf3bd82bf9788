"""A bulk-loaded counting quotient filter.

The layout follows Pandey, Bender, Johnson and Patro, "A general-purpose counting filter" (SIGMOD
2017), but stores counters in a separate array instead of interleaving them with the remainders. A
fingerprint's high bits (the quotient) determine its home slot. Only the remainder is stored, in a
sorted run at or after that slot. Scanning the slots recovers every fingerprint in sorted order, so
filters of any size can be merged losslessly.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

_MAX_LOAD_FACTOR = 0.95


@dataclass(frozen=True)
class QuotientFilter:
    """A packed filter: ``occupied`` marks quotients with a run, ``run_ends`` each run's end."""

    fingerprint_bits: int
    remainder_bits: int
    slots: int
    occupied: bytes
    run_ends: bytes
    remainders: bytes
    counters: bytes

    SQL_TYPE = (
        "struct<fingerprint_bits: int, remainder_bits: int, slots: long, "
        "occupied: binary, run_ends: binary, remainders: binary, counters: binary>"
    )

    @classmethod
    def of(cls, fingerprints: np.ndarray, fingerprint_bits: int) -> "QuotientFilter":
        """Build a filter from one or more fingerprints, each below ``2 ** fingerprint_bits``."""
        counts = np.ones(len(fingerprints), np.int64)
        return cls._from_sorted(np.sort(fingerprints), counts, fingerprint_bits)

    @classmethod
    def merge(cls, filters: Iterable["QuotientFilter"]) -> "QuotientFilter":
        """Merge filters, resizing as needed by moving remainder bits into the quotient."""
        filters = list(filters)
        fingerprints, counts = map(
            np.concatenate, zip(*(qf.entries() for qf in filters))
        )
        # A stable sort detects and merges the presorted runs.
        order = np.argsort(fingerprints, kind="stable")
        return cls._from_sorted(
            fingerprints[order], counts[order], filters[0].fingerprint_bits
        )

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct fingerprints in ascending order, and their counts."""
        counters = self._per_slot(self.counters)
        used_slots = np.flatnonzero(counters)
        # The k-th run belongs to the k-th occupied quotient.
        quotients = _set_bit_indices(self.occupied)[
            np.searchsorted(_set_bit_indices(self.run_ends), used_slots)
        ]
        remainders = self._per_slot(self.remainders)[used_slots]
        return quotients << self.remainder_bits | remainders, counters[used_slots]

    @classmethod
    def _from_sorted(
        cls, fingerprints: np.ndarray, counts: np.ndarray, bits: int
    ) -> "QuotientFilter":
        group_starts = np.flatnonzero(np.diff(fingerprints, prepend=-1))
        fingerprints = fingerprints[group_starts]
        counts = np.add.reduceat(counts, group_starts)
        remainder_bits = max(
            bits - int(len(group_starts) / _MAX_LOAD_FACTOR).bit_length(), 0
        )
        quotients, remainders = np.divmod(fingerprints, 1 << remainder_bits)

        # Place each entry in its home slot or, on collision, right after the previous entry.
        ranks = np.arange(len(quotients))
        slot_indices = ranks + np.maximum.accumulate(quotients - ranks)
        n_slots = int(slot_indices[-1]) + 1
        return cls(
            bits,
            remainder_bits,
            n_slots,
            occupied=_pack_bitmap(n_slots, quotients),
            run_ends=_pack_bitmap(
                n_slots, slot_indices[np.diff(quotients, append=-1) != 0]
            ),
            remainders=_pack_values(n_slots, slot_indices, remainders),
            counters=_pack_values(n_slots, slot_indices, counts),
        )

    def _per_slot(self, data: bytes) -> np.ndarray:
        return np.frombuffer(data, f"<u{len(data) // self.slots}").astype(np.int64)


def _pack_bitmap(size: int, indices: np.ndarray) -> bytes:
    bits = np.zeros(size, bool)
    bits[indices] = True
    return np.packbits(bits).tobytes()


def _set_bit_indices(bitmap: bytes) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)))


def _pack_values(size: int, indices: np.ndarray, values: np.ndarray) -> bytes:
    """Pack ``values`` at ``indices``, using the smallest unsigned dtype that fits them all."""
    table = np.zeros(size, np.min_scalar_type(values.max()).newbyteorder("<"))
    table[indices] = values
    return table.tobytes()
