"""A static approximate membership filter for 64-bit keys, with about 18 bits per key and no false negatives.

See Graf and Lemire, "Binary Fuse Filters: Fast and Smaller Than Xor Filters" (2022). A key maps to one slot in each
of three consecutive segments, and the slots are assigned so that the XOR of a member's slots equals its fingerprint.
The false positive rate is 1 in 65,536.
"""

import math
from dataclasses import dataclass
from itertools import count

import numpy as np

from quoteloom.llm.hashing import mix64


@dataclass(frozen=True)
class FuseFilter:
    """A three-wise binary fuse filter with 16-bit fingerprints."""

    seed: int
    segment_length: int
    slots: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> "FuseFilter":
        """Build a filter from 64-bit integer keys, which may contain duplicates."""
        keys = np.unique(keys)
        size = max(len(keys), 2)
        # The segment length and the number of slots per key follow the paper.
        segment_length = 2 ** min(int(math.log(size, 3.33) + 2.25), 18)
        capacity = size * max(1.125, 0.875 + 0.25 * math.log(1e6, size))
        num_segments = max(math.ceil(capacity / segment_length), 3)
        attempts = (
            cls(seed, segment_length, np.zeros(num_segments * segment_length, "<u2"))
            for seed in count()
        )
        return next(attempt for attempt in attempts if attempt._fill(keys))

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        """Return a mask that is True for keys that may be present and False for keys that are definitely absent."""
        slot_indices, fingerprints = self._locate(keys)
        return np.bitwise_xor.reduce(self.slots[slot_indices], axis=1) == fingerprints

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = mix64(mix64(keys.astype(np.uint64)) + np.uint64(self.seed))
        first_segment = (hashes >> 16) % (len(self.slots) // self.segment_length - 2)
        segment_offsets = np.arange(3, dtype=np.uint64)
        slot_offsets = (
            mix64(hashes)[:, None] >> 20 * segment_offsets
        ) % self.segment_length
        return (
            (first_segment[:, None] + segment_offsets) * self.segment_length
            + slot_offsets
        ).astype(np.int64), hashes.astype("<u2")

    def _fill(self, keys: np.ndarray) -> bool:
        """Peel keys with a singleton slot in rounds, then assign those slots in reverse order. Return True on success."""
        slot_indices, fingerprints = self._locate(keys)
        keys_per_slot = np.bincount(slot_indices.ravel(), minlength=len(self.slots))
        key_index_sums = np.zeros(len(self.slots), np.int64)
        np.add.at(key_index_sums, slot_indices.ravel(), np.arange(len(keys)).repeat(3))
        peel_rounds = []
        singleton_slots = np.flatnonzero(keys_per_slot == 1)
        while len(singleton_slots):
            peeled, first_indices = np.unique(
                key_index_sums[singleton_slots], return_index=True
            )
            peel_rounds.append((peeled, singleton_slots[first_indices]))
            affected_slots = slot_indices[peeled].ravel()
            np.subtract.at(keys_per_slot, affected_slots, 1)
            np.subtract.at(key_index_sums, affected_slots, peeled.repeat(3))
            singleton_slots = affected_slots[keys_per_slot[affected_slots] == 1]
        for peeled, assigned_slots in reversed(peel_rounds):
            self.slots[assigned_slots] = fingerprints[peeled] ^ np.bitwise_xor.reduce(
                self.slots[slot_indices[peeled]], axis=1
            )
        return not keys_per_slot.any()
