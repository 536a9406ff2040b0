"""Binary fuse filter for a static set of 64-bit keys, using about nine bits per key (Graf and Lemire, 2022)."""

import itertools
import math
import struct
from dataclasses import dataclass
from typing import Self

import numpy as np

_HEADER = "<II"


@dataclass(frozen=True)
class BinaryFuseFilter:
    """Approximate membership filter with no false negatives and a false positive rate of 1/256.

    Each key hashes to one cell in each of three consecutive segments. The key is reported as present
    if the XOR of those cells equals its one-byte fingerprint.
    """

    seed: int
    segment_length: int
    cells: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> Self:
        """Build a filter from an array of int64 ``keys``, which may contain duplicates."""
        keys = np.unique(keys)
        # The paper's sizing rules for three cells per key.
        num_keys = max(len(keys), 2)
        segment_length = 1 << min(int(math.log(num_keys, 3.33) + 2.25), 18)
        capacity = num_keys * max(1.125, 0.875 + 0.25 * math.log(1e6, num_keys))
        for seed in itertools.count():
            num_segments = max(math.ceil(capacity / segment_length), 3) + seed // 4
            fuse_filter = cls(
                seed, segment_length, np.zeros(num_segments * segment_length, np.uint8)
            )
            if fuse_filter._fill(keys):
                return fuse_filter

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        """Deserialize a filter from the output of ``to_bytes``."""
        cells = np.frombuffer(data, np.uint8, offset=struct.calcsize(_HEADER))
        return cls(*struct.unpack_from(_HEADER, data), cells)

    def to_bytes(self) -> bytes:
        """Serialize the filter to bytes."""
        return (
            struct.pack(_HEADER, self.seed, self.segment_length) + self.cells.tobytes()
        )

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the int64 ``keys`` that may be in the set."""
        cell_indices, fingerprints = self._locate(keys)
        return np.bitwise_xor.reduce(self.cells[cell_indices], axis=1) == fingerprints

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hash1 = _splitmix64_finalize(keys.view(np.uint64) + np.uint64(self.seed))
        hash2 = _splitmix64_finalize(~hash1)
        steps = np.arange(3, dtype=np.uint64)
        segments = (hash1 % (len(self.cells) // self.segment_length - 2))[
            :, None
        ] + steps
        offsets = hash2[:, None] >> 8 + 18 * steps & self.segment_length - 1
        return (segments * self.segment_length + offsets).view(np.int64), hash2.astype(
            np.uint8
        )

    def _fill(self, keys: np.ndarray) -> bool:
        """Peel keys from singleton cells, then assign those cells in reverse order. Return whether it succeeded."""
        cell_indices, fingerprints = self._locate(keys)
        key_counts = np.bincount(cell_indices.ravel(), minlength=len(self.cells))
        key_index_sums = np.zeros(len(self.cells), np.int64)
        np.add.at(key_index_sums, cell_indices.ravel(), np.arange(len(keys)).repeat(3))

        peel_stack = []
        singletons = np.flatnonzero(key_counts == 1)
        while len(singletons):
            peeled, first_indices = np.unique(
                key_index_sums[singletons], return_index=True
            )
            peel_stack.append((peeled, singletons[first_indices]))
            affected_cells = cell_indices[peeled].ravel()
            np.subtract.at(key_counts, affected_cells, 1)
            np.subtract.at(key_index_sums, affected_cells, peeled.repeat(3))
            singletons = affected_cells[key_counts[affected_cells] == 1]
        if key_counts.any():
            return False
        for peeled, targets in reversed(peel_stack):
            self.cells[targets] = fingerprints[peeled] ^ np.bitwise_xor.reduce(
                self.cells[cell_indices[peeled]], axis=1
            )
        return True


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31
