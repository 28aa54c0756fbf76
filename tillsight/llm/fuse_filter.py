"""Binary fuse filters: static set membership in about nine bits per key."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from tillsight.llm.words import mix

_SEED_STEP = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class FuseFilter:
    """Never misses a key it was built from; takes another key for a member once in 256 times.

    A key has a one-byte fingerprint and three cells in neighbouring segments
    of the table; the XOR of the cells gives the fingerprint back.
    """

    seed: int
    segments: int
    segment_cells: int
    table: np.ndarray

    @staticmethod
    def build(keys: np.ndarray) -> FuseFilter:
        keys = np.unique(keys)
        n = max(len(keys), 2)
        segment_cells = 2 ** min(18, int(math.log(n) / math.log(3.33) + 2.25))
        cells = n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n))
        segments = max(1, math.ceil(cells / segment_cells) - 2)
        for seed in range(1, 200):
            empty = FuseFilter(seed, segments, segment_cells, np.zeros((segments + 2) * segment_cells, np.uint8))
            if empty._fill(keys):
                return empty
        raise RuntimeError("no seed gives a filter")

    def _cells(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        h = mix(keys + np.uint64(self.seed * _SEED_STEP % 2**64))
        span = np.uint64(self.segments * self.segment_cells)
        first = (((h >> np.uint64(32)) * span) >> np.uint64(32)).astype(np.int64)
        low, mask = h.astype(np.int64), self.segment_cells - 1
        second = (first + self.segment_cells) ^ ((low >> 14) & mask)
        third = (first + 2 * self.segment_cells) ^ (low & mask)
        return np.stack([first, second, third]), (h ^ (h >> np.uint64(32))).astype(np.uint8)

    def _fill(self, keys: np.ndarray) -> bool:
        """Peel keys that are alone in a cell, layer by layer, then set their cells in reverse."""
        cells, fingerprints = self._cells(keys)
        count = np.bincount(cells.ravel(), minlength=len(self.table))
        owners = np.zeros(len(self.table), np.int64)
        for row in cells:
            np.bitwise_xor.at(owners, row, np.arange(len(keys)))
        layers, peeled, alone = [], 0, np.flatnonzero(count == 1)
        while len(alone):
            found, first = np.unique(owners[alone], return_index=True)
            layers.append((found, alone[first]))
            peeled += len(found)
            touched = cells[:, found]
            np.subtract.at(count, touched, 1)
            np.bitwise_xor.at(owners, touched, np.broadcast_to(found, touched.shape))
            alone = np.unique(touched)
            alone = alone[count[alone] == 1]
        if peeled < len(keys):
            return False
        for found, own in reversed(layers):
            self.table[own] = 0
            a, b, c = self.table[cells[:, found]]
            self.table[own] = fingerprints[found] ^ a ^ b ^ c
        return True

    def contains(self, keys: np.ndarray) -> np.ndarray:
        cells, fingerprints = self._cells(keys)
        a, b, c = self.table[cells]
        return (a ^ b ^ c) == fingerprints
