"""Word hashes of whole Arrow text columns, computed with array operations.

Texts are handled as UTF-8 bytes.  A word is a maximal run of word bytes; which
bytes those are is a 256-entry table, so that both word definitions used here
agree with their regular expressions on every text:

* ``SPACED``: everything but ASCII white space, ``[^\\x20\\x09-\\x0D]+``;
* ``ALNUM``: ASCII letters, digits and all non-ASCII characters,
  ``[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+`` after lower-casing A-Z.

Batches are cut into chunks of bounded size at text borders, so memory follows
the chunk (or the longest single text), not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1_000_000

_BYTES = np.arange(256)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
SPACED = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))
ALNUM = ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)

_BYTE_CODES = np.random.default_rng(20240101).integers(0, 2**64, 256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Finalise 64-bit hashes so that all their bits depend on all input bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_chunks(column: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into ``(first_row, end_row, bytes, offsets)`` chunks; null is an empty text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        end = min(max(end, first + 1), len(column))
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


@dataclass(frozen=True)
class Words:
    """Words of a chunk in text order: ``bounds[i]:bounds[i + 1]`` are those of text ``i``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def texts(self) -> np.ndarray:
        """The text number of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def hashes(self, prefixes: tuple[int, ...] = ()) -> tuple[np.ndarray, ...]:
        """A 64-bit hash per word, then one of its first ``p`` bytes for each ``p`` in ``prefixes``.

        Words no longer than ``p`` get their whole hash as prefix hash.
        """
        length = self.ends - self.starts
        order = np.argsort(-np.minimum(length, 2**15 - 1).astype(np.int16), kind="stable")
        if len(length) and length.max() >= 2**15 - 1:
            order = np.argsort(-length, kind="stable")
        starts, sorted_length = self.starts[order], length[order]
        longer = len(length) - np.searchsorted(sorted_length[::-1], np.arange(sorted_length[0] if len(length) else 0),
                                               side="right")
        h, taken = np.zeros(len(length), np.uint64), {}
        for k, n in enumerate(longer):
            if k in prefixes:
                taken[k] = h.copy()
            h[:n] = h[:n] * _STEP + _BYTE_CODES[self.data[starts[:n] + k]]
        out = []
        for values in (h, *(taken.get(p, h) for p in prefixes)):
            placed = np.empty_like(values)
            placed[order] = values
            out.append(mix(placed))
        return tuple(out)


def split_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> Words:
    """Find the words of a chunk, A-Z lower-cased; no word reaches over a text border."""
    data = LOWER[data]
    inside = word_bytes[data]
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    borders = offsets[1:-1]
    before[borders[borders < len(data)]] = False
    after[borders[borders > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    return Words(data, starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, offsets))
