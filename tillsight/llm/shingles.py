"""Sets of word shingles as sorted 64-bit hashes, and their SuperMinHash signatures."""

from __future__ import annotations

import numpy as np

from tillsight.llm.words import SPACED, mix, split_words

SHINGLE_WORDS = 5
RANKS = 128
_JOIN = np.uint64(0xD6E8FEB86659FD93)
_FRACTION_BITS = np.uint64(25)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text: ``(hashes, bounds)``, sorted within a text.

    A text with fewer than ``size`` words has its whole word sequence as its
    one shingle; a text without words has none.
    """
    words = split_words(data, offsets, SPACED)
    (h,), bounds, counts = words.hashes(), words.bounds, words.counts()
    full = np.maximum(counts - size + 1, 0)
    joined = np.zeros(max(len(h) - size + 1, 0), np.uint64)
    for k in range(size):
        joined = joined * _JOIN + h[k:k + len(joined)]
    per_text = np.where(counts >= size, full, np.minimum(counts, 1))
    out_bounds = np.concatenate(([0], np.cumsum(per_text)))
    out = np.empty(out_bounds[-1], np.uint64)
    first = np.repeat(bounds[:-1] - out_bounds[:-1], per_text) + np.arange(len(out))
    long_enough = np.repeat(counts >= size, per_text)
    out[long_enough] = mix(joined[first[long_enough]])
    short = np.flatnonzero((counts > 0) & (counts < size))
    whole = counts[short].astype(np.uint64)
    for k in range(size - 1):
        more = counts[short] > k
        whole[more] = whole[more] * _JOIN + h[bounds[short[more]] + k]
    out[out_bounds[short]] = mix(whole ^ _JOIN)
    for a, b in zip(out_bounds[:-1], out_bounds[1:]):
        out[a:b].sort()
    new = np.ones(len(out), bool)
    new[1:] = out[1:] != out[:-1]
    new[out_bounds[:-1][per_text > 0]] = True
    return out[new], np.concatenate(([0], np.cumsum(new)))[out_bounds]


def superminhash(shingles: np.ndarray, bounds: np.ndarray, ranks: int = RANKS) -> np.ndarray:
    """SuperMinHash signatures, one row of ``ranks`` values per text; no shingles give the largest value.

    Every shingle deals the ranks 0, 1, 2, ... to the signature's places in an
    order of its own, with a random fraction added, and each place keeps its
    minimum.  Ranks of one shingle are thus correlated over the places, which
    lowers the variance against independent minima.  Dealing goes rank by rank
    for all texts at once and stops for a text when all its places hold a
    value below the next rank.  ``ranks`` must be a power of two up to 128.
    """
    texts = len(bounds) - 1
    signature = np.full(texts * ranks, 2**32 - 1, np.uint32)
    owner = np.repeat(np.arange(texts) * ranks, np.diff(bounds))
    start = (shingles & np.uint64(ranks - 1)).astype(np.int64)
    stride = ((shingles >> np.uint64(8)) & np.uint64(ranks - 1)).astype(np.int64) | 1
    seeds = shingles
    for rank in range(ranks):
        if not len(seeds):
            break
        fraction = mix(seeds + np.uint64((rank + 1) * int(_JOIN) % 2**64)) >> (np.uint64(64) - _FRACTION_BITS)
        value = (fraction | (np.uint64(rank) << _FRACTION_BITS)).astype(np.uint32)
        np.minimum.at(signature, owner + ((start + rank * stride) & (ranks - 1)), value)
        open_texts = signature.reshape(texts, ranks).max(1) >= np.uint64(rank + 1) << _FRACTION_BITS
        keep = open_texts[owner // ranks]
        owner, start, stride, seeds = owner[keep], start[keep], stride[keep], seeds[keep]
    return signature.reshape(texts, ranks)
