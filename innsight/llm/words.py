"""Words of many texts as 64-bit hashes, computed over whole Arrow batches with numpy.

A word is a run of ASCII letters and digits and of any non-ASCII characters; ASCII letters are
lower-cased. A polynomial prefix sum over the bytes gives every word's hash without a loop over
the words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21  # text handled at once, so that the arrays per byte stay small
SLICE_TEXTS = 1 << 16

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)

_WORD_BYTES = np.arange(256, dtype=np.uint8)  # 0 for bytes outside words
_WORD_BYTES[65:91] += 32
_WORD_BYTES[[*range(48), *range(58, 65), *range(91, 97), *range(123, 128)]] = 0


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of an odd number modulo 2^64, extended when a longer text needs more."""

    def __init__(self, base: int):
        self.base, self.values = np.uint64(base), np.ones(1, np.uint64)

    def first(self, n: int) -> np.ndarray:
        if n > len(self.values):
            steps = np.full(max(n, SLICE_BYTES + 1), self.base)
            steps[0] = 1
            self.values = np.cumprod(steps, dtype=np.uint64)
        return self.values[:n]


_POWERS, _INVERSE_POWERS = _Powers(_BASE), _Powers(_INVERSE_BASE)


@dataclass
class Words:
    """The words of a slice of texts. ``bounds[i]:bounds[i + 1]`` are the words of text i."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray  # byte positions in the slice
    ends: np.ndarray
    sums: np.ndarray

    def prefixes(self, n_bytes: int) -> np.ndarray:
        """Hashes of the first ``n_bytes`` bytes of the words that have so many; 0 for the others."""
        cut = self.starts + n_bytes
        longer = cut <= self.ends
        cut = np.where(longer, cut, self.starts)
        found = mix((self.sums[cut] - self.sums[self.starts]) * _INVERSE_POWERS.first(len(self.sums))[self.starts]
                    + np.uint64(n_bytes))
        return np.where(longer, found, np.uint64(0))


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column of texts into (first row, end row, UTF-8 bytes, offsets); a null is an empty text."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        end = min(end, row + SLICE_TEXTS)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Polynomial sums up to every position, from which ``run_hashes`` takes the hash of any run."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _POWERS.first(len(values)), out=sums[1:])
    return sums


def run_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the runs from ``starts`` to ``ends``, the same wherever a run stands."""
    return mix((sums[ends] - sums[starts]) * _INVERSE_POWERS.first(len(sums))[starts])


def hash_words(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray = _WORD_BYTES) -> Words:
    """``letters`` gives every byte a number under which it counts, 0 if it is outside words."""
    lowered = letters[data]
    inside = np.concatenate(([False], lowered > 0, [False]))
    first_byte = np.zeros(len(data) + 1, bool)
    first_byte[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | first_byte[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | first_byte[1:])) + 1
    sums = prefix_sums(lowered)
    return Words(run_hashes(sums, starts, ends), np.searchsorted(starts, offsets), starts, ends, sums)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words and the text that each belongs to, in order.

    A text that has words, but fewer than ``size``, is one run.
    """
    counts = np.diff(words.bounds)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    texts = np.repeat(np.arange(len(counts)), runs)
    starts = np.arange(len(texts)) - np.repeat(np.cumsum(runs) - runs, runs) + words.bounds[texts]
    ends = words.bounds[texts + 1]
    out = np.zeros(len(texts), np.uint64)
    padded = np.concatenate((words.hashes, np.zeros(size, np.uint64)))
    for k in range(size):
        out = out * np.uint64(0xD6E8FEB86659FD93) + np.where(starts + k < ends, padded[starts + k], np.uint64(0))
    return mix(out), texts


def shingle_sets(texts: pa.Array, size: int, split: Callable[[np.ndarray, np.ndarray], Words] = hash_words) -> Iterator[np.ndarray]:
    """For every text its distinct shingles as sorted hashes."""
    for row, end, data, offsets in text_slices(texts):
        runs, text = shingles(split(data, offsets), size)
        cuts = np.searchsorted(text, np.arange(end - row + 1))
        for a, b in zip(cuts[:-1], cuts[1:]):
            yield np.unique(runs[a:b])
