"""Word n-gram sets, MinHash signatures and banding, computed with NumPy inside Spark tasks.

A text's set holds a 64-bit hash of every run of ``n`` words; a shorter text
counts as a single run, and a text without words has an empty set.
"""

from __future__ import annotations

import numpy as np

_MULTIPLIER = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole hash."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end (exclusive) of every word in UTF-8 bytes."""
    inside = np.concatenate(([False], (data != 32) & ((data < 9) | (data > 13)), [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def word_hashes(text: str | bytes | None) -> np.ndarray:
    """A 64-bit hash of every word, in order."""
    data = text if isinstance(text, bytes) else (text or "").encode("utf-8", "surrogatepass")
    data = np.frombuffer(data, np.uint8)
    return span_hashes(data, *word_bounds(data))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes from each start to its end (exclusive)."""
    global _powers
    if not len(starts):
        return np.empty(0, np.uint64)
    sizes = ends - starts
    if sizes.max() > len(_powers):
        _powers = np.cumprod(np.full(2 * int(sizes.max()), _MULTIPLIER, np.uint64))
    first = np.cumsum(sizes) - sizes
    offset = np.arange(int(sizes.sum())) - np.repeat(first, sizes)
    values = (data[np.repeat(starts, sizes) + offset].astype(np.uint64) + np.uint64(1)) * _powers[offset]
    return _mix(np.add.reduceat(values, first) + sizes.astype(np.uint64))


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` words in order; one hash for a shorter text."""
    if not len(words):
        return words
    count = max(1, len(words) - n + 1)
    total = np.zeros(count, np.uint64)
    for k in range(min(n, len(words))):
        total = total * np.uint64(_MULTIPLIER) + words[k:k + count]
    return _mix(total)


def run_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each run of words, as ``ngram_hashes`` gives for a run of its own length."""
    if not len(starts):
        return np.empty(0, np.uint64)
    sizes = ends - starts
    first = np.cumsum(sizes) - sizes
    place = np.arange(int(sizes.sum())) - np.repeat(first, sizes)
    powers = np.cumprod(np.append(np.uint64(1), np.full(int(sizes.max()), _MULTIPLIER, np.uint64)))
    return _mix(np.add.reduceat(words[np.repeat(starts, sizes) + place] * powers[np.repeat(sizes, sizes) - 1 - place], first))


def choose_bands(threshold: float, recall: float, hashes: int = 100) -> tuple[int, int]:
    """(bands, rows): the most selective banding that finds pairs at ``threshold`` with ``recall``.

    A pair of similarity s shares a band with probability 1 - (1 - s^rows)^bands.
    """
    for rows in range(hashes, 0, -1):
        bands = int(np.ceil(np.log(1 - recall) / np.log(1 - threshold ** rows)))
        if bands * rows <= hashes:
            return bands, rows
    raise ValueError("more hashes are needed for this recall")


class Signer:
    """MinHash band values of n-gram sets."""

    def __init__(self, bands: int, rows: int, seed: int = 1):
        draw = np.random.default_rng(seed)
        self.bands, self.rows = bands, rows
        self.flip = draw.integers(0, 2 ** 63, bands * rows, dtype=np.uint64)[:, None]
        self.factor = (draw.integers(0, 2 ** 63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1))[:, None]

    def sign(self, grams: np.ndarray) -> np.ndarray:
        """One signed 64-bit value a band; an empty set has none."""
        if not len(grams):
            return np.empty(0, np.int64)
        lowest = np.full(self.bands * self.rows, np.uint64(2 ** 64 - 1))
        for k in range(0, len(grams), 2048):  # long texts in pieces, so memory stays bounded
            part = (grams[None, k:k + 2048] ^ self.flip) * self.factor
            lowest = np.minimum(lowest, part.min(axis=1))
        values = np.arange(self.bands, dtype=np.uint64)
        for column in lowest.reshape(self.bands, self.rows).T:
            values = _mix(values * np.uint64(_MULTIPLIER) + column)
        return values.view(np.int64)

    def sign_runs(self, grams: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The band values of many runs of ``grams`` at once, one row a run; no run may be empty."""
        if not len(starts):
            return np.empty((0, self.bands), np.int64)
        edges = np.stack((starts, ends), axis=1).ravel()
        grams = np.append(grams, np.uint64(0))  # so that a run may end with the last one
        lowest = np.stack([np.minimum.reduceat((grams ^ flip) * factor, edges)[::2]
                           for flip, factor in zip(self.flip[:, 0], self.factor[:, 0])], axis=1)
        values = np.broadcast_to(np.arange(self.bands, dtype=np.uint64), (len(starts), self.bands))
        for k in range(self.rows):
            values = _mix(values * np.uint64(_MULTIPLIER) + lowest[:, k::self.rows])
        return values.view(np.int64)
