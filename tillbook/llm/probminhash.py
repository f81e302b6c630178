"""Weighted shingle sets, probability Jaccard similarity and ProbMinHash signatures.

The similarity is defined in Moulton and Jiang, "Maximally Consistent Sampling and the Jaccard Index
of Probability Distributions" (2018); with equal weights it reduces to the Jaccard index. Signatures
follow Ertl, "ProbMinHash" (2020): the collision probability of each slot equals that similarity.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from tillbook.llm.arrays import mix64
from tillbook.llm.words import RollingHashes, Words

# SplitMix64 increment. Each shingle seeds its own random stream with its hash.
_STREAM_STEP = np.uint64(0x9E3779B97F4A7C15)
_HALF = np.uint64(32)
_LOW_HALF = np.uint64(2**32 - 1)


class Shingles:
    """Distinct word shingles for a batch of texts; those of text ``t`` start at ``first[t]``.

    A shingle that occurs ``n`` times has weight ``1 + ln(n)``, so repeats count but one repeated
    line cannot dominate a text. A text with fewer than ``shingle_size`` words is a single shingle.
    """

    def __init__(self, texts: pa.LargeStringArray, shingle_size: int):
        words = Words(texts, split_ideographs=True)
        text_ids, starts, lengths = words.windows(shingle_size)
        hashes = RollingHashes(words.hashes()).at(starts, lengths)
        text_range = np.arange(len(texts) + 1)
        for start, stop in pairwise(np.searchsorted(text_ids, text_range)):
            hashes[start:stop].sort()
        is_first = np.ones(len(hashes), bool)
        is_first[1:] = (hashes[1:] != hashes[:-1]) | (text_ids[1:] != text_ids[:-1])
        unique_idx = np.flatnonzero(is_first)
        self.hashes = hashes[unique_idx]
        self.owner = text_ids[unique_idx]
        self.weights = 1 + np.log(np.diff(unique_idx, append=len(hashes)))
        self.first = np.searchsorted(self.owner, text_range)

    def shares(self) -> np.ndarray:
        """Return the shingle weights, normalized to sum to 1 within each text."""
        return self.weights / np.bincount(self.owner, self.weights)[self.owner]

    def similarity(self, left: int, right: int) -> float:
        """Return the exact probability Jaccard similarity of the texts at the given indices."""
        x_rows, y_rows = (
            slice(self.first[i], self.first[i + 1]) for i in (left, right)
        )
        _, x_idx, y_idx = np.intersect1d(
            self.hashes[x_rows],
            self.hashes[y_rows],
            assume_unique=True,
            return_indices=True,
        )
        x = self.weights[x_rows][x_idx]
        y = self.weights[y_rows][y_idx]
        # Each shared shingle i contributes 1 / sum(max(x[j] / x[i], y[j] / y[i])). After sorting by
        # x / y, the max is the y term for j < i and the x term for j > i.
        order = np.argsort(x / y)
        x, y = x[order], y[order]
        x_mass = self.weights[x_rows].sum() - np.cumsum(x)
        y_mass = self.weights[y_rows].sum() - y.sum() + np.cumsum(y)
        return float(np.sum(1 / (x_mass / x + y_mass / y)))

    def signatures(self, n_slots: int) -> np.ndarray:
        """Return the hash of the earliest shingle per text and slot, or zero if there is none.

        Each shingle arrives at random slots in a Poisson process whose rate is its weight. It is
        pruned once its arrival time exceeds every slot minimum of its text, since it can no longer
        change the signature. In a long text, most shingles are pruned after a single draw.
        """
        n_texts = len(self.first) - 1
        minima = np.full(n_texts * n_slots, np.inf)
        result = np.zeros(n_texts * n_slots, np.uint64)
        seeds = self.hashes
        text_ids = self.owner
        mean_gap = 1 / self.weights
        elapsed, n_draws = np.zeros(len(seeds)), 0
        while len(seeds):
            draws = np.arange(n_draws, n_draws + max(1, n_draws // 2), dtype=np.uint64)[
                :, None
            ]
            bits = mix64(seeds + _STREAM_STEP * draws)
            gaps = -np.log(((bits >> _HALF).view(np.int64) + 0.5) / 2**32)
            times = elapsed + mean_gap * (
                gaps.cumsum(axis=0) if len(draws) > 1 else gaps
            )
            slots = text_ids * n_slots + (
                (bits & _LOW_HALF) * np.uint64(n_slots) >> _HALF
            ).view(np.int64)
            np.minimum.at(minima, slots.ravel(), times.ravel())
            min_idx = np.flatnonzero(minima[slots] == times)
            result[slots.ravel()[min_idx]] = seeds[min_idx % len(seeds)]

            active = np.flatnonzero(
                times[-1] < minima.reshape(n_texts, n_slots).max(axis=1)[text_ids]
            )
            seeds = seeds[active]
            text_ids = text_ids[active]
            mean_gap = mean_gap[active]
            elapsed = times[-1][active]
            n_draws = n_draws + len(draws)
        return result.reshape(n_texts, n_slots)


def band_hashes(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Return a signed 64-bit hash per text and LSH band, seeded with the band index."""
    hashes = np.arange(n_bands, dtype=np.uint64)
    for slot in np.moveaxis(signatures.reshape(len(signatures), n_bands, -1), 2, 0):
        hashes = mix64(hashes + slot)
    return hashes.view(np.int64)
