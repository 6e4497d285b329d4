"""Task-local similarity of word shingle sets: MinHash, Bayesian pruning and exact Jaccard verification.

Pruning follows BayesLSH-Lite (Satuluri and Parthasarathy, 2012). Each MinHash value of two sets matches
with probability equal to their Jaccard similarity. Values are compared incrementally, and a pair is
pruned once the posterior probability that it reaches the threshold falls below the tolerance.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from silverreel.llm.arrays import lengths_to_offsets, mix64, split_words, window_hashes

SIGNATURE_DTYPE = np.dtype("<u2")

_VALUES_PER_STEP = 32
_SHINGLES_PER_PASS = 1 << 16
_MATRIX_CELLS = 1 << 22
_MERGES_PER_SET = 8


def _generate_odd_multipliers(count: int) -> np.ndarray:
    """Generate deterministic, pseudorandom odd 64-bit integers."""
    return mix64(mix64(np.arange(1, count + 1, dtype=np.uint64))) | 1


@dataclass(frozen=True)
class MinHashLSH:
    """MinHash LSH for texts whose shingles of ``words`` words have a Jaccard similarity of at least ``threshold``.

    Two texts are a candidate pair if all ``rows`` MinHash values match in any of the ``bands``. With the
    defaults, the false negative rate, including pruning, is below 1 in 100 million at the threshold and
    far lower for more similar pairs. Lower thresholds need more bands or fewer rows.
    """

    words: int = 5
    threshold: float = 0.8
    bands: int = 48
    rows: int = 5
    tolerance: float = 1e-10

    def __post_init__(self) -> None:
        if (1 - self.threshold**self.rows) ** self.bands > 0.01:
            raise ValueError(
                f"{self.bands} bands of {self.rows} rows would miss many pairs at {self.threshold}"
            )

    @property
    def values(self) -> int:
        return self.bands * self.rows

    @cached_property
    def least_agreement(self) -> dict[int, int]:
        """The minimum number of matches a pair needs to avoid pruning, keyed by the number of values compared.

        Under a uniform prior, the similarity after m matches in n comparisons is Beta(m + 1, n - m + 1). Its
        mass above the threshold equals the probability of at most m successes in n + 1 trials at the threshold.
        """
        min_matches, p = {}, self.threshold
        for num_compared in (
            *range(_VALUES_PER_STEP, self.values, _VALUES_PER_STEP),
            self.values,
        ):
            trials = num_compared + 1
            pmf = (
                math.comb(trials, k) * p**k * (1 - p) ** (trials - k)
                for k in range(trials)
            )
            min_matches[num_compared] = min(
                num_compared,
                sum(cdf < self.tolerance for cdf in itertools.accumulate(pmf)),
            )
        return min_matches

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes. Short or empty texts are padded to one shingle."""
        words = split_words(texts)
        word_counts = np.diff(words.offsets)
        padding = np.maximum(self.words - word_counts, 0)
        hashes = window_hashes(
            np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0),
            self.words,
        )
        bounds = itertools.pairwise(lengths_to_offsets(word_counts + padding))
        sorted_shingles = (
            np.sort(hashes[start : end - self.words + 1]) for start, end in bounds
        )
        return [
            shingles[np.append(True, shingles[1:] != shingles[:-1])]
            for shingles in sorted_shingles
        ]

    def signatures(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Compute one MinHash signature row per set, truncating each minimum to 16 bits."""
        shingles = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
        offsets = lengths_to_offsets([len(shingle_set) for shingle_set in sets])
        multipliers = _generate_odd_multipliers(self.values).astype(np.uint32)
        minima = np.full((self.values, len(sets)), np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(shingles), _SHINGLES_PER_PASS):
            chunk = shingles[start : start + _SHINGLES_PER_PASS]
            first_set, last_set = (
                np.searchsorted(offsets, [start, start + len(chunk) - 1], "right") - 1
            )
            chunk_offsets = np.maximum(offsets[first_set : last_set + 1] - start, 0)
            chunk_minima = [
                np.minimum.reduceat(chunk * multiplier, chunk_offsets)
                for multiplier in multipliers
            ]
            np.minimum(
                minima[:, first_set : last_set + 1],
                chunk_minima,
                out=minima[:, first_set : last_set + 1],
            )
        return np.ascontiguousarray(minima.T, SIGNATURE_DTYPE)

    def prune(
        self,
        signatures: np.ndarray,
        bands: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Filter the ``left``/``right`` row pairs that collided in their ``bands`` to those worth verifying exactly.

        A pair collides in every band where it matches. To avoid duplicates, it is evaluated only in the first.
        """
        band_keys = (
            signatures.reshape(-1, self.bands, self.rows)
            @ _generate_odd_multipliers(self.rows)
        ).T.copy()
        is_first_collision = np.zeros(len(left), bool)
        pending = np.arange(len(left))
        for band in range(bands.max(initial=-1) + 1):
            left_rows = left[pending]
            right_rows = right[pending]
            keys_match = band_keys[band][left_rows] == band_keys[band][right_rows]
            in_band = bands[left_rows] == band
            is_first_collision[pending[keys_match & in_band]] = True
            pending = pending[~keys_match & ~in_band]

        left = left[is_first_collision]
        right = right[is_first_collision]
        match_counts = 0
        start = 0
        for num_compared, min_matches in self.least_agreement.items():
            values = signatures[:, start:num_compared]
            match_counts = match_counts + np.count_nonzero(
                values[left] == values[right], axis=1
            )
            keep_mask = match_counts >= min_matches
            left = left[keep_mask]
            right = right[keep_mask]
            match_counts = match_counts[keep_mask]
            start = num_compared
        return left, right


def jaccard(
    sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the exact Jaccard similarity of each pair of ``sets`` indexed by ``left`` and ``right``."""
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    overlaps = intersection_sizes(sets, left, right)
    return overlaps / (sizes[left] + sizes[right] - overlaps)


def intersection_sizes(
    sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute each pair's intersection size: individually for a few pairs, otherwise by matrix multiplication."""
    if len(left) <= _MERGES_PER_SET * len(sets):
        return np.array(
            [
                len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                for a, b in zip(left, right)
            ],
            int,
        )

    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    shingles = shingles[order]
    set_ids = np.repeat(
        np.arange(len(sets)), [len(shingle_set) for shingle_set in sets]
    )[order]
    equals_previous = np.append(False, shingles[1:] == shingles[:-1])
    is_shared = equals_previous | np.roll(equals_previous, -1)
    set_ids = set_ids[is_shared]
    columns = np.cumsum(~equals_previous[is_shared]) - 1

    overlaps = np.zeros(len(left), np.int64)
    block_width = max(1, _MATRIX_CELLS // len(sets))
    for block_start in range(0, columns.max(initial=-1) + 1, block_width):
        block = slice(
            *np.searchsorted(columns, [block_start, block_start + block_width])
        )
        incidence = np.zeros(
            (len(sets), columns[block][-1] - block_start + 1), np.float32
        )
        incidence[set_ids[block], columns[block] - block_start] = 1
        overlaps += (incidence @ incidence.T)[left, right].astype(np.int64)
    return overlaps
