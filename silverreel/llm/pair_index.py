"""Vectorised byte-pair encoding (BPE) merges over a batch of words, using an index of pair positions."""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np

from silverreel.llm.arrays import concat_ranges, find_runs

_GAP, _ABSORBED = -1, -2


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Pack each symbol pair into an int64 key, which is negative if either symbol is a sentinel."""
    return left.astype(np.int64) << 32 | right


class MergeRules:
    """BPE merge rules as (left, right, merged) symbol triples, ordered by rank."""

    def __init__(self, rules: Sequence[tuple[int, int, int]]) -> None:
        self.rules = np.array(rules, np.int32).reshape(-1, 3)
        left, right, merged = self.rules.T
        ranks = np.arange(len(self.rules))
        # Keep the last rule for duplicate pairs. The trailing sentinel key never matches.
        keys, last_indices = np.unique(_pair_keys(left, right)[::-1], return_index=True)
        self._keys = np.append(keys, np.iinfo(np.int64).max)
        self._ranks = ranks[::-1][last_indices]

        first_use_rank = np.full(self.rules.max(initial=0) + 1, len(ranks))
        np.minimum.at(first_use_rank, np.concatenate((left, right)), np.tile(ranks, 2))
        self.enables_earlier = first_use_rank[merged] <= ranks

    def find(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the pairs that have a merge rule, and the ranks of those rules."""
        keys = _pair_keys(left, right)
        indices = self._keys.searchsorted(keys)
        has_rule = self._keys[indices] == keys
        return has_rule, self._ranks[indices[has_rule]]


class _PairIndex:
    """A linked list of symbols with separators between words, plus the positions of each mergeable pair.

    Each merge indexes the new pairs it creates. Stale entries are dropped lazily when their rank is processed.
    """

    def __init__(
        self, symbols: np.ndarray, offsets: np.ndarray, merges: MergeRules
    ) -> None:
        self.symbols = np.insert(symbols.astype(np.int32), offsets, _GAP)
        self._merges = merges
        self._gaps = offsets + np.arange(len(offsets))
        all_positions = np.arange(len(self.symbols))
        self._following = all_positions + 1
        self._preceding = all_positions - 1
        self._positions: dict[int, list[np.ndarray]] = {}
        self.active_ranks: list[int] = []
        self._add(all_positions[:-1])

    def _add(self, starts: np.ndarray) -> None:
        has_rule, ranks = self._merges.find(
            self.symbols[starts], self.symbols[self._following[starts]]
        )
        if not len(ranks):
            return
        order = ranks.argsort()
        starts = starts[has_rule][order]
        ranks = ranks[order]
        run_ends = [*((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist(), len(ranks)]
        for run_start, run_end in zip([0, *run_ends], run_ends):
            rank = ranks.item(run_start)
            if rank not in self._positions:
                heapq.heappush(self.active_ranks, rank)
            self._positions.setdefault(rank, []).append(starts[run_start:run_end])

    def apply_lowest_rank(self) -> None:
        rank = heapq.heappop(self.active_ranks)
        left, right, merged = self._merges.rules[rank].tolist()
        starts = np.concatenate(self._positions.pop(rank))
        starts = starts[
            (self.symbols[starts] == left)
            & (self.symbols[self._following[starts]] == right)
        ]
        if not len(starts):
            return
        deferred = starts[:0]
        if self._merges.enables_earlier[rank]:
            # A word's first merge may enable higher-priority merges, so defer its other occurrences.
            starts = np.unique(starts)
            first_per_word, _ = find_runs(self._gaps.searchsorted(starts))
            starts, deferred = starts[first_per_word], np.delete(starts, first_per_word)
        elif left == right:
            # Pairs overlap in a run of identical symbols. Merge alternate pairs, starting from the left.
            starts = np.unique(starts)
            _, run_lengths = find_runs(
                np.append(0, np.cumsum(self._following[starts[:-1]] != starts[1:]))
            )
            starts = starts[
                concat_ranges(np.zeros_like(run_lengths), run_lengths) % 2 == 0
            ]

        right_positions = self._following[starts]
        next_positions = self._following[right_positions]
        self.symbols[starts], self.symbols[right_positions] = merged, _ABSORBED
        self._following[starts], self._preceding[next_positions] = (
            next_positions,
            starts,
        )
        self._add(np.concatenate((self._preceding[starts], starts, deferred)))


def apply_merges(
    symbols: np.ndarray, offsets: np.ndarray, merges: MergeRules
) -> tuple[np.ndarray, np.ndarray]:
    """Apply merges rank by rank across all concatenated words, and return the resulting symbols and offsets."""
    index = _PairIndex(symbols, offsets, merges)
    while index.active_ranks:
        index.apply_lowest_rank()
    remaining = index.symbols[index.symbols != _ABSORBED]
    return remaining[remaining != _GAP], np.flatnonzero(remaining == _GAP) - np.arange(
        len(offsets)
    )
