"""NumPy and Arrow helpers for executor-side code. Texts are concatenated for vectorised processing."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The odd multiplier of Fibonacci hashing: 2^64 divided by the golden ratio.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

# Per-row overhead, so that empty texts also count toward the batch size limit.
_ROW_BYTES = 32


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, with the total length as the last element."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of runs of consecutive rows that are equal in every column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def chunk_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most ``limit``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, filling each batch with up to ``max_bytes`` of ``column``. An oversized row gets its own batch."""

    def get_row_sizes(batch: pa.RecordBatch) -> np.ndarray:
        return pc.binary_length(batch[column]).fill_null(0).to_numpy() + _ROW_BYTES

    buffered: list[pa.RecordBatch] = []
    buffered_bytes = 0
    for batch in batches:
        buffered.append(batch)
        buffered_bytes += get_row_sizes(batch).sum()
        if buffered_bytes > max_bytes:
            combined = pa.concat_batches(buffered)
            *full_chunks, remainder = chunk_by_weight(
                get_row_sizes(combined), max_bytes
            )
            buffered = [combined[remainder]]
            buffered_bytes = get_row_sizes(combined[remainder]).sum()
            yield from (combined[chunk] for chunk in full_chunks)
            # Workers are reused across tasks, and Arrow's pool would otherwise retain the freed memory.
            pa.default_memory_pool().release_unused()
    if buffered_bytes:
        yield pa.concat_batches(buffered)


def group_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Yield one iterator of batches per key value. The input must be sorted by ``key``."""
    slices = (
        batch.slice(*run)
        for batch in batches
        for run in zip(*find_runs(np.asarray(batch[key])))
    )
    return (
        group
        for _, group in itertools.groupby(slices, lambda batch: batch[key][0].as_py())
    )


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's data buffer, along with the value offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` into binary values at ``offsets``, which are measured in elements rather than bytes."""
    byte_offsets = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(data)]
    )


def join_by_offsets(
    items: pa.Array, offsets: np.ndarray, separator: str | bytes
) -> pa.Array:
    """Join the items between each pair of consecutive offsets with ``separator``."""
    return pc.binary_join(
        pa.LargeListArray.from_arrays(offsets, items), pa.scalar(separator, items.type)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a deterministic, bijective bit mixer that disperses nearby unsigned 64-bit values."""
    values = values * _GOLDEN_RATIO_64
    values ^= values >> np.uint64(29)
    return values


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that grow a window from 1 to ``width`` by repeatedly combining it with a shifted copy."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        yield step
        current_width += step


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute an order-sensitive hash of each sliding window of ``width`` values."""
    for step in _doubling_steps(width):
        hashes = mix64(hashes[:-step]) + hashes[step:]
    return mix64(hashes)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the minimum of each sliding window of ``width`` values."""
    for step in _doubling_steps(width):
        values = np.minimum(values[:-step], values[step:])
    return values


class TokenizedTexts(NamedTuple):
    """Flattened words of a batch of texts, as ``ids`` into ``vocabulary``. Text ``i`` starts at ``offsets[i]``."""

    ids: np.ndarray
    vocabulary: pa.Array
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Unlike ids, hashes are stable across tasks."""
        distinct_words = self.vocabulary.cast(pa.binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words),
            np.uint64,
            len(distinct_words),
        )[self.ids]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start position of each window of ``width`` words that fits within a single text."""
        return concat_ranges(
            self.offsets[:-1], np.maximum(np.diff(self.offsets) - width + 1, 0)
        )

    def texts_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position."""
        return np.searchsorted(self.offsets, positions, "right") - 1


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace (space and code points 9 to 13)."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    empty_indices = np.flatnonzero(pc.binary_length(words).to_numpy() == 0)
    encoded = words.dictionary_encode()
    offsets = word_lists.offsets.to_numpy()
    ids = np.delete(encoded.indices.to_numpy(), empty_indices)
    return TokenizedTexts(
        ids, encoded.dictionary, offsets - np.searchsorted(empty_indices, offsets)
    )
