"""Remove all occurrences of repeated passages using super-k-mer partitioning (Li et al., 2013).

The minimiser of a window of words is the minimum hash of its short n-grams, so identical windows share
a minimiser, and adjacent windows usually do. A run of windows with the same minimiser, a super-k-mer,
is shuffled to that minimiser's bucket as a single string. Each word is therefore shuffled about three
times instead of once per window. Within a bucket, windows are sorted and compared word by word.

Three measures prevent skew from frequent text:

- Windows that repeat within an input batch are deduplicated map-side, so only the text of the first is shuffled.
- Large buckets deduplicate identical super-k-mers incrementally as they are read.
- Hot minimisers shared by many distinct super-k-mers, such as those from boilerplate, are not used as
  partition keys. Their windows are partitioned by window hash instead.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    desc,
    expr,
    lit,
    octet_length,
    struct,
)

from silverreel.llm.arrays import (
    TokenizedTexts,
    to_binary_array,
    to_byte_buffer,
    join_by_offsets,
    group_batches_by_key,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    mix64,
    rebatch_by_bytes,
    split_words,
    window_hashes,
    sliding_min,
)
from silverreel.llm.corpus import default_settings, limit_arrow_batch_size, select_texts
from silverreel.session import get_shuffle_partitions
from silverreel.workspace import materialize

WINDOW_WORDS = 35

_MINIMISER_WORDS = 5
_MAX_BATCH_BYTES = 4 << 20
_TEXT_BYTES_PER_BUCKET = 2 << 20

_SAMPLE_FRACTION = 1 / 64
_HOT_SAMPLE_THRESHOLD = 16
_MAX_HOT_MINIMISERS = 1 << 16

# Location of a run of windows and the byte length of its string. A length of 0 marks a known repeat.
_LOCATION_DTYPE = np.dtype(
    [
        ("owner", "<i8"),
        ("text_hash", "<i8"),
        ("first", "<i4"),
        ("windows", "<i4"),
        ("bytes", "<i4"),
    ]
)
_BUCKET_PAYLOAD_SCHEMA = "bucket long, places binary, strings binary"
_SPAN_SCHEMA = "owner long, text_hash long, first int, windows int"

# Make Spark delete a query's shuffle files when it finishes instead of waiting for garbage collection.
_SHUFFLE_CLEANUP_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def _find_first_occurrences(
    ids: np.ndarray, starts: np.ndarray, window: int
) -> np.ndarray:
    """Return, for each window in ``starts``, the index of the first window with the same words.

    Windows are sorted by hash, and those with equal hashes are compared word by word. On a hash
    collision, the sort is retried with a new seed.
    """
    for seed in itertools.count(1):
        hashes = window_hashes(
            mix64(ids.astype(np.uint64) + np.uint64(seed << 32)), window
        )[starts]
        order = np.argsort(hashes)
        group_starts, group_sizes = find_runs(hashes[order])
        first_indices = np.empty_like(order)
        first_indices[order] = np.repeat(
            np.minimum.reduceat(order, group_starts), group_sizes
        )
        duplicate_indices = np.flatnonzero(
            first_indices != np.arange(len(first_indices))
        )
        duplicate_starts, first_starts = (
            starts[duplicate_indices],
            starts[first_indices[duplicate_indices]],
        )
        if all(
            np.array_equal(ids[offset:][duplicate_starts], ids[offset:][first_starts])
            for offset in range(window)
        ):
            return first_indices


def _is_repeated(group_ids: np.ndarray) -> np.ndarray:
    return np.bincount(group_ids)[group_ids] > 1


def _find_consecutive_runs(
    words: TokenizedTexts, starts: np.ndarray, *keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find runs of consecutive ``starts`` that belong to the same text and have the same ``keys``."""
    windows_per_text = np.diff(np.searchsorted(starts, words.offsets))
    return find_runs(
        starts - np.arange(len(starts)),
        np.repeat(np.arange(len(windows_per_text)), windows_per_text),
        *keys,
    )


def _locate_spans(
    text_locations: np.ndarray,
    words: TokenizedTexts,
    starts: np.ndarray,
    window_counts: np.ndarray,
) -> np.ndarray:
    """Build location records for the runs at ``starts``, given the start location of each text in ``words``."""
    text_indices = words.texts_at(starts)
    locations = text_locations[text_indices]
    locations["first"] += starts - words.offsets[text_indices]
    locations["windows"], locations["bytes"] = window_counts, 0
    return locations


def _locate_repeated_spans(
    text_locations: np.ndarray, words: TokenizedTexts, repeated_starts: np.ndarray
) -> np.ndarray:
    run_indices, window_counts = _find_consecutive_runs(words, repeated_starts)
    return _locate_spans(
        text_locations, words, repeated_starts[run_indices], window_counts
    )


def _compute_minimisers(hashes: np.ndarray, window: int) -> np.ndarray:
    ngram_size = min(_MINIMISER_WORDS, window)
    return sliding_min(window_hashes(hashes, ngram_size), window - ngram_size + 1)


def _find_hot_minimisers(texts: DataFrame, window: int) -> np.ndarray:
    """Sample the documents to find minimisers shared by an estimated thousand or more distinct super-k-mers.

    The result size is capped. It only affects how windows are partitioned, never whether they are counted.
    """

    def extract_super_kmers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text", _MAX_BATCH_BYTES):
            words = split_words(batch["text"])
            hashes = words.hashes()
            starts = words.window_starts(window)
            minimisers = _compute_minimisers(hashes, window)[starts]
            run_indices, _ = _find_consecutive_runs(words, starts, minimisers)
            content_hashes = np.add.reduceat(
                window_hashes(hashes, window)[starts], run_indices
            )
            yield pa.record_batch(
                {
                    "minimiser": minimisers[run_indices].view(np.int64),
                    "content": content_hashes.view(np.int64),
                }
            )

    hot_minimisers = (
        texts.select("text")
        .sample(_SAMPLE_FRACTION, seed=0)
        .mapInArrow(extract_super_kmers, "minimiser long, content long")
        .distinct()
        .groupBy("minimiser")
        .count()
        .filter(col("count") >= _HOT_SAMPLE_THRESHOLD)
        .orderBy(desc("count"), "minimiser")
        .take(_MAX_HOT_MINIMISERS)
    )
    return np.array([row.minimiser for row in hot_minimisers], np.int64).view(np.uint64)


def _build_bucket_payloads(
    batch: pa.RecordBatch, window: int, num_buckets: int, hot_minimisers: np.ndarray
) -> pa.RecordBatch:
    """Partition the super-k-mers of a document batch into one compressed row per non-empty bucket."""
    text_locations = np.zeros(len(batch), _LOCATION_DTYPE)
    text_locations["owner"], text_locations["text_hash"] = (
        batch["owner"],
        batch["text_hash"],
    )
    words = split_words(batch["text"])
    hashes = words.hashes()
    starts = words.window_starts(window)
    first_indices = _find_first_occurrences(words.ids, starts, window)
    local_repeats = _locate_repeated_spans(
        text_locations, words, starts[_is_repeated(first_indices)]
    )

    starts = starts[first_indices == np.arange(len(first_indices))]
    partition_keys = _compute_minimisers(hashes, window)[starts]
    if (is_hot := np.isin(partition_keys, hot_minimisers)).any():
        partition_keys[is_hot] = window_hashes(hashes, window)[starts[is_hot]]
    run_indices, window_counts = _find_consecutive_runs(words, starts, partition_keys)
    lengths = window_counts + window - 1
    run_words = words.vocabulary.take(
        words.ids[concat_ranges(starts[run_indices], lengths)]
    )
    strings = join_by_offsets(
        run_words,
        lengths_to_offsets(np.append(lengths, np.zeros(len(local_repeats), int))),
        " ",
    )
    locations = np.concatenate(
        (
            _locate_spans(text_locations, words, starts[run_indices], window_counts),
            local_repeats,
        )
    )
    partition_keys = np.concatenate(
        (
            partition_keys[run_indices],
            (local_repeats["owner"] ^ local_repeats["text_hash"]).view(np.uint64),
        )
    )

    bucket_ids = (mix64(partition_keys) % np.uint64(num_buckets)).astype(np.int64)
    order = np.argsort(bucket_ids, kind="stable")
    bucket_ids, locations, (data, offsets) = (
        bucket_ids[order],
        locations[order],
        to_byte_buffer(strings.take(order)),
    )
    locations["bytes"] = np.diff(offsets)
    bucket_starts, sizes = find_runs(bucket_ids)
    bounds = list(zip(bucket_starts, bucket_starts + sizes))
    compress = zstandard.ZstdCompressor(level=1).compress
    return pa.record_batch(
        {
            "bucket": bucket_ids[bucket_starts],
            "places": pa.array(
                [compress(locations[start:end].tobytes()) for start, end in bounds],
                pa.binary(),
            ),
            "strings": pa.array(
                [
                    compress(data[offsets[start] : offsets[end]])
                    for start, end in bounds
                ],
                pa.binary(),
            ),
        }
    )


def _find_repeats_in_bucket(
    payloads: Iterable[pa.RecordBatch], window: int, fold_bytes: int
) -> Iterator[np.ndarray]:
    """Yield the locations of all windows that occur more than once in a bucket."""
    decompress = zstandard.ZstdDecompressor().decompress
    location_buffer, string_buffer = bytearray(), bytearray()

    def deduplicate_buffers() -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return the locations of fully repeated runs, one location per distinct string, and those strings."""
        locations = np.frombuffer(location_buffer, _LOCATION_DTYPE)
        strings = to_binary_array(
            np.frombuffer(string_buffer, np.uint8),
            lengths_to_offsets(locations["bytes"]),
        ).dictionary_encode()
        string_ids = strings.indices.to_numpy()
        is_repeated = _is_repeated(string_ids) | (locations["bytes"] == 0)
        return (
            locations[is_repeated],
            locations[np.unique(string_ids, return_index=True)[1]],
            strings.dictionary,
        )

    for batch in payloads:
        for locations, strings in zip(
            batch["places"].to_pylist(), batch["strings"].to_pylist()
        ):
            location_buffer += decompress(locations)
            string_buffer += decompress(strings)
            if len(location_buffer) + len(string_buffer) > fold_bytes:
                repeated_locations, text_locations, distinct_strings = (
                    deduplicate_buffers()
                )
                yield repeated_locations
                location_buffer, string_buffer = bytearray(
                    text_locations.tobytes()
                ), bytearray(to_byte_buffer(distinct_strings)[0])
                fold_bytes = max(
                    fold_bytes, 2 * (len(location_buffer) + len(string_buffer))
                )

    repeated_locations, text_locations, distinct_strings = deduplicate_buffers()
    yield repeated_locations
    words = split_words(distinct_strings.view(pa.string()))
    starts = words.window_starts(window)
    yield _locate_repeated_spans(
        text_locations,
        words,
        starts[_is_repeated(_find_first_occurrences(words.ids, starts, window))],
    )


def _find_repeated_spans(texts: DataFrame, window: int, bucket_bytes: int) -> DataFrame:
    """Return runs of repeated windows as document key, ``first`` word offset and ``windows`` count. Runs may overlap."""
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 1
    num_buckets = math.ceil(total_bytes / bucket_bytes)
    hot_minimisers = _find_hot_minimisers(texts, window)

    def partition_super_kmers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(
            batches, "text", min(_MAX_BATCH_BYTES, 2 * bucket_bytes)
        ):
            yield _build_bucket_payloads(batch, window, num_buckets, hot_minimisers)

    def find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for payloads in group_batches_by_key(batches, "bucket"):
            for locations in _find_repeats_in_bucket(
                payloads, window, fold_bytes=4 * bucket_bytes
            ):
                yield pa.record_batch(
                    {
                        name: locations[name].copy()
                        for name in _LOCATION_DTYPE.names[:-1]
                    }
                )

    # Sort deterministically so a retried task builds the same batches and deduplicates the same windows map-side.
    payloads = (
        texts.drop("doc_id")
        .sortWithinPartitions("text_hash", "owner")
        .mapInArrow(partition_super_kmers, _BUCKET_PAYLOAD_SCHEMA)
    )
    num_partitions = min(num_buckets, get_shuffle_partitions(texts.sparkSession))
    partitioned_payloads = payloads.repartitionById(
        num_partitions, expr(f"int(bucket % {num_partitions})")
    )
    return partitioned_payloads.sortWithinPartitions("bucket").mapInArrow(
        find_repeats, _SPAN_SCHEMA
    )


def _remove_spans(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    words = split_words(batch["text"])
    spans = batch["spans"]
    relative_starts, window_counts = (
        field.to_numpy() for field in spans.flatten().flatten()
    )
    starts = (
        np.repeat(words.offsets[:-1], spans.value_lengths().fill_null(0).to_numpy())
        + relative_starts
    )
    size = len(words.ids) + 1
    coverage = np.cumsum(
        np.bincount(starts, minlength=size)
        - np.bincount(starts + window_counts + window - 1, minlength=size)
    )
    retained_indices = np.flatnonzero(coverage[:-1] == 0)
    retained_offsets = np.searchsorted(retained_indices, words.offsets)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_words": np.diff(words.offsets),
            "n_removed": np.diff(words.offsets - retained_offsets),
            "text": join_by_offsets(
                words.vocabulary.take(words.ids[retained_indices]),
                retained_offsets,
                " ",
            ),
        }
    )


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    bucket_bytes: int = _TEXT_BYTES_PER_BUCKET,
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that occurs more than once in the corpus.

    All occurrences are removed, including the first and repeats within a single document. Returns one
    row per document with ``doc_id``, ``n_words``, ``n_removed`` and the remaining ``text``, with words
    joined by single spaces. Uses one bucket per ``bucket_bytes`` of text.

    Null texts have no words, and no words are removed from texts shorter than a window. Duplicate rows
    count as repeats. Null and duplicate IDs are passed through, and other columns are ignored.
    """
    texts = limit_arrow_batch_size(select_texts(docs)).withColumn(
        "owner", coalesce("doc_id", lit(0))
    )
    # Materialize the spans so the super-k-mer shuffle files are deleted, freeing disk space before the join.
    with default_settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONFIG):
        spans_by_doc = _find_repeated_spans(texts, window, bucket_bytes).groupBy(
            "owner", "text_hash"
        )
        spans = materialize(
            spans_by_doc.agg(collect_set(struct("first", "windows")).alias("spans"))
        )

    def remove_batch_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text", _MAX_BATCH_BYTES):
            yield _remove_spans(batch, window)

    texts_with_spans = texts.join(spans, ["owner", "text_hash"], "left").select(
        "doc_id", "text", "spans"
    )
    return texts_with_spans.mapInArrow(
        remove_batch_spans, "doc_id long, n_words long, n_removed long, text string"
    )
