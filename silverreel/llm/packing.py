"""Pack tokenised documents into training sequences using best-fit decreasing (Ding et al., 2024).

A document is split only if it exceeds the context window: into full-length chunks and one remainder.
Chunks are hash-partitioned into groups, and each group is packed independently, longest chunk first,
into the open sequence with the least remaining capacity that fits. Groups are large enough that their
last, partly filled sequences waste little space, and the result is independent of the input partitioning.

A null or empty text encodes to just the EOS token. Every row is packed, even with a null or duplicate id,
and other columns are ignored. Chunks of equal length are ordered by ``doc_id`` and ``start``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    rpad,
    shiftleft,
    sort_array,
    struct,
    xxhash64,
)

from silverreel.llm.arrays import (
    to_binary_array,
    group_batches_by_key,
    lengths_to_offsets,
    concat_ranges,
    rebatch_by_bytes,
)
from silverreel.llm.bpe import MAX_BATCH_BYTES, TOKEN_DTYPE, broadcast_encoder
from silverreel.llm.corpus import limit_arrow_batch_size, select_texts

CONTEXT_LENGTH = 4096
EOS_TOKEN_ID = 2
DOCUMENTS_PER_GROUP = 8192

_SEQUENCE_BITS = 36


class BestFitPacker:
    """Index open sequences by remaining capacity, using a segment tree that stores each subtree's maximum."""

    def __init__(self, window: int) -> None:
        self._window = window
        self._leaves = 1 << window.bit_length()
        self._opened = 0
        self._tree = [0] * (2 * self._leaves)
        self._with_room: dict[int, list[int]] = {}

    def _update(self, capacity: int) -> None:
        node = self._leaves + capacity
        self._tree[node] = capacity if self._with_room[capacity] else 0
        while node := node // 2:
            self._tree[node] = max(self._tree[2 * node], self._tree[2 * node + 1])

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._tree[2 * node] < length)
        return node - self._leaves

    def place(self, length: int) -> tuple[int, int]:
        """Place a chunk in the best-fitting sequence, or a new one, and return the sequence index and offset."""
        if not 0 < length <= self._window:
            raise ValueError(
                f"a piece of {length} tokens cannot be packed into windows of {self._window}"
            )
        if self._tree[1] >= length:
            capacity = self._tightest(length)
            sequence_index = self._with_room[capacity].pop()
            self._update(capacity)
        else:
            capacity = self._window
            sequence_index = self._opened
            self._opened += 1
        if capacity > length:
            self._with_room.setdefault(capacity - length, []).append(sequence_index)
            self._update(capacity - length)
        return sequence_index, self._window - capacity


def chunk_documents(
    docs: DataFrame,
    window: int = CONTEXT_LENGTH,
    eos_id: int = EOS_TOKEN_ID,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenise each document, append ``eos_id``, and split it into chunks of ``window`` tokens and a remainder.

    Returns ``doc_id``, the chunk's ``start`` in the document and its ``length``, the document's
    ``doc_tokens``, and the chunk's ``token_ids``.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)

    def encode_and_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text", MAX_BATCH_BYTES):
            token_ids, offsets = get_encoder().encode(batch["text"])
            doc_tokens = np.diff(offsets) + 1
            chunk_counts = -(-doc_tokens // window)
            row_indices = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
            start = window * concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
            length = np.minimum(doc_tokens[row_indices] - start, window)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "start": start,
                    "length": length,
                    "doc_tokens": doc_tokens[row_indices],
                    "token_ids": to_binary_array(
                        np.insert(token_ids, offsets[1:], eos_id),
                        lengths_to_offsets(length),
                    ),
                }
            )

    schema = "doc_id long, start long, length long, doc_tokens long, token_ids binary"
    return limit_arrow_batch_size(select_texts(docs).drop("text_hash")).mapInArrow(
        encode_and_chunk, schema
    )


def assign_chunks_to_sequences(
    chunks: DataFrame, num_documents: int, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Add each chunk's ``sequence_id`` and ``offset`` in that sequence. Sequence ids are unique but not consecutive.

    ``num_documents`` determines the number of groups. All columns of ``chunks`` go through a
    single shuffle, so drop ``token_ids`` first if only the layout is needed.
    """
    chunks = chunks.drop("sequence_id", "offset")
    num_groups = max(1, math.ceil(num_documents / DOCUMENTS_PER_GROUP))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in group_batches_by_key(batches, "sequence_id"):
            packer = BestFitPacker(window)
            for batch in group:
                sequence_indices, offsets = np.array(
                    [packer.place(length) for length in batch["length"].to_pylist()]
                ).T
                assignments = {
                    "sequence_id": batch["sequence_id"].to_numpy() + sequence_indices,
                    "offset": offsets,
                }
                yield pa.record_batch(
                    dict(zip(batch.schema.names, batch.columns)) | assignments
                )

    # Until a chunk is assigned, sequence_id holds its group's first id and serves as the partition key.
    row_hash = xxhash64(*chunks.columns)
    base_sequence_id = shiftleft(pmod(row_hash, lit(num_groups)), _SEQUENCE_BITS)
    keyed_chunks = chunks.withColumns(
        {"sequence_id": base_sequence_id, "offset": lit(0).cast("long")}
    )
    sorted_chunks = keyed_chunks.repartition("sequence_id").sortWithinPartitions(
        "sequence_id", desc("length"), "doc_id", "start", row_hash
    )
    return limit_arrow_batch_size(sorted_chunks).mapInArrow(
        pack_partition, keyed_chunks.schema.toNullable()
    )


def pack_sequences(
    docs: DataFrame,
    window: int = CONTEXT_LENGTH,
    eos_id: int = EOS_TOKEN_ID,
    pad_id: int = 0,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Build training sequences: ``sequence_id``, the ``doc_ids`` and ``lengths`` of their chunks, and ``token_ids``.

    Token ids are right-padded to ``window`` with ``pad_id``.
    """
    chunks = assign_chunks_to_sequences(
        chunk_documents(docs, window, eos_id, tokenizer_file), docs.count(), window
    )
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "token_ids"))
    )
    token_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(np.array(pad_id, TOKEN_DTYPE).tobytes())
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
            rpad(token_ids, window * TOKEN_DTYPE.itemsize, padding).alias("token_ids"),
        )
    )
