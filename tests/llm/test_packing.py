"""Test best-fit sequence packing."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from silverreel.llm.packing import (
    DOCUMENTS_PER_GROUP,
    BestFitPacker,
    pack_sequences,
    assign_chunks_to_sequences,
)
from silverreel.llm.reports import packed_pieces, packing_layout
from tests.llm.corpora import (
    edge_case_rows,
    make_df,
    generate_text,
    sample_rows,
    as_multiset,
)
from tests.llm.test_bpe import library_tokenizer, pack_ids


def expected_pieces(rows, window=4096):
    tokenizer = library_tokenizer("word_bpe_49k.json")
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for start in range(0, len(ids), window):
            yield doc_id, start, ids[start : start + window], len(ids)


def sequence_lengths(chunks):
    """Return the length of each sequence, asserting that its chunks are contiguous."""
    lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    return list(lengths.values())


def assert_valid_layout(chunks, rows):
    expected = [
        (doc_id, start, len(ids), zlib.crc32(pack_ids(ids)), n)
        for doc_id, start, ids, n in expected_pieces(rows)
    ]
    assert as_multiset(chunk[:5] for chunk in chunks) == as_multiset(expected)
    assert max(sequence_lengths(chunks)) <= 4096


@pytest.mark.parametrize("window", [1, 37, 64])
def test_packer_always_selects_best_fit_sequence(window):
    rng = random.Random(window)
    packer = BestFitPacker(window)
    free_space = defaultdict(lambda: window)
    for length in (rng.randint(1, window) for _ in range(500)):
        best_fit_space = min(
            (space for space in free_space.values() if space >= length), default=window
        )
        sequence_id, offset = packer.place(length)
        assert free_space[sequence_id] == best_fit_space == window - offset
        free_space[sequence_id] -= length


def test_sample_data_is_fully_packed_with_little_padding(spark, data_dir):
    chunks = packed_pieces(spark, f"{data_dir}/sf0.01").collect()
    assert_valid_layout(chunks, sample_rows(data_dir, "documents", "doc_id", "text"))
    assert np.mean(sequence_lengths(chunks)) > 0.99 * 4096


def test_edge_cases_and_empty_table(spark):
    rows = [*edge_case_rows(), (30, "a " * 4095), (31, "a " * 4096)]
    assert_valid_layout(packing_layout(make_df(spark, rows)).collect(), rows)
    assert (
        packing_layout(make_df(spark, [])).collect()
        == pack_sequences(make_df(spark, [])).collect()
        == []
    )


def test_multi_group_layout_is_independent_of_input_partitioning(spark):
    num_docs = 3 * DOCUMENTS_PER_GROUP
    chunks = spark.range(num_docs).selectExpr(
        "id AS doc_id", "0L AS start", "pmod(xxhash64(id), 100) + 1 AS length"
    )
    first, second = (
        assign_chunks_to_sequences(
            chunks.repartition(num_partitions), num_docs, window=128
        ).collect()
        for num_partitions in (1, 5)
    )
    assert sorted(first) == sorted(second)
    assert (
        0.995 * 128
        < np.mean(sequence_lengths(first))
        <= max(sequence_lengths(first))
        <= 128
    )


def test_sequences_contain_all_chunks_followed_by_padding(spark):
    rows = [(i, generate_text(i, 3 * i)) for i in range(12)]
    unpacked = []
    for sequence in pack_sequences(make_df(spark, rows), window=32, pad_id=7).collect():
        *chunks, padding = np.split(
            np.frombuffer(sequence.token_ids, "<u4"), np.cumsum(sequence.lengths)
        )
        assert padding.tolist() == [7] * (32 - sum(sequence.lengths))
        unpacked += zip(sequence.doc_ids, (chunk.tolist() for chunk in chunks))
    assert as_multiset(unpacked) == as_multiset(
        (doc_id, ids) for doc_id, _, ids, _ in expected_pieces(rows, 32)
    )
