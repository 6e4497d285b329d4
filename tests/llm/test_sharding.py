"""Test extendible hashing against a reference implementation that splits buckets recursively."""

from collections import defaultdict

import pytest

from silverreel.llm.reports import shard_manifest
from silverreel.llm.sharding import assign_shards, build_directory, write_shards
from tests.llm.corpora import (
    edge_case_rows,
    make_df,
    generate_text,
    sample_rows,
    as_multiset,
)

HASH_BITS = "lpad(bin(xxhash64(doc_id, xxhash64(coalesce(text, '')))), 64, '0') AS bits"


def size(rows):
    return sum(len((row.text or "").encode()) for row in rows)


def reference_shards(rows, max_bytes, prefix=""):
    if size(rows) <= max_bytes or len(rows) == 1:
        return {row.doc_id: f"s{prefix}" for row in rows}
    child_shards = [
        reference_shards(
            [row for row in rows if row.bits[len(prefix)] == bit],
            max_bytes,
            prefix + bit,
        )
        for bit in "01"
    ]
    return child_shards[0] | child_shards[1]


def group_by_shard(rows):
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    return shards


@pytest.mark.parametrize("limit", [10**9, 20_000, 700])
def test_only_oversized_buckets_split(spark, limit):
    docs = make_df(
        spark, [(i, generate_text(i % 200, 1 + i % 100)) for i in range(600)]
    )
    rows = (
        assign_shards(docs, build_directory(docs, limit))
        .selectExpr("doc_id", "text", "shard", HASH_BITS)
        .collect()
    )
    assert len(rows) == 600
    assert {row.doc_id: row.shard for row in rows} == reference_shards(rows, limit)


def test_edge_case_rows_are_preserved_and_duplicates_use_overflow_pages(
    spark, tmp_path
):
    docs = make_df(
        spark, [*edge_case_rows(), *[(77, generate_text("repeated", 30))] * 100]
    )
    written_rows = write_shards(
        docs.selectExpr("*", "1 AS shard"), str(tmp_path), max_bytes=3000
    ).collect()
    assert as_multiset(row[:-1] for row in written_rows) == as_multiset(docs.collect())
    shards = group_by_shard(written_rows)
    assert all(size(rows) <= 3000 or len(rows) == 1 for rows in shards.values())
    assert any("-" in name for name in shards)
    assert all(
        len(list((tmp_path / "shards" / f"shard={name}").glob("*.parquet"))) == 1
        for name in shards
    )
    assert sum(
        row.documents
        for row in spark.read.parquet(str(tmp_path / "directory")).collect()
    ) == len(written_rows)


def test_empty_table(spark, tmp_path):
    assert write_shards(make_df(spark, []), str(tmp_path)).collect() == []


def test_manifest_lists_every_sample_document(spark, data_dir):
    expected = [
        (doc_id, len((text or "").encode()))
        for doc_id, text in sample_rows(data_dir, "documents", "doc_id", "text")
    ]
    assert as_multiset(
        shard_manifest(spark, f"{data_dir}/sf0.01").drop("shard").collect()
    ) == as_multiset(expected)
