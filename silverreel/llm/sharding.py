"""Partition a corpus into size-bounded shards using extendible hashing (Fagin et al., 1979).

A shard contains the documents whose hash starts with a given prefix. Starting from the empty prefix,
a bucket is split on the next bit only if it exceeds the size limit. As the corpus grows, shards within
the limit keep their documents, and a document's shard is determined by its hash and the directory.

A bucket ID is a leading 1 bit followed by the prefix: the root is 1, and the children of ``n`` are
``2n`` and ``2n + 1``. A document's *address* is its hash in the same encoding. Only built-in functions are used.

Document size is the UTF-8 byte length of the text, or 0 if it is null. The hash covers both ID and text,
so null IDs or duplicate texts alone do not cause skew. Rows with the same ID and text have the same hash
and cannot be split. If they exceed the limit, they are assigned to overflow *pages* of their bucket, each
of which is a separate shard. A single document above the limit gets its own shard.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from silverreel.llm.corpus import materialize_lookup, null_to_empty, text_hash
from silverreel.operators.conform import union_all
from silverreel.operators.ordered import with_window_columns
from silverreel.workspace import materialize, materialize_with_metrics, temporary_dir

MAX_SHARD_BYTES = 32 << 20

_HASH_BITS = 62
_BITS_PER_PASS = 6


def _hash_address() -> Column:
    fingerprint = xxhash64(col("doc_id").cast("long"), text_hash())
    return shiftrightunsigned(fingerprint, 64 - _HASH_BITS).bitwiseOR(1 << _HASH_BITS)


def _text_bytes() -> Column:
    return octet_length(null_to_empty("text")).cast("long")


def _bucket_sizes(addresses: DataFrame, min_depth: int, max_depth: int) -> DataFrame:
    """Compute non-empty bucket sizes from ``min_depth`` to ``max_depth``, rolling up from the deepest level."""
    aggregations = [
        F.sum("documents").alias("documents"),
        F.sum("bytes").alias("bytes"),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
    ]
    return (
        addresses.selectExpr(
            "1L AS documents", "bytes", "address AS lowest", "address AS highest"
        )
        .groupBy(shiftright("lowest", _HASH_BITS - max_depth).alias("deepest"))
        .agg(*aggregations)
        .withColumn("depth", explode(sequence(lit(min_depth), lit(max_depth))))
        .groupBy(
            expr(f"shiftright(deepest, {max_depth} - depth)").alias("bucket"), "depth"
        )
        .agg(*aggregations)
    )


def build_directory(docs: DataFrame, max_bytes: int = MAX_SHARD_BYTES) -> DataFrame:
    """Return each non-empty ``bucket`` with its ``depth`` in bits, ``documents``, ``bytes`` and ``page_documents``.

    ``page_documents`` is the number of documents per page if the bucket overflows, and null otherwise.
    Each pass evaluates several depths and reads only the addresses in buckets that are still oversized.
    """
    if max_bytes < 1:
        raise ValueError("a shard must hold at least one byte")
    with temporary_dir(docs.sparkSession, "directory") as temp_dir:
        addresses = docs.select(
            _hash_address().alias("address"), _text_bytes().alias("bytes")
        )
        pending, metrics = materialize_with_metrics(
            addresses, temp_dir, total=F.sum("bytes")
        )
        min_depth, max_depth, leaves = (
            0,
            math.ceil((metrics["total"] or 0) / max_bytes).bit_length() + 2,
            [],
        )
        while metrics["rows"] or not leaves:
            needs_split = expr(f"bytes > {max_bytes} AND lowest != highest")
            buckets = materialize(
                _bucket_sizes(pending, min_depth, max_depth).withColumn(
                    "splits", needs_split
                ),
                temp_dir,
            )
            parents = buckets.filter("splits").select(
                col("bucket").alias("parent"), lit(True).alias("reached")
            )
            leaves.append(
                buckets.join(parents, shiftright("bucket", 1) == col("parent"), "left")
                .filter(f"NOT splits AND (reached OR depth = {min_depth})")
                .select("bucket", "depth", "documents", "bytes")
            )
            oversized = materialize_lookup(
                buckets.filter(f"splits AND depth = {max_depth}").select("bucket"),
                temp_dir,
            )
            in_bucket = shiftright("address", _HASH_BITS - max_depth) == col("bucket")
            pending, metrics = materialize_with_metrics(
                pending.join(oversized, in_bucket, "semi"), temp_dir
            )
            min_depth, max_depth = max_depth + 1, min(
                max_depth + _BITS_PER_PASS, _HASH_BITS
            )
        has_overflow = expr(f"bytes > {max_bytes} AND documents > 1")
        docs_per_page = expr(f"greatest(1, {max_bytes} DIV (bytes DIV documents))")
        return materialize(
            union_all(leaves).withColumn(
                "page_documents", when(has_overflow, docs_per_page)
            )
        )


def _get_depth_ranges(directory: DataFrame) -> list[tuple[int, int]]:
    """Group the directory's depths into ranges of a few bits. Evenly filled buckets share a single range."""
    depth_ranges: list[tuple[int, int]] = []
    for depth in sorted(
        row.depth for row in directory.select("depth").distinct().collect()
    ):
        if depth_ranges and depth < depth_ranges[-1][0] + _BITS_PER_PASS:
            depth_ranges[-1] = (depth_ranges[-1][0], depth)
        else:
            depth_ranges.append((depth, depth))
    return depth_ranges or [(0, 0)]


def assign_shards(docs: DataFrame, directory: DataFrame) -> DataFrame:
    """Set the ``shard`` column to ``s<prefix bits>``, with a ``-<page>`` suffix for pages after the first.

    The directory is expanded to its maximum depth, with shallower buckets occupying multiple slots,
    so the shard lookup is a single equi-join. Much deeper buckets use a separate lookup table.
    ``shard`` is null if a document's hash matches no bucket in the directory.
    """
    rows = docs.drop("shard").select(
        struct("*").alias("row"), _hash_address().alias("address")
    )
    rows = rows.withColumn("entry", lit(None))
    for min_depth, max_depth in _get_depth_ranges(directory):
        suffix_bits = f"{max_depth} - depth"
        slots = directory.filter(col("depth").between(min_depth, max_depth)).selectExpr(
            f"explode(sequence(shiftleft(bucket, {suffix_bits}), shiftleft(bucket + 1, {suffix_bits}) - 1)) AS slot",
            "struct(bucket, page_documents) AS found",
        )
        rows = rows.join(
            materialize_lookup(slots),
            shiftright("address", _HASH_BITS - max_depth) == col("slot"),
            "left",
        )
        rows = rows.select("row", "address", coalesce("entry", "found").alias("entry"))

    paged_rows = rows.withColumn("page", lit(0))
    if not directory.filter("page_documents IS NOT NULL").isEmpty():
        overflow_rows = rows.filter("entry.page_documents IS NOT NULL")
        overflow_rows = overflow_rows.withColumn(
            "serial", monotonically_increasing_id()
        )
        numbered_rows = with_window_columns(
            overflow_rows, ["address"], ["serial"], before={"earlier": "1"}
        )
        paged_rows = paged_rows.filter("entry.page_documents IS NULL").union(
            numbered_rows.selectExpr(
                "row", "address", "entry", "earlier DIV entry.page_documents"
            )
        )
    shard_expr = (
        "concat('s', substr(bin(entry.bucket), 2), IF(page > 0, '-' || page, ''))"
    )
    return paged_rows.selectExpr("row.*", f"{shard_expr} AS shard")


def write_shards(
    docs: DataFrame, out_dir: str, max_bytes: int = MAX_SHARD_BYTES
) -> DataFrame:
    """Write one Parquet file per shard under ``out_dir/shards`` and the directory under ``out_dir/directory``.

    Neither path may already exist. All columns are preserved, except that an existing ``shard`` column
    is replaced. Rows are sorted by hash, which randomises their order for training. Returns the
    documents read back from the written shards.
    """
    directory = build_directory(docs, max_bytes)
    sharded_docs = assign_shards(docs, directory)
    sorted_docs = sharded_docs.repartition("shard").sortWithinPartitions(
        "shard", _hash_address()
    )
    sorted_docs.write.partitionBy("shard").parquet(
        f"{out_dir}/shards", compression="zstd"
    )
    directory.write.parquet(f"{out_dir}/directory")
    return docs.sparkSession.read.schema(sharded_docs.schema).parquet(
        f"{out_dir}/shards"
    )
