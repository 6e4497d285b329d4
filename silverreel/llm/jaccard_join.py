"""Jaccard similarity self-join on word shingles, and near-duplicate removal.

1. Documents with identical shingle sets are collapsed into one *node* with a MinHash signature.
2. Nodes that match on an LSH band share a *bucket*. Large buckets are partitioned into *blocks* of bounded
   size, and each pair of blocks is a *tile*, the unit of work. A small bucket is a single tile.
3. Each tile prunes its pairs using only the signatures, and emits the remaining candidate nodes.
4. Shingles are joined to those candidates only. Each tile verifies its pairs with exact Jaccard
   similarity, and emits per-node link counts and its local connected components.

Pairs exist only within a task and are never materialized as rows, and bucket size is not capped. Before a
large bucket is tiled, each of its nodes is compared with one pivot node. Nodes very close to the pivot form
a *clique*: by the triangle inequality they are all mutually similar, so their links are counted without
enumerating pairs. The cost of a huge group of near duplicates is therefore linear rather than quadratic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    expr,
    isnull,
    monotonically_increasing_id,
    posexplode,
    struct,
    substring,
    xxhash64,
)

from silverreel.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    group_batches_by_key,
    lengths_to_offsets,
    chunk_by_weight,
    concat_ranges,
    rebatch_by_bytes,
)
from silverreel.llm.corpus import (
    broadcast_if_small,
    limit_arrow_batch_size,
    select_kept_documents,
    materialize_lookup,
    select_texts,
)
from silverreel.llm.minhash import SIGNATURE_DTYPE, MinHashLSH, jaccard
from silverreel.operators.graph import connected_components
from silverreel.operators.skew import (
    join_key_totals,
    find_hot_keys,
    materialize_sizes,
    salted_join,
)
from silverreel.session import get_shuffle_partitions
from silverreel.workspace import materialize, materialize_with_metrics, temporary_dir

NODES_PER_BLOCK = 256

# A long text takes up several node slots in a block, which bounds the number of shingles per tile.
_SHINGLES_PER_PLACE = 4096
_MAX_BATCH_BYTES = 2 << 20
_PAIRS_PER_BATCH = 1 << 16

_BUCKET_KEYS = ["band", "key"]


def _document_key() -> Column:
    """Return a key that identifies a document and sorts the preferred duplicate first."""
    return struct(isnull("doc_id").alias("nameless"), "doc_id", "text_hash")


def _compute_sketches(texts: DataFrame, similarity: MinHashLSH) -> DataFrame:
    """Compute each document's 128-bit shingle ``digest``, shingle count (``size``) and MinHash ``signature``."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text", _MAX_BATCH_BYTES):
            shingle_sets = similarity.shingle_sets(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text_hash": batch["text_hash"],
                    "digest": [
                        xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "size": [len(shingles) for shingles in shingle_sets],
                    "signature": to_binary_array(
                        similarity.signatures(shingle_sets),
                        similarity.values * np.arange(len(shingle_sets) + 1),
                    ),
                }
            )

    return texts.mapInArrow(
        sketch_batches,
        "doc_id long, text_hash long, digest binary, size long, signature binary",
    )


def _decode_shingle_sets(shingles: pa.Array) -> list[np.ndarray]:
    data, offsets = to_byte_buffer(shingles)
    return np.split(data.view(np.uint64), offsets[1:-1] // 8)


def _iter_candidate_pairs(
    members: pa.RecordBatch,
    tile_sizes: np.ndarray,
    splits: np.ndarray,
    similarity: MinHashLSH,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of row index pairs that pass pruning, given the concatenated ``members`` of the tiles.

    The first ``split`` members of a tile are paired with the rest. If ``split`` is 0, all members are paired.
    """
    signatures = (
        to_byte_buffer(members["signature"])[0]
        .view(SIGNATURE_DTYPE)
        .reshape(-1, similarity.values)
    )
    bands = members["band"].to_numpy()
    cliques = members["clique"].fill_null(-1).to_numpy()
    position = concat_ranges(np.zeros_like(tile_sizes), tile_sizes)
    split = np.repeat(splits, tile_sizes)
    size = np.repeat(tile_sizes, tile_sizes)
    first_right = np.select([split == 0, position < split], [position + 1, split], size)
    right_starts = (
        np.repeat(lengths_to_offsets(tile_sizes)[:-1], tile_sizes) + first_right
    )
    pair_counts = size - first_right
    for chunk in chunk_by_weight(pair_counts, _PAIRS_PER_BATCH):
        left = np.repeat(np.arange(chunk.start, chunk.stop), pair_counts[chunk])
        right = concat_ranges(right_starts[chunk], pair_counts[chunk])
        needs_check = (cliques[left] != cliques[right]) | (cliques[left] < 0)
        row_span = slice(chunk.start, right.max(initial=chunk.start) + 1)
        left, right = similarity.prune(
            signatures[row_span],
            bands[row_span],
            left[needs_check] - chunk.start,
            right[needs_check] - chunk.start,
        )
        yield left + chunk.start, right + chunk.start


def _select_candidate_nodes(tiles: DataFrame, similarity: MinHashLSH) -> DataFrame:
    """Select each tile's nodes that appear in a candidate pair. ``lower`` marks those before the split."""

    def prune_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tile_sizes = batch["members"].value_lengths().to_numpy()
            splits = batch["split"].to_numpy()
            tile_indices = np.repeat(np.arange(len(batch)), tile_sizes)
            members = (
                pa.RecordBatch.from_struct_array(batch["members"].flatten())
                .append_column("tile", batch["tile"].take(tile_indices))
                .append_column("band", batch["band"].take(tile_indices))
                .append_column(
                    "lower",
                    pa.array(
                        concat_ranges(np.zeros_like(tile_sizes), tile_sizes)
                        < splits[tile_indices]
                    ),
                )
            )
            is_candidate = np.zeros(len(members), bool)
            for left, right in _iter_candidate_pairs(
                members, tile_sizes, splits, similarity
            ):
                is_candidate[left] = is_candidate[right] = True
            yield members.filter(is_candidate)

    return tiles.mapInArrow(
        prune_tiles,
        "node long, clique long, signature binary, tile string, band int, lower boolean",
    )


def _find_component_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each of ``size`` nodes with the smallest index in its connected component."""
    roots = np.arange(size)
    while (roots[left] != roots[right]).any():
        min_roots = np.minimum(roots[left], roots[right])
        np.minimum.at(roots, np.maximum(roots[left], roots[right]), min_roots)
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _compute_tile_edges(tile: pa.RecordBatch, similarity: MinHashLSH) -> pa.RecordBatch:
    node_ids = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    pairs = _iter_candidate_pairs(
        tile, np.array([len(tile)]), np.array([tile["lower"].true_count]), similarity
    )
    left, right = map(np.concatenate, zip(*pairs))
    is_similar = (
        jaccard(_decode_shingle_sets(tile["shingles"]), left, right)
        >= similarity.threshold
    )
    left, right = left[is_similar], right[is_similar]
    link_counts = np.bincount(left, copies[right], len(tile)) + np.bincount(
        right, copies[left], len(tile)
    )
    columns = {
        "node": node_ids,
        "leader": node_ids[_find_component_roots(len(tile), left, right)],
        "links": link_counts.astype(np.int64),
    }
    return pa.record_batch(columns).filter(link_counts > 0)


def _compute_edges(members: DataFrame, similarity: MinHashLSH) -> DataFrame:
    """Return each linked ``node`` per tile, with its tile-local component root (``leader``) and ``links`` count."""

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile_batches in group_batches_by_key(batches, "tile"):
            yield _compute_tile_edges(pa.concat_batches(list(tile_batches)), similarity)

    return (
        members.repartition(get_shuffle_partitions(members.sparkSession), "tile")
        .sortWithinPartitions("tile", desc("lower"), "node")
        .mapInArrow(verify_tiles, "node long, leader long, links long")
    )


@dataclass(frozen=True)
class _SimilaritySearch:
    """Similarity search over the ``nodes`` of ``texts``. Intermediate results are stored in the ``within`` directory."""

    texts: DataFrame
    nodes: DataFrame
    similarity: MinHashLSH
    block_nodes: int
    within: str

    def shingles(self, node_ids: DataFrame) -> DataFrame:
        """Return each requested ``node`` with its ``copies`` and ``shingles`` recomputed from its representative text."""
        similarity = self.similarity

        def compute_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_bytes(batches, "text", _MAX_BATCH_BYTES):
                shingle_sets = [
                    shingles.tobytes()
                    for shingles in similarity.shingle_sets(batch["text"])
                ]
                yield pa.record_batch(
                    {
                        "node": batch["node"],
                        "copies": batch["copies"],
                        "shingles": shingle_sets,
                    }
                )

        requested_nodes = self.nodes.select("node", "copies", "first").join(
            node_ids.select("node"), "node", "semi"
        )
        texts = self.texts.join(
            materialize_lookup(requested_nodes, self.within),
            _document_key() == col("first"),
        )
        texts = texts.select("node", "copies", "text")
        return texts.dropDuplicates(["node"]).mapInArrow(
            compute_shingles, "node long, copies long, shingles binary"
        )

    def buckets(self) -> tuple[DataFrame, DataFrame]:
        """Return the members of all LSH buckets with more than one node, and the hot bucket keys.

        Each member row holds the ``node``, its slot count (``places``) and the bucket's total slots (``load``).
        """
        band_bytes = self.similarity.rows * SIGNATURE_DTYPE.itemsize
        band_hashes = [
            xxhash64(substring("signature", 1 + band * band_bytes, band_bytes))
            for band in range(self.similarity.bands)
        ]
        slot_count = expr(
            f"int(least(ceil(size / {_SHINGLES_PER_PLACE}), {self.block_nodes})) AS places"
        )
        entries = self.nodes.select(
            "node", slot_count, posexplode(array(*band_hashes)).alias(*_BUCKET_KEYS)
        )
        bucket_sizes = entries.groupBy(*_BUCKET_KEYS).agg(
            count("*").alias("nodes"), F.sum("places").alias("load")
        )
        shared_buckets = materialize(
            bucket_sizes.filter("nodes > 1").drop("nodes"), self.within
        )
        hot_keys = materialize(
            find_hot_keys(shared_buckets, _BUCKET_KEYS, "load"), self.within
        )
        return salted_join(entries, shared_buckets, _BUCKET_KEYS, hot_keys), hot_keys

    def cliques(
        self, large_bucket_members: DataFrame, hot_keys: DataFrame
    ) -> DataFrame:
        """Return the nodes of large buckets that are close to a pivot node, with the pivot's id as ``clique``.

        The pivot is the node that appears in the most large buckets. A node's distance to it must be less
        than half the distance allowed by the threshold, so any two nodes in a clique are similar.
        """
        clique_threshold = (1 + self.similarity.threshold) / 2

        def filter_near_pivot(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                shingle_sets = [
                    *_decode_shingle_sets(batch["shingles"]),
                    *_decode_shingle_sets(batch["central"]),
                ]
                indices = np.arange(len(batch))
                is_close = (
                    jaccard(shingle_sets, indices, indices + len(batch))
                    > clique_threshold
                )
                yield batch.select(["node", "copies", "clique"]).filter(is_close)

        degrees = materialize_lookup(
            large_bucket_members.groupBy("node").count(), self.within
        )
        pivots = (
            large_bucket_members.join(degrees, "node")
            .groupBy(*_BUCKET_KEYS)
            .agg(F.max(struct("count", "node")).alias("centre"))
        )
        candidate_pivots = salted_join(
            large_bucket_members, pivots, _BUCKET_KEYS, hot_keys
        )
        assignments = candidate_pivots.groupBy("node").agg(
            expr("max(centre).node AS clique")
        )
        assignments = materialize(
            assignments.join(self.shingles(degrees), "node"), self.within
        )
        clique_sizes = materialize_lookup(
            assignments.groupBy("clique").count(), self.within
        )
        pivot_shingles = assignments.selectExpr(
            "node AS clique", "shingles AS central"
        ).join(clique_sizes, "clique")
        node_pivot_pairs = join_key_totals(
            assignments, pivot_shingles, ["clique"], "count"
        )
        return node_pivot_pairs.mapInArrow(
            filter_near_pivot, "node long, copies long, clique long"
        )

    def blocks(self, members: DataFrame, nodes: DataFrame) -> DataFrame:
        """Hash-partition each bucket's ``members`` into blocks.

        The first ``mixed`` blocks hold the nodes outside the bucket's largest clique (``core``).
        """
        block_id_sql = "IF(clique = core, mixed + pmod(xxhash64(node), blocks - mixed), pmod(xxhash64(node), mixed))"
        return materialize(
            members.withColumn(
                "mixed", expr(f"ceil((load - core_load) / {self.block_nodes})")
            )
            .withColumn("blocks", expr(f"mixed + ceil(core_load / {self.block_nodes})"))
            .filter("mixed > 0")
            .join(nodes, "node")
            .groupBy(
                *_BUCKET_KEYS, "mixed", "blocks", expr(block_id_sql).alias("block")
            )
            .agg(collect_list(struct("node", "clique", "signature")).alias("members")),
            self.within,
        )

    def links(self) -> DataFrame:
        """Return edges from a ``node`` to a ``leader`` in its component, each with a partial ``links`` count."""
        members, hot_keys = self.buckets()
        members, metrics = materialize_with_metrics(
            members, self.within, load=F.max("load")
        )
        nodes = self.nodes.select("node", "signature")
        clique_links = None
        if (metrics["load"] or 0) > self.block_nodes:
            large_bucket_members = members.filter(col("load") > self.block_nodes)
            cliques, metrics = materialize_with_metrics(
                self.cliques(large_bucket_members, hot_keys), self.within
            )
            clique_sizes = cliques.groupBy("clique").agg(
                count("*").alias("nodes"), F.sum("copies").alias("total")
            )
            clique_links = join_key_totals(
                cliques, clique_sizes, ["clique"], "nodes"
            ).selectExpr("node", "clique", "total - copies")
            # Attach clique ids in small buckets too, otherwise pairs within a clique would be double-counted.
            cliques = broadcast_if_small(cliques.drop("copies"), metrics["rows"])
            nodes = nodes.join(cliques, "node", "left")
            members = _with_largest_clique(members, cliques, hot_keys)
        else:
            nodes = nodes.selectExpr("*", "bigint(NULL) AS clique")
            members = members.selectExpr("*", "NULL AS core", "0 AS core_load")
        tiles = _tiles(self.blocks(members, nodes))
        candidates, metrics = materialize_with_metrics(
            _select_candidate_nodes(tiles, self.similarity), self.within
        )
        shingles = self.shingles(
            broadcast_if_small(candidates.select("node"), metrics["rows"])
        )
        links = _compute_edges(
            candidates.join(shingles.hint("merge"), "node"), self.similarity
        )
        return materialize(
            links if clique_links is None else links.union(clique_links), self.within
        )


def _with_largest_clique(
    members: DataFrame, cliques: DataFrame, hot_keys: DataFrame
) -> DataFrame:
    """Add each bucket's largest clique as ``core``, and that clique's slot count in the bucket as ``core_load``."""
    largest_cliques = (
        members.join(cliques, "node")
        .groupBy(*_BUCKET_KEYS, "clique")
        .agg(F.sum("places").alias("places"))
        .groupBy(*_BUCKET_KEYS)
        .agg(
            expr("max(struct(places, clique)).clique AS core"),
            F.max("places").alias("core_load"),
        )
    )
    return salted_join(members, largest_cliques, _BUCKET_KEYS, hot_keys, "left").fillna(
        {"core_load": 0}
    )


def _tiles(blocks: DataFrame) -> DataFrame:
    """Pair each mixed block with itself and every later block. Pairs of core blocks need no comparison."""
    mixed_blocks = blocks.filter("block < mixed")
    diagonal_tiles = mixed_blocks.selectExpr(
        *_BUCKET_KEYS, "block", "block AS other", "members", "0 AS split"
    )
    left_blocks = mixed_blocks.filter("block < blocks - 1").withColumn(
        "other", expr("explode(sequence(block + 1, blocks - 1))")
    )
    right_blocks = blocks.filter("block > 0").selectExpr(
        *_BUCKET_KEYS,
        "block AS other",
        "members AS others",
        "explode(sequence(0L, least(block, mixed) - 1)) AS block",
    )
    off_diagonal_tiles = left_blocks.join(
        right_blocks.hint("merge"), [*_BUCKET_KEYS, "block", "other"]
    ).selectExpr(
        *_BUCKET_KEYS, "block", "other", "concat(members, others)", "size(members)"
    )
    tile_id = concat_ws("/", *_BUCKET_KEYS, "block", "other")
    return diagonal_tiles.union(off_diagonal_tiles).select(
        tile_id.alias("tile"), "band", "members", "split"
    )


def _build_duplicate_clusters(
    nodes: DataFrame, links: DataFrame, within: str
) -> DataFrame:
    """Return each ``digest`` with its cluster's ``keeper`` and ``class_size``, and its per-document ``n_links``."""
    edges = (
        links.filter("node != leader")
        .select(array("node", "leader").alias("nodes"))
        .distinct()
    )
    linked_nodes = materialize(
        connected_components(edges.withColumn("group", monotonically_increasing_id()))
        .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node")
        .join(nodes.select("node", "copies", "first"), "node"),
        within,
    )
    clusters = linked_nodes.groupBy("component").agg(
        count("*").alias("nodes"),
        F.sum("copies").alias("class_size"),
        F.min("first").alias("keeper"),
    )
    linked_nodes = join_key_totals(
        linked_nodes, clusters, ["component"], "nodes"
    ).select("node", "links", "class_size", "keeper")
    return nodes.join(linked_nodes, "node", "left").selectExpr(
        "digest",
        "coalesce(keeper, first) AS keeper",
        "copies - 1 + coalesce(links, 0) AS n_links",
        "coalesce(class_size, copies) AS class_size",
    )


def similar_documents(
    docs: DataFrame,
    similarity: MinHashLSH = MinHashLSH(),
    block_nodes: int = NODES_PER_BLOCK,
) -> DataFrame:
    """Assign each document to a near-duplicate cluster.

    Returns one row per document: ``doc_id``, ``class_id``, ``n_links``, ``class_size``, ``kept`` and ``text_hash``.
    ``n_links`` counts the other documents similar to it, including exact duplicates. Each connected component
    of the similarity graph is a cluster, with its smallest ``doc_id`` as ``class_id``. That document is ``kept``.

    Words are not normalized. A text shorter than one shingle matches only texts with the same words, so
    null, empty and blank texts form one cluster. ``class_id`` is null only if all ids in the cluster are
    null, and ties on id are broken by ``text_hash``. Duplicate rows count as ordinary duplicates and all
    get the same output. Other columns are ignored.
    """
    texts = limit_arrow_batch_size(select_texts(docs))
    with temporary_dir(docs.sparkSession, "similar-documents") as temp_dir:
        sketches = materialize(_compute_sketches(texts, similarity), temp_dir)
        distinct_sketches = sketches.groupBy("digest", "size", "signature").agg(
            count("*").alias("copies"), F.min(_document_key()).alias("first")
        )
        indexed_sketches = distinct_sketches.withColumn(
            "node", monotonically_increasing_id()
        )
        nodes, hot_keys = materialize_sizes(
            indexed_sketches, ["digest"], "copies", within=temp_dir
        )
        clusters = _build_duplicate_clusters(
            nodes,
            _SimilaritySearch(texts, nodes, similarity, block_nodes, temp_dir).links(),
            temp_dir,
        )
        return materialize(
            salted_join(
                sketches.select("doc_id", "text_hash", "digest"),
                clusters,
                ["digest"],
                hot_keys,
            )
            .withColumn("kept", _document_key() == col("keeper"))
            .selectExpr(
                "doc_id",
                "keeper.doc_id AS class_id",
                "n_links",
                "class_size",
                "kept",
                "text_hash",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: MinHashLSH = MinHashLSH()
) -> DataFrame:
    """Return one row of ``docs`` per cluster found by :func:`similar_documents`, with all its columns."""
    return select_kept_documents(docs, similar_documents(docs, similarity))
