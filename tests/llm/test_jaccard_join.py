"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from silverreel.llm import jaccard_join
from silverreel.llm.jaccard_join import drop_near_duplicates, similar_documents
from silverreel.llm.minhash import MinHashLSH, intersection_sizes
from silverreel.llm.reports import near_duplicates
from tests.llm.corpora import (
    edge_case_rows,
    make_df,
    generate_text,
    sample_rows,
    as_multiset,
    split_words,
)


def reference_jaccard_join(rows):
    def build_shingles(words):
        return {
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        }

    shingle_sets = [
        set(map(hash, build_shingles(split_words(text)))) for _, text in rows
    ]
    degrees = [0] * len(rows)
    components = [{i} for i in range(len(rows))]
    for a, b in itertools.combinations(range(len(rows)), 2):
        min_size, max_size = sorted((len(shingle_sets[a]), len(shingle_sets[b])))
        if 5 * min_size >= 4 * max_size and 9 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= 4 * (min_size + max_size):
            degrees[a], degrees[b], merged = (
                degrees[a] + 1,
                degrees[b] + 1,
                components[a] | components[b],
            )
            for member in merged:
                components[member] = merged
    for (doc_id, _), degree, members in zip(rows, degrees, components):
        ids = [rows[member][0] for member in members if rows[member][0] is not None]
        yield doc_id, min(ids, default=None), degree, len(members)


def assert_matches_reference(spark, rows, **options):
    result = similar_documents(make_df(spark, rows), **options).collect()
    assert as_multiset(row[:4] for row in result) == as_multiset(
        reference_jaccard_join(rows)
    )
    return {row.doc_id: row for row in result}


def apply_random_edits(text, seed, num_edits):
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def numbered_words(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    boundary_rows = [
        (1, numbered_words(0, 104)),
        (2, numbered_words(0, 84)),
        (3, numbered_words(200, 304)),
        (4, numbered_words(200, 283)),
    ]
    chain_rows = [
        (30 - step, numbered_words(1000 + 8 * step, 1104 + 8 * step))
        for step in range(12)
    ]
    result = assert_matches_reference(spark, boundary_rows + chain_rows)
    assert [result[doc_id].n_links for doc_id in (1, 2, 3, 4, 30, 25)] == [
        1,
        1,
        0,
        0,
        1,
        2,
    ]
    assert [doc_id for doc_id in sorted(result) if result[doc_id].kept] == [1, 3, 4, 19]


@pytest.mark.parametrize("block_nodes", [16, 512])
def test_each_edge_in_large_cluster_is_counted_once(spark, block_nodes):
    base_text = generate_text("base", 200)
    boilerplate = generate_text("notice", 60)
    near_duplicate_rows = [
        (i, apply_random_edits(base_text, i, i % 5)) for i in range(150)
    ]
    boilerplate_rows = [
        (200 + i, f"{boilerplate} {generate_text(i, 5 + i % 30)}") for i in range(100)
    ]
    assert_matches_reference(
        spark, near_duplicate_rows + boilerplate_rows, block_nodes=block_nodes
    )


def test_large_near_duplicate_cluster_skips_pairwise_comparison(spark, monkeypatch):
    tile_counts = []
    original_tiles = jaccard_join._tiles
    monkeypatch.setattr(
        jaccard_join,
        "_tiles",
        lambda blocks: tile_counts.append(original_tiles(blocks).count())
        or original_tiles(blocks),
    )
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", f"'{generate_text(1, 100)} serial' || id AS text"
    )
    result = (
        similar_documents(docs).groupBy("class_id", "n_links", "class_size").count()
    )
    assert as_multiset(result.collect()) == [(0, 19_999, 20_000, 20_000)]
    assert tile_counts == [0]


def test_edge_cases_and_empty_table(spark):
    assert_matches_reference(
        spark,
        [
            *edge_case_rows(),
            (9, generate_text("long", 59_000)),
            (10, generate_text("nameless", 118)),
        ],
    )
    assert_matches_reference(spark, [])


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(1)
    other_text = generate_text(2)
    docs = make_df(
        spark,
        [
            (7, text),
            (3, apply_random_edits(text, 1, 1)),
            (3, apply_random_edits(text, 1, 1)),
            (None, other_text),
            (8, None),
            (9, " "),
        ],
    )
    result = drop_near_duplicates(docs)
    assert result.columns == docs.columns
    assert as_multiset(row[:2] for row in result.collect()) == as_multiset(
        [(3, apply_random_edits(text, 1, 1)), (None, other_text), (8, None)]
    )


def test_min_matches_is_where_posterior_crosses_tolerance():
    lsh = MinHashLSH()
    grid = np.linspace(0, 1, 200_001)
    for num_compared, min_matches in lsh.least_agreement.items():
        densities = [
            grid**matches * (1 - grid) ** (num_compared - matches)
            for matches in (min_matches - 1, min_matches)
        ]
        below, above = (
            density[grid >= lsh.threshold].sum() / density.sum()
            for density in densities
        )
        assert below < lsh.tolerance <= above


@pytest.mark.parametrize("shared, surviving", [(80, 2000), (40, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(shared, surviving):
    lsh = MinHashLSH()
    texts = [
        numbered_words(200 * pair, 200 * pair + 4 + size)
        for pair in range(2000)
        for size in (100, shared)
    ]
    signatures = lsh.signatures(lsh.shingle_sets(pa.array(texts)))
    left = np.arange(0, 4000, 2)
    band_arrays = (np.full(4000, band) for band in range(lsh.bands))
    candidates_per_band = (
        lsh.prune(signatures, bands, left, left + 1)[0] for bands in band_arrays
    )
    assert sum(map(len, candidates_per_band)) == surviving


def test_matrix_product_matches_pairwise_intersection_sizes():
    rng = np.random.default_rng(0)
    shingle_sets = [
        np.unique(rng.integers(0, 150_000, 20_000, np.uint64)) for _ in range(40)
    ]
    left, right = np.triu_indices(len(shingle_sets), 1)
    expected = [
        len(np.intersect1d(shingle_sets[a], shingle_sets[b], assume_unique=True))
        for a, b in zip(left, right)
    ]
    assert intersection_sizes(shingle_sets, left, right).tolist() == expected


def test_rejects_band_config_with_low_recall():
    with pytest.raises(ValueError, match="miss many pairs"):
        MinHashLSH(threshold=0.5)


def test_report_matches_reference_on_sample_data(spark, data_dir):
    expected = reference_jaccard_join(
        sample_rows(data_dir, "documents", "doc_id", "text")
    )
    assert as_multiset(
        row[:4] for row in near_duplicates(spark, f"{data_dir}/sf0.01").collect()
    ) == as_multiset(expected)
