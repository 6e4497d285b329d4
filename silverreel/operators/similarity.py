"""Exact Jaccard similarity between sets, without comparing all sets that share a token.

Every set is sorted by ascending token frequency. Two similar sets then have their first shared tokens
near the front (prefix filtering: Xiao et al., WWW 2008; Wang et al., SIGMOD 2012), and any preceding
tokens only contribute to the set size. The search uses this in two ways:

1. A set is represented by a few *suffixes*, each starting where token frequency rises by an order of
   magnitude. Sets with the same size and suffix form a *family* and are compared once. This collapses
   any number of near-duplicates that differ only in their rarer tokens.
2. Families are joined on *signatures*, short token subsequences (*runs*) from the front of the suffix.
   A rare token is a signature by itself. A frequent one is extended with further tokens until the run
   is rare, so even a token found in half of all sets generates very few candidate pairs.

Two sets can match through several suffixes. Comparing suffixes never overestimates their overlap, and
it is exact for the suffixes that contain their first shared token.

Enumerating all pairs is also avoided when many distinct sets are mutually similar, as when each contains
most of the same frequent tokens. Nearest-neighbor search then starts at a high threshold and stops
querying each set once it has enough matches, and clustering skips pairs already in the same cluster.

All functions take ``sets`` with a unique ``id`` and an array of distinct integer ``tokens``. Sets
smaller than ``min_size`` are ignored. ``rare`` tunes performance and has no effect on the result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_intersect, coalesce, col, desc, expr, lead

from silverreel.operators.conform import union_all
from silverreel.operators.graph import connected_components
from silverreel.operators.ranking import top_k_per_group
from silverreel.operators.skew import (
    join_key_totals,
    find_hot_keys,
    materialize_sizes,
    salted_join,
)
from silverreel.workspace import materialize, materialize_with_metrics

RARE_SIGNATURE_THRESHOLD = 32

# Pairs are banded by the smaller set's size. Each band uses the longest signatures that _MAX_RUNS allows.
_SIZE_BANDS = ((1, 16), (17, 32), (33, 128), (129, 2**31 - 1))
_MAX_RUNS = 8500
_MAX_RUN_LENGTH = 16

# Above this many candidate pairs per set, a multi-pass search is cheaper.
_CROWDED_MEETINGS = 256
_DESCENDING_THRESHOLDS = (Fraction(7, 8), Fraction(3, 4), Fraction(5, 8))


@dataclass(frozen=True)
class _Families:
    """The ``members`` of each family, the ``hot`` family keys, and each family's ``first`` members with ``signatures``."""

    set_count: int
    members: DataFrame
    hot: DataFrame | None
    first: DataFrame
    signatures: DataFrame

    @property
    def asking(self) -> DataFrame:
        """The query-side signatures: those of each family's first member, which represents the family."""
        return self.signatures.filter("place = 1").drop("kind")


def _ceil_fraction_sql(share: Fraction, size: str) -> str:
    """Return SQL for ``ceil(share * size)``, using integer arithmetic to avoid floating-point error."""
    return f"int((({size}) * {share.numerator}L + {share.denominator - 1}) div {share.denominator})"


def _min_overlap_sql(threshold: Fraction, other_size: str) -> str:
    """Return SQL for the minimum overlap required between sets of ``size`` and ``other_size`` tokens."""
    return _ceil_fraction_sql(threshold / (1 + threshold), f"size + {other_size}")


def _build_suffixes(sets: DataFrame, threshold: Fraction, min_size: int) -> DataFrame:
    """Return one row per set and suffix, with its ``family``, ``tokens``, token ``counts`` and ``skipped`` prefix.

    ``heads`` is the number of leading tokens in a suffix that the next suffix skips.
    """
    set_tokens = sets.selectExpr(
        "id", "size(tokens) AS size", "explode(tokens) AS token"
    )
    shared_token_counts = set_tokens.groupBy("token").count().filter("count > 1")
    return (
        join_key_totals(set_tokens, shared_token_counts, ["token"], "count")
        .groupBy("id", "size")
        .agg(
            expr(
                "sort_array(collect_list(struct(count, token, int(log10(count)) AS magnitude))) AS ranked"
            )
        )
        .selectExpr("*", "explode(array_distinct(ranked.magnitude)) AS magnitude")
        .withColumn("start", expr("int(array_position(ranked.magnitude, magnitude))"))
        .selectExpr(
            "id",
            "size",
            f"greatest({min_size}, {_ceil_fraction_sql(threshold, 'size')}) AS smallest_partner",
            "slice(ranked.token, 1, start - 1) AS skipped",
            "slice(ranked.token, start, size) AS tokens",
            "slice(ranked.count, start, size) AS counts",
            "size(ranked) - size(array_remove(ranked.magnitude, magnitude)) AS heads",
        )
        .filter(f"size(tokens) >= {_min_overlap_sql(threshold, 'smallest_partner')}")
        .withColumn("family", expr("unhex(md5(string(struct(size, tokens))))"))
    )


def _max_signature_length(low: int, high: int, threshold: Fraction) -> int:
    """Return the maximum signature length for pairs whose smaller set has ``low`` to ``high`` tokens."""
    min_overlap = math.ceil(2 * low * threshold / (1 + threshold))
    max_unshared = math.floor(high / threshold) - high
    lengths = range(1, min(min_overlap, _MAX_RUN_LENGTH) + 1)
    return max(
        (
            length
            for length in lengths
            if math.comb(max_unshared + length, length) <= _MAX_RUNS
        ),
        default=1,
    )


def _build_signatures(
    suffixes: DataFrame, threshold: Fraction, min_size: int, set_count: int, rare: int
) -> DataFrame:
    """Return one row per suffix and run that could be the first tokens it shares with a similar set.

    ``reach`` is an upper bound on the overlap with such a set. Rows with the same ``kind`` have the same
    run, remaining tokens and set size. Whether a run is extended depends only on the run and the size
    band, so both sets of a pair produce the same signature.
    """
    max_lengths = {
        (low, high): _max_signature_length(max(low, min_size), high, threshold)
        for low, high in _SIZE_BANDS
    }
    bands_sql = ", ".join(
        f"struct({low}, {high}, {length})"
        for (low, high), length in max_lengths.items()
    )
    member_cols = ("id", "family", "place", "alone", "size")
    passthrough_cols = (*member_cols, "low", "longest", "tokens", "counts", "needed")
    runs = (
        suffixes.selectExpr("*", f"inline(array({bands_sql})) AS (low, high, longest)")
        .withColumn(
            "needed",
            expr(_min_overlap_sql(threshold, "greatest(low, smallest_partner)")),
        )
        .filter("low <= size AND smallest_partner <= high AND needed <= size(tokens)")
        .selectExpr(
            *passthrough_cols,
            "explode(sequence(1, least(heads, size(tokens) - needed + 1))) AS used",
        )
        .selectExpr(
            "*",
            "array(tokens[used - 1]) AS run",
            "double(counts[used - 1]) AS expected",
        )
    )
    for length in range(2, max(max_lengths.values()) + 1):
        should_extend_sql = f"{length} <= longest AND expected > {rare}"
        next_positions_sql = f"IF({should_extend_sql}, sequence(used + 1, size(tokens) - needed + {length}), NULL)"
        runs = runs.selectExpr(
            "*", f"explode_outer({next_positions_sql}) AS next"
        ).selectExpr(
            *passthrough_cols,
            "IF(next IS NULL, run, array_append(run, tokens[next - 1])) AS run",
            "coalesce(next, used) AS used",
            f"coalesce(expected * counts[next - 1] / {set_count}, expected) AS expected",
        )
    return runs.selectExpr(
        *member_cols,
        "xxhash64(low, run) AS signature",
        "size(run) + size(tokens) - used AS reach",
        "unhex(md5(string(struct(low, run, slice(tokens, used + 1, size), size)))) AS kind",
    )


def _build_families(
    sets: DataFrame,
    threshold: Fraction,
    min_size: int,
    rare: int,
    first_members: int = 1,
) -> _Families:
    if not 0 < threshold <= 1 or min_size < 1:
        raise ValueError(
            "the threshold must lie in (0, 1] and min_size must be positive"
        )
    sets, metrics = materialize_with_metrics(sets.filter(F.size("tokens") >= min_size))
    suffixes = materialize(_build_suffixes(sets, threshold, min_size))
    _, hot_keys = materialize_sizes(
        suffixes.groupBy("family").count().filter("count > 1"),
        ["family"],
        "count",
        fan_out=True,
    )
    representatives = materialize(
        top_k_per_group(
            suffixes.drop("skipped"), ["family"], ["id"], max(first_members, 2)
        )
        .withColumn(
            "alone",
            lead("id").over(Window.partitionBy("family").orderBy("id")).isNull(),
        )
        .filter(col("place") <= first_members)
    )
    signatures = _build_signatures(
        representatives, threshold, min_size, max(metrics["rows"], 1), rare
    )
    return _Families(
        metrics["rows"],
        suffixes.select("id", "family", "skipped"),
        hot_keys,
        representatives,
        signatures,
    )


def _prefix_other_columns(df: DataFrame, *excluded_cols: str) -> DataFrame:
    return df.toDF(
        *(name if name in excluded_cols else f"other_{name}" for name in df.columns)
    )


def _has_high_fan_out(families: _Families, offered: DataFrame) -> bool:
    """Check whether joining to the ``offered`` signatures would yield many pairs per set, without running the join."""
    both_sides = families.asking.selectExpr("signature", "1D AS asks").union(
        offered.selectExpr("signature", "0D")
    )
    pair_counts = both_sides.groupBy("signature").agg(
        expr("(sum(asks) - 1) * sum(1 - asks) AS meetings")
    )
    return (
        pair_counts.agg(F.sum("meetings")).first()[0] or 0
    ) > _CROWDED_MEETINGS * families.set_count


def _matches(
    families: _Families,
    asking: DataFrame,
    offered: DataFrame,
    threshold: Fraction,
    wanted: str = "true",
    on: Sequence[str] = ("signature",),
) -> DataFrame:
    """Match each query (``id``, ``family``) in ``asking`` to similar ``offered`` suffixes (``other_id``, ``other_family``).

    A self-match represents the pairs within a family, and is dropped for single-member families (``alone``).
    """
    # Correlated tokens can make a signature more frequent than their individual frequencies suggest.
    hot_keys = find_hot_keys(asking.groupBy(*on).count(), on, "count")
    min_overlap = _min_overlap_sql(threshold, "other_size")
    suffixes = families.first.filter("place = 1").select("family", "size", "tokens")
    return (
        salted_join(
            asking,
            _prefix_other_columns(offered, "signature"),
            on,
            hot_keys,
            always_shuffle=True,
        )
        .filter(
            f"({wanted}) AND (id != other_id OR NOT alone) AND least(reach, other_reach) >= {min_overlap}"
        )
        .select("id", "family", "other_id", "other_family")
        .distinct()
        .join(_prefix_other_columns(suffixes), "other_family")
        .join(suffixes, "family")
        .withColumn("shared", F.size(array_intersect("tokens", "other_tokens")))
        .filter(f"shared >= {min_overlap}")
        .withColumn("similarity", expr("shared / (size + other_size - shared)"))
        .select("id", "family", "other_id", "other_family", "shared", "similarity")
    )


def find_similar_pairs(
    sets: DataFrame,
    threshold: Fraction,
    min_size: int = 1,
    rare: int = RARE_SIGNATURE_THRESHOLD,
) -> DataFrame:
    """Return all pairs ``id`` < ``other_id`` at or above the threshold, with ``shared`` and ``similarity``."""
    families = _build_families(sets, threshold, min_size, rare)
    matches = _matches(
        families, families.asking, families.signatures, threshold, "id <= other_id"
    )
    left_expanded = salted_join(
        families.members, matches.drop("id", "other_id"), ["family"], families.hot
    ).selectExpr(
        "id AS first_id",
        "skipped AS first_skipped",
        "family = other_family AS related",
        "other_family AS family",
        "shared",
        "similarity",
    )
    # Deduplicate pairs by keeping the match with the exact overlap: the one that skipped no shared token.
    return (
        salted_join(left_expanded, families.members, ["family"], families.hot)
        .filter(
            "(NOT related OR first_id < id) AND NOT arrays_overlap(first_skipped, skipped)"
        )
        .selectExpr(
            "least(first_id, id) AS id",
            "greatest(first_id, id) AS other_id",
            "shared",
            "similarity",
        )
    )


def _build_clusters(families: _Families, matches: DataFrame) -> DataFrame:
    representatives = matches.selectExpr(
        "inline(array(struct(family, id), struct(other_family AS family, other_id AS id)))"
    )
    edges = (
        salted_join(
            families.members,
            representatives.distinct().toDF("family", "other_id"),
            ["family"],
            families.hot,
        )
        .select("id", "other_id")
        .union(matches.selectExpr("greatest(id, other_id)", "least(id, other_id)"))
        .filter("id > other_id")
        .distinct()
        .selectExpr("struct(id, other_id) AS group", "array(id, other_id) AS nodes")
    )
    return connected_components(edges).selectExpr("node AS id", "component AS cluster")


def _find_spanning_matches(families: _Families, threshold: Fraction) -> DataFrame:
    """Return a subset of matches sufficient to connect every cluster.

    The first pass compares each family only with the smallest id per signature, which already connects
    most of a dense cluster. The second pass compares families that share a signature but not a cluster.
    """
    queries = materialize(families.asking)
    initial_matches = materialize(
        _matches(
            families,
            queries,
            top_k_per_group(queries, ["signature"], ["id"], 1),
            threshold,
        )
    )
    clustered = materialize(
        queries.join(
            _build_clusters(families, initial_matches), "id", "left"
        ).withColumn("cluster", coalesce("cluster", "id"))
    )
    signature_clusters = clustered.selectExpr(
        "signature", "cluster AS other_cluster"
    ).distinct()
    hot_keys = find_hot_keys(
        clustered.groupBy("signature").count(), ["signature"], "count"
    )
    cross_cluster_queries = salted_join(
        clustered, signature_clusters, ["signature"], hot_keys
    ).filter("cluster > other_cluster")
    cross_cluster_matches = _matches(
        families,
        cross_cluster_queries,
        clustered,
        threshold,
        on=["signature", "other_cluster"],
    )
    self_matches = families.first.filter(
        f"NOT alone AND size(tokens) >= {_min_overlap_sql(threshold, 'size')}"
    ).selectExpr("id", "family", "id AS other_id", "family AS other_family")
    return initial_matches.union(cross_cluster_matches).unionByName(
        self_matches, allowMissingColumns=True
    )


def cluster_similar_sets(
    sets: DataFrame,
    threshold: Fraction,
    min_size: int = 1,
    rare: int = RARE_SIGNATURE_THRESHOLD,
) -> DataFrame:
    """Return each set's ``id`` and ``cluster``, the smallest id in its connected component of similar sets.

    Sets with no match are omitted. Family members are linked through their representative, so
    duplicates are never expanded into all pairs.
    """
    families = _build_families(sets, threshold, min_size, rare)
    if _has_high_fan_out(families, families.signatures):
        matches = _find_spanning_matches(families, threshold)
    else:
        matches = _matches(
            families, families.asking, families.signatures, threshold, "id >= other_id"
        )
    return _build_clusters(families, materialize(matches))


def _find_nearest_at_threshold(
    families: _Families,
    k: int,
    threshold: Fraction,
    completed_ids: DataFrame | None = None,
) -> DataFrame:
    """Return the ``k`` nearest neighbors at or above the threshold for every set not in ``completed_ids``."""
    members = families.members
    queries = families.asking
    if completed_ids is not None:
        members = materialize(members.join(completed_ids, "id", "anti"))
        queries = queries.join(members.select("family").distinct(), "family", "semi")
    matches = _matches(
        families, queries, _smallest_ids_per_kind(families, k), threshold
    )
    rank_order = [desc("similarity"), "other_id"]
    top_family_matches = top_k_per_group(matches, ["family"], rank_order, k + 1).drop(
        "id"
    )
    candidates = (
        salted_join(members, top_family_matches, ["family"], families.hot)
        .filter("id != other_id")
        .groupBy("id", "other_id")
        .agg(F.max("shared").alias("shared"), F.max("similarity").alias("similarity"))
    )
    return top_k_per_group(candidates, ["id"], rank_order, k).select(
        "id", "place", "other_id", "shared", "similarity"
    )


def _smallest_ids_per_kind(families: _Families, k: int) -> DataFrame:
    return top_k_per_group(families.signatures, ["kind"], ["id"], k + 1)


def find_nearest_sets(
    sets: DataFrame,
    k: int,
    threshold: Fraction,
    min_size: int = 1,
    rare: int = RARE_SIGNATURE_THRESHOLD,
) -> DataFrame:
    """Return each set's ``k`` nearest neighbors at or above the threshold, ranked by ``place``.

    Ties go to the smaller id. Members of a family tie, as do signatures of the same ``kind`` for any set
    that first matches them on that signature, so only their k + 1 smallest ids can be nearest neighbors.
    The result is therefore exact without expanding large families or frequent signatures into all pairs.
    It is also safe to skip a set with ``k`` matches at a higher threshold: all others are less similar.
    """
    families = _build_families(sets, threshold, min_size, rare, first_members=k + 1)
    results: list[DataFrame] = []

    def get_completed_ids() -> DataFrame | None:
        return union_all(results).filter("place = 1").select("id") if results else None

    if _has_high_fan_out(families, _smallest_ids_per_kind(families, k)):
        for cutoff in (step for step in _DESCENDING_THRESHOLDS if step > threshold):
            neighbors = _find_nearest_at_threshold(
                _build_families(sets, cutoff, min_size, rare, first_members=k + 1),
                k,
                cutoff,
                get_completed_ids(),
            )
            completed = neighbors.withColumn(
                "full", F.max("place").over(Window.partitionBy("id")) == k
            ).filter("full")
            results.append(materialize(completed.drop("full")))
    return union_all(
        [
            *results,
            _find_nearest_at_threshold(families, k, threshold, get_completed_ids()),
        ]
    )
