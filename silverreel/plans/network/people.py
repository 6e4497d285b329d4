"""Connected components, shortest paths, centrality and communities in the collaboration network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from silverreel.operators.graph import (
    connected_components,
    distances_from_hub,
    pagerank,
    propagate_labels,
)
from silverreel.operators.skew import join_key_totals
from silverreel.plans.current import (
    ColumnBuilder,
    cast_ids,
    read_current_credits,
    read_directed_films,
    people_ids,
)
from silverreel.plans.gold.directors import count_collaborations
from silverreel.workspace import materialize


def _read_credits_as_groups(
    spark: SparkSession, catalogue_dir: str, node_ids: ColumnBuilder
) -> DataFrame:
    return read_current_credits(spark, catalogue_dir, nodes=node_ids).withColumnRenamed(
        "movie_id", "group"
    )


def collaboration_components(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    """Find the connected components of cast and crew linked by shared films.

    Returns one row per person; ``component_id`` is the smallest person id in the component. Most people
    are in one giant component. Small ones are isolated communities, or entries whose people were given new ids.
    """
    components = connected_components(
        _read_credits_as_groups(spark, catalogue_dir, people_ids)
    )
    return components.toDF("person_id", "component_id", "component_size")


def actor_separation(
    spark: SparkSession, catalogue_dir: str, source_id: int | None = None
) -> DataFrame:
    """Compute each actor's degrees of separation from ``source_id``, by default the actor with the most films.

    Actors who share a film are one hop apart. ``degrees`` is the shortest path length, with no depth
    limit, or null if the actor is unreachable.
    """
    distances = distances_from_hub(
        _read_credits_as_groups(spark, catalogue_dir, cast_ids), source_id
    )
    return distances.toDF("person_id", "source_id", "degrees")


def person_pagerank(
    spark: SparkSession,
    catalogue_dir: str,
    damping: float = 0.85,
    tolerance: float = 0.01,
) -> DataFrame:
    """Compute each person's PageRank centrality in the collaboration network. Scores average 1.

    The random walk moves from a person to one of their films, then to a person credited on that film.
    Unlike the ``films`` count, the score rewards working with well-connected people.
    """
    scores = pagerank(
        _read_credits_as_groups(spark, catalogue_dir, people_ids), damping, tolerance
    )
    return scores.toDF("person_id", "films", "score")


def crew_communities(
    spark: SparkSession, catalogue_dir: str, min_shared_films: int = 2
) -> DataFrame:
    """Detect communities (troupes) of directors and recurring crew by label propagation, one row per member.

    Only collaborations on at least ``min_shared_films`` films count, because one-off hires would merge
    the whole network into one component. ``troupe_id`` is the id of one of the community's seed
    directors. ``leads`` flags directors with recurring crew of their own, and ``attachment`` is the
    fraction of the person's recurring work that falls within the community.
    """
    edges = count_collaborations(read_directed_films(spark, catalogue_dir)).filter(
        col("shared_films") >= min_shared_films
    )
    # Assign people who appear as both director and crew to the community with the higher edge weight.
    members = materialize(
        propagate_labels(edges.toDF("left", "right", "weight"))
        .groupBy("node", "label")
        .agg(
            F.sum("inside").alias("inside"),
            F.sum("total").alias("total"),
            expr("any(side = 'left') AS leads"),
        )
        .groupBy(col("node").alias("person_id"))
        .agg(
            expr("min_by(label, struct(-inside, label)) AS troupe_id"),
            expr("any(leads) AS leads"),
            expr("max(inside) / sum(total) AS attachment"),
        )
    )
    community_sizes = (
        members.groupBy("troupe_id")
        .agg(count("*").alias("troupe_size"))
        .filter("troupe_size > 1")
    )
    return join_key_totals(
        members, community_sizes, ["troupe_id"], "troupe_size"
    ).select("person_id", "troupe_id", "troupe_size", "leads", "attachment")
