"""Director crew retention and collaboration reports. A film's team is its crew, excluding the director."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, size

from silverreel.operators.exact_sums import exact_sums, total, with_units
from silverreel.operators.ordered import with_window_columns
from silverreel.operators.skew import join_key_totals
from silverreel.plans.current import (
    cast_ids,
    read_current_credits,
    read_current_films,
    read_directed_films,
    director_ids,
    list_elements,
)
from silverreel.workspace import materialize, materialize_with_metrics


def count_collaborations(directed_films: DataFrame) -> DataFrame:
    """Count ``shared_films`` per ``director_id`` and ``member_id``."""
    hires = directed_films.select("director_id", explode("team").alias("member_id"))
    return hires.groupBy("director_id", "member_id").agg(
        count("*").alias("shared_films")
    )


def director_crew_pairs(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    """Compute how often each crew member works with each director.

    Returns one row per ``director_id`` and ``member_id`` with a shared film. A ``ratio`` of 1 means the
    member worked on all of the director's films. Co-directors count as members of each other's crews,
    and multiple jobs on one film count once.
    """
    directed_films = read_directed_films(spark, catalogue_dir)
    director_totals = directed_films.groupBy("director_id").agg(
        count("*").alias("director_films"), F.sum(size("team")).alias("hires")
    )
    return join_key_totals(
        count_collaborations(directed_films), director_totals, ["director_id"], "hires"
    ).selectExpr(
        "director_id",
        "member_id",
        "shared_films",
        "director_films",
        "shared_films / director_films AS ratio",
    )


def director_loyalty(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    """Compute crew rehire metrics for directors with at least two films.

    Returns one row per director. ``returning_members`` worked on at least two of the director's films
    and ``constant_members`` on all of them. ``repeat_share`` is the share of all hires that went to
    returning members, and ``always_same`` is true if the team never changed.
    """
    # Append a null sentinel member to every film to get each director's film count without a join.
    directed_films = read_directed_films(spark, catalogue_dir).withColumn(
        "team", expr("array_append(team, NULL)")
    )
    return (
        count_collaborations(directed_films)
        .groupBy("director_id", "shared_films")
        .agg(count("member_id").alias("people"))
        .withColumn("hires", col("people") * col("shared_films"))
        .groupBy("director_id")
        .agg(
            expr("max(shared_films) AS films"),
            expr("sum(people) AS members"),
            expr("sum(IF(shared_films > 1, people, 0)) AS returning_members"),
            expr("max_by(people, shared_films) AS constant_members"),
            expr(
                "try_divide(sum(IF(shared_films > 1, hires, 0)), sum(hires)) AS repeat_share"
            ),
        )
        .filter("films > 1")
        .withColumn("always_same", expr("members > 0 AND members = constant_members"))
    )


def director_crew_turnover(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    """Compute crew turnover across each director's films in release order.

    Returns one row per director and film with a release date. Team members are counted as ``kept`` from
    the previous film, ``returned`` from an earlier one, or ``newcomers``. ``retention`` is the share of
    the previous team that was retained.
    """
    release_dates = read_current_films(spark, catalogue_dir, "release_date").filter(
        "release_date IS NOT NULL"
    )
    directed_films, metrics = materialize_with_metrics(
        read_directed_films(spark, catalogue_dir).join(release_dates, "movie_id")
    )
    retention_counts = with_window_columns(
        directed_films,
        ["director_id"],
        ["release_date", "movie_id"],
        running={"film_no": "1"},
        previous={"team_before": "team"},
        stored_rows=metrics["rows"],
    ).selectExpr(
        "director_id",
        "movie_id",
        "int(film_no) AS film_no",
        "bigint(size(team)) AS team_size",
        "coalesce(array_size(array_intersect(team, team_before)), 0L) AS kept",
        "array_size(team_before) AS size_before",
    )
    newcomer_counts = (
        directed_films.withColumn("member_id", explode("team"))
        .groupBy("director_id", "member_id")
        .agg(expr("min(struct(release_date, movie_id)).movie_id AS movie_id"))
        .groupBy("director_id", "movie_id")
        .agg(count("*").alias("newcomers"))
    )
    return (
        retention_counts.join(newcomer_counts, ["director_id", "movie_id"], "left")
        .fillna({"newcomers": 0})
        .selectExpr(
            "director_id",
            "movie_id",
            "film_no",
            "team_size",
            "kept",
            "team_size - kept - newcomers AS returned",
            "newcomers",
            "try_divide(kept, size_before) AS retention",
        )
    )


def director_actor_partnerships(
    spark: SparkSession, catalogue_dir: str, min_films: int = 2
) -> DataFrame:
    """Find recurring director-actor pairs and compare the director's mean revenue with and without the actor.

    Returns one row per director and actor with at least ``min_films`` shared films. Means exclude null revenues.
    """
    directed_films = materialize(
        read_current_credits(
            spark,
            catalogue_dir,
            actors=cast_ids,
            crew=list_elements("crew", "id", "job"),
        )
        .join(read_current_films(spark, catalogue_dir, "revenue"), "movie_id", "left")
        .select(explode(director_ids("crew")).alias("director_id"), "actors", "revenue")
    )
    directed_films = with_units(directed_films, "revenue")
    director_totals = exact_sums(directed_films, ["director_id"]).toDF(
        "director_id", "director_films", "all_known", "all_earned"
    )
    roles = directed_films.withColumn("actor_id", explode("actors")).filter(
        "actor_id != director_id"
    )
    pair_totals = exact_sums(roles, ["director_id", "actor_id"]).filter(
        col("rows") >= min_films
    )
    return join_key_totals(
        pair_totals, director_totals, ["director_id"], "director_films"
    ).selectExpr(
        "director_id",
        "actor_id",
        "rows AS shared_films",
        "director_films",
        f"try_divide({total('exact')}, amounts) AS mean_revenue_together",
        f"try_divide({total('all_earned', without='exact')}, all_known - amounts) AS mean_revenue_apart",
    )
