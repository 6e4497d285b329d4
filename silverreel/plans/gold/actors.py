"""Actor box office reports. An actor is an id in a film's cast; multiple roles in a film count once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    col,
    count,
    desc,
    exp,
    explode,
    expr,
    try_divide,
)

from silverreel.operators.pairs import find_recurring_pairs
from silverreel.operators.skew import join_key_totals
from silverreel.plans.current import (
    cast_ids,
    read_current_credits,
    read_current_films,
    list_elements,
)
from silverreel.workspace import materialize, materialize_with_metrics


def top_grossing_for_actor(
    spark: SparkSession, catalogue_dir: str, name: str = "Orvane Teskalind"
) -> DataFrame:
    """Return the highest-grossing film with an exact match for ``name`` in its cast, or no rows if there is none.

    Any role counts, regardless of billing, and actors with the same name are not distinguished. Films
    with unknown revenue are excluded, and ties go to the smaller film id.
    """

    def has_actor(df: DataFrame) -> Column:
        return array_contains(list_elements("cast", "name")(df)["name"], name)

    actor_credits = read_current_credits(spark, catalogue_dir, stars=has_actor).filter(
        "stars"
    )
    return (
        read_current_films(spark, catalogue_dir, "title", "release_date", "revenue")
        .filter("revenue IS NOT NULL")
        .join(actor_credits, "movie_id", "semi")
        .orderBy(desc("revenue"), "movie_id")
        .limit(1)
    )


def top_grossing_per_actor(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    """Return each actor's total revenue and highest-grossing film, over films with known revenue.

    One row per ``person_id``, so actors with the same name stay separate. Ties go to the smaller film id,
    and ``name`` is the actor's credited name in that film.
    """
    films = read_current_films(spark, catalogue_dir, "title", "revenue").filter(
        "revenue IS NOT NULL"
    )
    roles = (
        read_current_credits(
            spark, catalogue_dir, roles=list_elements("cast", "id", "name")
        )
        .selectExpr("movie_id", "inline(roles) AS (person_id, name)")
        .filter("person_id IS NOT NULL")
        .groupBy("movie_id", "person_id")
        .agg(F.min("name").alias("name"))
    )
    return (
        roles.join(films, "movie_id")
        .groupBy("person_id")
        .agg(
            count("*").alias("films"),
            F.sum("revenue").alias("total_revenue"),
            expr(
                "min_by(struct(name, movie_id, title, revenue), struct(-revenue, movie_id)) AS best"
            ),
        )
        .select(
            "person_id",
            "best.name",
            "films",
            "total_revenue",
            "best.movie_id",
            "best.title",
            "best.revenue",
        )
    )


def costar_pairs(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    """Return pairs of actors who share at least two films, with those films' total revenue and release date range.

    One row per ``person_a`` < ``person_b``. Large casts are not truncated. A film missing from the
    movies dataset still counts as shared, but contributes no revenue or date.
    """
    casts = read_current_credits(spark, catalogue_dir, actors=cast_ids)
    films = read_current_films(
        spark, catalogue_dir, "release_date", "revenue"
    ).selectExpr(
        "movie_id",
        "revenue AS total_revenue",
        "release_date AS first_release",
        "release_date AS last_release",
    )
    aggregations = {
        "total_revenue": F.sum,
        "first_release": F.min,
        "last_release": F.max,
    }
    return find_recurring_pairs(
        casts, "movie_id", "actors", films, aggregations
    ).selectExpr(
        "a AS person_a", "b AS person_b", "groups AS shared_films", *aggregations
    )


def cast_track_record(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    """Compute point-in-time cast features from the mean revenue of each actor's strictly earlier films.

    Films released on the same day or later are excluded to avoid leakage in forecasts. Returns one row per
    dated film with a cast: the number of actors with prior revenue (``proven_actors``), and the mean and
    maximum of their prior averages.
    """
    films = read_current_films(spark, catalogue_dir, "release_date", "revenue").filter(
        "release_date IS NOT NULL"
    )
    casts = materialize(
        read_current_credits(spark, catalogue_dir, actors=cast_ids).join(
            films, "movie_id"
        )
    )
    roles = casts.select(
        "movie_id", "release_date", "revenue", explode("actors").alias("person_id")
    )
    # Pre-aggregating by day bounds each window partition to one row per date, even for prolific actors.
    prior_days_window = (
        Window.partitionBy("person_id")
        .orderBy("release_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_mean_revenue = try_divide(
        F.sum("earned").over(prior_days_window), F.sum("known").over(prior_days_window)
    )
    actor_day_keys = ["person_id", "release_date"]
    daily_stats = (
        roles.groupBy(*actor_day_keys)
        .agg(
            count("*").alias("roles"),
            count("revenue").alias("known"),
            F.sum("revenue").alias("earned"),
        )
        .select(*actor_day_keys, "roles", prior_mean_revenue.alias("record"))
    )
    return (
        join_key_totals(roles.drop("revenue"), daily_stats, actor_day_keys, "roles")
        .groupBy("movie_id")
        .agg(
            count("*").alias("cast_size"),
            count("record").alias("proven_actors"),
            avg("record").alias("mean_record"),
            F.max("record").alias("best_record"),
        )
    )


def actor_revenue_lift(
    spark: SparkSession, catalogue_dir: str, min_films: int = 3, prior_films: int = 5
) -> DataFrame:
    """Compute budget-adjusted revenue lift for actors with at least ``min_films`` films of known budget and revenue.

    Ranking by raw revenue just favors actors in expensive films. ``lift`` is the geometric mean ratio of
    actual to predicted revenue, under a catalogue-wide regression of log revenue on log budget. It is
    shrunk toward 1 as if the actor had ``prior_films`` additional films with zero residual.
    """
    films, regression_stats = materialize_with_metrics(
        read_current_films(spark, catalogue_dir, "budget", "revenue")
        .dropna()
        .selectExpr(
            "movie_id", "ln(revenue) AS log_revenue", "ln(budget) AS log_budget"
        ),
        slope=expr("coalesce(regr_slope(log_revenue, log_budget), 0)"),
        log_revenue=avg("log_revenue"),
        log_budget=avg("log_budget"),
    )
    predicted_log_revenue = (
        col("log_budget") - regression_stats["log_budget"]
    ) * regression_stats["slope"] + regression_stats["log_revenue"]
    return (
        read_current_credits(spark, catalogue_dir, actors=cast_ids)
        .join(films, "movie_id")
        .select(
            explode("actors").alias("person_id"),
            (col("log_revenue") - predicted_log_revenue).alias("excess"),
        )
        .groupBy("person_id")
        .agg(
            count("*").alias("films"),
            exp(F.sum("excess") / (count("*") + prior_films)).alias("lift"),
        )
        .filter(col("films") >= min_films)
    )
