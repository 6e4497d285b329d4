"""Revenue and rating reports by genre. A film is fully attributed to each of its distinct genre names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    exp,
    explode,
    greatest,
    isnull,
    lit,
    ln,
    nullif,
    rank,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from silverreel.operators.ordered import mark_median_rows
from silverreel.operators.pairs import aggregate_label_pairs
from silverreel.operators.ranking import top_k_per_group
from silverreel.plans.current import read_current_films, genre_names
from silverreel.workspace import materialize_with_metrics


def genre_revenue(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    """Compute the film count and the total, mean, exact median and maximum revenue per genre.

    Revenue statistics exclude nulls. The median is included because a few outliers skew the mean.
    """
    films = read_current_films(spark, catalogue_dir, "revenue", genres=genre_names)
    film_genres = films.select(explode("genres").alias("genre"), "revenue", "movie_id")
    return (
        mark_median_rows(film_genres, ["genre"], "revenue", "movie_id")
        .groupBy("genre")
        .agg(
            count("*").alias("films"),
            count("revenue").alias("films_with_revenue"),
            F.sum("revenue").alias("total_revenue"),
            avg("revenue").alias("mean_revenue"),
            avg("middle").alias("median_revenue"),
            F.max("revenue").alias("max_revenue"),
        )
    )


def genre_revenue_gap(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    """Compare each genre's revenue with that of all other films using Welch's t-test.

    Uses log revenue because outliers dominate the raw mean. Only films with a genre and a known revenue
    are included. ``typical_revenue`` is the genre's geometric mean and ``against_others`` is its ratio
    to that of films outside the genre. An absolute ``t_score`` above 2 suggests statistical significance.
    """
    films, overall_stats = materialize_with_metrics(
        read_current_films(spark, catalogue_dir, "revenue", genres=genre_names)
        .filter("revenue IS NOT NULL AND size(genres) > 0")
        .select("genres", ln("revenue").alias("log_revenue")),
        mean=avg("log_revenue"),
        squares=var_pop("log_revenue") * count("*"),
    )
    # Derive the moments of films outside the genre from the genre and overall moments.
    genre_count = col("films")
    genre_mean = col("mean")
    genre_sum_sq = col("variance") * col("films")
    other_count = nullif(overall_stats["rows"] - genre_count, lit(0))
    mean_diff = (
        (genre_mean - overall_stats["mean"]) * overall_stats["rows"] / other_count
    )
    other_sum_sq = greatest(
        lit(overall_stats["squares"])
        - genre_sum_sq
        - mean_diff**2 * genre_count * other_count / overall_stats["rows"],
        lit(0),
    )
    std_error = sqrt(
        try_divide(genre_sum_sq / genre_count, genre_count - 1)
        + try_divide(other_sum_sq / other_count, other_count - 1)
    )
    return (
        films.select(explode("genres").alias("genre"), "log_revenue")
        .groupBy("genre")
        .agg(
            count("*").alias("films"),
            avg("log_revenue").alias("mean"),
            var_pop("log_revenue").alias("variance"),
        )
        .select(
            "genre",
            "films",
            exp(genre_mean).alias("typical_revenue"),
            exp(mean_diff).alias("against_others"),
            try_divide(mean_diff, std_error).alias("t_score"),
        )
    )


def genre_revenue_trend(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    """Compute revenue, market share, rank, year-over-year growth and rolling five-year total per genre and year.

    Only films with a release date, a genre and a known revenue are included. The yearly total counts
    each film once, so a year's genre shares can sum to more than 1. ``growth_factor`` is null if the
    genre had no revenue in the previous year.
    """
    # A null sentinel genre gives the yearly total, counting each film once. Windows run on one row per genre and year.
    yearly_totals = (
        read_current_films(
            spark, catalogue_dir, "release_date", "revenue", genres=genre_names
        )
        .filter("release_date IS NOT NULL AND revenue IS NOT NULL AND size(genres) > 0")
        .selectExpr(
            "explode(array_append(genres, NULL)) AS genre",
            "year(release_date) AS release_year",
            "revenue",
        )
        .groupBy("genre", "release_year")
        .agg(count("*").alias("films"), F.sum("revenue").alias("revenue"))
    )
    year_window = Window.partitionBy("release_year")
    genre_window = Window.partitionBy("genre").orderBy("release_year")
    revenue = col("revenue")
    return (
        yearly_totals.withColumn(
            "share", revenue / F.max(when(isnull("genre"), revenue)).over(year_window)
        )
        .filter("genre IS NOT NULL")
        .withColumns(
            {
                "year_rank": rank().over(year_window.orderBy(revenue.desc())),
                "growth_factor": revenue
                / F.sum(revenue).over(genre_window.rangeBetween(-1, -1)),
                "five_year_revenue": F.sum(revenue).over(
                    genre_window.rangeBetween(-4, 0)
                ),
            }
        )
    )


def genre_pair_revenue(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    """Compare the mean revenue of films in both genres of a pair with that of films in only one.

    Returns one row per pair (``genre_a`` < ``genre_b``) that shares a film with known revenue.
    ``mean_only_a`` covers films with the first genre but not the second, and ``mean_only_b`` the reverse.
    """
    films = read_current_films(
        spark, catalogue_dir, "revenue", genres=genre_names
    ).filter("revenue IS NOT NULL")
    return aggregate_label_pairs(films, "genres", "revenue").selectExpr(
        "a AS genre_a",
        "b AS genre_b",
        "rows AS films",
        "total / rows AS mean_revenue",
        "try_divide(total_only_a, rows_a - rows) AS mean_only_a",
        "try_divide(total_only_b, rows_b - rows) AS mean_only_b",
    )


def top_rated_per_genre(
    spark: SparkSession, catalogue_dir: str, top: int = 10, prior_votes: int = 100
) -> DataFrame:
    """Return the ``top`` films per genre by Bayesian average rating.

    Ratings are shrunk toward the global mean with a prior weight of ``prior_votes``, so films with only
    a few high votes do not dominate. Only films with votes and a rating from 0 to 10 are included.
    Ties are broken by ascending ``movie_id``.
    """
    films = read_current_films(
        spark, catalogue_dir, "title", "vote_average", "vote_count", genres=genre_names
    )
    rated_films, metrics = materialize_with_metrics(
        films.filter("vote_count > 0 AND vote_average BETWEEN 0 AND 10"),
        mean=avg("vote_average"),
    )
    votes = col("vote_count").cast("double")
    mean_rating = lit(metrics["mean"]).cast("double")
    score = (votes * col("vote_average") + prior_votes * mean_rating) / (
        votes + prior_votes
    )
    scored_films = rated_films.withColumn("score", score).withColumn(
        "genre", explode("genres")
    )
    return top_k_per_group(
        scored_films, ["genre"], [desc("score"), "movie_id"], top
    ).select("genre", "place", "movie_id", "title", "vote_count", "score")
