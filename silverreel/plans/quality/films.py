"""Film-level quality checks: cast failures, cross-dataset reconciliation and duplicate entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    equal_null,
    isnull,
    lower,
    regexp_replace,
    when,
)

from silverreel.functions.conversions import safe_cast
from silverreel.operators.skew import join_key_totals
from silverreel.plans.current import read_current_credits, read_current_films
from silverreel.schemas import MOVIE_ATTRIBUTES, MOVIES
from silverreel.sources.bronze import read_bronze
from silverreel.workspace import materialize


def conversion_failures(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Report raw numbers and dates that are cast to null in the movies table, with counts and delivery dates.

    Failed casts never fail the silver build, so this report is where format changes surface. Returns one
    row per ``column_name`` and ``raw_value``, across all delivered rows.
    """
    movies = read_bronze(spark, bronze_dir, MOVIES.name)
    source_types = dict(movies.dtypes)
    target_types = {
        name: data_type
        for name, data_type in MOVIE_ATTRIBUTES.items()
        if data_type != "string"
    }
    failed_casts = {
        name: when(
            safe_cast(movies[name], source_types[name], data_type).isNull(),
            movies[name].cast("string"),
        )
        for name, data_type in target_types.items()
    }
    stack_args = ", ".join(f"'{name}', {name}" for name in target_types)
    return (
        movies.withColumns(failed_casts)
        .selectExpr(
            "id",
            "delivery_date",
            f"stack({len(target_types)}, {stack_args}) AS (column_name, raw_value)",
        )
        .filter("raw_value IS NOT NULL")
        .groupBy("column_name", "raw_value")
        .agg(
            count("*").alias("row_count"),
            count_distinct("id").alias("film_count"),
            F.min("delivery_date").alias("first_delivery"),
            F.max("delivery_date").alias("last_delivery"),
        )
    )


def movies_credits_reconcile(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    """Find films that appear in only one of movies and credits, or whose latest titles differ between them.

    Such films silently drop out of joins. The ``problem`` is ``no_credits``, ``no_movie`` or
    ``title_differs``; titles are compared exactly.
    """
    movies = read_current_films(spark, catalogue_dir, "title").selectExpr(
        "movie_id", "title AS movies_title", "1 AS movie"
    )
    credits = read_current_credits(spark, catalogue_dir, "title").selectExpr(
        "movie_id", "title AS credits_title", "1 AS credits"
    )
    mismatch_reason = (
        when(isnull("credits"), "no_credits")
        .when(isnull("movie"), "no_movie")
        .when(~equal_null("movies_title", "credits_title"), "title_differs")
    )
    return (
        movies.join(credits, "movie_id", "full")
        .select(
            "movie_id",
            mismatch_reason.alias("problem"),
            "movies_title",
            "credits_title",
        )
        .filter("problem IS NOT NULL")
    )


def duplicate_film_entries(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    """Find films duplicated under several ids, matching on release date and normalized title.

    Title matching ignores case, whitespace and punctuation. Duplicates are double-counted in every revenue
    metric. Returns one row per entry, with the smallest id in its group as ``kept_id``.
    """
    normalized_title = regexp_replace(lower("title"), r"[^\p{L}\p{Nd}]+", "")
    non_null_df = read_current_films(
        spark, catalogue_dir, "title", "release_date"
    ).dropna()
    films = materialize(non_null_df.withColumn("match_title", normalized_title)).filter(
        "match_title != ''"
    )
    match_keys = ["match_title", "release_date"]
    duplicate_groups = (
        films.groupBy(*match_keys)
        .agg(F.min("movie_id").alias("kept_id"), count("*").alias("group_size"))
        .filter("group_size > 1")
    )
    return join_key_totals(films, duplicate_groups, match_keys, "group_size").select(
        "movie_id", "title", "kept_id", "group_size"
    )
