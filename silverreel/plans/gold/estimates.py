"""Approximate aggregations using sketches, with memory bounded regardless of catalogue size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
)

from silverreel.functions.measures import decade
from silverreel.plans.current import (
    read_current_credits,
    read_current_films,
    genre_names,
    keyword_ids,
    people_ids,
)
from silverreel.sources.tables import publish_parquet

PERCENTILES = (10, 25, 50, 75, 90, 99)

# 2^14 registers: a standard error of 0.8% in at most 16 KB.
_HLL_PRECISION = 14


def people_sketches(
    spark: SparkSession, catalogue_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish a mergeable HyperLogLog sketch of person IDs per genre and decade.

    ``films`` counts a film under each of its genres. ``first_genre_films`` counts it only under its
    first genre, so it is additive across genres.
    """
    films = read_current_films(
        spark, catalogue_dir, "release_date", genres=genre_names
    ).filter("release_date IS NOT NULL")
    sketches = (
        read_current_credits(spark, catalogue_dir, people=people_ids)
        .join(films.withColumn("decade", decade("release_date")), "movie_id")
        .selectExpr("decade", "people", "posexplode(genres) AS (genre_no, genre)")
        .selectExpr(
            "decade",
            "genre",
            "genre_no",
            "posexplode(people) AS (person_no, person_id)",
        )
        .groupBy("genre", "decade")
        .agg(
            expr("count_if(person_no = 0) AS films"),
            expr("count_if(person_no = 0 AND genre_no = 0) AS first_genre_films"),
            hll_sketch_agg("person_id", _HLL_PRECISION).alias("sketch"),
        )
    )
    return publish_parquet(sketches, "people_sketches", out_dir)


def approx_distinct_people(
    spark: SparkSession, catalogue_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct people per genre and decade, merging the stored sketches for the "ALL" totals.

    Distinct counts are not additive, but sketches are mergeable, so further rollups can use the small
    ``people_sketches`` table without rescanning the credits. ``films`` is exact, and ``people`` is
    typically within 1% of the true count.
    """
    return (
        people_sketches(spark, catalogue_dir, out_dir)
        .withColumn("genre", expr("explode(array_union(array(genre), array('ALL')))"))
        .withColumn("decade", expr("explode(array(string(decade), 'ALL'))"))
        .groupBy("genre", "decade")
        .agg(
            expr("sum(IF(genre = 'ALL', first_genre_films, films)) AS films"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("people"),
        )
    )


def approx_revenue_quantiles(
    spark: SparkSession, catalogue_dir: str, accuracy: int = 2000
) -> DataFrame:
    """Estimate budget and revenue quantiles per decade and overall.

    Returns one row per ``measure``, ``decade`` (or "ALL") and ``percent``, excluding films with a null
    release date or measure. Each ``amount`` is an observed value, with a relative rank error of at most
    1 / ``accuracy``.
    """
    return (
        read_current_films(spark, catalogue_dir, "release_date", "budget", "revenue")
        .unpivot("release_date", ["budget", "revenue"], "measure", "amount")
        .dropna()
        .withColumn(
            "decade", explode(array(decade("release_date").cast("string"), lit("ALL")))
        )
        .groupBy("measure", "decade")
        .agg(
            count("*").alias("films"),
            percentile_approx(
                "amount", [percent / 100 for percent in PERCENTILES], accuracy
            ).alias("amounts"),
        )
        .select(
            "*",
            inline(arrays_zip(lit(list(PERCENTILES)), "amounts")).alias(
                "percent", "amount"
            ),
        )
        .select("measure", "decade", "percent", "films", "amount")
    )


def approx_frequent_keywords(
    spark: SparkSession, catalogue_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find keywords in at least ``min_share`` of all film-keyword pairs using a frequent-items sketch.

    A sketch with m counters has an error of at most 3.5 / m of the pair count. It is sized for an error
    below 0.1 * ``min_share`` and the reporting threshold is 0.9 * ``min_share``, so there are no false
    negatives, and no false positives with a true share below 0.8 * ``min_share``.
    """
    num_counters = math.ceil(40 / min_share)
    max_results = math.ceil(1 / (0.8 * min_share))
    return (
        read_current_films(spark, catalogue_dir, keywords=keyword_ids)
        .select(explode("keywords").alias("keyword"))
        .agg(
            expr(f"approx_top_k(keyword, {max_results}, {num_counters}) AS top"),
            count("*").alias("total_pairs"),
        )
        .selectExpr("inline(top) AS (keyword_id, estimated_films)", "total_pairs")
        .filter(col("estimated_films") >= 0.9 * min_share * col("total_pairs"))
    )
