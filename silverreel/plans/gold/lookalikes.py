"""Film similarity search and clustering by keyword and cast overlap."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from silverreel.operators.ordered import with_window_columns
from silverreel.operators.similarity import (
    find_nearest_sets,
    cluster_similar_sets,
    find_similar_pairs,
)
from silverreel.plans.current import (
    cast_ids,
    read_current_credits,
    read_current_films,
    keyword_ids,
)


def similar_movies(
    spark: SparkSession,
    catalogue_dir: str,
    top: int = 5,
    min_similarity: float = 0.5,
    min_keywords: int = 5,
) -> DataFrame:
    """Find each film's exact ``top`` nearest neighbours by Jaccard similarity of keywords.

    ``similarity`` is the intersection over union of the two keyword sets. Films with fewer than
    ``min_keywords`` keywords are too sparse to compare and are excluded. Ties are broken by ascending
    film ID, and films with no match at or above ``min_similarity`` are omitted.
    """
    keyword_sets = read_current_films(
        spark, catalogue_dir, tokens=keyword_ids
    ).withColumnRenamed("movie_id", "id")
    return find_nearest_sets(
        keyword_sets, top, Fraction(str(min_similarity)), min_keywords
    ).selectExpr(
        "id AS movie_id",
        "place",
        "other_id AS similar_id",
        "shared AS shared_keywords",
        "similarity",
    )


def _read_cast_sets(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return read_current_credits(
        spark, catalogue_dir, tokens=cast_ids
    ).withColumnRenamed("movie_id", "id")


def shared_casts(
    spark: SparkSession,
    catalogue_dir: str,
    min_similarity: float = 0.5,
    min_actors: int = 5,
) -> DataFrame:
    """Find pairs of films with similar casts, such as sequels and duplicate records.

    Most actors appear in few films, so an exact search generates few candidate pairs and approximate
    hashing would only introduce false negatives.
    """
    return find_similar_pairs(
        _read_cast_sets(spark, catalogue_dir), Fraction(str(min_similarity)), min_actors
    ).selectExpr(
        "id AS movie_a", "other_id AS movie_b", "shared AS shared_actors", "similarity"
    )


def film_series(
    spark: SparkSession,
    catalogue_dir: str,
    min_similarity: float = 0.5,
    min_actors: int = 5,
) -> DataFrame:
    """Cluster films into series by cast similarity and compare each film's revenue with its predecessor's.

    A series is a connected component of films with similar casts, identified by its smallest film ID.
    Its films are numbered by release date, nulls last.
    """
    series_films = (
        cluster_similar_sets(
            _read_cast_sets(spark, catalogue_dir),
            Fraction(str(min_similarity)),
            min_actors,
        )
        .toDF("movie_id", "series_id")
        .join(
            read_current_films(
                spark, catalogue_dir, "title", "release_date", "revenue"
            ),
            "movie_id",
            "left",
        )
        .withColumn("undated", isnull("release_date"))
    )
    return with_window_columns(
        series_films,
        ["series_id"],
        ["undated", "release_date", "movie_id"],
        running={"part_no": "1"},
        total={"films": "1"},
        previous={"revenue_before": "revenue"},
    ).selectExpr(
        "series_id",
        "films",
        "int(part_no) AS part_no",
        "movie_id",
        "title",
        "release_date",
        "revenue",
        "revenue / revenue_before AS against_previous",
    )
