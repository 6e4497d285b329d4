"""Keyword association reports: lift by genre and frequent itemsets with their revenue."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit

from silverreel.operators.itemsets import find_frequent_itemsets
from silverreel.operators.ranking import top_k_per_group
from silverreel.operators.skew import join_key_totals
from silverreel.plans.current import read_current_films, genre_names, keyword_ids
from silverreel.workspace import materialize_with_metrics


def genre_signature_keywords(
    spark: SparkSession,
    catalogue_dir: str,
    top: int = 10,
    min_films: int = 3,
    min_percent: int = 1,
) -> DataFrame:
    """Return the ``top`` keywords per genre by lift, P(genre | keyword) / P(genre).

    A keyword must appear in at least ``min_films`` and at least ``min_percent`` percent of the genre's films.
    """
    # A null genre or keyword is a sentinel for "any", so one aggregation also yields the marginal totals.
    counts, metrics = materialize_with_metrics(
        read_current_films(
            spark, catalogue_dir, genres=genre_names, keywords=keyword_ids
        )
        .filter("size(genres) > 0 AND size(keywords) > 0")
        .withColumn("genre", expr("explode(array_append(genres, NULL))"))
        .withColumn("keyword_id", expr("explode(array_append(keywords, NULL))"))
        .groupBy("genre", "keyword_id")
        .agg(count("*").alias("films"))
        .filter(col("films") >= min_films),
        all_films=F.max("films"),
    )
    genre_totals = counts.filter("keyword_id IS NULL").selectExpr(
        "genre", "films AS genre_films"
    )
    keyword_totals = counts.filter("genre IS NULL").selectExpr(
        "keyword_id", "films AS keyword_films"
    )
    candidates = (
        join_key_totals(counts, genre_totals, ["genre"], "genre_films")
        .filter(col("films") * 100 >= col("genre_films") * min_percent)
        .join(keyword_totals, "keyword_id")
        .withColumn(
            "lift",
            expr("films / keyword_films")
            / (col("genre_films") / lit(metrics["all_films"])),
        )
    )
    # 25 decimal places are enough to distinguish any two unequal ratios of counts below 10^12.
    exact_share = expr(
        "CAST(films AS decimal(12, 0)) / CAST(keyword_films AS decimal(24, 0))"
    )
    return top_k_per_group(
        candidates, ["genre"], [exact_share.desc(), desc("films"), "keyword_id"], top
    ).select("genre", "place", "keyword_id", "films", "lift")


def frequent_tag_sets(
    spark: SparkSession,
    catalogue_dir: str,
    min_share: float = 0.005,
    min_films: int = 5,
    max_tags: int = 4,
) -> DataFrame:
    """Find frequent itemsets of genres ("g:") and keywords ("k:"), with the mean revenue of their films.

    Returns one row per itemset of two to ``max_tags`` tags whose support among tagged films meets both
    ``min_films`` and ``min_share``. ``tags`` is the sorted itemset, delimited by "|".
    """
    tagged_films = read_current_films(
        spark, catalogue_dir, "revenue", genres=genre_names, keywords=keyword_ids
    ).selectExpr(
        "revenue",
        "concat(transform(genres, name -> 'g:' || name), transform(keywords, id -> 'k:' || id)) AS tags",
    )
    return find_frequent_itemsets(
        tagged_films, "tags", "revenue", Fraction(str(min_share)), min_films, max_tags
    ).selectExpr(
        "array_join(itemset, '|') AS tags",
        "size(itemset) AS tag_count",
        "rows AS films",
        "try_divide(total, amounts) AS mean_revenue",
    )
