"""Change analysis across a film's deliveries: revised attributes, lost values and popularity trends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    datediff,
    desc,
    expr,
    inline,
    isnotnull,
    lag,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)

from silverreel.functions.conversions import safe_cast
from silverreel.functions.measures import positive_or_null
from silverreel.operators.conform import cast_columns, fill_missing_counts
from silverreel.operators.ordered import with_window_columns
from silverreel.operators.ranking import top_k_per_group
from silverreel.schemas import MOVIE_ATTRIBUTES, MOVIES
from silverreel.sources.bronze import read_bronze


def _read_bronze_movies(spark: SparkSession, bronze_dir: str) -> DataFrame:
    typed = cast_columns(read_bronze(spark, bronze_dir, MOVIES.name), MOVIE_ATTRIBUTES)
    return typed.filter("id IS NOT NULL").withColumnRenamed("id", "movie_id")


def field_revisions(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Count how often each attribute is ``filled``, ``cleared`` or ``changed`` when a film is redelivered.

    Shows which columns are safe to treat as static and which need history tracking. Values are cast
    to their silver types and compared by 64-bit hash to avoid shuffling long strings.
    """

    def hash_column(name: str) -> Column:
        return when(isnotnull(name), xxhash64(name))

    versions = (
        _read_bronze_movies(spark, bronze_dir)
        .select(
            "movie_id",
            "export_seq",
            array(*map(hash_column, MOVIE_ATTRIBUTES)).alias("now"),
        )
        .distinct()
    )
    comparisons = arrays_zip(lit(list(MOVIE_ATTRIBUTES)), "before", "now")
    counts = (
        with_window_columns(
            versions, ["movie_id"], ["export_seq"], previous={"before": "now"}
        )
        .filter("before IS NOT NULL")
        .select(inline(comparisons).alias("column_name", "old", "new"))
        .groupBy("column_name")
        .agg(
            count("*").alias("redeliveries"),
            expr("count_if(old IS NULL AND new IS NOT NULL) AS filled"),
            expr("count_if(old IS NOT NULL AND new IS NULL) AS cleared"),
            expr("count_if(old != new) AS changed"),
        )
    )
    revised_share = expr("try_divide(filled + cleared + changed, redeliveries)")
    return fill_missing_counts(counts, "column_name", MOVIE_ATTRIBUTES).withColumn(
        "revised_share", revised_share
    )


def last_known_facts(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Find attributes that are null in a film's latest record but were populated in an earlier delivery.

    A newer row fully replaces the older one, so a malformed number overwrites a valid value. Returns one row
    per film and affected column, with the last valid ``raw_value`` and the delivery it came from.
    """
    movies = read_bronze(spark, bronze_dir, MOVIES.name).filter("id IS NOT NULL")
    source_types = dict(movies.dtypes)

    def get_last_valid_value(name: str) -> Column:
        is_valid = safe_cast(
            col(name), source_types[name], MOVIE_ATTRIBUTES[name]
        ).isNotNull()
        versioned_value = struct(
            col(name).cast("string").alias("raw_value"), "export_seq", "delivery_date"
        )
        return max_by(versioned_value, when(is_valid, col("export_seq"))).alias(name)

    return (
        movies.groupBy(col("id").alias("movie_id"))
        .agg(
            F.max("export_seq").alias("newest"),
            *map(get_last_valid_value, MOVIE_ATTRIBUTES),
        )
        .unpivot(["movie_id", "newest"], list(MOVIE_ATTRIBUTES), "column_name", "last")
        .filter("last.export_seq < newest")
        .select("movie_id", "column_name", "last.*")
    )


def trending_films(spark: SparkSession, bronze_dir: str, top: int = 10) -> DataFrame:
    """Return the ``top`` films per delivery date, ranked by popularity gain since their previous delivery.

    A film's daily popularity comes from that day's latest record with a finite, positive value.
    """
    # Aggregating to one row per film and day bounds each window partition, even for heavily updated films.
    film_window = Window.partitionBy("movie_id").orderBy("delivery_date")
    gains = (
        _read_bronze_movies(spark, bronze_dir)
        .withColumn("popularity", positive_or_null("popularity").cast("double"))
        .filter("popularity IS NOT NULL")
        .groupBy("movie_id", "delivery_date")
        .agg(
            max_by("title", "export_seq").alias("title"),
            max_by("popularity", "export_seq").alias("popularity"),
        )
        .withColumns(
            {
                "gain": col("popularity") - lag("popularity").over(film_window),
                "days": datediff(
                    "delivery_date", lag("delivery_date").over(film_window)
                ),
            }
        )
        .filter("gain > 0")
    )
    return top_k_per_group(
        gains, ["delivery_date"], [desc("gain"), "movie_id"], top
    ).select(
        "delivery_date", "place", "movie_id", "title", "popularity", "gain", "days"
    )
