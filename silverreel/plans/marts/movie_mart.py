"""Denormalized data mart with one row per film."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, sort_array, struct, transform

from silverreel.functions.json_lists import distinct_values
from silverreel.plans.current import (
    country_codes,
    read_current_credits,
    read_current_films,
    director_ids,
    list_elements,
    genre_names,
)
from silverreel.sources.tables import publish_parquet


def movie_mart(
    spark: SparkSession, catalogue_dir: str, out_dir: str | None = None, leads: int = 3
) -> DataFrame:
    """Publish each film with its budget, revenue, genres, countries, directors and top-billed actors.

    Lists are processed with array functions to avoid exploding and re-aggregating them.

    Dashboards and exports can use the table without a join. Every film in the movies feed has one row;
    films without credits get empty credit lists and sizes of 0.
    """
    attributes = ("title", "release_date", "budget", "revenue")
    films = read_current_films(
        spark, catalogue_dir, *attributes, genres=genre_names, countries=country_codes
    )
    credits = read_current_credits(
        spark,
        catalogue_dir,
        roles=list_elements("cast", "id", "order"),
        crew=list_elements("crew", "id", "job"),
    )
    billing_keys = transform(
        "roles",
        lambda role: struct(role.order.isNull(), role.order, role.id.alias("id")),
    )
    mart = (
        films.join(credits, "movie_id", "left")
        .withColumn("actors", distinct_values(sort_array(billing_keys)["id"]))
        .select(
            "movie_id",
            *attributes,
            sort_array("genres").alias("genres"),
            sort_array("countries").alias("countries"),
            sort_array(director_ids("crew")).alias("director_ids"),
            F.slice("actors", 1, leads).alias("lead_ids"),
            array_size("actors").alias("cast_size"),
            array_size(distinct_values("crew.id")).alias("crew_size"),
        )
    )
    return publish_parquet(mart, "movie_mart", out_dir)
