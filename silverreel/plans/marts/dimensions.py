"""Person and label dimension tables, using each entity's most frequent name as its canonical name."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline, row_number, struct

from silverreel.operators.ranking import resolve_canonical_names
from silverreel.operators.skew import join_key_totals
from silverreel.plans.current import (
    read_current_credits,
    read_current_films,
    list_elements,
)
from silverreel.schemas import CREDITS, MOVIES, JsonList
from silverreel.sources.tables import publish_parquet
from silverreel.workspace import materialize


def _explode_mentions(films: DataFrame, key: str) -> DataFrame:
    """Explode each film's array columns into rows, flagging each key's ``first`` occurrence in a list.

    Window partitions never span films, so a frequent person or label cannot cause skew.
    """
    list_columns = [name for name in films.columns if name != "movie_id"]
    stack_args = ", ".join(f"'{name}', `{name}`" for name in list_columns)
    is_first = (
        row_number().over(Window.partitionBy("movie_id", "list_name", key).orderBy(key))
        == 1
    )
    return (
        films.selectExpr(
            "movie_id",
            f"stack({len(list_columns)}, {stack_args}) AS (list_name, elements)",
        )
        .select("movie_id", "list_name", inline("elements"))
        .filter(f"{key} IS NOT NULL")
        .withColumn("first", is_first)
    )


def person_dimension(
    spark: SparkSession, catalogue_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish one row per cast or crew member, with the number of ``namesakes`` sharing their canonical name.

    The name and gender recorded for an id vary between films. ``name`` is the most
    frequent of the person's ``spellings``, and ``gender`` is the more frequent of 1 (female) and 2 (male),
    or 0 on a tie.
    """
    lists = {
        spec.name: list_elements(spec.name, "id", "name", "gender")
        for spec in CREDITS.lists
    }
    mentions = _explode_mentions(
        read_current_credits(spark, catalogue_dir, **lists), "id"
    ).selectExpr(
        "id AS person_id",
        "name",
        "CASE gender WHEN 1 THEN 1 WHEN 2 THEN -1 ELSE 0 END AS gender_margin",
        "int(first AND list_name = 'cast') AS cast_films",
        "int(first AND list_name = 'crew') AS crew_films",
    )
    canonical_people = resolve_canonical_names(
        mentions, ["person_id"], ["gender_margin", "cast_films", "crew_films"]
    )
    # Wrap the name in a struct so that null is a regular join key and gets salted if it is hot.
    people = materialize(canonical_people).withColumn("name_key", struct("name"))
    shared_names = (
        people.groupBy("name_key")
        .agg(count("*").alias("bearers"))
        .filter("bearers > 1")
    )
    dimension = join_key_totals(
        people, shared_names, ["name_key"], "bearers", "left"
    ).selectExpr(
        "person_id",
        "name",
        "spellings",
        "CASE WHEN gender_margin > 0 THEN 1 WHEN gender_margin < 0 THEN 2 ELSE 0 END AS gender",
        "cast_films",
        "crew_films",
        "IF(name IS NULL, 0, coalesce(bearers - 1, 0)) AS namesakes",
    )
    return publish_parquet(dimension, "people", out_dir)


def label_dimensions(
    spark: SparkSession, catalogue_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish every genre, keyword, company, country and language with its canonical name and film count.

    The table ``labels`` has one row per ``list_name`` and ``label_key``, which is the id as a string or the
    ISO code. Elements with a missing key are dropped. ``name`` is the most frequent of the
    ``spellings``.
    """

    def extract_labels(spec: JsonList, df: DataFrame) -> Column:
        valid_labels = F.filter(
            list_elements(spec.name, spec.key, "name")(df),
            lambda label: label[spec.key] != spec.fill,
        )
        return valid_labels.cast("array<struct<label_key string, name string>>")

    films = read_current_films(
        spark,
        catalogue_dir,
        **{spec.name: partial(extract_labels, spec) for spec in MOVIES.lists},
    )
    mentions = _explode_mentions(films, "label_key").withColumn(
        "films", col("first").cast("int")
    )
    return publish_parquet(
        resolve_canonical_names(mentions, ["list_name", "label_key"], ["films"]),
        "labels",
        out_dir,
    )
