"""Definitions of the eight silver tables.

Silver preserves every bronze row: nothing is filtered or deduplicated, so each table is a single scan
with no shuffle, and the same definitions work for both batch and streaming.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from silverreel.operators.conform import cast_columns, require_columns, union_all
from silverreel.operators.flatten import flatten_json_list
from silverreel.plans.silver.publishing import publish_silver
from silverreel.schemas import (
    CREDITS,
    JSON_LISTS,
    MOVIE_ATTRIBUTES,
    MOVIES,
    SILVER_TABLES,
)
from silverreel.sources.bronze import has_dataset, read_bronze


def build_silver_table(
    table_name: str, bronze_df: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Build a silver table from bronze rows, appending the pass-through bronze columns in ``carry``."""
    movie_id_col = expr("string(id) AS movie_id")
    if table_name == "movies":
        return cast_columns(
            bronze_df.select(movie_id_col, *MOVIE_ATTRIBUTES, *carry), MOVIE_ATTRIBUTES
        )
    spec = JSON_LISTS[table_name]
    keys = ["movie_id", "title"] if spec.dataset == CREDITS else [movie_id_col]
    flattened_df = flatten_json_list(
        bronze_df, [*carry, *keys], spec.column, spec.fields, {spec.key: spec.fill}
    )
    return (
        flattened_df.select(*flattened_df.columns[len(carry) :], *carry)
        if carry
        else flattened_df
    )


def build_silver(credits_df: DataFrame, movies_df: DataFrame) -> dict[str, DataFrame]:
    """Build all eight tables, keyed by name. Fails fast if either bronze dataset is missing a column."""
    sources = {CREDITS: credits_df, MOVIES: movies_df}
    for dataset, df in sources.items():
        require_columns(df, dataset.fields, f"bronze {dataset.name}")
    return {
        name: build_silver_table(name, sources[dataset])
        for name, dataset in SILVER_TABLES.items()
    }


def _publish(
    name: str,
    spark: SparkSession,
    bronze_dir: str,
    out_dir: str | None,
    table_format: str,
) -> DataFrame:
    dataset = SILVER_TABLES[name]
    required_columns = [
        dataset.id_column,
        *([JSON_LISTS[name].column] if name in JSON_LISTS else MOVIE_ATTRIBUTES),
    ]
    silver_df = build_silver_table(
        name, read_bronze(spark, bronze_dir, dataset.name, required_columns)
    )
    return publish_silver(spark, {name: silver_df}, out_dir, table_format)[name]


def silver_cast(
    spark: SparkSession,
    bronze_dir: str,
    out_dir: str | None = None,
    table_format: str = "parquet",
) -> DataFrame:
    """Publish ``cast``: one row per role. A missing credit id becomes "0000000000"."""
    return _publish("cast", spark, bronze_dir, out_dir, table_format)


def silver_crew(
    spark: SparkSession,
    bronze_dir: str,
    out_dir: str | None = None,
    table_format: str = "parquet",
) -> DataFrame:
    """Publish ``crew``: one row per crew credit. A missing credit id becomes "0000000000"."""
    return _publish("crew", spark, bronze_dir, out_dir, table_format)


def silver_movies(
    spark: SparkSession,
    bronze_dir: str,
    out_dir: str | None = None,
    table_format: str = "parquet",
) -> DataFrame:
    """Publish ``movies``: movie attributes cast to their target types. Unparseable values become null."""
    return _publish("movies", spark, bronze_dir, out_dir, table_format)


def silver_genres(
    spark: SparkSession,
    bronze_dir: str,
    out_dir: str | None = None,
    table_format: str = "parquet",
) -> DataFrame:
    """Publish ``genres``: one row per movie and genre. A missing id becomes -9999."""
    return _publish("genres", spark, bronze_dir, out_dir, table_format)


def silver_keywords(
    spark: SparkSession,
    bronze_dir: str,
    out_dir: str | None = None,
    table_format: str = "parquet",
) -> DataFrame:
    """Publish ``keywords``: one row per movie and keyword. A missing id becomes -9999."""
    return _publish("keywords", spark, bronze_dir, out_dir, table_format)


def silver_production_companies(
    spark: SparkSession,
    bronze_dir: str,
    out_dir: str | None = None,
    table_format: str = "parquet",
) -> DataFrame:
    """Publish ``production_companies``: one row per movie and company. A missing id becomes -9999."""
    return _publish("production_companies", spark, bronze_dir, out_dir, table_format)


def silver_production_countries(
    spark: SparkSession,
    bronze_dir: str,
    out_dir: str | None = None,
    table_format: str = "parquet",
) -> DataFrame:
    """Publish ``production_countries``: one row per movie and country. A missing code becomes "XX"."""
    return _publish("production_countries", spark, bronze_dir, out_dir, table_format)


def silver_spoken_languages(
    spark: SparkSession,
    bronze_dir: str,
    out_dir: str | None = None,
    table_format: str = "parquet",
) -> DataFrame:
    """Publish ``spoken_languages``: one row per movie and language. A missing code becomes "XX"."""
    return _publish("spoken_languages", spark, bronze_dir, out_dir, table_format)


def silver_movies_mixed_types(
    spark: SparkSession,
    bronze_dir: str,
    out_dir: str | None = None,
    datasets: Sequence[str] = ("movies", "movies_typed"),
    table_format: str = "parquet",
) -> DataFrame:
    """Publish one ``movies`` table from loaders that wrote numbers as either strings or numeric types.

    The files may be in one directory or spread across ``datasets``, of which only the first must exist. Each
    file is cast from its own Parquet schema, so no value is coerced through another file's type.
    """
    names = [
        name
        for name in datasets
        if name == datasets[0] or has_dataset(spark, bronze_dir, name)
    ]
    dfs = [
        build_silver_table(
            "movies", read_bronze(spark, bronze_dir, name, ["id", *MOVIE_ATTRIBUTES])
        )
        for name in names
    ]
    return publish_silver(spark, {"movies": union_all(dfs)}, out_dir, table_format)[
        "movies"
    ]
