"""Completeness checks, join integrity checks and previews for the silver tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, lit, struct, to_json

from silverreel.operators.conform import (
    union_with_label,
    union_all,
    fill_missing_counts,
)
from silverreel.plans.silver.refresh import refresh_silver
from silverreel.plans.silver.tables import build_silver
from silverreel.schemas import CREDITS, DATASETS, JSON_LISTS, MOVIES, SILVER_TABLES
from silverreel.sources.bronze import read_bronze
from silverreel.steps import run_concurrently
from silverreel.workspace import materialize_with_metrics, create_local_df


class IncompleteSilverError(RuntimeError):
    """Raised when a silver table has missing or extra films compared with bronze."""


def check_completeness(
    spark: SparkSession, bronze_dir: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Reconcile the film ids in published silver tables against bronze, and raise on any mismatch.

    Null counts as one film id. ``films_empty`` counts films that have only placeholder rows in a table.
    """

    def select_film_flags(name: str, df: DataFrame) -> DataFrame:
        has_content = lit(True)
        if spec := JSON_LISTS.get(name):
            has_non_key_value = " OR ".join(
                f"`{field}` IS NOT NULL" for field in spec.fields if field != spec.key
            )
            has_content = (df[spec.key] != spec.fill) | expr(has_non_key_value)
        return df.withColumn("has_content", has_content).selectExpr(
            "try_cast(movie_id AS bigint) AS film", "false AS in_bronze", "has_content"
        )

    expected_dfs = [
        read_bronze(spark, bronze_dir, dataset.name)
        .withColumn("table_name", explode(lit(table_names)))
        .selectExpr(
            "table_name",
            f"try_cast({dataset.id_column} AS bigint) AS film",
            "true AS in_bronze",
        )
        .withColumn("has_content", lit(False))
        for dataset in DATASETS
        if (table_names := [name for name in tables if SILVER_TABLES[name] == dataset])
    ]
    actual_df = union_with_label(
        "table_name", {name: select_film_flags(name, df) for name, df in tables.items()}
    )
    counts = (
        union_all([actual_df, *expected_dfs])
        .groupBy("table_name", "film")
        .agg(
            expr("any(in_bronze) AS expected"),
            expr("any(NOT in_bronze) AS found"),
            expr("any(has_content) AS has_content"),
        )
        .groupBy("table_name")
        .agg(
            expr("count_if(expected) AS films_in"),
            expr("count_if(found) AS films_out"),
            expr("count_if(NOT found) AS films_lost"),
            expr("count_if(NOT expected) AS films_added"),
            expr("count_if(found AND NOT has_content) AS films_empty"),
        )
    )
    report, metrics = materialize_with_metrics(
        fill_missing_counts(counts, "table_name", tables),
        faulty=expr("collect_set(IF(films_lost + films_added > 0, table_name, NULL))"),
    )
    if metrics["faulty"]:
        raise IncompleteSilverError(
            f"films were lost or added in {', '.join(sorted(metrics['faulty']))}"
        )
    return report


def silver_completeness(
    spark: SparkSession, bronze_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish silver and check that every table contains exactly the films of its bronze source.

    A missing or extra film fails the run. Otherwise returns the bronze and silver film counts per table,
    plus ``films_empty``, the number of films with only placeholder rows.
    """
    return check_completeness(
        spark, bronze_dir, refresh_silver(spark, bronze_dir, out_dir)
    )


def check_joins(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report duplicate rows and join cardinality against ``movies`` for each published silver table.

    Both sides are pre-aggregated by film, so even a heavily skewed film id is a single row in the join.
    """

    def count_rows_per_film(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*df.columns)
            .count()
            .groupBy(expr("try_cast(movie_id AS bigint) AS film"))
            .agg(F.sum("count").alias("rows"), count("*").alias("distinct_rows"))
        )

    match_counts = (
        tables["movies"]
        .groupBy(expr("try_cast(movie_id AS bigint) AS film"))
        .agg(count("*").alias("matches"))
    )
    counts = (
        union_with_label(
            "table_name", {name: count_rows_per_film(df) for name, df in tables.items()}
        )
        .join(match_counts, "film", "left")
        .groupBy("table_name")
        .agg(
            expr("sum(rows) AS row_count"),
            expr("sum(rows - distinct_rows) AS repeated_rows"),
            expr("sum(rows) FILTER (WHERE film IS NULL) AS rows_without_id"),
            expr(
                "sum(rows) FILTER (WHERE film IS NOT NULL AND matches IS NULL) AS orphan_rows"
            ),
            expr("sum(rows) FILTER (WHERE matches = 1) AS single_rows"),
            expr("sum(rows) FILTER (WHERE matches > 1) AS multiplied_rows"),
            expr("sum(rows * matches) AS joined_rows"),
        )
    )
    return fill_missing_counts(counts, "table_name", tables)


def silver_join_integrity(
    spark: SparkSession, bronze_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish silver and count, per table, the duplicates and the rows that a join to movies drops or fans out.

    Silver keeps every delivered version of a film, so a plain join on ``movie_id`` inflates sums. Each row
    has a null join key, is an orphan, or matches one or several movies rows. ``joined_rows`` is the row count
    of the inner join. Findings never fail the run.
    """
    return check_joins(refresh_silver(spark, bronze_dir, out_dir))


def preview(
    spark: SparkSession, tables: Mapping[str, DataFrame], rows: int = 5
) -> DataFrame:
    """Return up to ``rows`` rows of each table as JSON objects, including nulls and without truncation.

    ``take`` scans one partition and reads more only if needed, whereas a limit inside a
    larger plan would open every file of the table.
    """

    def take_json_rows(df: DataFrame) -> list[str]:
        row_json = to_json(struct("*"), {"ignoreNullFields": "false"})
        return [row[0] for row in df.select(row_json).take(rows)]

    samples = run_concurrently(
        spark, {name: partial(take_json_rows, df) for name, df in tables.items()}
    )
    numbered_rows = [
        (name, row_no, row)
        for name, sample in samples.items()
        for row_no, row in enumerate(sample, 1)
    ]
    return create_local_df(
        spark, numbered_rows, "table_name string, row_no int, row_json string"
    )


def silver_preview(spark: SparkSession, bronze_dir: str, rows: int = 5) -> DataFrame:
    """Preview a few rows of each silver table built from current bronze data, without publishing anything."""
    tables = build_silver(
        read_bronze(spark, bronze_dir, CREDITS.name),
        read_bronze(spark, bronze_dir, MOVIES.name),
    )
    return preview(spark, tables, rows)
