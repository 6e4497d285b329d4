"""Full refresh of silver from bronze, standalone or as part of the daily pipeline."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, count_if, expr, lit

from silverreel.operators.conform import union_with_label, fill_missing_counts
from silverreel.plans.silver.publishing import publish_silver
from silverreel.plans.silver.tables import build_silver
from silverreel.schemas import DATASETS, JSON_LISTS
from silverreel.sources.bronze import read_bronze
from silverreel.sources.landing import ROWS_PER_FILE, land_deliveries
from silverreel.steps import run_concurrently, with_retry


def summarize_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows, distinct films and rows with an imputed key in each silver table."""

    def flag_imputed_rows(name: str, df: DataFrame) -> DataFrame:
        spec = JSON_LISTS.get(name)
        is_imputed = df[spec.key] == spec.fill if spec else lit(False)
        return df.select(
            expr("string(movie_id) AS movie_id"), is_imputed.alias("imputed")
        )

    counts = (
        union_with_label(
            "table_name",
            {name: flag_imputed_rows(name, df) for name, df in tables.items()},
        )
        .groupBy("table_name")
        .agg(
            count("*").alias("row_count"),
            count_distinct("movie_id").alias("film_count"),
            count_if("imputed").alias("imputed_count"),
        )
    )
    return fill_missing_counts(counts, "table_name", tables)


def bronze_to_silver(
    spark: SparkSession,
    bronze_dir: str,
    out_dir: str | None = None,
    table_format: str = "parquet",
    run_id: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Fully refresh the eight silver tables from bronze, and summarize the published tables.

    A missing bronze column fails the run before anything is written, and each table is replaced atomically.
    To resume an interrupted run without rewriting its published tables, reuse its ``run_id``.
    Analysts can then read each table by path, or query ``database``, which is named after ``out_dir`` by default.
    Returns the row, film and imputed key counts per table.
    """
    return summarize_tables(
        refresh_silver(spark, bronze_dir, out_dir, table_format, run_id, database)
    )


def refresh_silver(
    spark: SparkSession,
    bronze_dir: str,
    silver_dir: str | None = None,
    table_format: str = "parquet",
    run_id: str | None = None,
    database: str | None = None,
) -> dict[str, DataFrame]:
    """Fully refresh the eight silver tables from bronze, and return the published tables."""
    tables = build_silver(
        *(
            read_bronze(spark, bronze_dir, dataset.name, dataset.fields)
            for dataset in DATASETS
        )
    )
    return publish_silver(
        spark, tables, silver_dir, table_format, run_id, database=database
    )


def daily_refresh(
    spark: SparkSession,
    source_dir: str,
    bronze_dir: str,
    silver_dir: str,
    table_format: str = "parquet",
    rows_per_file: int = ROWS_PER_FILE,
    retries: int = 1,
    retry_delay_seconds: float = 5.0,
    database: str | None = None,
) -> DataFrame:
    """Run the daily pipeline: ingest both CSV deliveries concurrently, then rebuild silver.

    A failed step is retried after a delay and fails the run once its retries are exhausted. Every step
    is idempotent.
    """
    retry = partial(with_retry, retries=retries, delay_seconds=retry_delay_seconds)
    ingest = partial(
        land_deliveries, spark, source_dir, bronze_dir, rows_per_file=rows_per_file
    )
    ingest_tasks = {
        dataset: partial(retry, f"landing {dataset.name}", partial(ingest, dataset))
        for dataset in DATASETS
    }
    run_concurrently(spark, ingest_tasks)
    publish = partial(
        bronze_to_silver,
        spark,
        bronze_dir,
        silver_dir,
        table_format,
        uuid.uuid4().hex,
        database,
    )
    return retry("publishing silver", publish)
