"""Per-feed ingestion entry points, for schedulers that run the daily pipeline's steps as separate tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from silverreel.schemas import CREDITS, MOVIES, Dataset
from silverreel.sources.bronze import read_bronze
from silverreel.sources.landing import ROWS_PER_FILE, land_deliveries


def _ingest(
    spark: SparkSession,
    source_dir: str,
    bronze_dir: str,
    dataset: Dataset,
    rows_per_file: int,
) -> DataFrame:
    land_deliveries(spark, source_dir, bronze_dir, dataset, rows_per_file)
    return read_bronze(spark, bronze_dir, dataset.name).select(
        *dataset.fields, "delivery_date"
    )


def ingest_credits_csv(
    spark: SparkSession,
    source_dir: str,
    bronze_dir: str,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Ingest new credits CSV files into bronze, preserving their long JSON fields.

    Records that fail to load are quarantined under ``rejects``, and reruns are idempotent.
    Returns all credits records in bronze after ingestion, each with its ``delivery_date``.
    """
    return _ingest(spark, source_dir, bronze_dir, CREDITS, rows_per_file)


def ingest_movies_csv(
    spark: SparkSession,
    source_dir: str,
    bronze_dir: str,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Ingest new movies CSV files into bronze, preserving multi-line overviews and JSON fields.

    Records that fail to load are quarantined under ``rejects``, and reruns are idempotent.
    Returns all movies records in bronze after ingestion, each with its ``delivery_date``.
    """
    return _ingest(spark, source_dir, bronze_dir, MOVIES, rows_per_file)
