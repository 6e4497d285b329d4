"""Delivery-level quality checks: rejected records, missing days, duplicates and late-arriving rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit

from silverreel.operators.conform import union_with_label
from silverreel.schemas import INGESTION_COLUMNS, DATASETS, Dataset
from silverreel.sources.bronze import read_bronze
from silverreel.sources.csv_records import extract_delimiters, reject_reason
from silverreel.sources.tables import publish_parquet


def rejected_records(records: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Return the records ingestion would reject. Inputs need ``file_name``, ``record_no`` and ``csv_text``."""
    validated = {
        dataset.name: df.filter("record_no != 0")
        .withColumn("punctuation", extract_delimiters("csv_text"))
        .select(
            "file_name",
            "record_no",
            reject_reason(dataset.fields, dataset.id_column).alias("reason"),
            "csv_text",
        )
        for dataset, df in records.items()
    }
    return union_with_label("dataset", validated).filter("reason IS NOT NULL")


def csv_reject_report(
    spark: SparkSession, records_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the rejected CSV records, with their rejection reasons, for the data provider to fix.

    ``records_dir`` holds the raw records of each dataset as ``<dataset>_csv.parquet``; record 0 of
    a file is its header.
    """
    records = {
        dataset: spark.read.parquet(f"{records_dir}/{dataset.name}_csv.parquet")
        for dataset in DATASETS
    }
    return publish_parquet(rejected_records(records), "rejected_records", out_dir)


def delivery_audit(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Count files, rows, duplicates, late-arriving rows and new films per dataset and calendar day.

    ``repeated_rows`` counts duplicates, ``late_rows`` counts rows that landed after their delivery date, and
    ``new_films`` counts films not seen in an earlier delivery of the dataset. Missing days have zero counts.
    """
    bronze_df = union_with_label(
        "dataset",
        {
            dataset.name: read_bronze(spark, bronze_dir, dataset.name).selectExpr(
                f"{dataset.id_column} AS movie_id", *INGESTION_COLUMNS
            )
            for dataset in DATASETS
        },
    )
    delivery_keys = ["dataset", "delivery_date"]
    row_counts = bronze_df.groupBy(*delivery_keys).agg(
        expr("count(*) AS row_count"),
        expr("count(*) - count(DISTINCT export_seq) AS repeated_rows"),
        expr("count_if(date(landed_at) > delivery_date) AS late_rows"),
        expr("count_if(movie_id IS NULL) AS rows_without_id"),
    )
    file_counts = bronze_df.groupBy(*delivery_keys).agg(
        expr("count(DISTINCT batch_file) AS file_count")
    )
    # The collected set is bounded: at most one entry per calendar day, however often a film was delivered.
    film_counts = (
        bronze_df.filter("movie_id IS NOT NULL")
        .groupBy("dataset", "movie_id")
        .agg(expr("sort_array(collect_set(delivery_date)) AS days"))
        .selectExpr("dataset", "posexplode(days) AS (earlier_days, delivery_date)")
        .groupBy(*delivery_keys)
        .agg(
            expr("count(*) AS film_count"),
            expr("count_if(earlier_days = 0) AS new_films"),
        )
    )
    date_spine = (
        bronze_df.agg(expr("sequence(min(delivery_date), max(delivery_date)) AS days"))
        .select(explode("days").alias("delivery_date"))
        .withColumn("dataset", explode(lit([dataset.name for dataset in DATASETS])))
    )
    for counts in (file_counts, row_counts, film_counts):
        date_spine = date_spine.join(counts, delivery_keys, "left")
    return date_spine.fillna(0)
