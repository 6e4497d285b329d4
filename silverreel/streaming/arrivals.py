"""Streaming reports on feed arrival times.

A watermark bounds streaming state by dropping late data, but late data is exactly what these reports
measure. Their state is therefore stored in tables partitioned by day. Each micro-batch reads and
rewrites only the partitions it has rows for, and files may arrive in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from silverreel.operators.conform import union_with_label
from silverreel.operators.merge import merge_by_day
from silverreel.schemas import CREDITS, DATASETS
from silverreel.sources.bronze import stream_bronze
from silverreel.sources.tables import PARTITION_COLUMN, Table
from silverreel.streaming.increments import (
    AVAILABLE_NOW,
    MicroBatch,
    Pace,
    run_micro_batches,
)


def _aggregate_hourly_metrics(records: DataFrame) -> DataFrame:
    return records.groupBy("window_start").agg(
        expr("count(*) AS records"),
        expr("count_if(without_id) AS records_without_id"),
        expr("count_if(delay_days > 0) AS late_records"),
        expr("max(delay_days) AS max_delay_days"),
    )


def stream_arrival_windows(
    spark: SparkSession, bronze_dir: str, out_dir: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Maintain ``credit_arrivals``: distinct credits record counts and delay metrics per arrival hour.

    Records are deduplicated within and across micro-batches. A record is late if it landed after
    its delivery date. Returns the table, with one row per hour that has a record.
    """
    records_table = Table(spark, f"{out_dir}/credit_records")
    hourly_table = Table(spark, f"{out_dir}/credit_arrivals")
    # Build the timestamp from its fields, because truncation would depend on the session time zone.
    window_start_expr = "make_timestamp_ntz(year(landed_at), month(landed_at), day(landed_at), hour(landed_at), 0, 0)"
    records = stream_bronze(spark, bronze_dir, CREDITS, pace.file_options).selectExpr(
        "export_seq",
        f"{window_start_expr} AS window_start",
        "movie_id IS NULL AS without_id",
        "datediff(date(landed_at), delivery_date) AS delay_days",
    )
    partition_date = expr("date(window_start)")

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_new_to(records_table):
            merge_by_day(
                records_table,
                batch.rows,
                partition_date,
                lambda df: df.distinct(),
                batch.notes,
            )
        if batch.is_new_to(hourly_table):
            updated_partitions = records_table.notes()["merged_parts"]
            hourly_metrics = _aggregate_hourly_metrics(
                records_table.read(parts=updated_partitions)
            ).withColumn(PARTITION_COLUMN, partition_date)
            hourly_table.replace_parts(
                hourly_metrics, updated_partitions or (), batch.notes
            )

    run_micro_batches(records, process_batch, hourly_table, pace)
    return hourly_table.read()


def _match_arrivals(landings: DataFrame) -> DataFrame:
    """Aggregate new arrivals and stored matches into one row per film and delivery date."""
    match_state_expr = """CASE
        WHEN credits_landed IS NULL THEN 'movies_only'
        WHEN movies_landed IS NULL THEN 'credits_only'
        WHEN abs(movies_landed - credits_landed) <= INTERVAL 24 HOURS THEN 'together'
        ELSE 'apart' END"""
    return (
        landings.groupBy("movie_id", "delivery_date")
        .agg(
            expr("min(movies_landed) AS movies_landed"),
            expr("min(credits_landed) AS credits_landed"),
        )
        .selectExpr("*", f"{match_state_expr} AS match_state")
    )


def stream_movies_credits_match(
    spark: SparkSession, bronze_dir: str, out_dir: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Maintain ``delivery_matches``: movies and credits arrival times, and whether they are within 24 hours of each other.

    The table has one row per film and delivery date. ``match_state`` is ``movies_only`` or ``credits_only``
    until the other feed's record arrives, however late, and then becomes ``together`` or ``apart``.
    """
    table = Table(spark, f"{out_dir}/delivery_matches")
    feeds = {
        dataset.name: stream_bronze(
            spark, bronze_dir, dataset, pace.file_options
        ).selectExpr(f"{dataset.id_column} AS movie_id", "delivery_date", "landed_at")
        for dataset in DATASETS
    }
    arrival_time_exprs = [
        f"IF(feed = '{name}', landed_at, NULL) AS {name}_landed" for name in feeds
    ]
    arrivals = (
        union_with_label("feed", feeds)
        .filter("movie_id IS NOT NULL")
        .selectExpr("movie_id", "delivery_date", *arrival_time_exprs)
    )

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_new_to(table):
            unmatched = batch.rows.withColumn("match_state", lit(None).cast("string"))
            merge_by_day(
                table, unmatched, col("delivery_date"), _match_arrivals, batch.notes
            )

    run_micro_batches(arrivals, process_batch, table, pace)
    return table.read()
