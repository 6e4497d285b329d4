"""Streaming appends from bronze files to the silver tables. These streams are stateless and never shuffle."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from silverreel.plans.silver.refresh import summarize_tables
from silverreel.plans.silver.tables import build_silver_table
from silverreel.schemas import CREDITS, MOVIES, SILVER_TABLES, Dataset
from silverreel.sources.bronze import stream_bronze
from silverreel.sources.tables import Table
from silverreel.steps import run_concurrently
from silverreel.streaming.increments import (
    AVAILABLE_NOW,
    MicroBatch,
    Pace,
    run_micro_batches,
)


def stream_to_silver(
    spark: SparkSession,
    bronze_dir: str,
    out_dir: str,
    dataset: Dataset,
    table_names: list[str],
    pace: Pace = AVAILABLE_NOW,
) -> dict[str, DataFrame]:
    """Append a dataset's new files to the given silver tables, and return their contents by name.

    If a run stops after committing a micro-batch to only some tables, the next run applies it to the rest.
    """
    tables = {name: Table(spark, f"{out_dir}/{name}") for name in table_names}

    def append_batch(batch: MicroBatch, name: str) -> None:
        if batch.is_new_to(tables[name]):
            tables[name].append(build_silver_table(name, batch.rows), batch.notes)

    def process_batch(batch: MicroBatch) -> None:
        run_concurrently(
            spark, {name: partial(append_batch, batch, name) for name in table_names}
        )

    stream = stream_bronze(spark, bronze_dir, dataset, pace.file_options).select(
        *dataset.fields
    )
    run_micro_batches(stream, process_batch, tables[table_names[0]], pace)
    return {name: table.read() for name, table in tables.items()}


def stream_silver_cast(
    spark: SparkSession, bronze_dir: str, out_dir: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Append cast records from new credits files to ``cast``, and return that table."""
    return stream_to_silver(spark, bronze_dir, out_dir, CREDITS, ["cast"], pace)["cast"]


def stream_silver_crew(
    spark: SparkSession, bronze_dir: str, out_dir: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Append crew records from new credits files to ``crew``, and return that table."""
    return stream_to_silver(spark, bronze_dir, out_dir, CREDITS, ["crew"], pace)["crew"]


def stream_silver_tables(
    spark: SparkSession, bronze_dir: str, out_dir: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Load the six silver tables derived from movies in a single stream, and return a summary of them."""
    table_names = [name for name, dataset in SILVER_TABLES.items() if dataset == MOVIES]
    return summarize_tables(
        stream_to_silver(spark, bronze_dir, out_dir, MOVIES, table_names, pace)
    )
