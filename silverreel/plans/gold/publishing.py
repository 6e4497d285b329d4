"""The daily run of the gold layer: the analysts' standing questions, answered into tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from silverreel.operators.conform import union_with_label, fill_missing_counts
from silverreel.plans.gold.actors import top_grossing_per_actor
from silverreel.plans.gold.careers import crew_career
from silverreel.plans.gold.directors import director_crew_pairs
from silverreel.plans.gold.genres import genre_revenue
from silverreel.plans.gold.releases import release_period_revenue
from silverreel.plans.history.merges import refresh_snapshot
from silverreel.sources.tables import publish_parquet
from silverreel.steps import run_concurrently
from silverreel.workspace import scratch_dir

PUBLISHED_REPORTS = (
    top_grossing_per_actor,
    genre_revenue,
    release_period_revenue,
    director_crew_pairs,
    crew_career,
)


def gold_refresh(
    spark: SparkSession, bronze_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge newly landed rows into the snapshot, publish the standing reports from it, and count their rows.

    Each delivery's JSON is parsed once, instead of all of bronze once per report and day.
    """
    out_dir = out_dir or scratch_dir(spark, "gold")
    refresh_snapshot(spark, bronze_dir, out_dir)
    reports = {report.__name__: report for report in PUBLISHED_REPORTS}

    def publish(name: str) -> DataFrame:
        return publish_parquet(reports[name](spark, out_dir), name, out_dir).select()

    stored = run_concurrently(spark, {name: partial(publish, name) for name in reports})
    counts = (
        union_with_label("table_name", stored)
        .groupBy("table_name")
        .agg(count("*").alias("row_count"))
    )
    return fill_missing_counts(counts, "table_name", reports)
