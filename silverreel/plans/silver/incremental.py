"""Incremental silver refresh that matches a full rebuild while reprocessing only changed delivery dates."""

from __future__ import annotations

import logging
from collections import defaultdict
from dataclasses import replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, xxhash64

from silverreel.plans.silver.publishing import register_catalog_view
from silverreel.plans.silver.refresh import summarize_tables
from silverreel.plans.silver.tables import build_silver_table
from silverreel.schemas import DATASETS, SILVER_TABLES, Dataset
from silverreel.sources.bronze import find_dataset_paths, read_holdings
from silverreel.sources.storage import Storage
from silverreel.sources.tables import PARTITION_COLUMN, PlainTable, Table
from silverreel.steps import run_concurrently
from silverreel.workspace import scratch_dir

log = logging.getLogger(__name__)


def _compute_daily_checksums(bronze_df: DataFrame, *keys: str) -> list[tuple]:
    """Compute a checksum per ``keys`` and delivery date that changes when records are added or removed."""
    checksum_expr = F.sum(xxhash64("export_seq").cast("decimal(28, 0)"))
    rows = bronze_df.groupBy(*keys, "delivery_date").agg(checksum_expr).collect()
    return [(*key, str(day), int(checksum)) for *key, day, checksum in rows]


class _BronzeChecksums:
    """Checksums of a bronze dataset by delivery date, both in total (``days``) and per load (``loads``).

    A load is scanned only if it is missing from ``cached_loads`` or its files have changed.
    """

    def __init__(
        self,
        spark: SparkSession,
        bronze_dir: str,
        dataset: Dataset,
        cached_loads: dict[str, Any],
    ) -> None:
        self._read = partial(read_holdings, spark)
        self._held = find_dataset_paths(spark, bronze_dir, dataset.name)
        storage = Storage(spark, bronze_dir)
        self.loads, changed_loads = {}, {}
        for load in self._held.loads:
            summary = storage.summary(load)
            if cached_loads.get(load, {}).get("summary") == summary:
                self.loads[load] = cached_loads[load]
            else:
                self.loads[load], changed_loads[load.rpartition("/")[2]] = {
                    "summary": summary,
                    "days": {},
                }, load
        if changed_loads:
            changed_df = self._read(
                replace(self._held, loads=list(changed_loads.values()), others=())
            )
            for name, day, checksum in _compute_daily_checksums(
                changed_df.withColumn("load", expr("split_part(batch_file, '/', -2)")),
                "load",
            ):
                self.loads[changed_loads[name]]["days"][day] = checksum

        self.days: dict[str, int] = defaultdict(int)
        if self._held.others:
            self.days.update(
                _compute_daily_checksums(
                    self._read(replace(self._held, loads=()), dataset.fields)
                )
            )
        for load in self.loads.values():
            for day, checksum in load["days"].items():
                self.days[day] += checksum

    def rows(self, days: list[str]) -> DataFrame:
        """Read the bronze rows for the given delivery dates, skipping loads that contain none of them."""
        loads = [
            load
            for load, metadata in self.loads.items()
            if metadata["days"].keys() & days
        ]
        date_filter = col("delivery_date").isin([lit(day).cast("date") for day in days])
        return self._read(replace(self._held, loads=loads)).filter(date_filter)


def _rebuild_changed_partitions(
    table: Table, name: str, checksums: _BronzeChecksums
) -> DataFrame:
    """Rebuild the partitions of silver table ``name`` whose checksums have changed, and return the table."""
    previous = table.notes().get("days", {})
    stale_days = sorted(
        day
        for day in previous.keys() | checksums.days.keys()
        if previous.get(day) != checksums.days.get(day)
    )
    if table.exists() and not stale_days:
        return table.read()
    log.info("rebuilding %d delivery days of %s", len(stale_days), name)
    rebuilt_df = build_silver_table(
        name,
        checksums.rows(stale_days).withColumn(PARTITION_COLUMN, col("delivery_date")),
        carry=[PARTITION_COLUMN],
    )
    return table.replace_parts(
        rebuilt_df, stale_days, {"days": dict(checksums.days), "loads": checksums.loads}
    )


def incremental_silver(
    spark: SparkSession,
    bronze_dir: str,
    out_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Refresh the eight silver tables by rebuilding only the delivery dates that changed in bronze.

    Produces the same tables and summary as ``bronze_to_silver`` without reprocessing the full history.
    Late-arriving files and withdrawn deliveries are detected automatically, and the next run completes
    an interrupted one. The tables are updated per partition, so they cannot be read as plain directories:
    query them by name in ``database``, which is named after ``out_dir`` by default.
    """
    base_dir = (out_dir or scratch_dir(spark, "silver")).rstrip("/")
    tables = {name: Table(spark, f"{base_dir}/{name}") for name in SILVER_TABLES}

    def compute_checksums(dataset: Dataset) -> _BronzeChecksums:
        return _BronzeChecksums(
            spark,
            bronze_dir,
            dataset,
            tables[dataset.lists[0].name].notes().get("loads", {}),
        )

    checksums = run_concurrently(
        spark, {dataset: partial(compute_checksums, dataset) for dataset in DATASETS}
    )

    def publish_table(name: str) -> DataFrame:
        # Retire the files of an earlier full rebuild, or path-based readers would treat them as current.
        if (plain_table := PlainTable(spark, tables[name].path)).version():
            plain_table.retire()
        published_df = _rebuild_changed_partitions(
            tables[name], name, checksums[SILVER_TABLES[name]]
        )
        if out_dir:
            register_catalog_view(tables[name], database)
        return published_df

    return summarize_tables(
        run_concurrently(spark, {name: partial(publish_table, name) for name in tables})
    )
