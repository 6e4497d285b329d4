"""Incrementally merge new bronze data into stored tables.

Each table has a checkpoint table, ``<table>_merged``, that records the last merged load and every other merged
file. A run therefore reads only new files and misses none, regardless of their timestamps. Rows are merged in
batches by landing time. Each batch is committed together with its watermark, and merges are idempotent,
so a run can safely be interrupted at any point.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, count_if, isnull

from silverreel.operators.conform import (
    cast_columns,
    union_with_label,
    fill_missing_counts,
)
from silverreel.operators.merge import KeyedTable, latest_version_resolver
from silverreel.operators.ranking import get_latest_records
from silverreel.plans.current import (
    list_elements,
    film_table,
    get_latest_film_records,
    snapshot_table,
)
from silverreel.plans.silver.tables import build_silver_table
from silverreel.schemas import (
    INGESTION_COLUMNS,
    DATASETS,
    JSON_LISTS,
    MOVIE_ATTRIBUTES,
    SILVER_TABLES,
    Dataset,
)
from silverreel.sources.bronze import (
    LANDED_MARKER,
    DatasetPaths,
    find_dataset_paths,
    list_files,
    read_holdings,
)
from silverreel.sources.storage import Storage, escape_glob
from silverreel.sources.tables import Table
from silverreel.steps import run_concurrently
from silverreel.workspace import scratch_dir, create_local_df


def _find_unmerged_loads(
    checkpoint: Table, paths: DatasetPaths
) -> tuple[DatasetPaths, list[Row]]:
    """Return the unmerged complete loads and other files, plus the checkpoint rows to append for those files."""
    spark = checkpoint.spark
    last_load = checkpoint.notes().get("last_load", "")
    new_loads = (load for load in paths.loads if load.rpartition("/")[2] > last_load)
    loads = list(
        itertools.takewhile(
            lambda load: Storage(spark, load).exists(f"{load}/{LANDED_MARKER}"),
            new_loads,
        )
    )
    files = []
    if paths.others:
        listing = list_files(spark, paths.others).selectExpr(
            "path", "length", "unix_millis(modificationTime) AS written"
        )
        files = sorted(
            (
                listing.join(checkpoint.read(), listing.columns, "anti")
                if checkpoint.exists()
                else listing
            ).collect()
        )
    return (
        replace(paths, loads=loads, others=[escape_glob(file.path) for file in files]),
        files,
    )


def _landed(bronze: DataFrame, after: str, through: str | None = None) -> DataFrame:
    if after:
        bronze = bronze.filter(f"landed_at > TIMESTAMP_NTZ '{after}'")
    return (
        bronze.filter(f"landed_at <= TIMESTAMP_NTZ '{through}'") if through else bronze
    )


def _compute_load_boundaries(pending: DataFrame, loads: int) -> list[str]:
    """Split the pending rows' landing time range into equal intervals and return their upper bounds."""
    min_time, max_time = pending.agg(F.min("landed_at"), F.max("landed_at")).first()
    if min_time is None:
        return []
    upper_bounds = [
        max_time - (max_time - min_time) * remaining / loads
        for remaining in reversed(range(loads))
    ]
    return sorted({bound.isoformat(" ", "microseconds") for bound in upper_bounds})


def rows_without_id(table: Table) -> KeyedTable:
    """Return the quarantine table for ``table``: deduplicated bronze rows that have no film id to merge on."""
    return KeyedTable(
        table.spark,
        f"{table.path}_without_id",
        latest_version_resolver("export_seq", "export_seq"),
    )


def merge_new_loads(
    table: KeyedTable,
    bronze_dir: str,
    dataset: Dataset,
    build_changes: Callable[[DataFrame], DataFrame],
    loads: int,
) -> DataFrame:
    """Update ``table`` in ``loads`` batches and return its contents. ``build_changes`` transforms each batch."""
    spark = table.spark
    checkpoint = Table(spark, f"{table.path}_merged")
    pending, files = _find_unmerged_loads(
        checkpoint, find_dataset_paths(spark, bronze_dir, dataset.name)
    )
    if table.exists() and not pending.loads and not files:
        return table.read()
    bronze = cast_columns(read_holdings(spark, pending), {dataset.id_column: "bigint"})
    # An interrupted run's watermark is valid only for the exact same set of input files.
    input_hash = hashlib.sha256(repr((pending.loads, files)).encode()).hexdigest()

    def merge_batches() -> None:
        metadata = table.notes()
        watermark = (
            metadata["landed_through"] if metadata.get("batch") == input_hash else ""
        )
        for start, end in itertools.pairwise(
            [watermark, *_compute_load_boundaries(_landed(bronze, watermark), loads)]
        ):
            table.merge(
                build_changes(_landed(bronze, start, end)),
                {"batch": input_hash, "landed_through": end},
            )
        if not table.exists():
            table.merge(build_changes(bronze.filter("false")))

    def quarantine_null_ids() -> None:
        string_columns = [col(name).cast("string") for name in dataset.fields[1:]]
        null_id_rows = bronze.filter(isnull(dataset.id_column)).select(
            *string_columns, *INGESTION_COLUMNS
        )
        rows_without_id(table).merge(null_id_rows.dropDuplicates(["export_seq"]))

    run_concurrently(spark, {"merge": merge_batches, "set aside": quarantine_null_ids})
    last_load = (
        {"last_load": pending.loads[-1].rpartition("/")[2]}
        if pending.loads
        else checkpoint.notes()
    )
    checkpoint.append(
        create_local_df(spark, files, "path string, length bigint, written bigint"),
        last_load,
    )
    return table.read()


def silver_changes(name: str, load: DataFrame) -> DataFrame:
    """Build rows of the silver table ``name``, with ``export_seq``, from each film's latest record in a load."""
    return build_silver_table(
        name,
        get_latest_records(load, SILVER_TABLES[name].id_column, "export_seq"),
        carry=["export_seq"],
    )


def _merge_silver(
    name: str, spark: SparkSession, bronze_dir: str, out_dir: str | None, loads: int
) -> DataFrame:
    table = film_table(
        spark, f"{out_dir or scratch_dir(spark, 'merged')}/current_{name}"
    )
    return merge_new_loads(
        table, bronze_dir, SILVER_TABLES[name], partial(silver_changes, name), loads
    )


def movies_upsert(
    spark: SparkSession, bronze_dir: str, out_dir: str | None = None, loads: int = 3
) -> DataFrame:
    """Upsert newly landed movies records, keeping one current row per film with its ``export_seq``.

    Pending rows are merged in ``loads`` batches by landing time, and an interrupted run resumes after the
    last completed batch. A row fully replaces the stored one if its ``export_seq`` is higher, so stale rows
    and duplicates have no effect. Returns the table ``current_movies``.
    """
    return _merge_silver("movies", spark, bronze_dir, out_dir, loads)


def crew_replace_merge(
    spark: SparkSession, bronze_dir: str, out_dir: str | None = None, loads: int = 3
) -> DataFrame:
    """Update the crew table. Newer credits replace all of a film's rows, so removed crew members are deleted.

    Pending rows are merged in ``loads`` batches by landing time; stale rows and duplicates have no
    effect. Returns the table ``current_crew``: the silver crew columns and the ``export_seq`` of the
    source record.
    """
    return _merge_silver("crew", spark, bronze_dir, out_dir, loads)


def _snapshot_changes(dataset: Dataset, load: DataFrame) -> DataFrame:
    attributes = [name for name in dataset.fields if name in MOVIE_ATTRIBUTES]
    lists = {
        spec.name: list_elements(spec.name, *spec.delivered_fields)
        for spec in dataset.lists
    }
    return get_latest_film_records(load, dataset, *attributes, **lists)


def refresh_snapshot(
    spark: SparkSession, bronze_dir: str, snapshot_dir: str
) -> dict[Dataset, DataFrame]:
    """Merge newly landed data into the snapshot and return its two tables as stored."""

    def refresh(dataset: Dataset) -> DataFrame:
        table = snapshot_table(spark, snapshot_dir, dataset)
        return merge_new_loads(
            table, bronze_dir, dataset, partial(_snapshot_changes, dataset), loads=1
        )

    return run_concurrently(
        spark, {dataset: partial(refresh, dataset) for dataset in DATASETS}
    )


def catalogue_snapshot(
    spark: SparkSession, bronze_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store each film's latest attributes and lists, typed and parsed, for reports to read instead of bronze.

    Each run parses only the data landed since the previous run. Returns, per list, the number of ``films``
    in its dataset, the number of ``films_with_elements`` and the total number of ``elements``.
    """
    snapshot = refresh_snapshot(
        spark, bronze_dir, out_dir or scratch_dir(spark, "snapshot")
    )
    sizes = {
        name: snapshot[spec.dataset].select(array_size(name).alias("size"))
        for name, spec in JSON_LISTS.items()
    }
    counts = (
        union_with_label("list_name", sizes)
        .groupBy("list_name")
        .agg(
            count("*").alias("films"),
            count_if(col("size") > 0).alias("films_with_elements"),
            F.sum("size").alias("elements"),
        )
    )
    return fill_missing_counts(counts, "list_name", JSON_LISTS)
