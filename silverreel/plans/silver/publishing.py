"""Publishing silver tables so that analysts can read them by path or catalog name, without this library."""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from silverreel.schemas import SILVER_TABLES
from silverreel.sources.tables import (
    TransactionalTable,
    PlainTable,
    Table,
    open_table,
    get_publish_target,
)
from silverreel.steps import run_concurrently
from silverreel.workspace import scratch_dir

log = logging.getLogger(__name__)


def default_database(silver_dir: str) -> str:
    """Derive a database name from the lowercased directory name, replacing non-alphanumerics with "_"."""
    return re.sub(r"[^a-z0-9]", "_", silver_dir.rstrip("/").rpartition("/")[2].lower())


def register_catalog_view(
    table: Table | PlainTable | TransactionalTable, database: str | None = None
) -> None:
    """Register a table as the view ``<database>.<directory name>`` for all sessions sharing the catalog.

    A view is used because, unlike a catalog table, it leaves no session with a stale cached file listing.
    """
    base_dir, _, name = table.path.rpartition("/")
    database = database or default_database(base_dir)
    columns = ", ".join(
        f"CAST(`{column}` AS {data_type}) AS `{column}`"
        for column, data_type in table.read().dtypes
    )
    table.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {base_dir + '/_database'!r}"
    )
    table.spark.sql(
        f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS SELECT {columns} FROM {table.relation()}"
    )


def publish_silver(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    silver_dir: str | None,
    table_format: str = "parquet",
    run_id: str | None = None,
    workers: int | None = None,
    database: str | None = None,
) -> dict[str, DataFrame]:
    """Atomically overwrite each table at ``<silver_dir>/<name>``, and return the published tables.

    Each table can then be read by path, or queried by name in ``database``, which is named after
    ``silver_dir`` by default. Without ``silver_dir``, tables go to a scratch directory and are not registered.

    After a failure, retrying with the same ``run_id`` skips the tables that run already published
    and writes only the rest.
    """
    base_dir = (silver_dir or scratch_dir(spark, "silver")).rstrip("/")

    def publish_table(name: str) -> DataFrame:
        table = get_publish_target(spark, f"{base_dir}/{name}", table_format)
        if run_id is not None and table.notes().get("run_id") == run_id:
            log.info("%s is already published by run %s", name, run_id)
            published_df = table.read()
        else:
            published_df = table.overwrite(tables[name], {"run_id": run_id})
        if silver_dir:
            register_catalog_view(table, database)
        return published_df

    return run_concurrently(
        spark, {name: partial(publish_table, name) for name in tables}, workers
    )


def read_silver(
    spark: SparkSession, silver_dir: str, table_format: str = "parquet"
) -> dict[str, DataFrame]:
    """Read the latest published version of the eight silver tables, keyed by name."""
    return {
        name: open_table(spark, f"{silver_dir}/{name}", table_format).read()
        for name in SILVER_TABLES
    }
