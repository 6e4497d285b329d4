"""Merge changes into versioned tables and diff table snapshots."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, struct

from silverreel.sources.tables import PARTITION_COLUMN, CommitMetadata, Table

# Column holding the sequence number of the merge that wrote a row to a keyed table.
MERGE_NO = "merge_no"

# Deduplicates the union of existing and incoming rows to the current records. Must accept its own output.
Resolver = Callable[[DataFrame], DataFrame]


class KeyedTable(Table):
    """A merge-on-read table in which newer rows can supersede older rows with the same key.

    A merge only appends its changes, so its cost depends on the batch size rather than the table size.
    Reads resolve keys across parts, without skew because each part holds at most one version of a
    key. Small parts are compacted as they accumulate, which physically removes superseded rows.
    """

    max_appended_parts = 8

    def __init__(self, spark: SparkSession, path: str, resolve: Resolver) -> None:
        super().__init__(spark, path)
        self._resolve = resolve

    def read(
        self, version: int | None = None, parts: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table, excluding superseded rows. A single-part table needs no shuffle."""
        df = super().read(version, parts)
        return (
            self._resolve(df) if len(self.version(version).folders) > 1 else df
        ).drop(MERGE_NO)

    def read_keys(self, keys: DataFrame) -> DataFrame:
        """Read the current records for ``keys``, filtering before resolving versions."""
        return self._resolve(super().read().join(keys, keys.columns, "semi")).drop(
            MERGE_NO
        )

    def merge(self, changes: DataFrame, metadata: CommitMetadata | None = None) -> None:
        """Atomically upsert ``changes``, which must contain at most one version per key."""
        latest = self.version()
        self.append(
            changes.withColumn(MERGE_NO, lit(latest.number + 1 if latest else 1)),
            metadata,
        )

    def compact(self) -> None:
        """Compact all parts into one, so reads avoid a shuffle until the next merge."""
        self.overwrite(self._resolve(super().read()), self.notes())

    def _folded(self, df: DataFrame) -> DataFrame:
        return self._resolve(df)


def latest_version_resolver(key: str, sequence_col: str) -> Resolver:
    """Return a resolver that keeps all rows with the highest ``sequence_col`` per key.

    If that version was merged more than once, only the rows from the earliest merge are kept.
    """

    def resolve(df: DataFrame) -> DataFrame:
        rank = F.rank().over(
            Window.partitionBy(key).orderBy(desc(sequence_col), MERGE_NO)
        )
        return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")

    return resolve


def merge_by_day(
    table: Table,
    changes: DataFrame,
    day: Column,
    resolve: Resolver,
    metadata: CommitMetadata,
) -> None:
    """Merge into a table partitioned by ``day``, rewriting only the partitions affected by ``changes``.

    The ``merged_parts`` commit metadata lists those partitions for downstream steps, or is None for a new table.
    """
    affected_days = None
    if table.exists():
        affected_days = sorted(
            str(row[0]) for row in changes.select(day).distinct().collect()
        )
        changes = table.read(parts=affected_days).unionByName(changes)
    table.replace_parts(
        resolve(changes).withColumn(PARTITION_COLUMN, day),
        affected_days or (),
        {**metadata, "merged_parts": affected_days},
    )


def diff_rows(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Return the ``inserted``, ``deleted`` and ``updated`` keys, with ``changed_columns`` for updates."""
    columns = sorted(name for name in new.columns if name != key)
    changed_columns_sql = ", ".join(
        f"IF(old.`{name}` <=> new.`{name}`, NULL, '{name}')" for name in columns
    )
    return (
        old.select(key, struct(*columns).alias("old"))
        .join(new.select(key, struct(*columns).alias("new")), key, "full")
        .filter("NOT old <=> new")
        .selectExpr(
            key,
            "CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'deleted' ELSE 'updated' END AS change_type",
            f"IF(change_type = 'updated', concat_ws(',', {changed_columns_sql}), NULL) AS changed_columns",
        )
    )
