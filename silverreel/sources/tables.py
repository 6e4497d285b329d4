"""Tables with atomic writes.

Spark overwrites a plain directory by deleting it before writing, so an interrupted run leaves
readers with no data. Here each write is staged in a new directory that ordinary readers ignore.

A :class:`PlainTable` then swaps that directory into place, so any tool can read it. A
:class:`Table` supports partition-level updates. Each version is committed through a small
numbered manifest that lists its data directories::

    movies/_versions/0000000002.json
    movies/_parts/data-5f0c.../part-*.parquet

Uncommitted directories are never read, and nothing is deleted. Concurrent writers are not supported.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from silverreel.sources.storage import Storage
from silverreel.workspace import scratch_dir

# If present, this column partitions the write (one directory per value) and is excluded from the stored schema.
PARTITION_COLUMN = "part"

CommitMetadata = Mapping[str, Any]
Audit = Callable[[DataFrame], None]


def _stored_schema(df: DataFrame) -> StructType:
    return StructType([field for field in df.schema if field.name != PARTITION_COLUMN])


@dataclass(frozen=True)
class TableVersion:
    """Manifest of a committed version, including its data directories by partition and its commit metadata."""

    number: int
    format: str
    schema: dict[str, Any]
    folders: dict[str, str]
    notes: dict[str, Any]

    @property
    def struct(self) -> StructType:
        return StructType.fromJson(self.schema)


def _empty_relation_sql(version: TableVersion) -> str:
    return f"(SELECT {', '.join(f'NULL AS `{name}`' for name in version.struct.names)} WHERE false)"


class Table:
    """A versioned, file-based table at ``path``.

    Writers can attach commit ``metadata``, such as the last load applied. It is committed atomically
    with the data, so a restarted job knows exactly where to resume.
    """

    max_appended_parts = 32

    def __init__(
        self, spark: SparkSession, path: str, file_format: str = "parquet"
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.format = file_format
        self._parts = f"{self.path}/_parts"
        self._storage = Storage(spark, path)

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._storage.exists(self._version_file(1))

    def version(self, number: int | None = None) -> TableVersion | None:
        """Return the given version (1-based, latest by default), or None if it does not exist."""
        if number is None:
            number = self._storage.last_numbered(self._version_file)
        if not self._storage.exists(self._version_file(number)):
            return None
        return TableVersion(**self._storage.read_json(self._version_file(number)))

    def notes(self) -> CommitMetadata:
        """Return the latest commit metadata, which is empty if the table has never been written."""
        latest = self.version()
        return latest.notes if latest else {}

    def read(
        self, version: int | None = None, parts: Collection[str] | None = None
    ) -> DataFrame:
        """Read the latest or the given version, optionally limited to the partitions in ``parts``."""
        return self._load(self._published(version), parts)

    def folders(self) -> list[str]:
        """Return the data directories of the latest version."""
        return [
            f"{self._parts}/{data_dir}"
            for data_dir in self._published().folders.values()
        ]

    def relation(self) -> str:
        """Return the latest version as a relation for a SQL FROM clause."""
        latest = self._published()
        if not latest.folders:
            return _empty_relation_sql(latest)
        return (
            f"{latest.format}.`{self._parts}/{{{','.join(latest.folders.values())}}}`"
        )

    def overwrite(
        self,
        df: DataFrame,
        metadata: CommitMetadata | None = None,
        audit: Audit | None = None,
    ) -> DataFrame:
        """Replace all rows and return them as stored.

        ``audit`` validates the staged rows before they become visible, and can raise to abort the commit.
        """
        return self._publish(self.version(), df, self._write(df), metadata, audit)

    def append(
        self, df: DataFrame, metadata: CommitMetadata | None = None
    ) -> DataFrame:
        """Append rows as a new partition and return the full table.

        Above ``max_appended_parts`` partitions, the smallest are compacted into one. A large partition is
        included only once the smaller ones total half its size, which limits write amplification.
        """
        stored_df = self.replace_parts(df, (), metadata)
        data_dirs = self.version().folders
        if len(data_dirs) <= self.max_appended_parts:
            return stored_df
        to_compact, total_size = [], 0
        for size, name in sorted(
            (self._storage.size(f"{self._parts}/{path}"), name)
            for name, path in data_dirs.items()
        ):
            if len(to_compact) >= max(2, len(data_dirs) // 2) and size > 2 * total_size:
                break
            to_compact.append(name)
            total_size += size
        return self.replace_parts(
            self._folded(self._load(self.version(), to_compact)), to_compact, metadata
        )

    def replace_parts(
        self,
        df: DataFrame,
        parts: Collection[str],
        metadata: CommitMetadata | None = None,
    ) -> DataFrame:
        """Replace the partitions in ``parts`` with the rows of ``df``. Other partitions are not rewritten."""
        base = self.version()
        if base and (base.format, base.struct.simpleString()) != (
            self.format,
            _stored_schema(df).simpleString(),
        ):
            raise ValueError(
                f"the new rows differ from {self.path} in columns or format"
            )
        retained_dirs = (
            {name: base.folders[name] for name in base.folders.keys() - parts}
            if base
            else {}
        )
        new_dirs = self._write(df)
        if retained_dirs.keys() & new_dirs.keys():
            raise ValueError(
                f"the new rows reach into parts of {self.path} that are not being replaced"
            )
        return self._publish(
            base, df, dict(sorted({**retained_dirs, **new_dirs}.items())), metadata
        )

    def expired_folders(self, keep_versions: int) -> list[str]:
        """List data directories unreferenced by the last ``keep_versions`` versions, including uncommitted ones.

        They are safe to delete as long as no job is writing to the table.
        """
        if keep_versions < 1:
            raise ValueError("the latest version must be kept")
        latest = self._storage.last_numbered(self._version_file)
        retained = (
            self.version(number)
            for number in range(max(latest - keep_versions, 0) + 1, latest + 1)
        )
        in_use = {
            data_dir.partition("/")[0]
            for version in retained
            for data_dir in version.folders.values()
        }
        return [
            f"{self._parts}/{name}"
            for name in self._storage.names(self._parts)
            if name not in in_use
        ]

    def _folded(self, df: DataFrame) -> DataFrame:
        """Hook for subclasses to transform rows during compaction. Returns them unchanged by default."""
        return df

    def _published(self, number: int | None = None) -> TableVersion:
        if version := self.version(number):
            return version
        raise FileNotFoundError(
            f"{self.path} has no published version {number or ''}".rstrip()
        )

    def _version_file(self, number: int) -> str:
        return f"{self.path}/_versions/{number:010d}.json"

    def _write(self, df: DataFrame) -> dict[str, str]:
        data_dir = f"data-{uuid.uuid4().hex}"
        target_path = f"{self._parts}/{data_dir}"
        if PARTITION_COLUMN not in df.columns:
            df.write.format(self.format).save(target_path)
            return {data_dir: data_dir}
        df.write.format(self.format).partitionBy(PARTITION_COLUMN).save(target_path)
        partition_dirs = [
            name
            for name in self._storage.names(target_path)
            if name.startswith(f"{PARTITION_COLUMN}=")
        ]
        return {
            name.removeprefix(f"{PARTITION_COLUMN}="): f"{data_dir}/{name}"
            for name in partition_dirs
        }

    def _publish(
        self,
        base: TableVersion | None,
        df: DataFrame,
        data_dirs: dict[str, str],
        metadata: CommitMetadata | None,
        audit: Audit | None = None,
    ) -> DataFrame:
        number = base.number + 1 if base else 1
        version = TableVersion(
            number,
            self.format,
            _stored_schema(df).jsonValue(),
            data_dirs,
            dict(metadata or {}),
        )
        stored_df = self._load(version)
        if audit:
            audit(stored_df)
        staging_path = f"{self.path}/_versions/draft-{uuid.uuid4().hex}"
        self._storage.publish_json(
            asdict(version), staging_path, self._version_file(version.number)
        )
        return stored_df

    def _load(
        self, version: TableVersion, parts: Collection[str] | None = None
    ) -> DataFrame:
        names = (
            version.folders.keys() if parts is None else version.folders.keys() & parts
        )
        paths = [f"{self._parts}/{version.folders[name]}" for name in sorted(names)]
        return self.spark.read.load(
            paths, version.format, version.struct, recursiveFileLookup=True
        )


class PlainTable:
    """A directory containing only the latest version's files, readable by any tool.

    Writes are staged under the sibling directory ``_history/<name>``. Two renames then archive the old
    directory there and move the new one into place. If a run is interrupted between them, this class still
    reads the new data, and the next run completes the swap. Object stores rename by copying each file,
    so external readers may see a partial write; use a format with a transaction log there instead.
    """

    def __init__(
        self, spark: SparkSession, path: str, file_format: str = "parquet"
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.format = file_format
        parent, _, name = self.path.rpartition("/")
        self._history = f"{parent or '.'}/_history/{name}"
        self._next = f"{self._history}/next"
        self._storage = Storage(spark, path)

    def version(self) -> TableVersion | None:
        """Return the latest version, or None if there is none."""
        manifest = f"{self._folder()}/_version.json"
        return (
            TableVersion(**self._storage.read_json(manifest))
            if self._storage.exists(manifest)
            else None
        )

    def notes(self) -> CommitMetadata:
        """Complete any interrupted swap and return the latest commit metadata, so a writer can resume."""
        self._complete_swap()
        latest = self.version()
        return latest.notes if latest else {}

    def read(self) -> DataFrame:
        if not (latest := self.version()):
            raise FileNotFoundError(f"{self.path} has no published version")
        return self.spark.read.load(self._folder(), latest.format, latest.struct)

    def relation(self) -> str:
        """Return a relation for a SQL FROM clause. Empty JSON is special-cased because no schema can be inferred."""
        latest = self.version()
        if latest.format == "json" and self.read().isEmpty():
            return _empty_relation_sql(latest)
        return f"{latest.format}.`{self.path}`"

    def overwrite(
        self, df: DataFrame, metadata: CommitMetadata | None = None
    ) -> DataFrame:
        """Replace all rows and return them as stored. Invalidates DataFrames that read an earlier version."""
        self._complete_swap()
        base = self.version()
        staging_dir = f"{self._history}/draft-{uuid.uuid4().hex}"
        df.write.save(staging_dir, self.format, ignoreNullFields=False)
        version = TableVersion(
            base.number + 1 if base else 1,
            self.format,
            df.schema.jsonValue(),
            {},
            dict(metadata or {}),
        )
        self._storage.publish_json(
            asdict(version),
            f"{staging_dir}/_version.draft",
            f"{staging_dir}/_version.json",
        )
        self._storage.move(staging_dir, self._next)
        self._complete_swap()
        return self.spark.read.load(self.path, self.format, df.schema)

    def retire(self) -> None:
        """Archive the current data in the history directory, where it stays until a retention job deletes it."""
        if self._storage.exists(self.path):
            self._storage.move(
                self.path, f"{self._history}/superseded-{time.time_ns()}"
            )

    def _folder(self) -> str:
        return self.path if self._storage.exists(self.path) else self._next

    def _complete_swap(self) -> None:
        if self._storage.exists(self._next):
            self.retire()
            self._storage.move(self._next, self.path)


class TransactionalTable:
    """A table whose format has its own transaction log, which makes a regular overwrite atomic."""

    def __init__(self, spark: SparkSession, path: str, table_format: str) -> None:
        self.spark = spark
        self.path = path
        self.format = table_format

    def notes(self) -> CommitMetadata:
        """Return an empty mapping. Commit metadata is not persisted, so a resumed run rewrites the table."""
        return {}

    def read(self) -> DataFrame:
        return self.spark.read.load(self.path, self.format)

    def relation(self) -> str:
        return f"{self.format}.`{self.path}`"

    def overwrite(
        self, df: DataFrame, metadata: CommitMetadata | None = None
    ) -> DataFrame:
        df.write.save(self.path, self.format, "overwrite")
        return self.read()


def get_publish_target(
    spark: SparkSession, path: str, table_format: str = "parquet"
) -> PlainTable | TransactionalTable:
    """Return a target for full overwrites: a ``TransactionalTable`` for Delta, otherwise a ``PlainTable``."""
    return (TransactionalTable if table_format == "delta" else PlainTable)(
        spark, path, table_format
    )


def open_table(
    spark: SparkSession, path: str, table_format: str = "parquet"
) -> Table | PlainTable | TransactionalTable:
    """Open the table at ``path`` as a versioned table if it is one, otherwise according to ``table_format``."""
    versioned = Table(spark, path, table_format)
    return (
        versioned
        if versioned.exists()
        else get_publish_target(spark, path, table_format)
    )


def publish_parquet(df: DataFrame, name: str, out_dir: str | None = None) -> DataFrame:
    """Publish ``df`` as the plain Parquet table ``name`` under ``out_dir``, or in scratch space, and read it back."""
    spark = df.sparkSession
    return PlainTable(
        spark, f"{out_dir or scratch_dir(spark, 'tables')}/{name}"
    ).overwrite(df)
