"""Full, incremental and streaming reads of the bronze layer.

A dataset directory contains the loads written by the ingest job, which share one schema. It may also
contain files from external loaders, whose column names and types can vary from file to file.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, md5, raise_error

from silverreel.operators.conform import cast_columns, require_columns
from silverreel.schemas import (
    INGESTION_COLUMNS,
    DATASETS,
    HEADER_RENAMES,
    MOVIE_ATTRIBUTES,
    Dataset,
    to_ddl,
)
from silverreel.sources.storage import Storage, escape_glob
from silverreel.sources.tables import Table

# export_seq sorts by delivery date first, so a late-arriving delivery is not mistaken for the latest.
SEQUENCE_PER_DAY = 10**14

# Marker file written to a load's directory once all its files are in place.
LANDED_MARKER = "_LANDED"

_LOAD_NAME_PATTERN = re.compile(r"load-\d{6}-[0-9a-f]{8}")
_WRITTEN_AT = "convert_timezone('UTC', _metadata.file_modification_time)"
_FILE_SEQUENCE = (
    f"unix_date(date({_WRITTEN_AT})) * {SEQUENCE_PER_DAY}"
    " + pmod(unix_micros(_metadata.file_modification_time), 86400000000) * 1000"
)

# Without export_seq, rows are ordered by file modification time, then file path, then row index.
_INGESTION_FALLBACK_EXPRESSIONS = {
    "export_seq": f"struct({_FILE_SEQUENCE} AS seq, _metadata.file_path AS file, _metadata.row_index AS row)",
    "delivery_date": f"date({_WRITTEN_AT})",
    "landed_at": _WRITTEN_AT,
    "batch_file": "_metadata.file_path",
}


@dataclass(frozen=True)
class DatasetPaths:
    """Glob patterns for the dataset ``name``: ingested load directories in ``loads``, the rest in ``others``.

    If ``uniform`` is true, the files in ``others`` come from a single writer and share one schema.
    """

    name: str
    loads: Sequence[str] = ()
    others: Sequence[str] = ()
    uniform: bool = False


def _candidate_paths(bronze_dir: str, name: str) -> tuple[str, str]:
    return f"{bronze_dir}/bronze_{name}.parquet", f"{bronze_dir}/{name}"


def has_dataset(spark: SparkSession, bronze_dir: str, name: str) -> bool:
    return any(
        map(Storage(spark, bronze_dir).exists, _candidate_paths(bronze_dir, name))
    )


def find_dataset_paths(spark: SparkSession, bronze_dir: str, name: str) -> DatasetPaths:
    """Locate a dataset in either the directory ``<name>`` or the export ``bronze_<name>.parquet``.

    A compacted dataset is a versioned table, so only its latest version is returned.
    """
    (export_path, dataset_dir), storage = _candidate_paths(bronze_dir, name), Storage(
        spark, bronze_dir
    )
    if storage.exists(export_path):
        if storage.exists(dataset_dir):
            raise ValueError(
                f"both {dataset_dir} and {export_path} exist; move the export into the folder"
            )
        return DatasetPaths(name, others=[export_path], uniform=True)
    if (compacted_table := Table(spark, dataset_dir)).exists():
        return DatasetPaths(name, others=compacted_table.folders(), uniform=True)
    if not storage.any_match(f"{dataset_dir}/load-*"):
        return DatasetPaths(name, others=[dataset_dir])
    load_paths, external_paths = [], []
    for entry in storage.names(dataset_dir):
        if not entry.startswith(("_", ".")):
            (
                load_paths if _LOAD_NAME_PATTERN.fullmatch(entry) else external_paths
            ).append(f"{dataset_dir}/{escape_glob(entry)}")
    return DatasetPaths(name, load_paths, external_paths)


def list_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return the ``path``, ``length``, ``modificationTime`` and ``content`` of every file under ``paths``."""
    return spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)


def _read_by_schema(spark: SparkSession, paths: Sequence[str]) -> list[DataFrame]:
    """Return one DataFrame per distinct file schema. Executors fetch the files and parse their footers."""

    @arrow_udf("string")
    def parse_footer_schemas(footers: pa.Array) -> pa.Array:
        schemas = (
            pq.read_schema(pa.BufferReader(footer.as_buffer())) for footer in footers
        )
        return pa.array(
            [str(sorted(map(str, schema))) for schema in schemas], pa.string()
        )

    # A Parquet file ends with the footer, its 4-byte little-endian length and the 4-byte magic number.
    length_bytes = ", ".join(f"substr(content, -{offset}, 1)" for offset in range(5, 9))
    footer = F.expr(
        f"substr(content, -8 - int(conv(hex(concat({length_bytes})), 16, 10)))"
    )
    files_by_schema: dict[str, list[str]] = {}
    for path, schema_hash in (
        list_files(spark, paths)
        .select("path", md5(parse_footer_schemas(footer)))
        .collect()
    ):
        files_by_schema.setdefault(schema_hash, []).append(escape_glob(path))
    return [spark.read.parquet(*files) for _, files in sorted(files_by_schema.items())]


def _read_external_files(
    spark: SparkSession, paths: Sequence[str], file_by_file: bool
) -> list[DataFrame]:
    """Read files from external loaders. Tries schema merging first, as it reads only footers and usually suffices."""
    try:
        merged_df = spark.read.parquet(
            *paths, recursiveFileLookup=True, mergeSchema=True
        )
    except (Py4JJavaError, PySparkException) as error:
        if "CANNOT_MERGE" not in str(error):
            raise
        return _read_by_schema(spark, paths)
    has_alias_conflict = any(
        {*names} <= {*merged_df.columns} for names in HEADER_RENAMES.items()
    )
    null_metadata_filter = " OR ".join(
        f"{name} IS NULL" for name in INGESTION_COLUMNS if name in merged_df.columns
    )
    if (
        file_by_file
        or has_alias_conflict
        or null_metadata_filter
        and not merged_df.filter(null_metadata_filter).isEmpty()
    ):
        return _read_by_schema(spark, paths)
    return [merged_df]


def _normalize_column_names(df: DataFrame) -> DataFrame:
    columns = set(df.columns)
    if missing_columns := {
        name: F.expr(expr)
        for name, expr in _INGESTION_FALLBACK_EXPRESSIONS.items()
        if name not in columns
    }:
        df = df.withColumns(missing_columns)
    renames = {
        alias: name
        for alias, name in HEADER_RENAMES.items()
        if alias in columns and name not in columns
    }
    return df.withColumnsRenamed(renames) if renames else df


def _union_with_type_coercion(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by name, casting columns with conflicting types to their bronze schema type.

    Numeric values are first cast to their silver type, so they round-trip through the string representation.
    """
    column_types = {pair for df in dfs for pair in df.dtypes}
    conflicts = {
        name
        for name, dtype in column_types
        if any(
            name == other and dtype != other_dtype
            for other, other_dtype in column_types
        )
    }
    bronze_types = {
        name: dtype
        for dataset in DATASETS
        for name, dtype in dataset.bronze_columns.items()
    }
    combined_df = None
    for df in dfs:
        if "export_seq" in conflicts and not dict(df.dtypes)["export_seq"].startswith(
            "struct"
        ):
            df = df.withColumn(
                "export_seq",
                F.expr("struct(bigint(export_seq) AS seq, '' AS file, 0L AS row)"),
            )
        source_types = {
            name: dtype
            for name, dtype in df.dtypes
            if name in conflicts - {"export_seq"}
        }
        df = cast_columns(
            df,
            {
                name: MOVIE_ATTRIBUTES[name]
                for name in source_types.keys() & MOVIE_ATTRIBUTES
                if source_types[name] != "string"
            },
        )
        df = cast_columns(
            df, {name: bronze_types.get(name, "string") for name in source_types}
        )
        combined_df = (
            df
            if combined_df is None
            else combined_df.unionByName(df, allowMissingColumns=True)
        )
    return combined_df


def read_holdings(
    spark: SparkSession, held: DatasetPaths, needed: Sequence[str] = ()
) -> DataFrame:
    """Read all files in ``held`` into one DataFrame. Fails if any file is missing a column in ``needed``."""
    dfs = []
    if held.loads or not held.others:
        columns = next(
            dataset.bronze_columns for dataset in DATASETS if dataset.name == held.name
        )
        del columns["batch_file"]
        dfs.append(spark.read.schema(to_ddl(columns)).parquet(*held.loads))
    if held.others and held.uniform:
        dfs.append(spark.read.parquet(*held.others, recursiveFileLookup=True))
    elif held.others:
        dfs += _read_external_files(spark, held.others, file_by_file=bool(needed))
    dfs = [_normalize_column_names(df) for df in dfs]
    for df in dfs:
        require_columns(df, needed, f"bronze {held.name}")
    return _union_with_type_coercion(dfs) if len(dfs) > 1 else dfs[0]


def read_bronze(
    spark: SparkSession, bronze_dir: str, name: str, needed: Sequence[str] = ()
) -> DataFrame:
    """Read all Parquet files of a dataset, preserving the source column types unless they conflict.

    Missing ingestion columns are derived from file metadata. Any other column missing from a file is
    null for that file's rows, unless it is in ``needed``, which raises an error before any rows are read.
    """
    return read_holdings(spark, find_dataset_paths(spark, bronze_dir, name), needed)


def stream_bronze(
    spark: SparkSession, bronze_dir: str, dataset: Dataset, options: Mapping[str, str]
) -> DataFrame:
    """Stream a dataset's files, oldest first, using the given file source ``options``.

    A schema column missing from a file is read as null. JSON array columns therefore fall back to their CSV
    header names, and a job that uses a missing ingestion column fails rather than ordering rows incorrectly.
    """
    aliases = {
        alias: name for alias, name in HEADER_RENAMES.items() if name in dataset.fields
    }
    reader = spark.readStream.options(recursiveFileLookup=True, **options)
    schema = to_ddl({**dataset.bronze_columns, **dict.fromkeys(aliases, "string")})
    fallbacks = {name: col(alias) for alias, name in aliases.items()} | {
        name: raise_error(
            f"a file of bronze {dataset.name} lacks {name}; land it with the ingest job"
        )
        for name in INGESTION_COLUMNS
    }
    fallbacks["batch_file"] = F.expr(_INGESTION_FALLBACK_EXPRESSIONS["batch_file"])
    return (
        reader.schema(schema)
        .parquet(f"{bronze_dir}/{dataset.name}")
        .withColumns(
            {name: coalesce(name, fallback) for name, fallback in fallbacks.items()}
        )
        .drop(*aliases)
    )
