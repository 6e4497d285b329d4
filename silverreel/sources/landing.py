"""Exactly-once ingestion of delivered CSV files into bronze.

::

    <source>/<dataset>/<yyyy-MM-dd>/          source CSV files from the catalogue
    <bronze>/<dataset>/<load>/*.parquet       accepted records
    <bronze>/rejects/<dataset>/<load>/        rejected records, with the reason
    <bronze>/_loads/<dataset>/000001.json     manifest of each load's source files

A load is written to a staging directory, recorded in a manifest and only then moved into place. A run
that fails before writing the manifest ingests nothing; one that fails afterwards is completed by the next run.

Each manifest also stores the file count and size of every date directory at ingestion time. A run therefore
reads the latest manifest, then lists files and reads older manifests only for dates that have since changed.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    create_map,
    expr,
    isnull,
    lit,
    regexp_extract,
    sort_array,
    struct,
    to_date,
    transform,
    try_element_at,
    unix_date,
    when,
)

from silverreel.operators.conform import union_all
from silverreel.schemas import HEADER_RENAMES, Dataset
from silverreel.session import clone_session
from silverreel.sources.bronze import LANDED_MARKER, SEQUENCE_PER_DAY
from silverreel.sources.csv_records import (
    parse_record,
    read_headers,
    read_lines,
    read_records,
    reject_reason,
)
from silverreel.sources.storage import Storage, escape_glob
from silverreel.workspace import materialize_with_metrics, temporary_dir

ROWS_PER_FILE = 500

_DATE_PATTERN = r"\d{4}-\d{2}-\d{2}"
_REJECT_SCHEMA = (
    "struct<file_name: string, line_no: bigint, reason: string, csv_text: string>"
)

# Lines and records are each written to two partitions. Allowing more concurrent writers than that lets
# Spark write both as rows arrive, instead of first sorting each task's output by the partition column.
_WRITE_WITHOUT_SORTING = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


class HeaderError(ValueError):
    """Raised when a source file's header does not match the dataset's fields."""


def land_deliveries(
    spark: SparkSession,
    source_dir: str,
    bronze_dir: str,
    dataset: Dataset,
    rows_per_file: int = ROWS_PER_FILE,
) -> int:
    """Ingest the source files of ``dataset`` that are not yet in bronze, and return the file count.

    Column order is taken from each file's header. Only the movie id is
    cast; all other fields are stored as raw strings.
    """
    storage = Storage(spark, bronze_dir)
    deliveries_dir = f"{source_dir}/{dataset.name}"
    staging_dir = f"{bronze_dir}/_staging/{dataset.name}"

    def get_manifest_path(number: int) -> str:
        return f"{bronze_dir}/_loads/{dataset.name}/{number:06d}.json"

    load_count = storage.last_numbered(get_manifest_path)
    last_manifest = (
        storage.read_json(get_manifest_path(load_count))
        if load_count
        else {"positions": 0, "days": {}}
    )
    pending_files, day_states = _find_pending_files(
        spark,
        deliveries_dir,
        last_manifest["days"],
        lambda number: storage.read_json(get_manifest_path(number))["files"],
        load_count + 1,
    )
    if load_count:
        _commit_load(storage, staging_dir, bronze_dir, dataset, last_manifest["name"])
    # The first load is written even if it is empty, so that there is a dataset to read.
    if pending_files or not load_count:
        load_name = f"load-{load_count + 1:06d}-{uuid.uuid4().hex[:8]}"
        with temporary_dir(spark, "landing") as temp_dir:
            paths = [escape_glob(f"{deliveries_dir}/{file}") for file in pending_files]
            lines_df = read_lines(
                clone_session(spark, _WRITE_WITHOUT_SORTING),
                paths,
                _delivery_date(dataset),
                temp_dir,
            )
            validated_df = _validate_records(lines_df, dataset, temp_dir)
            max_position = _stage_load(
                validated_df,
                dataset,
                f"{staging_dir}/{load_name}",
                last_manifest["positions"],
                rows_per_file,
            )
        manifest = {
            "name": load_name,
            "files": pending_files,
            "positions": last_manifest["positions"] + max_position,
            "days": day_states,
        }
        storage.publish_json(
            manifest,
            f"{staging_dir}/{load_name}/entry",
            get_manifest_path(load_count + 1),
        )
        _commit_load(storage, staging_dir, bronze_dir, dataset, load_name)
    return len(pending_files)


def read_rejects(spark: SparkSession, bronze_dir: str, dataset: Dataset) -> DataFrame:
    """Read the records rejected at ingestion, with their file, line number, reason, raw text and ``delivery_date``."""
    reader = spark.read.schema(f"rejection {_REJECT_SCHEMA}, delivery_date date")
    rejects_df = reader.parquet(
        f"{bronze_dir}/rejects/{dataset.name}", recursiveFileLookup=True
    )
    return rejects_df.select("rejection.*", "delivery_date")


def _find_pending_files(
    spark: SparkSession,
    deliveries_dir: str,
    day_states: dict[str, Any],
    get_load_files: Callable[[int], list[str]],
    load_number: int,
) -> tuple[list[str], dict[str, Any]]:
    """Return the files not yet ingested, and a copy of ``day_states`` that assigns them to ``load_number``."""
    storage = Storage(spark, deliveries_dir)
    if not storage.exists(deliveries_dir):
        raise FileNotFoundError(f"no deliveries at {deliveries_dir}")
    pending_files, day_states = [], dict(day_states)
    for day in (
        name
        for name in storage.names(deliveries_dir)
        if not name.startswith(("_", "."))
    ):
        if not re.fullmatch(_DATE_PATTERN, day):
            raise ValueError(
                f"{deliveries_dir} must hold one folder per day, named yyyy-MM-dd; found {day}"
            )
        state, summary = day_states.get(
            day, {"summary": None, "loads": []}
        ), storage.summary(f"{deliveries_dir}/{day}")
        if summary != state["summary"]:
            ingested_files = {
                file for number in state["loads"] for file in get_load_files(number)
            }
            new_files = [
                path
                for file in storage.data_files(f"{deliveries_dir}/{day}")
                if (path := f"{day}/{file}") not in ingested_files
            ]
            day_states[day] = {
                "summary": summary,
                "loads": (
                    [*state["loads"], load_number] if new_files else state["loads"]
                ),
            }
            pending_files += new_files
    return pending_files, day_states


def _delivery_date(dataset: Dataset) -> Column:
    """Extract the delivery date from the date directory in ``file_name``."""
    return to_date(
        regexp_extract("file_name", f".*/{dataset.name}/({_DATE_PATTERN})/", 1)
    )


def _validate_headers(
    lines_df: DataFrame, dataset: Dataset, temp_dir: str
) -> tuple[DataFrame, list[list[str]]]:
    """Validate headers and return each file's ``fields`` as bronze column names, plus the distinct column orders."""
    renames = create_map(
        *(lit(name) for rename in HEADER_RENAMES.items() for name in rename)
    )
    normalized_fields = transform(
        "fields", lambda name: coalesce(try_element_at(renames, name), name)
    )
    is_valid_header = sort_array("fields") == lit(sorted(dataset.fields))
    headers_df, metrics = materialize_with_metrics(
        read_headers(lines_df).withColumn("fields", normalized_fields),
        temp_dir,
        orders=collect_set(when(is_valid_header, col("fields"))),
        wrong=F.min(when(~is_valid_header, col("file_name"))),
    )
    if metrics["wrong"]:
        raise HeaderError(
            f"the header of {metrics['wrong']} must name each field of {dataset.name} once"
        )
    return headers_df, metrics["orders"] or [list(dataset.fields)]


def _validate_records(
    lines_df: DataFrame, dataset: Dataset, temp_dir: str
) -> DataFrame:
    """Return all records with their ``delivery_date``, rejection ``reason`` and parsed ``record`` struct."""
    records_df = read_records(lines_df).withColumn(
        "delivery_date", _delivery_date(dataset)
    )
    headers_df, column_orders = _validate_headers(lines_df, dataset, temp_dir)

    def parse_with_column_order(fields: list[str]) -> DataFrame:
        files_df = headers_df.filter(col("fields") == lit(fields))
        matching_df = (
            records_df.join(files_df, "file_name", "semi")
            if len(column_orders) > 1
            else records_df
        )
        reason = when(col("in_doubt"), "open_quote").otherwise(
            reject_reason(fields, dataset.id_column)
        )
        return matching_df.withColumns(
            {"reason": reason, "record": parse_record(fields)}
        )

    return union_all(map(parse_with_column_order, column_orders))


def _stage_load(
    validated_df: DataFrame,
    dataset: Dataset,
    load_dir: str,
    position_offset: int,
    rows_per_file: int,
) -> int:
    """Write a load's accepted and rejected records in one pass, and return the maximum ``position`` (0 if empty)."""
    observation = Observation()
    is_accepted = isnull("reason")
    epoch_day = unix_date("delivery_date").cast("bigint")
    records_df = (
        validated_df.observe(observation, F.max("position").alias("positions"))
        .withColumn("record", when(is_accepted, col("record")))
        .select(
            col(f"record.{dataset.id_column}").cast("bigint").alias(dataset.id_column),
            *(f"record.{name}" for name in dataset.fields[1:]),
            (epoch_day * SEQUENCE_PER_DAY + position_offset + col("position")).alias(
                "export_seq"
            ),
            "delivery_date",
            expr(
                f"TIMESTAMP_NTZ '{datetime.now(timezone.utc):%Y-%m-%d %H:%M:%S.%f}' AS landed_at"
            ),
            when(
                ~is_accepted, struct("file_name", "line_no", "reason", "csv_text")
            ).alias("rejection"),
            when(is_accepted, "accepted").otherwise("rejected").alias("outcome"),
        )
    )
    records_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "outcome"
    ).parquet(load_dir)
    return observation.get["positions"] or 0


def _commit_load(
    storage: Storage,
    staging_dir: str,
    bronze_dir: str,
    dataset: Dataset,
    load_name: str,
) -> None:
    marker_path = f"{bronze_dir}/{dataset.name}/{load_name}/{LANDED_MARKER}"
    if storage.exists(marker_path):
        return
    for outcome, target_root in (
        ("accepted", bronze_dir),
        ("rejected", f"{bronze_dir}/rejects"),
    ):
        source = f"{staging_dir}/{load_name}/outcome={outcome}"
        target = f"{target_root}/{dataset.name}/{load_name}"
        if storage.exists(target):
            # Directory renames are not atomic on object stores, so an earlier move may be incomplete.
            for name in storage.names(source):
                if not storage.exists(f"{target}/{name}"):
                    storage.move(f"{source}/{name}", f"{target}/{name}")
        elif storage.exists(source):
            storage.move(source, target)
        else:
            storage.make_folder(target)
    storage.touch(marker_path)
