"""Scratch space on storage shared by all executors.

Intermediate results are written there as Parquet. This truncates lineage, tolerates executor
loss, and gives the optimizer accurate size statistics for downstream joins.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from silverreel.sources.storage import Storage

_RUN_FOLDER = f"silverreel-{uuid.uuid4().hex}"
_owned_scratch_dirs: set[str] = set()


def _run_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="silverreel-"))
        checkpoint_dir = sc.getCheckpointDir()
    path = f"{checkpoint_dir.rstrip('/')}/{_RUN_FOLDER}"
    _owned_scratch_dirs.add(path)
    return path


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh path under the folder that ``spark.checkpoint.dir`` names."""
    return f"{_run_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def release_scratch(spark: SparkSession) -> None:
    """Delete any scratch directories this process created. Invalidates DataFrames that read from them."""
    while _owned_scratch_dirs:
        path = _owned_scratch_dirs.pop()
        Storage(spark, path).remove(path)


@contextmanager
def temporary_dir(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a unique scratch path that is deleted on exit. Results used after the block must not depend on it."""
    path = scratch_dir(spark, purpose)
    try:
        yield path
    finally:
        Storage(spark, path).remove(path)


def materialize(
    df: DataFrame, within: str | None = None, partition_by: str | None = None
) -> DataFrame:
    """Compute ``df`` once and return a DataFrame that reads the stored result.

    The result is valid until scratch space is released or the temporary directory ``within`` is deleted.
    Filters on the ``partition_by`` column benefit from partition pruning.
    """
    spark = df.sparkSession
    path = f"{within or _run_dir(spark)}/step-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, within: str | None = None, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df``, collecting its row count (as ``rows``) and the given small aggregates in the same pass."""
    observation = Observation()
    metric_cols = [
        metric.alias(name) for name, metric in {"rows": count("*"), **metrics}.items()
    ]
    return materialize(df.observe(observation, *metric_cols), within), observation.get


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows. Uses Arrow so that reading it starts no Python workers."""
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )
    return spark.createDataFrame(table, struct)
