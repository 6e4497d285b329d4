"""Small-file compaction for the bronze layer."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from silverreel.operators.conform import union_with_label
from silverreel.schemas import DATASETS, Dataset
from silverreel.sources.bronze import read_bronze
from silverreel.sources.tables import PARTITION_COLUMN, Table
from silverreel.steps import run_concurrently
from silverreel.workspace import materialize_with_metrics, scratch_dir

# Deduplicate in a separate shuffle if duplicates could exceed this fraction of the largest write task's rows.
_MAX_REPEAT_SHARE = 0.05


class CompactionError(RuntimeError):
    """Raised when the compacted rows do not match the distinct source rows."""


def verify_compaction(
    source: DataFrame,
    rewritten: DataFrame,
    group_cols: Sequence[str] = (),
    **measures: Column,
) -> DataFrame:
    """Verify that ``rewritten`` contains each source record exactly once, matching all its source duplicates.

    Raises ``CompactionError`` on any mismatch. Returns ``measures`` summed over the rewritten rows and
    grouped by ``group_cols``, so reporting needs no second scan. Row hashes and measures are shuffled
    instead of full rows.
    """
    # xxhash64 skips nulls, so add null flags to distinguish the same value in adjacent columns.
    hash_args = ", ".join(f"`{name}`, `{name}` IS NULL" for name in source.columns)
    dfs_by_side = {
        "source": source.withColumns(dict.fromkeys(measures, lit(0))),
        "rewritten": rewritten.withColumns(measures).select(*source.columns, *measures),
    }
    sum_exprs = [F.sum(name).alias(name) for name in measures]
    totals, metrics = materialize_with_metrics(
        union_with_label("side", dfs_by_side)
        .withColumn("row", expr(f"xxhash64({hash_args})"))
        .groupBy("export_seq")
        .agg(
            expr(
                "any(side = 'source') AND count_if(side = 'rewritten') = 1 AND min(row) = max(row) AS sound"
            ),
            *(F.min(name).alias(name) for name in group_cols),
            *sum_exprs,
        )
        .groupBy(*group_cols)
        .agg(expr("count_if(NOT sound) AS mismatches"), *sum_exprs),
        mismatches=F.sum("mismatches"),
    )
    if metrics["mismatches"]:
        raise CompactionError(
            f"{metrics['mismatches']} records were lost, changed or repeated"
        )
    return totals.drop("mismatches")


def _compute_daily_stats(source: DataFrame) -> DataFrame:
    """Count rows and batch files per delivery date, and estimate duplicates.

    ``repeats`` is the estimated daily duplicate count and ``most_repeats`` is the maximum in one batch file.
    """
    return (
        source.groupBy("delivery_date", "batch_file")
        .agg(
            count("*").alias("rows"),
            expr("count(*) - approx_count_distinct(export_seq) AS repeats"),
        )
        .groupBy("delivery_date")
        .agg(
            F.sum("rows").alias("rows_before"),
            count("batch_file").alias("files_before"),
            F.sum("repeats").alias("repeats"),
            F.max("repeats").alias("most_repeats"),
        )
    )


def _compact(
    spark: SparkSession,
    bronze_dir: str,
    out_dir: str,
    rows_per_file: int,
    dataset: Dataset,
) -> DataFrame:
    source = read_bronze(spark, bronze_dir, dataset.name)
    target_files = least(ceil(col("rows_before") / rows_per_file), "files_before")
    source_stats, metrics = materialize_with_metrics(
        _compute_daily_stats(source),
        files=F.sum(target_files),
        task_rows=F.max(col("rows_before") / target_files),
        # A record's duplicates share a batch file. At worst, all duplicates in a batch have one key and go to one task.
        task_repeats=F.max(greatest(col("repeats") / target_files, "most_repeats")),
    )
    # Assign each date to one or more consecutive tasks based on its size. Each writes one file for that date.
    # `source_stats` has at most one row per calendar day, so it is safe to broadcast.
    num_partitions = metrics["files"] or 1
    partition_id = pmod(
        F.hash("delivery_date") + pmod(xxhash64("export_seq"), target_files),
        lit(num_partitions),
    )

    def repartition_for_write(df: DataFrame) -> DataFrame:
        with_partition_id = df.join(broadcast(source_stats), "delivery_date").select(
            *df.columns, partition_id.cast("int").alias("_task")
        )
        return with_partition_id.repartitionById(num_partitions, "_task")

    if (
        metrics["files"]
        and metrics["task_repeats"] > _MAX_REPEAT_SHARE * metrics["task_rows"]
    ):
        deduplicated = repartition_for_write(source.dropDuplicates(["export_seq"]))
    else:
        # Duplicates are co-located in one task. These keys let deduplication reuse the write's shuffle and date sort.
        dedup_window = Window.partitionBy(
            "delivery_date", "_task", "export_seq"
        ).orderBy("export_seq")
        deduplicated = (
            repartition_for_write(source)
            .withColumn("_copy", row_number().over(dedup_window))
            .filter("_copy = 1")
        )
    compacted = deduplicated.select(
        *source.columns, col("delivery_date").alias(PARTITION_COLUMN)
    )
    list_chars_sql = " + ".join(
        f"coalesce(length({spec.column}), 0L)" for spec in dataset.lists
    )
    measures = {
        "rows_after": lit(1),
        "list_chars": expr(list_chars_sql),
        # Count each file once by flagging its first row.
        "files_after": expr("int(_metadata.row_index = 0)"),
    }
    compacted_stats = None

    def audit(rewritten: DataFrame) -> None:
        nonlocal compacted_stats
        compacted_stats = verify_compaction(
            source, rewritten, ["delivery_date"], **measures
        )

    Table(spark, f"{out_dir}/{dataset.name}").overwrite(compacted, audit=audit)
    return source_stats.select("delivery_date", "rows_before", "files_before").join(
        compacted_stats, "delivery_date"
    )


def bronze_compaction(
    spark: SparkSession,
    bronze_dir: str,
    out_dir: str | None = None,
    rows_per_file: int = 250_000,
) -> DataFrame:
    """Write a deduplicated, compacted copy of each bronze dataset, partitioned by delivery date.

    Ingestion writes files of a few hundred rows, so file-open overhead soon exceeds the cost of reading.
    Only exact duplicates are removed. The copy is validated against the source before it is published,
    and ``out_dir`` can then replace bronze as the input to any batch job. The source is not modified.

    Returns one row per dataset and date with row and file counts before and after compaction, and the
    total character count of the JSON list columns.
    """
    compact_dataset = partial(
        _compact,
        spark,
        bronze_dir,
        out_dir or scratch_dir(spark, "compacted"),
        rows_per_file,
    )
    return union_with_label(
        "dataset",
        run_concurrently(
            spark,
            {dataset.name: partial(compact_dataset, dataset) for dataset in DATASETS},
        ),
    )
