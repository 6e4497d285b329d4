"""Skew-tolerant running sums and lag/lead values over ordered groups.

A standard window sorts each group in a single task. Here, a group that is large relative to a
shuffle partition is split into consecutive blocks at sampled boundaries. The window runs per block,
and a one-row summary of each block propagates sums and boundary values to the other blocks.
Sampling only determines the boundaries: every row is processed and the result is always exact.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    lag,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    when,
    xxhash64,
)

from silverreel.session import get_shuffle_partitions
from silverreel.workspace import materialize_with_metrics

_BLOCKS_PER_PARTITION = 2
_MAX_BLOCKS = 1 << 16
_SAMPLES_PER_BLOCK = 8

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class _WindowColumn:
    """Expressions that compute a window column in three stages.

    ``summary`` aggregates a block, ``carried`` derives a block's carry-in from the other blocks'
    summaries, and ``value`` computes each row's result using that carry-in.
    """

    summary: Column
    carried: Column
    value: Column


def _sum_over(value: Column, window: WindowSpec, frame: tuple[int, int]) -> Column:
    return coalesce(F.sum(value).over(window.rowsBetween(*frame)), lit(0))


def _build_sum_column(
    name: str,
    value: Column,
    frame: tuple[int, int],
    row_window: WindowSpec,
    summary_window: WindowSpec,
) -> _WindowColumn:
    block_sum = col(name)
    if frame == _UNBOUNDED_FRAME:
        carry_in = _sum_over(block_sum, summary_window, _UNBOUNDED_FRAME) - coalesce(
            block_sum, lit(0)
        )
    else:
        carry_in = _sum_over(block_sum, summary_window, _PRECEDING_FRAME)
    local_sum = _sum_over(value, row_window, frame)
    return _WindowColumn(
        F.sum(value), carry_in, local_sum + coalesce(f"_carried_{name}", lit(0))
    )


def _build_lag_column(
    name: str,
    value: Column,
    offset: int,
    sort_key: str,
    row_window: WindowSpec,
    summary_window: WindowSpec,
) -> _WindowColumn:
    boundary_value = (max_by if offset > 0 else min_by)(value, expr(sort_key))
    local_lag = when(
        lag(lit(True), offset).over(row_window), lag(value, offset).over(row_window)
    )
    return _WindowColumn(
        boundary_value,
        lag(name, offset).over(summary_window),
        local_lag.otherwise(col(f"_carried_{name}")),
    )


def _compute_block_boundaries(
    df: DataFrame, row_count: int, keys: Sequence[str], sort_key: str, num_blocks: int
) -> DataFrame:
    """Sample sorted block boundaries for each large group, at most ``num_blocks`` across all groups."""
    sample_size = num_blocks * _SAMPLES_PER_BLOCK
    sample = (
        df.selectExpr(*keys, f"{sort_key} AS _at")
        .withColumn("_draw", F.abs(xxhash64(*keys, "_at") / 2.0**63))
        .filter(col("_draw") <= 2 * sample_size / max(row_count, 1))
        .orderBy("_draw", *keys, "_at")
        .limit(sample_size)
    )
    boundaries = F.filter(
        sort_array(collect_list("_at")),
        lambda _, index: (index + 1) % _SAMPLES_PER_BLOCK == 0,
    )
    return (
        sample.groupBy(*keys).agg(boundaries.alias("_cuts")).filter(size("_cuts") > 0)
    )


def _with_block(df: DataFrame, sort_key: str, num_blocks: int) -> DataFrame:
    """Replace ``_cuts`` with ``_block``, the number of boundaries at or before the row, using binary search."""
    search_exprs = ["0 AS _found0"]
    for iteration, bit in enumerate(reversed(range(num_blocks.bit_length()))):
        index_col, step = f"_found{iteration}", 1 << bit
        search_exprs.append(
            f"{index_col} + IF(get(_cuts, {index_col} + {step - 1}) <= {sort_key}, {step}, 0) AS _found{iteration + 1}"
        )
    passthrough_cols = [name for name in df.columns if name != "_cuts"]
    return df.selectExpr(*passthrough_cols, *search_exprs).selectExpr(
        *passthrough_cols, f"_found{len(search_exprs) - 1} AS _block"
    )


def with_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    running: Mapping[str, str] | None = None,
    before: Mapping[str, str] | None = None,
    total: Mapping[str, str] | None = None,
    previous: Mapping[str, str] | None = None,
    following: Mapping[str, str] | None = None,
    stored_rows: int | None = None,
) -> DataFrame:
    """Add window columns partitioned by ``keys`` and sorted by ``order_by`` (ascending, nulls first).

    ``order_by`` must uniquely identify rows within a group. Each option maps new column names to SQL
    expressions: ``running`` sums up to and including the current row (``"1"`` gives row numbers),
    ``before`` sums the preceding rows, ``total`` sums the whole group, and ``previous`` and
    ``following`` return the lag and lead values. Empty sums are 0.

    The input is scanned three times, so it is materialized first. If it is already materialized,
    pass its row count as ``stored_rows`` to skip that step.
    """
    if stored_rows is None:
        df, metrics = materialize_with_metrics(df)
        stored_rows = metrics["rows"]
    num_blocks = min(
        _BLOCKS_PER_PARTITION * get_shuffle_partitions(df.sparkSession), _MAX_BLOCKS
    )
    sort_key = f"struct({', '.join(order_by)})" if len(order_by) > 1 else order_by[0]
    row_window = Window.partitionBy(*keys, "_block").orderBy(*order_by)
    summary_window = Window.partitionBy(*keys).orderBy("_block")

    outputs = {}
    for sum_exprs, frame in (
        (running, _CUMULATIVE_FRAME),
        (before, _PRECEDING_FRAME),
        (total, _UNBOUNDED_FRAME),
    ):
        for name, value in (sum_exprs or {}).items():
            outputs[name] = _build_sum_column(
                name, expr(value), frame, row_window, summary_window
            )
    for lag_exprs, offset in ((previous, 1), (following, -1)):
        for name, value in (lag_exprs or {}).items():
            outputs[name] = _build_lag_column(
                name, expr(value), offset, sort_key, row_window, summary_window
            )

    # Broadcast sizes are bounded by configuration: `num_blocks` boundaries yield at most twice as many blocks.
    # Lag/lead values can be arbitrarily large, so in that case Spark picks the join strategy from runtime sizes.
    boundaries = broadcast(
        _compute_block_boundaries(df, stored_rows, keys, sort_key, num_blocks)
    )
    carry_in = (
        _with_block(df.join(boundaries, list(keys)), sort_key, num_blocks)
        .groupBy(*keys, "_block")
        .agg(*(output.summary.alias(name) for name, output in outputs.items()))
        .select(
            *keys,
            "_block",
            *(
                output.carried.alias(f"_carried_{name}")
                for name, output in outputs.items()
            ),
        )
    )
    return (
        _with_block(df.join(boundaries, list(keys), "left"), sort_key, num_blocks)
        .join(
            carry_in if previous or following else broadcast(carry_in),
            [*keys, "_block"],
            "left",
        )
        .select(
            *df.columns, *(output.value.alias(name) for name, output in outputs.items())
        )
    )


def mark_median_rows(
    df: DataFrame, keys: Sequence[str], value_col: str, row_id_col: str
) -> DataFrame:
    """Add a ``middle`` column holding ``value_col`` on each group's one or two middle rows and null elsewhere.

    ``avg(middle)`` per group is then the exact median of the non-null values. This avoids Spark's
    built-in ``median``, which buffers all of a group's values in a single task's memory.
    """
    non_null_flag = f"int({value_col} IS NOT NULL)"
    ranked = with_window_columns(
        df,
        keys,
        [value_col, row_id_col],
        running={"_rank": non_null_flag},
        total={"_values": non_null_flag},
    )
    return ranked.selectExpr(
        *df.columns,
        f"IF(2 * _rank - _values BETWEEN 0 AND 2, {value_col}, NULL) AS middle",
    )
