"""Skew-tolerant selection of the latest, top-ranked or most frequent values per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, row_number


def get_latest_records(df: DataFrame, key: str, sequence_col: str) -> DataFrame:
    """Return the row with the highest ``sequence_col`` per non-null ``key``. Tied rows must be exact duplicates.

    Partial aggregation means each task shuffles at most one row per key, regardless of how many
    versions or duplicates the key has. Unused columns are still pruned from the scan.
    """
    agg_exprs = [
        expr(f"max_by(`{name}`, `{sequence_col}`) AS `{name}`")
        for name in df.columns
        if name != key
    ]
    return df.filter(f"`{key}` IS NOT NULL").groupBy(key).agg(*agg_exprs)


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based rank in the ``place`` column.

    Spark also applies rank limits of up to 1000 before the shuffle, so each task shuffles at
    most ``k`` rows per group.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= k)


def resolve_canonical_names(
    df: DataFrame, keys: Sequence[str], sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the most frequent non-null ``name`` per key (the smallest on a tie), the number of
    distinct names (``spellings``), and the sums of ``sum_cols``."""
    sum_exprs = [F.sum(name).alias(name) for name in sum_cols]
    name_counts = df.groupBy(*keys, "name").agg(count("*").alias("votes"), *sum_exprs)
    return name_counts.groupBy(*keys).agg(
        expr(
            "min_by(name, struct(-votes, name)) FILTER (WHERE name IS NOT NULL) AS name"
        ),
        count("name").alias("spellings"),
        *sum_exprs,
    )
