"""Conform DataFrames to an expected schema."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit

from silverreel.functions.conversions import safe_cast


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(
    df: DataFrame, required_cols: Iterable[str], input_name: str
) -> None:
    """Raise :class:`MissingColumnsError` if any required columns are missing, listing all of them."""
    existing_cols = set(df.columns)
    missing_cols = [name for name in required_cols if name not in existing_cols]
    if missing_cols:
        raise MissingColumnsError(
            f"{input_name} lacks the columns {', '.join(missing_cols)}"
        )


def cast_columns(df: DataFrame, target_types: Mapping[str, str]) -> DataFrame:
    """Cast the given columns from any source type to their target types. Unparsable values become null."""
    require_columns(df, target_types, "the input")
    source_types = dict(df.dtypes)
    casts = {
        name: safe_cast(df[name], source_types[name], dtype)
        for name, dtype in target_types.items()
        if source_types[name] != dtype
    }
    return df.withColumns(casts) if casts else df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the DataFrames, prepending a ``label_col`` column with each row's source name."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def fill_missing_counts(
    counts: DataFrame, label_col: str, labels: Iterable[str]
) -> DataFrame:
    """Return the counts for each of ``labels``, filling in zeros for labels missing from ``counts``."""
    labels_df = counts.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(labels))).alias(label_col)
    )
    return labels_df.join(counts, label_col, "left").fillna(0)
