"""Joins for skewed data, where one key may account for a large share of the rows.

Adaptive query execution splits a skewed join only if both sides come straight from a shuffle, which
rules out joining rows to an aggregate of themselves, and it looks at input bytes instead of the
rows a key produces. These joins salt their hot keys explicitly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.types import ArrayType, FractionalType, MapType

from silverreel.session import get_shuffle_partitions
from silverreel.workspace import materialize, materialize_with_metrics

ROWS_PER_SALT_BUCKET = 1000

_MAX_HOT_KEYS = 2048


def find_hot_keys(
    key_counts: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    """Return the most frequent keys in a table of row counts, each with its number of salt buckets.

    The result is bounded in size and safe to broadcast. A key cut off by the limit accounts for
    less than 1/2048 of the rows, and is joined without salting.
    """
    num_buckets_sql = f"int(least(ceil({count_col} / {ROWS_PER_SALT_BUCKET}), {4 * get_shuffle_partitions(key_counts.sparkSession)}))"
    return (
        key_counts.filter(f"{count_col} > {ROWS_PER_SALT_BUCKET}")
        .orderBy(desc(count_col), *keys)
        .limit(_MAX_HOT_KEYS)
        .selectExpr(*keys, f"{num_buckets_sql} AS _slices")
    )


def materialize_sizes(
    key_counts: DataFrame,
    keys: Sequence[str],
    count_col: str,
    fan_out: bool = False,
    within: str | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Materialize a table of row counts for reuse, and return it with its hot keys.

    The hot keys are None if no key fills a quarter of a shuffle partition, so joins can skip salting.
    With ``fan_out``, where each row matches many others, the hot key threshold is much lower.
    Both tables last as long as the temporary directory ``within``, if one is given.
    """
    key_counts, metrics = materialize_with_metrics(
        key_counts, within, largest=F.max(count_col), total=F.sum(count_col)
    )
    skew_threshold = (
        0
        if fan_out
        else (metrics["total"] or 0)
        / (4 * get_shuffle_partitions(key_counts.sparkSession))
    )
    has_hot_keys = (metrics["largest"] or 0) > max(skew_threshold, ROWS_PER_SALT_BUCKET)
    return key_counts, (
        materialize(find_hot_keys(key_counts, keys, count_col), within)
        if has_hot_keys
        else None
    )


def _add_salt(
    left: DataFrame, right: DataFrame, keys: list[str], hot_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Assign each ``left`` row to one salt bucket (``_slice``) of its key, and replicate ``right`` rows to all of them."""
    # A hash, unlike a random number, assigns a row to the same bucket when a task is retried.
    # Fractional and collection columns are not hashed: sums and collected values can differ between attempts.
    nondeterministic_types = (FractionalType, ArrayType, MapType)
    hash_cols = [
        field.name
        for field in left.schema
        if not isinstance(field.dataType, nondeterministic_types)
    ]
    row_salt = coalesce(pmod(xxhash64(*hash_cols), col("_slices")), lit(0))
    all_salts = expr("explode(sequence(0L, coalesce(_slices, 1) - 1L))")
    return (
        left.join(hot_keys, keys, "left")
        .withColumn("_slice", row_salt)
        .drop("_slices"),
        right.join(hot_keys, keys, "left")
        .withColumn("_slice", all_salts)
        .drop("_slices"),
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    hot_keys: DataFrame | None,
    how: str = "inner",
    always_shuffle: bool = False,
) -> DataFrame:
    """Join on ``keys``, spreading the ``left`` rows of each hot key over several tasks.

    Matching ``right`` rows are replicated to every salt bucket, so the result equals that of a plain inner,
    left, semi or anti join. Pass None for ``hot_keys`` to skip salting. ``always_shuffle`` is for inputs
    that, once exploded or unpacked, are far larger than the optimizer estimates, and must not be broadcast.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a salted join cannot be {how!r}")
    keys = list(keys)
    if hot_keys is not None:
        left, right = _add_salt(left, right, keys, broadcast(hot_keys))
        keys.append("_slice")
    return left.join(right.hint("merge") if always_shuffle else right, keys, how).drop(
        "_slice"
    )


def join_key_totals(
    df: DataFrame,
    totals: DataFrame,
    keys: Sequence[str],
    count_col: str,
    how: str = "inner",
    always_shuffle: bool = False,
) -> DataFrame:
    """Join rows to their own per-key ``totals``, using ``count_col`` in the totals to detect hot keys."""
    return salted_join(
        df, totals, keys, find_hot_keys(totals, keys, count_col), how, always_shuffle
    )
