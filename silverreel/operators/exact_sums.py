"""Exact sums of positive doubles that allow subtracting a partial sum without catastrophic cancellation.

In floating point, (1e20 + 1000) - 1e20 is 0. Here each amount is an integer number of ``units``, scaled
by a power of two determined by its magnitude ``band``. Units are summed as decimals, and each sum is
stored as a small map from band to units. Rounding occurs only in the final conversion to double.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

_BAND_BITS = 32
_LEAST_EXPONENT = -1074


def with_units(df: DataFrame, amount_col: str) -> DataFrame:
    """Add ``band``, ``units`` and two count columns for ``amount_col``, which must be null or finite and positive.

    ``rows`` is always 1, and ``amounts`` is 1 if the amount is non-null and 0 otherwise.
    """
    # Leave a two-bit margin, because log2 of a value just below a power of two may round up to that exponent.
    bit_offset = f"greatest(int(floor(log2(coalesce({amount_col}, 1D)))) - 54 - ({_LEAST_EXPONENT}), 0)"
    mantissa = f"CAST(bigint({amount_col} / pow(2, {bit_offset} + {_LEAST_EXPONENT})) AS decimal(18, 0))"
    return df.selectExpr(
        "*",
        f"int({bit_offset} DIV {_BAND_BITS}) AS band",
        f"coalesce({mantissa} * CAST(shiftleft(1L, {bit_offset} % {_BAND_BITS}) AS decimal(10, 0)), 0) AS units",
        "1L AS rows",
        f"bigint({amount_col} IS NOT NULL) AS amounts",
    )


def sum_by_band(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Sum the columns from :func:`with_units` by key and band. The result can be re-aggregated."""
    return df.groupBy(*keys, "band").agg(
        *(F.sum(name).alias(name) for name in ("units", "rows", "amounts"))
    )


def exact_sums(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row count (``rows``), non-null amount count (``amounts``) and ``exact`` sum for each key."""
    return (
        sum_by_band(df, keys)
        .groupBy(*keys)
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("amounts").alias("amounts"),
            expr(
                "map_from_entries(sort_array(collect_list(struct(band, units)))) AS exact"
            ),
        )
    )


def total(exact_sum: str, without: str | None = None) -> str:
    """Build SQL that converts an exact sum to a double, first subtracting the partial sum ``without`` if given."""
    units = (
        f"entry.value - coalesce(try_element_at({without}, entry.key), 0)"
        if without
        else "entry.value"
    )
    band_value = (
        f"double({units}) * pow(2, {_BAND_BITS} * entry.key + {_LEAST_EXPONENT})"
    )
    return f"aggregate(map_entries({exact_sum}), 0D, (so_far, entry) -> so_far + {band_value})"
