"""Column expressions shared across reports."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, when, year


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(col_name) < math.inf, col(col_name))


def positive_or_null(col_name: str) -> Column:
    """Return the value if it is finite and positive, otherwise null. The catalogue uses 0 for "unknown"."""
    value = col(col_name)
    return when((value > 0) & (value < math.inf), value)


def decade(date_col: str) -> Column:
    """Return the year of ``date_col``, rounded down to the start of its decade."""
    return (floor(year(date_col) / 10) * 10).cast("int")
