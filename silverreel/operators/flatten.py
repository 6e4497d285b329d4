"""Explode a column of JSON arrays into rows. Supports streaming DataFrames and requires no shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import inline_outer
from pyspark.sql.types import BooleanType, FractionalType, NumericType, StringType

from silverreel.functions.json_lists import parse_json_array

_COLUMN_TYPE_FOR = {
    str: StringType,
    int: NumericType,
    float: FractionalType,
    bool: BooleanType,
}


def impute(df: DataFrame, fill_values: Mapping[str, str | float]) -> DataFrame:
    """Replace nulls in the given columns with constants.

    Raises if a fill value is incompatible with its column type; ``fillna`` alone would skip or coerce it.
    """
    for name, fill_value in fill_values.items():
        if name not in df.columns:
            raise ValueError(f"cannot impute {name!r}: no such column")
        data_type = df.schema[name].dataType
        if not isinstance(data_type, _COLUMN_TYPE_FOR.get(type(fill_value), ())):
            raise TypeError(
                f"cannot impute {name!r} ({data_type.simpleString()}) with {fill_value!r}"
            )
    return df.fillna(dict(fill_values)) if fill_values else df


def flatten_json_list(
    df: DataFrame,
    keys: Sequence[Column | str],
    json_col: str,
    fields: Mapping[str, str],
    fill_values: Mapping[str, str | float] | None = None,
) -> DataFrame:
    """Return one row per array element, with the parent's ``keys`` and the element's ``fields``.

    Every parent row is preserved: a null, empty or unparsable array produces one placeholder row
    whose element fields are null before ``fill_values`` are applied.
    """
    return impute(
        df.select(*keys, inline_outer(parse_json_array(json_col, fields))),
        fill_values or {},
    )
