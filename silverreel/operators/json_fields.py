"""Profile the field names and types in JSON arrays without a predefined schema.

This is the only operator that processes rows in Python. Spark's JSON functions cannot distinguish
strictly valid JSON from malformed input they tolerate, or ``28`` from ``28.0``. Each task
pre-aggregates its counts, so it shuffles only one row per field and type.
"""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_JSON_TYPES = {
    type(None): "null",
    bool: "boolean",
    int: "integer",
    float: "fraction",
    str: "string",
    list: "array",
    dict: "object",
}


def count_field_types(df: DataFrame, keys: Sequence[str], json_col: str) -> DataFrame:
    """Count the array ``elements`` containing each field, grouped by ``keys``, ``field_name`` and ``json_type``.

    Only objects in strictly valid JSON arrays in ``json_col`` are counted. If an object has a
    duplicate field, its last value is used.
    """
    counts_schema = StructType.fromDDL(
        "field_name string, json_type string, elements bigint"
    )
    schema = StructType([*df.select(*keys).schema, *counts_schema])
    arrow_schema = to_arrow_schema(schema)

    # Nested functions are pickled by value, so the package does not need to be installed on the executors.
    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    def count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Only types matter, so parse integers with ``len``; ``int`` raises on very long numbers.
        decode = json.JSONDecoder(parse_int=len, parse_constant=reject_constant).decode
        for batch in batches:
            signature_counts = defaultdict(Counter)
            for *key, value in zip(*(column.to_pylist() for column in batch.columns)):
                try:
                    items = decode(value)
                except (ValueError, RecursionError):
                    continue
                if isinstance(items, list):
                    objects = (item for item in items if isinstance(item, dict))
                    signature_counts[tuple(key)].update(
                        (tuple(item), *map(type, item.values())) for item in objects
                    )
            rows = [
                dict(
                    zip(
                        arrow_schema.names,
                        (
                            *key,
                            name.encode(errors="replace"),
                            _JSON_TYPES[field_type],
                            count,
                        ),
                    )
                )
                for key, counts in signature_counts.items()
                for (names, *field_types), count in counts.items()
                for name, field_type in zip(names, field_types)
            ]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return (
        df.where(isnotnull(json_col))
        .select(*keys, json_col)
        .mapInArrow(count_fields, schema)
        .groupBy(*keys, "field_name", "json_type")
        .agg(F.sum("elements").alias("elements"))
    )
