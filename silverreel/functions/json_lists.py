"""Helpers for parsing JSON arrays of objects from string columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    coalesce,
    col,
    concat,
    from_json,
    left,
    length,
    lit,
    nullif,
    regexp_extract_all,
    rlike,
    struct,
    when,
)

from silverreel.schemas import to_ddl

# Lossless tokenisation into single- or double-quoted strings, brackets, null and the text between them.
_JSON_TOKEN_PATTERN = (
    r"""(?s)"(?:[^"\\]++|\\.)*+"?|'(?:[^'\\]++|\\.)*+'?|null|[^"'\[\]{}n]++|."""
)


def parse_json_array(text: Column | str, fields: Mapping[str, str]) -> Column:
    """Parse a JSON array into structs with the given ``fields``; return null if it is not an array of objects.

    A single object is parsed as a one-element array, single quotes are accepted and trailing text is
    ignored. A missing or mistyped field becomes null without affecting other fields. Selecting
    fewer fields is cheaper and does not change which inputs parse.
    """
    return from_json(text, f"array<struct<{to_ddl(fields)}>>")


def repair_truncated_array(col_name: str) -> Column:
    """Close a truncated JSON array after its last complete element; return null if there is none.

    Elements may be nested to any depth, and brackets inside strings are ignored.
    """

    def make_state(depth: Column, position: Column, element_end: Column) -> Column:
        return struct(
            depth.alias("depth"), position.alias("read"), element_end.alias("complete")
        )

    def consume_token(acc: Column, token: Column) -> Column:
        depth = acc["depth"] + when(token.isin("[", "{"), 1).when(
            token.isin("]", "}"), -1
        ).otherwise(0)
        position = acc["read"] + length(token)
        element_end = when((depth == 1) & token.isin("}", "null"), position).otherwise(
            acc["complete"]
        )
        return when((acc["depth"] == 0) & (acc["complete"] > 0), acc).otherwise(
            make_state(depth, position, element_end)
        )

    tokens = regexp_extract_all(col_name, lit(_JSON_TOKEN_PATTERN), 0)
    element_end = aggregate(tokens, make_state(lit(0), lit(0), lit(0)), consume_token)[
        "complete"
    ]
    repaired = nullif(concat(left(col_name, element_end), lit("]")), lit("]"))
    return when(col(col_name).rlike(r"\A\s*\["), repaired)


def distinct_values(values: Column | str, exclude: str | int | None = None) -> Column:
    """Deduplicate an array, dropping nulls and ``exclude``. Return an empty array for null input."""
    excluded_values = array(lit(None), lit(exclude))
    return coalesce(array_except(values, excluded_values), array())


def is_blank(text: Column | str) -> Column:
    """Return true if the text is null, empty or contains only spaces, tabs and line breaks."""
    return ~coalesce(rlike(text, lit(r"[^ \t\r\n]")), lit(False))
