"""Splittable CSV reader with support for multiline records.

Quoted fields can contain line breaks. Spark's ``multiLine`` reader handles them only by reading each
file in a single task, and it silently accepts a file that was truncated inside its last field.
This module instead reads files as splittable text, reassembles the few multiline records, and
validates each record's raw text before parsing it with ``from_csv``.

A quote is unterminated if EOF or a definite record start comes before its closing quote. The lines in
between are ambiguous: they could continue the malformed record or be separate records. They are flagged
``in_doubt`` and rejected line by line along with it, so that no fragment is ingested as a movie.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    from_csv,
    isnotnull,
    lag,
    last,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    translate,
    when,
)

from silverreel.schemas import to_ddl
from silverreel.workspace import materialize, materialize_with_metrics

# Quotes inside a field are escaped by doubling; a backslash is a literal character.
_CSV_OPTIONS = {"quote": '"', "escape": '"'}
_FIELD_PATTERN = r'(?:[^",]++|"[^"]*+")*+'

# Inside a quoted field, the next unescaped quote must end the field. A line where it does not
# cannot be a continuation, so it starts a record regardless of the preceding lines.
_RECORD_START_PATTERN = r'\A(?:[^"]++|"")*+"(?!,|\r?\z)'

# Only a line of plain identifiers can be a header. A column of just these candidates is far smaller than the full text.
_HEADER_PATTERN = r'\A[\w",\r]*+\z'

_MAX_BROADCAST_SPLITS = 200_000


def extract_delimiters(column_name: str) -> Column:
    """Extract the field-separating commas and any unmatched quote from a column of CSV text."""
    # JSON fields contain many escaped quotes. Removing them first leaves the regex only a few long matches.
    return regexp_replace(replace(column_name, lit('""')), r'"[^"]*+"|[^",]++', "")


def _compute_split_offsets(lines_df: DataFrame, delivery_key: Column) -> DataFrame:
    """Compute each input split's chunk boundary and the offsets that convert ``ordinal`` to line numbers.

    Quote state is propagated across splits. If a split starts inside a quoted field that eventually closes,
    the lines before ``border`` are assigned to ``open_chunk``, where that record began. There is one
    row per split, so these windows are no larger than the job's task list.

    ``first_names`` is the ``names`` value of the split's first line.
    """
    preceding_rows = (Window.unboundedPreceding, -1)
    file_window = Window.partitionBy("file_name").orderBy("split")
    preceding_in_file = file_window.rowsBetween(*preceding_rows)
    reverse_file_window = Window.partitionBy("file_name").orderBy(desc("split"))
    preceding_in_delivery = (
        Window.partitionBy(delivery_key)
        .orderBy("file_name", "split")
        .rowsBetween(*preceding_rows)
    )
    # A definite record start resets the quote state, so only quotes from a split's last reset onward carry over.
    splits_df = lines_df.groupBy("file_name", "split").agg(
        F.min("ordinal").alias("first"),
        min_by("names", "ordinal").alias("first_names"),
        count("*").alias("lines"),
        expr("any(certain_start) AS resets"),
        expr(
            "min(struct(ordinal, certain_start)) FILTER (WHERE toggles OR certain_start) AS turn"
        ),
        expr("collect_list(IF(toggles, ordinal, NULL)) AS toggling"),
        expr("max(IF(certain_start, ordinal, 0)) AS last_reset"),
    )
    toggle_count = F.sum(
        expr("size(filter(toggling, ordinal -> ordinal >= last_reset))")
    ).over(preceding_in_file)
    toggle_count_at_reset = coalesce(
        expr("max(IF(resets, toggled, NULL))").over(preceding_in_file), lit(0)
    )
    quote_closes = last(~col("turn.certain_start"), ignorenulls=True).over(
        reverse_file_window
    )
    splits_df = (
        splits_df.withColumn("toggled", coalesce(toggle_count, lit(0)))
        .withColumn("begins_open", (col("toggled") - toggle_count_at_reset) % 2 == 1)
        .withColumn(
            "continues", col("begins_open") & coalesce(quote_closes, lit(False))
        )
        .withColumn("border", expr("IF(continues, turn.ordinal + 1, first)"))
    )

    def compute_line_offset(window: Window) -> Column:
        return coalesce(F.sum("lines").over(window), lit(0)) - col("first") + 1

    return splits_df.select(
        "file_name",
        "split",
        "first_names",
        "border",
        expr(
            "IF(begins_open AND NOT continues, coalesce(turn.ordinal, first + lines), first) AS doubt_until"
        ),
        compute_line_offset(preceding_in_file).alias("in_file"),
        compute_line_offset(preceding_in_delivery).alias("in_delivery"),
        F.max(when(isnotnull("border"), col("split")))
        .over(preceding_in_file)
        .alias("open_chunk"),
    )


def read_lines(
    spark: SparkSession, files: Sequence[str], delivery_key: Column, temp_dir: str
) -> DataFrame:
    """Read and number all lines of ``files``, materializing them under ``temp_dir``.

    ``delivery_key`` is an expression on ``file_name`` that groups files into deliveries. ``toggles`` flags
    a line with an odd number of quotes, and ``chunk`` is the input split where its record begins.
    ``in_doubt`` flags a line inside an unterminated quote from an earlier split, and ``whole`` flags
    a line that is a complete record regardless of the surrounding lines.

    Each file gets an extra, unnumbered row flagged ``is_header``. Its ``line`` is the file's first line,
    or empty if that is not a list of names. Filtering to these rows does not scan the materialized lines.

    The lines are materialized because Spark may split the same files differently from one job to the next.
    They are partitioned by ``whole`` so that complete records and fragments can be read independently.
    """
    text_df = spark.read.text(list(files), lineSep="\n").select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("ordinal"),
        col("value").alias("line"),
        col("value").rlike(_RECORD_START_PATTERN).alias("certain_start"),
        extract_delimiters("value").alias("punctuation"),
        when(col("value").rlike(_HEADER_PATTERN), col("value"))
        .otherwise("")
        .alias("names"),
    )
    text_df = text_df.withColumn("toggles", col("punctuation").contains('"'))
    lines_df = materialize(
        text_df.withColumn("whole", expr("certain_start AND NOT toggles")),
        temp_dir,
        partition_by="whole",
    )
    offsets_df, metrics = materialize_with_metrics(
        _compute_split_offsets(lines_df, delivery_key), temp_dir
    )
    headers_df = offsets_df.filter("split = 0").selectExpr(
        "file_name", "true AS is_header", "first_names AS line"
    )
    if metrics["rows"] <= _MAX_BROADCAST_SPLITS:
        offsets_df = broadcast(offsets_df)
    numbered_df = lines_df.join(offsets_df, ["file_name", "split"]).selectExpr(
        "file_name",
        "ordinal + in_file AS line_no",
        "ordinal + in_delivery AS position",
        "IF(ordinal >= border, split, open_chunk) AS chunk",
        "false AS is_header",
        "ordinal < doubt_until AS in_doubt",
        "line",
        "certain_start",
        "toggles",
        "whole",
        "punctuation",
    )
    return numbered_df.unionByName(headers_df, allowMissingColumns=True)


def read_headers(lines_df: DataFrame) -> DataFrame:
    """Return each ``file_name`` with the ``fields`` listed in its header."""
    return lines_df.filter("is_header").select(
        "file_name", split(translate("line", '"\r', ""), ",").alias("fields")
    )


def _join_fragments(fragments_df: DataFrame) -> DataFrame:
    """Reassemble multiline records by tracking quote parity since the last definite record start."""
    chunk_window = Window.partitionBy("file_name", "chunk").orderBy("line_no")
    follows_gap = coalesce(
        col("line_no") - lag("line_no").over(chunk_window) > 1, lit(True)
    )
    toggles = col("toggles").cast("int")
    is_unterminated = (
        F.sum(toggles).over(Window.partitionBy("file_name", "chunk", "record")) % 2 == 1
    )
    return (
        fragments_df.withColumns(
            {
                "fresh": col("certain_start") | follows_gap,
                "toggled": F.sum(toggles).over(chunk_window) - toggles,
            }
        )
        .withColumn(
            "toggled_at_fresh", expr("max(IF(fresh, toggled, NULL))").over(chunk_window)
        )
        .withColumn(
            "record",
            expr("max(IF((toggled - toggled_at_fresh) % 2 = 0, line_no, NULL))").over(
                chunk_window
            ),
        )
        .withColumn("in_doubt", col("in_doubt") | is_unterminated)
        .groupBy(
            "file_name",
            "chunk",
            expr("IF(in_doubt, line_no, record) AS record"),
            "in_doubt",
        )
        .agg(
            F.min("position").alias("position"),
            expr(
                r"array_join(sort_array(collect_list(struct(line_no, line))).line, '\n') AS line"
            ),
        )
        .select(
            "file_name", col("record").alias("line_no"), "position", "in_doubt", "line"
        )
        .withColumn("punctuation", extract_delimiters("line"))
    )


def read_records(lines_df: DataFrame) -> DataFrame:
    """Assemble lines into CSV records, excluding each file's header.

    Columns: ``file_name``; ``line_no``, the record's first line in its file; ``position``, the same line
    counted across the delivery's files in name order; ``csv_text`` and its delimiters in ``punctuation``; and
    ``in_doubt``, which flags a single ambiguous line. Only potential fragments of multiline records are shuffled.
    """
    lines_df = lines_df.filter("NOT is_header")
    reassembled_df = _join_fragments(lines_df.filter("NOT whole"))
    return (
        reassembled_df.unionByName(
            lines_df.filter("whole").select(*reassembled_df.columns)
        )
        .filter("line_no > 1")
        .withColumn(
            "csv_text",
            expr(r"IF(endswith(line, '\r'), left(line, length(line) - 1), line)"),
        )
        .drop("line")
    )


def reject_reason(fields: Sequence[str], id_field: str) -> Column:
    """Return a record's rejection reason based on ``csv_text`` and ``punctuation``, or null if it is valid.

    Reasons in order of precedence: ``open_quote`` (an odd number of quotes), ``field_count`` and
    ``bad_id`` (an id that is neither empty nor a 64-bit integer, as in a repeated header).
    """
    id_prefix = rf"\A(?:{_FIELD_PATTERN},){{{fields.index(id_field)}}}"
    id_suffix = r"(?:,|\z)"
    id_text = regexp_extract("csv_text", rf'{id_prefix}("?)(-?\d+)\1{id_suffix}', 2)
    is_valid_id = id_text.try_cast("bigint").isNotNull() | col("csv_text").rlike(
        rf'{id_prefix}(?:"")?{id_suffix}'
    )
    return (
        when(
            col("punctuation") == "," * (len(fields) - 1), when(~is_valid_id, "bad_id")
        )
        .when(col("punctuation").contains('"'), "open_quote")
        .otherwise("field_count")
    )


def parse_record(fields: Sequence[str]) -> Column:
    """Parse ``csv_text`` into a struct of raw string fields. Empty fields become null."""
    return from_csv("csv_text", to_ddl(dict.fromkeys(fields, "string")), _CSV_OPTIONS)
