"""Quality checks on the JSON list columns. Each report reads every bronze dataset once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    concat_ws,
    inline,
    lit,
    struct,
    transform,
    when,
)

from silverreel.functions.json_lists import (
    repair_truncated_array,
    is_blank,
    parse_json_array,
)
from silverreel.operators.conform import union_all, fill_missing_counts
from silverreel.operators.json_fields import count_field_types
from silverreel.schemas import DATASETS, JSON_LISTS, JsonList
from silverreel.sources.bronze import read_bronze
from silverreel.sources.tables import publish_parquet

_JSON_TYPE = {"int": "integer", "string": "string"}


def _read_list_values(spark: SparkSession, bronze_dir: str, *columns: str) -> DataFrame:
    """Unpivot the bronze list columns into rows of ``movie_id``, ``columns``, ``list_name`` and ``raw_text``."""
    dfs = []
    for dataset in DATASETS:
        stack_args = ", ".join(
            f"'{spec.name}', {spec.column}" for spec in dataset.lists
        )
        stack_expr = (
            f"stack({len(dataset.lists)}, {stack_args}) AS (list_name, raw_text)"
        )
        bronze_df = read_bronze(spark, bronze_dir, dataset.name)
        dfs.append(
            bronze_df.selectExpr(
                f"{dataset.id_column} AS movie_id", *columns, stack_expr
            )
        )
    return union_all(dfs)


def _find_malformed_lists(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Return non-blank list values that fail to parse, deduplicated on ``list_name`` and ``export_seq``."""
    parse_failed = parse_json_array("raw_text", {"id": "int"}).isNull()
    return (
        _read_list_values(spark, bronze_dir, "export_seq", "batch_file")
        .filter(parse_failed & ~is_blank("raw_text"))
        .select("list_name", "export_seq", "movie_id", "batch_file", "raw_text")
        .dropDuplicates(["list_name", "export_seq"])
    )


def broken_list_quarantine(
    spark: SparkSession, bronze_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write malformed JSON lists, which silver replaces with placeholders, to a quarantine table.

    In silver a malformed list looks like an empty one, so this is the only record of the data loss. Writes
    one row per malformed value in each delivered version, with its raw text and source file.
    """
    return publish_parquet(
        _find_malformed_lists(spark, bronze_dir), "broken_lists", out_dir
    )


def cut_list_salvage(
    spark: SparkSession, bronze_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recover the complete elements of truncated JSON lists and write them to ``salvaged_lists``.

    A single missing bracket makes silver lose a film's entire cast. ``repaired_text`` is a valid list of the
    recovered elements, for use until the film is redelivered, and ``elements`` is their count.
    """
    repaired_df = (
        _find_malformed_lists(spark, bronze_dir)
        .select(
            "list_name",
            "export_seq",
            "movie_id",
            repair_truncated_array("raw_text").alias("repaired_text"),
        )
        .withColumn(
            "elements", array_size(parse_json_array("repaired_text", {"id": "int"}))
        )
        .filter("elements > 0")
    )
    return publish_parquet(repaired_df, "salvaged_lists", out_dir)


def imputation_audit(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Count the rows of each flattened table, and its imputed keys broken down by cause.

    Silver writes the same fill value for all five causes: ``no_list``, ``empty_list``, ``broken_list``,
    ``null_element`` and ``missing_key``. Only some of them indicate data loss.
    """

    def build_parse_status(spec: JsonList) -> Column:
        parsed = parse_json_array(spec.column, {spec.key: spec.fields[spec.key]})
        # Per element: true with a key, false without one, null for a JSON null.
        has_key = transform(
            parsed,
            lambda element: when(element.isNotNull(), element[spec.key].isNotNull()),
        )
        blank = is_blank(spec.column)
        return struct(
            lit(spec.name).alias("table_name"),
            blank.alias("blank"),
            has_key.alias("keys"),
        )

    cause_exprs = {
        "no_list": "int(blank)",
        "empty_list": "int(array_size(keys) = 0)",
        "broken_list": "int(keys IS NULL AND NOT blank)",
        "null_element": "array_size(filter(keys, has_key -> has_key IS NULL))",
        "missing_key": "array_size(filter(keys, has_key -> NOT has_key))",
    }
    parse_statuses = union_all(
        read_bronze(spark, bronze_dir, dataset.name).select(
            inline(array(*map(build_parse_status, dataset.lists)))
        )
        for dataset in DATASETS
    )
    counts = parse_statuses.groupBy("table_name").agg(
        F.expr("sum(greatest(array_size(keys), 1)) AS row_count"),
        *(F.expr(f"sum({expr}) AS {cause}") for cause, expr in cause_exprs.items()),
    )
    return fill_missing_counts(counts, "table_name", JSON_LISTS).withColumn(
        "imputed_count", F.expr(" + ".join(cause_exprs))
    )


def json_schema_drift(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Report each field name and JSON type found in strictly valid lists, and whether it is ``expected``.

    Silver drops or nulls unexpected fields. ``first_delivery`` is the date each one first appeared.
    """
    expected_fields = [
        f"{spec.name} {_JSON_TYPE[data_type]} {field}"
        for spec in JSON_LISTS.values()
        for field, data_type in spec.delivered_fields.items()
    ]
    list_values = _read_list_values(spark, bronze_dir, "delivery_date")
    return (
        count_field_types(list_values, ["list_name", "delivery_date"], "raw_text")
        .groupBy("list_name", "field_name", "json_type")
        .agg(
            F.sum("elements").alias("element_count"),
            F.min("delivery_date").alias("first_delivery"),
        )
        .withColumn(
            "expected",
            concat_ws(" ", "list_name", "json_type", "field_name").isin(
                expected_fields
            ),
        )
    )
