"""SQL access to the published silver tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from silverreel.operators.conform import union_all
from silverreel.plans.silver.publishing import register_catalog_view, read_silver
from silverreel.plans.silver.refresh import refresh_silver
from silverreel.schemas import SILVER_TABLES
from silverreel.sources.tables import open_table
from silverreel.workspace import create_local_df


def register_tables(tables: Mapping[str, DataFrame]) -> None:
    """Register each table as a temporary view, replacing any existing one with the same name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def query_silver(
    spark: SparkSession, silver_dir: str, query: str, table_format: str = "parquet"
) -> DataFrame:
    """Run a SQL query against the published silver tables."""
    register_tables(read_silver(spark, silver_dir, table_format))
    return spark.sql(query)


def share_silver(
    spark: SparkSession, silver_dir: str, database: str, table_format: str = "parquet"
) -> DataFrame:
    """Register the tables in ``silver_dir`` as views in an additional database, and list that database's views.

    Publishing already registers views. Use this for a second catalog, or for tables that streams
    append to, whose views show a snapshot from the last time this function ran.
    """
    for name in SILVER_TABLES:
        register_catalog_view(
            open_table(spark, f"{silver_dir}/{name}", table_format), database
        )
    return (
        spark.sql(f"SHOW VIEWS IN {database}")
        .filter("NOT isTemporary")
        .drop("isTemporary")
    )


def describe_columns(spark: SparkSession, table_names: Iterable[str]) -> DataFrame:
    """Profile each column of the given registered tables: position, type, null count and exact distinct count.

    Columns are unpivoted and counted in a single aggregation. A ``count(DISTINCT)`` per column would copy
    every row once per column at the full width of its table.
    """
    columns, unpivoted_dfs = [], []
    for table_name in table_names:
        df, stack_args = spark.table(table_name), []
        for position, (name, data_type) in enumerate(df.dtypes, 1):
            # Add 0 to normalize -0.0 to 0.0, so that both cast to the same string.
            value_expr = (
                f"`{name}` + 0" if data_type in ("float", "double") else f"`{name}`"
            )
            stack_args.append(f"{len(columns)}, string({value_expr})")
            columns.append((len(columns), table_name, name, position, data_type))
        unpivoted_dfs.append(
            df.selectExpr(
                f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_no, value)"
            )
        )
    counts = (
        union_all(unpivoted_dfs)
        .groupBy("column_no", "value")
        .count()
        .groupBy("column_no")
        .agg(
            expr("sum(count) FILTER (WHERE value IS NULL) AS null_count"),
            count("value").alias("distinct_count"),
        )
    )
    schema = "column_no int, table_name string, column_name string, position int, data_type string"
    return (
        create_local_df(spark, columns, schema)
        .join(counts, "column_no", "left")
        .drop("column_no")
        .fillna(0)
    )


def silver_sql_catalog(
    spark: SparkSession, bronze_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish silver, register its tables as temporary views, and profile every column.

    Returns one row per table and column: ``position``, ``data_type``, ``null_count`` and the exact
    ``distinct_count``. This shows analysts what data is available and how complete it is.
    """
    tables = refresh_silver(spark, bronze_dir, out_dir)
    register_tables(tables)
    return describe_columns(spark, tables)
