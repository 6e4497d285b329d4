"""Revenue reports by production company, country and language."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    size,
    sort_array,
    transform,
    when,
)

from silverreel.functions.measures import decade
from silverreel.operators.ordered import mark_median_rows
from silverreel.operators.pairs import aggregate_label_pairs
from silverreel.operators.ranking import resolve_canonical_names
from silverreel.plans.current import (
    ColumnBuilder,
    country_codes,
    read_current_films,
    list_elements,
)
from silverreel.schemas import JSON_LISTS, UNKNOWN_CODE, UNKNOWN_ID
from silverreel.workspace import materialize


def company_returns(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    """Compute each production company's return on budget over its films with known budget and revenue.

    Returns one row per company, with its most frequent name. A film is fully attributed to each of its
    companies. ``median_multiple`` is the exact median of revenue / budget, and ``profitable_share`` is
    the share of ``priced_films`` whose revenue exceeds their budget.
    """
    companies = list_elements("production_companies", "id", "name")
    films = materialize(
        read_current_films(
            spark, catalogue_dir, "budget", "revenue", companies=companies
        )
    )
    is_known_company = col("company_id") != UNKNOWN_ID
    company_names = films.select(
        inline("companies").alias("company_id", "name")
    ).filter(is_known_company)
    company_films = (
        films.withColumn("company_id", explode(array_distinct("companies.id")))
        .filter(is_known_company)
        .selectExpr(
            "company_id",
            "movie_id",
            "budget",
            "revenue",
            "revenue / budget AS multiple",
        )
    )
    company_stats = (
        mark_median_rows(company_films, ["company_id"], "multiple", "movie_id")
        .groupBy("company_id")
        .agg(
            expr("count(*) AS films"),
            expr("count(multiple) AS priced_films"),
            expr("sum(budget) FILTER (WHERE multiple IS NOT NULL) AS total_budget"),
            expr("sum(revenue) FILTER (WHERE multiple IS NOT NULL) AS total_revenue"),
            expr("avg(middle) AS median_multiple"),
            expr("avg(int(revenue > budget)) AS profitable_share"),
        )
    )
    return (
        resolve_canonical_names(company_names, ["company_id"])
        .select("company_id", "name")
        .join(company_stats, "company_id")
    )


def country_coproductions(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    """Compute the film count, total revenue and Jaccard overlap for each pair of co-producing countries.

    Returns one row per pair (``country_a`` < ``country_b``). An ``overlap`` of 1 means both countries
    produced exactly the same films. The unknown country code "XX" is excluded.
    """
    films = read_current_films(spark, catalogue_dir, "revenue", countries=country_codes)
    return aggregate_label_pairs(films, "countries", "revenue").selectExpr(
        "a AS country_a",
        "b AS country_b",
        "rows AS films",
        "total AS total_revenue",
        "rows / (rows_a + rows_b - rows) AS overlap",
    )


def language_country_cube(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    """Aggregate film count and revenue by spoken language, production country and decade, with "ALL" subtotals.

    Each film counts once per output row. A SQL CUBE over the flattened tables would count it once per
    language and country, inflating the subtotals.

    A missing language or country defaults to "XX" and a missing decade to "unknown", so no film is dropped.
    """

    def make_codes_builder(list_name: str) -> ColumnBuilder:
        key = JSON_LISTS[list_name].key
        return lambda df: sort_array(list_elements(list_name, key)(df)[key])

    def explode_with_subtotal(column: str) -> Column:
        values = when(size(column) > 0, col(column)).otherwise(array(lit(None)))
        filled_values = transform(
            values, lambda code: coalesce(code, lit(UNKNOWN_CODE))
        )
        return explode(array_union(filled_values, array(lit("ALL"))))

    column_builders = {
        "languages": make_codes_builder("spoken_languages"),
        "countries": make_codes_builder("production_countries"),
    }
    decades = array(coalesce(decade("release_date").cast("string"), lit("unknown")))
    return (
        read_current_films(
            spark, catalogue_dir, "release_date", "revenue", **column_builders
        )
        .groupBy("languages", "countries", decades.alias("decades"))
        .agg(count("*").alias("films"), F.sum("revenue").alias("revenue"))
        .withColumn("language_code", explode_with_subtotal("languages"))
        .withColumn("country_code", explode_with_subtotal("countries"))
        .withColumn("decade", explode_with_subtotal("decades"))
        .groupBy("language_code", "country_code", "decade")
        .agg(F.sum("films").alias("films"), F.sum("revenue").alias("total_revenue"))
    )
