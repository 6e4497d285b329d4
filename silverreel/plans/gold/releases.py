"""Box office reports by release date."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    covar_pop,
    expr,
    isnull,
    lit,
    month,
    try_divide,
    unix_date,
    var_pop,
    when,
    year,
)

from silverreel.operators.exact_sums import exact_sums, total, with_units
from silverreel.operators.ordered import mark_median_rows, with_window_columns
from silverreel.operators.skew import join_key_totals
from silverreel.plans.current import read_current_films
from silverreel.workspace import materialize_with_metrics


def _read_dated_films(
    spark: SparkSession, catalogue_dir: str, *extra_cols: str
) -> DataFrame:
    return read_current_films(
        spark, catalogue_dir, "release_date", "revenue", *extra_cols
    ).filter("release_date IS NOT NULL")


def release_period_revenue(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    """Roll up film count and revenue by release month, by year and overall.

    ``level`` identifies the rollup level. Films without a release date are excluded. ``films`` counts
    all remaining films, while the total and mean cover only ``films_with_revenue``.
    """
    level = (
        when(isnull("release_year"), "all")
        .when(isnull("release_month"), "year")
        .otherwise("month")
    )
    return (
        _read_dated_films(spark, catalogue_dir)
        .groupBy(
            year("release_date").alias("release_year"),
            month("release_date").alias("release_month"),
        )
        .agg(
            count("*").alias("films"),
            count("revenue").alias("known"),
            F.sum("revenue").alias("revenue"),
        )
        .rollup("release_year", "release_month")
        .agg(
            F.sum("films").alias("films"),
            F.sum("known").alias("films_with_revenue"),
            F.sum("revenue").alias("total_revenue"),
        )
        .select(
            level.alias("level"),
            "*",
            try_divide("total_revenue", "films_with_revenue").alias("mean_revenue"),
        )
    )


def _with_centred_rank(
    counts: DataFrame, value_col: str, total_films: int
) -> DataFrame:
    """Add ``rank`` to a table of ``films`` counts per value: the value's average rank minus the overall mean rank."""
    ranked = with_window_columns(
        counts.withColumn("everything", lit(0)),
        ["everything"],
        [value_col],
        before={"below": "films"},
    )
    return ranked.selectExpr(
        *counts.columns, f"below + (films - {total_films}) / 2 AS rank"
    )


def release_revenue_correlation(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    """Compute Pearson and Spearman correlations of release date and revenue, and the regression slope per day.

    All three are null if the release date or the revenue is constant.

    Returns a single row covering films with a known release date and revenue. Spearman is rank-based,
    so unlike Pearson it is robust to outliers.
    """
    films, moments = materialize_with_metrics(
        _read_dated_films(spark, catalogue_dir)
        .selectExpr("unix_date(release_date) AS day", "revenue")
        .dropna(),
        varies=expr("min(day) < max(day) AND min(revenue) < max(revenue)"),
        covariance=covar_pop("day", "revenue"),
        day_variance=var_pop("day"),
        revenue_variance=var_pop("revenue"),
    )
    pearson = slope = None
    if moments["varies"]:
        slope = moments["covariance"] / moments["day_variance"]
        pearson = slope * math.sqrt(
            moments["day_variance"] / moments["revenue_variance"]
        )

    # Day ranks have at most one row per calendar day, so they are safe to broadcast. Revenue cardinality is
    # unbounded, so instead of joining revenue ranks back, multiply each by the sum of its films' day ranks.
    day_ranks = _with_centred_rank(
        films.groupBy("day").agg(count("*").alias("films")), "day", moments["rows"]
    )
    stats_by_revenue = (
        films.join(broadcast(day_ranks.selectExpr("day", "rank AS day_rank")), "day")
        .groupBy("revenue")
        .agg(
            expr("count(*) AS films"),
            expr("sum(day_rank) AS day_ranks"),
            expr("sum(day_rank * day_rank) AS day_squares"),
        )
    )
    return _with_centred_rank(stats_by_revenue, "revenue", moments["rows"]).agg(
        expr("coalesce(sum(films), 0) AS films"),
        lit(pearson).cast("double").alias("pearson"),
        expr(
            "try_divide(sum(rank * day_ranks), sqrt(sum(day_squares) * sum(films * rank * rank))) AS spearman"
        ),
        lit(slope).cast("double").alias("revenue_per_day"),
    )


def release_seasonality(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    """Compute revenue seasonality by release month and weekday (1 is Monday).

    ``mean_index`` divides each film's revenue by the mean for its release year to remove the long-term trend.
    """
    period_keys = ["period_kind", "period_no"]
    films = (
        _read_dated_films(spark, catalogue_dir)
        .filter("revenue IS NOT NULL")
        .selectExpr(
            "stack(2, 'month', month(release_date), 'weekday', weekday(release_date) + 1) AS (period_kind, period_no)",
            "year(release_date) AS year",
            "revenue",
            "movie_id",
        )
    )
    year_window_sql = "OVER (PARTITION BY period_kind, year)"
    return (
        mark_median_rows(films, period_keys, "revenue", "movie_id")
        .groupBy(*period_keys, "year")
        .agg(
            expr("count(*) AS films"),
            expr("sum(revenue) AS revenue"),
            expr("count(middle) AS middle_rows"),
            expr("sum(middle) AS middle_sum"),
        )
        .selectExpr(
            "*",
            f"revenue / (sum(revenue) {year_window_sql} / sum(films) {year_window_sql}) AS indexes",
        )
        .groupBy(*period_keys)
        .agg(
            expr("sum(films) AS films"),
            expr("sum(middle_sum) / sum(middle_rows) AS median_revenue"),
            expr("sum(indexes) / sum(films) AS mean_index"),
        )
    )


def release_competition(
    spark: SparkSession, catalogue_dir: str, days: int = 7
) -> DataFrame:
    """Compute each film's competitor count and market share among same-language releases within ``days`` of it.

    Avoids a self-join by aggregating per language and day, then applying a sliding window to the daily totals.
    """
    market_keys = ["original_language", "release_date"]
    films = _read_dated_films(spark, catalogue_dir, "original_language").filter(
        "original_language IS NOT NULL"
    )
    films = with_units(films, "revenue")
    language_window = Window.partitionBy("original_language").orderBy(
        unix_date("release_date")
    )

    def sum_over_range(column: str, start: int, end: int) -> Column:
        return coalesce(
            F.sum(column).over(language_window.rangeBetween(start, end)), lit(0)
        )

    market_totals = (
        exact_sums(films, market_keys)
        .selectExpr(
            *market_keys, "rows AS films", "exact", f"{total('exact')} AS same_day"
        )
        .withColumns(
            {
                "rivals": sum_over_range("films", -days, days) - 1,
                "other_days": sum_over_range("same_day", -days, -1)
                + sum_over_range("same_day", 1, days),
            }
        )
    )
    return join_key_totals(films, market_totals, market_keys, "films").selectExpr(
        "movie_id",
        "release_date",
        "rivals",
        f"{total('exact', without='map(band, units)')} + other_days AS rival_revenue",
        "revenue / (revenue + rival_revenue) AS market_share",
    )


def box_office_concentration(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    """Compute revenue concentration metrics per release year.

    ``top_tenth_share`` is the revenue share of the top 10% of films, with the film count rounded up.
    ``gini`` is the Gini coefficient: 0 when all films earn the same, approaching 1 when one earns everything.
    """
    films = (
        _read_dated_films(spark, catalogue_dir)
        .dropna()
        .selectExpr("year(release_date) AS release_year", "*")
    )
    ranked = with_window_columns(
        films,
        ["release_year"],
        ["revenue", "movie_id"],
        before={"below": "1"},
        total={"films": "1"},
    )
    return ranked.groupBy("release_year", "films").agg(
        expr("sum(revenue) AS total_revenue"),
        expr("max(revenue) / sum(revenue) AS top_film_share"),
        expr(
            "sum(IF(films - below <= ceil(films / 10), revenue, 0)) / sum(revenue) AS top_tenth_share"
        ),
        expr("sum((2 * below + 1 - films) / films * revenue) / sum(revenue) AS gini"),
    )
