"""Plausibility checks for values that cast successfully but are still invalid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    flatten,
    inline,
    isnull,
    lit,
    sqrt,
    try_divide,
    when,
)

from silverreel.functions.json_lists import is_blank, parse_json_array
from silverreel.operators.conform import cast_columns, union_with_label
from silverreel.plans.current import (
    read_current_credits,
    read_current_records,
    list_elements,
)
from silverreel.schemas import (
    CREDITS,
    DATASETS,
    MOVIE_ATTRIBUTES,
    MOVIES,
    UNKNOWN_CREDIT,
    Dataset,
)
from silverreel.sources.bronze import read_bronze
from silverreel.sources.tables import publish_parquet

# Rule name -> (columns to check, violation condition). The catalogue uses 0 for "unknown",
# and an amount below 1,000 was usually entered in millions.
RULES = {
    "not_finite": (
        ("budget", "revenue", "popularity", "vote_average"),
        "NOT abs(value) < double('inf')",
    ),
    "negative": (
        ("budget", "revenue", "popularity", "runtime", "vote_average", "vote_count"),
        "value < 0",
    ),
    "tiny_amount": (("budget", "revenue"), "value > 0 AND value < 1000"),
    "above_ten": (("vote_average",), "value > 10 AND value < double('inf')"),
    "rated_without_votes": (
        ("vote_average",),
        "value > 0 AND value <= 10 AND votes = 0",
    ),
    "longer_than_a_day": (("runtime",), "value > 24 * 60"),
    "earned_before_release": (
        ("revenue",),
        "value > 0 AND value < double('inf') AND status != 'Released'",
    ),
}


def implausible_facts(
    spark: SparkSession, catalogue_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the current numeric values that violate a plausibility rule, one row per film, column and rule.

    Silver keeps these values, so they skew downstream averages until they are corrected at the source.
    """
    numeric_columns = sorted(
        {column for columns, _ in RULES.values() for column in columns}
    )
    rule_checks = [
        when(col("column_name").isin(*columns) & expr(condition), rule)
        for rule, (columns, condition) in RULES.items()
    ]
    violations = (
        read_current_records(spark, catalogue_dir, MOVIES, "status", *numeric_columns)
        .withColumn("votes", col("vote_count"))
        .withColumns({name: col(name).cast("double") for name in numeric_columns})
        .unpivot(
            ["movie_id", "status", "votes"], numeric_columns, "column_name", "value"
        )
        .select(
            "movie_id",
            "column_name",
            explode(array(*rule_checks)).alias("rule"),
            "value",
        )
        .filter("rule IS NOT NULL")
    )
    return publish_parquet(violations, "implausible_facts", out_dir)


def credit_id_collisions(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    """Find credit ids that are duplicated in the current cast and crew lists and so cannot be a unique key.

    Most are duplicate elements within one list. A collision ``across_films`` indicates a copied entry, and
    one ``across_people`` a source error. An occurrence counts even if its person id cannot be parsed.
    """
    list_columns = {
        spec.name: list_elements(spec.name, "credit_id", "id") for spec in CREDITS.lists
    }
    return (
        read_current_credits(spark, catalogue_dir, **list_columns)
        .select("movie_id", inline(flatten(array_compact(array(*list_columns)))))
        .filter(col("credit_id") != UNKNOWN_CREDIT)
        .groupBy("credit_id")
        .agg(
            count("*").alias("uses"),
            (F.min("movie_id") < F.max("movie_id")).alias("across_films"),
            (~F.min("id").eqNullSafe(F.max("id"))).alias("across_people"),
            F.min("movie_id").alias("first_movie_id"),
        )
        .filter("uses > 1")
    )


def _count_invalid_values_per_day(
    spark: SparkSession, bronze_dir: str, dataset: Dataset
) -> DataFrame:
    """Count total rows and missing, empty or unparsable values per ``delivery_date`` and ``column_name``."""
    target_types = {
        name: data_type
        for name, data_type in MOVIE_ATTRIBUTES.items()
        if name in dataset.fields
    }
    invalid_conditions: dict[str, Column] = {"movie_id": isnull(dataset.id_column)}
    for name, data_type in target_types.items():
        invalid_conditions[name] = (
            is_blank(name) if data_type == "string" else isnull(name)
        )
    for spec in dataset.lists:
        parsed = parse_json_array(spec.column, {spec.key: spec.fields[spec.key]})
        invalid_conditions[spec.name] = coalesce(array_size(parsed), lit(0)) == 0
    return (
        cast_columns(read_bronze(spark, bronze_dir, dataset.name), target_types)
        .select(
            "delivery_date",
            *(condition.alias(name) for name, condition in invalid_conditions.items()),
        )
        .groupBy("delivery_date")
        .agg(
            count("*").alias("row_count"),
            *(count_if(name).alias(name) for name in invalid_conditions),
        )
        .unpivot(
            ["delivery_date", "row_count"],
            list(invalid_conditions),
            "column_name",
            "unusable",
        )
    )


def delivery_drift(
    spark: SparkSession, bronze_dir: str, alert_at: float = 4.0
) -> DataFrame:
    """Compare each delivery's rate of missing or unparsable values with all earlier deliveries, per column.

    An upstream format change produces nulls rather than errors. ``z_score`` is the two-proportion z-test
    statistic, and ``drifted`` is true when its absolute value is at least ``alert_at``.
    """
    daily_counts = union_with_label(
        "dataset",
        {
            dataset.name: _count_invalid_values_per_day(spark, bronze_dir, dataset)
            for dataset in DATASETS
        },
    )
    prior_window = (
        Window.partitionBy("dataset", "column_name")
        .orderBy("delivery_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    total = col("row_count")
    invalid = col("unusable")
    prior_total = F.sum(total).over(prior_window)
    prior_invalid = F.sum(invalid).over(prior_window)
    pooled_rate = (invalid + prior_invalid) / (total + prior_total)
    std_error = sqrt(pooled_rate * (1 - pooled_rate) * (1 / total + 1 / prior_total))
    return (
        daily_counts.withColumns(
            {
                "share": invalid / total,
                "earlier_share": prior_invalid / prior_total,
                "error": std_error,
            }
        )
        .withColumn("z_score", try_divide(col("share") - col("earlier_share"), "error"))
        .withColumn("drifted", coalesce(F.abs("z_score") >= alert_at, lit(False)))
        .drop("error")
    )
