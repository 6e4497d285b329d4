"""Tests that window operators and salted joins match Spark built-ins and balance partitions under key skew."""

import random
import statistics

import pytest
from pyspark.sql.functions import count, spark_partition_id

from silverreel.operators.ordered import mark_median_rows, with_window_columns
from silverreel.operators.skew import join_key_totals, find_hot_keys, salted_join
from silverreel.workspace import create_local_df
from tests.comparing import assert_same_rows

NO_AQE_OR_BROADCAST_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def largest_task_share(df):
    partition_sizes = [
        size
        for _, size in df.groupBy(spark_partition_id())
        .agg(count(df.columns[-1]))
        .collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def make_skewed_df(spark):
    return spark.range(100_000).selectExpr("IF(id < 80000, 0, id div 3) AS key", "id")


@pytest.mark.parametrize("partitions", [1, 8, 50])
def test_window_columns_match_builtin_window_functions(spark, settings, partitions):
    settings({"spark.sql.shuffle.partitions": partitions})
    rng = random.Random(partitions)
    days, values = [None, 1, 2], [None, -2, 5]
    rows = [
        (
            rng.choice([0, 0, 0, 1, None, rng.randrange(99)]),
            rng.choice(days),
            row_id,
            rng.choice(values),
        )
        for row_id in range(1500)
    ]
    df = create_local_df(spark, rows, "key int, day int, id int, value int")
    actual_df = with_window_columns(
        df,
        ["key"],
        ["day", "id"],
        running={"number": "1", "so_far": "value"},
        before={"earlier": "value"},
        total={"whole": "value"},
        previous={"last": "value"},
        following={"next": "value"},
    )
    window = "PARTITION BY key ORDER BY day, id"
    expected_df = df.selectExpr(
        "*",
        f"row_number() OVER ({window})",
        f"coalesce(sum(value) OVER ({window}), 0)",
        f"coalesce(sum(value) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)",
        "coalesce(sum(value) OVER (PARTITION BY key), 0)",
        f"lag(value) OVER ({window})",
        f"lead(value) OVER ({window})",
    )
    assert_same_rows(actual_df, expected_df)


def test_window_columns_distribute_hot_key_across_partitions(spark, settings):
    settings(NO_AQE_OR_BROADCAST_SETTINGS)
    assert (
        largest_task_share(
            with_window_columns(
                make_skewed_df(spark), ["key"], ["id"], running={"number": "1"}
            )
        )
        < 0.4
    )


def test_mark_median_rows_yields_exact_median(spark):
    rng = random.Random(3)
    group_sizes = (*range(1, 12), 900, 901)
    groups = {
        size: [rng.choice([None, 5.0, 5.0, rng.random() * 9]) for _ in range(size)]
        for size in group_sizes
    }
    groups[0] = [None, None]
    rows = [
        (key, value, row_id)
        for key, values in groups.items()
        for row_id, value in enumerate(values)
    ]
    marked_df = mark_median_rows(
        create_local_df(spark, rows, "key int, value double, id int"),
        ["key"],
        "value",
        "id",
    )
    non_null_values = {
        key: [value for value in values if value is not None]
        for key, values in groups.items()
    }
    expected_rows = [
        (key, statistics.median(values) if values else None)
        for key, values in non_null_values.items()
    ]
    assert_same_rows(marked_df.groupBy("key").avg("middle"), expected_rows)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    facts_df = spark.range(9000).selectExpr(
        "CASE WHEN id < 8000 THEN id div 4000 WHEN id < 8990 THEN id END AS key", "id"
    )
    lookup_df = create_local_df(
        spark,
        [(0, "a"), (0, "b"), (8001, "c"), (None, "d"), (-1, "e")],
        "key bigint, label string",
    )
    hot_keys = find_hot_keys(facts_df.groupBy("key").count(), ["key"], "count")
    assert_same_rows(
        salted_join(facts_df, lookup_df, ["key"], hot_keys, how),
        facts_df.join(lookup_df, "key", how),
    )


def test_join_key_totals_distributes_hot_key_across_partitions(spark, settings):
    settings(NO_AQE_OR_BROADCAST_SETTINGS)
    facts_df = make_skewed_df(spark)
    totals_df = facts_df.groupBy("key").agg(count("*").alias("rows"))
    assert largest_task_share(facts_df.join(totals_df, "key")) > 0.8
    assert (
        largest_task_share(join_key_totals(facts_df, totals_df, ["key"], "rows")) < 0.3
    )
