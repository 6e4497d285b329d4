"""Frequent itemset mining with a maximum itemset size."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, sort_array, xxhash64

from silverreel.operators.conform import union_all
from silverreel.operators.skew import materialize_sizes, salted_join
from silverreel.workspace import materialize, materialize_with_metrics


def find_frequent_itemsets(
    df: DataFrame,
    items_col: str,
    amount_col: str,
    min_support: Fraction,
    min_count: int,
    max_size: int,
) -> DataFrame:
    """Find frequent itemsets of two to ``max_size`` items.

    An itemset is frequent if it occurs in at least ``min_count`` rows and in at least a
    ``min_support`` fraction of the non-empty rows. Returns the sorted ``itemset``, its row count
    (``rows``), and the count (``amounts``) and sum (``total``) of its non-null amounts.

    Uses Apriori, extending only frequent itemsets by one item at a time. MLlib's FP-growth has no
    size limit and would enumerate all 2^n subsets of a frequent transaction with n items.
    """
    transactions, metrics = materialize_with_metrics(
        df.select(items_col, amount_col).filter(F.size(items_col) > 0)
    )
    support_threshold = max(min_count, math.ceil(metrics["rows"] * min_support))
    # Safe to collect: at most (mean items per row) / min_support items are frequent, regardless of row count.
    item_counts = (
        transactions.select(explode(items_col).alias("item")).groupBy("item").count()
    )
    frequent_items = [
        row.item
        for row in item_counts.filter(col("count") >= support_threshold).collect()
    ]

    candidates = materialize(
        transactions.select(
            sort_array(
                F.filter(items_col, lambda item: item.isin(frequent_items))
            ).alias("items"),
            amount_col,
        )
        .groupBy("items")
        .agg(
            count("*").alias("rows"),
            count(amount_col).alias("amounts"),
            F.sum(amount_col).alias("total"),
        )
    ).selectExpr("*", "slice(items, 1, 0) AS itemset", "0 AS used")
    measure_cols = ("rows", "amounts", "total")
    levels = []
    for size in range(1, max_size + 1):
        extended = candidates.selectExpr(
            "*", "posexplode(slice(items, used + 1, size(items))) AS (skipped, item)"
        )
        candidates = extended.selectExpr(
            "items",
            *measure_cols,
            "array_append(itemset, item) AS itemset",
            "used + skipped + 1 AS used",
        )
        if size == 1:
            continue
        itemset_totals = candidates.groupBy("itemset").agg(
            *(F.sum(name).alias(name) for name in measure_cols)
        )
        frequent_itemsets = itemset_totals.filter(col("rows") >= support_threshold)
        if size < max_size:
            frequent_itemsets, hot_keys = materialize_sizes(
                frequent_itemsets, ["itemset"], "rows", fan_out=True
            )
            candidates = salted_join(
                candidates.withColumn("salt", xxhash64("items")),
                frequent_itemsets,
                ["itemset"],
                hot_keys,
                "semi",
            )
        levels.append(frequent_itemsets)
    return union_all(levels)
