"""Co-occurrence aggregations for label pairs and for member pairs that share multiple groups."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    sort_array,
)

from silverreel.operators.exact_sums import exact_sums, sum_by_band, total, with_units
from silverreel.operators.skew import join_key_totals
from silverreel.session import get_shuffle_partitions
from silverreel.workspace import materialize_with_metrics

SMALL_GROUP_THRESHOLD = 32


def aggregate_label_pairs(df: DataFrame, labels_col: str, amount_col: str) -> DataFrame:
    """Aggregate each co-occurring pair ``a`` < ``b`` from an array column of distinct labels.

    ``rows`` counts the rows with both labels, and ``amounts`` and ``total`` are the count and sum of
    their non-null amounts. ``rows_a`` and ``rows_b`` count the rows with each label, and
    ``total_only_a`` and ``total_only_b`` sum the amounts of rows with that label but not the other.

    Amounts must be null or finite and positive. Rows are pre-aggregated by label combination, so
    pairs are generated once per combination rather than once per row, and every generated pair
    contributes to the result.
    """
    combinations = sum_by_band(
        with_units(df, amount_col), [sort_array(labels_col).alias("labels")]
    )
    # Include self-pairs so that the same aggregation also produces per-label totals.
    pairs = combinations.selectExpr(
        "*", "posexplode(labels) AS (earlier, a)"
    ).selectExpr("*", "explode(slice(labels, earlier + 1, size(labels))) AS b")
    label_totals = {
        f"{name}_{side}": expr(f"first(IF(a = b, {name}, NULL), true)").over(
            Window.partitionBy(side)
        )
        for side in "ab"
        for name in ("rows", "exact")
    }
    return (
        exact_sums(pairs, ["a", "b"])
        .withColumns(label_totals)
        .filter("a < b")
        .selectExpr(
            *("a", "b", "rows", "amounts", "rows_a", "rows_b"),
            f"IF(amounts > 0, {total('exact')}, NULL) AS total",
            *(
                f"{total(f'exact_{side}', without='exact')} AS total_only_{side}"
                for side in "ab"
            ),
        )
    )


def _distinct_member_sets(
    groups: DataFrame, key: str, members: str, facts: DataFrame, agg_exprs: list[Column]
) -> DataFrame:
    """Return the distinct sets of ``members`` after dropping members that belong to only one group.

    Each set includes its members' ``degrees`` in descending order and ``agg_exprs`` computed over its groups.
    """
    memberships = groups.select(key, explode(members).alias("member"))
    recurring_members = (
        memberships.groupBy("member")
        .agg(count("*").alias("degree"))
        .filter("degree > 1")
    )
    return (
        join_key_totals(memberships, recurring_members, ["member"], "degree")
        .groupBy(key)
        .agg(expr("sort_array(collect_list(struct(degree, member)), false) AS roles"))
        .filter("size(roles) > 1")
        .join(facts, key, "left")
        .withColumn("groups", lit(1))
        .groupBy("roles")
        .agg(F.min(key).alias("line_up"), *agg_exprs)
        .withColumns({"members": col("roles.member"), "degrees": col("roles.degree")})
        .drop("roles")
    )


def _with_later_members(
    line_ups: DataFrame, leading: str, carried: list[str]
) -> DataFrame:
    """Pair each of the first ``leading`` members with every subsequent member."""
    return (
        line_ups.selectExpr(
            "*", f"posexplode(slice(members, 1, {leading})) AS (earlier, one)"
        )
        .selectExpr(
            "one",
            "explode(slice(members, earlier + 2, size(members))) AS other",
            *carried,
        )
        .selectExpr("least(one, other) AS a", "greatest(one, other) AS b", *carried)
    )


def _find_shared_pairs(
    line_ups: DataFrame, max_degree: int, carried: list[str]
) -> DataFrame:
    """Find the pairs in each member set that also occur in another, skipping its first ``direct`` members."""
    other_memberships = line_ups.selectExpr(
        "line_up AS elsewhere",
        "inline(arrays_zip(members, degrees)) AS (member, degree)",
    )
    intersections = (
        line_ups.selectExpr(
            *carried, "explode(slice(members, direct + 1, size(members))) AS member"
        )
        .join(other_memberships.filter(col("degree") <= max_degree), "member")
        .filter("elsewhere != line_up")
        .groupBy(*carried, "elsewhere")
        .agg(sort_array(collect_list("member")).alias("members"))
        .filter("size(members) > 1")
        .drop("elsewhere")
        # These few rows explode into many pairs, so fix the partition count to prevent size-based coalescing.
        .repartition(
            get_shuffle_partitions(line_ups.sparkSession), "line_up", "members"
        )
        .distinct()
    )
    return _with_later_members(intersections, "size(members)", carried).distinct()


def find_recurring_pairs(
    groups: DataFrame,
    key: str,
    members: str,
    facts: DataFrame,
    merges: Mapping[str, Callable[[str], Column]],
    small_group_threshold: int = SMALL_GROUP_THRESHOLD,
) -> DataFrame:
    """Find member pairs ``a`` < ``b`` that share at least two ``groups``, and aggregate those groups' ``facts``.

    ``merges`` maps each column of ``facts`` to an aggregate that can be reapplied to partial results, such as a sum.

    A large group is never exploded into pairs that occur only in that group. Members that belong to
    only one group are dropped, and the resulting member sets are deduplicated, so identical groups
    are paired once. In any other set of n members, those in more than sqrt(n) groups are paired
    directly, costing fewer than sqrt(n) rows for each of their memberships. The rest have low degree,
    so it is cheaper to self-join on member and pair only those that share another group. Sets of up
    to ``small_group_threshold`` members are always paired directly, as the join is not worth its cost.
    """
    agg_exprs = [
        F.sum("groups").alias("groups"),
        *(agg_func(name).alias(name) for name, agg_func in merges.items()),
    ]
    all_direct_condition = f"groups > 1 OR size(degrees) <= {small_group_threshold}"
    direct_count_expr = f"size(filter(degrees, degree -> {all_direct_condition} OR degree > sqrt(size(degrees)))) AS direct"
    member_sets, metrics = materialize_with_metrics(
        _distinct_member_sets(groups, key, members, facts, agg_exprs).selectExpr(
            "*", direct_count_expr
        ),
        busiest_indirect=expr("max(get(degrees, direct))"),
    )
    passthrough_cols = ["line_up", "groups", *merges]
    pairs = _with_later_members(member_sets, "direct", passthrough_cols)
    if metrics["busiest_indirect"] is not None:
        pairs = pairs.unionByName(
            _find_shared_pairs(
                member_sets, metrics["busiest_indirect"], passthrough_cols
            )
        )
    return pairs.groupBy("a", "b").agg(*agg_exprs).filter("groups > 1")
