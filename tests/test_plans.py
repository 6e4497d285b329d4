"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from silverreel.plans.current import cast_ids, read_current_credits, read_current_films
from silverreel.plans.gold.careers import gender_share_by_department
from silverreel.plans.gold.genres import top_rated_per_genre
from silverreel.plans.history.compaction import bronze_compaction
from silverreel.plans.history.merges import catalogue_snapshot
from silverreel.plans.models import recommendations
from silverreel.plans.silver.tables import build_silver_table
from silverreel.schemas import JSON_LISTS, SILVER_TABLES
from silverreel.sources.bronze import read_bronze
from silverreel.sources.tables import Table
from tests.catalogue import write_edge_case_catalogue, credit, movie, write_catalogue


@pytest.fixture(scope="module")
def bronze(tmp_path_factory):
    return write_catalogue(
        tmp_path_factory.mktemp("bronze"), [movie(1, 1)], [credit(1, 1)]
    )


@pytest.fixture
def plan_of(settings, capsys):
    """Return a function that lists a plan's operators, with auto-broadcast disabled to simulate large tables."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def get_operators(df):
        df.explain("formatted")
        return re.split(r"\n\(\d+\) ", capsys.readouterr().out)[1:]

    return get_operators


def named(plan, operator):
    return [node for node in plan if node.startswith(operator)]


def read_schema(plan):
    (scan,) = named(plan, "Scan")
    return scan.partition("ReadSchema: ")[2].strip()


@pytest.mark.parametrize("table", SILVER_TABLES)
def test_silver_table_uses_single_column_pruned_scan_without_shuffle(
    spark, bronze, plan_of, table
):
    plan = plan_of(
        build_silver_table(table, read_bronze(spark, bronze, SILVER_TABLES[table].name))
    )
    assert not named(plan, "Exchange")
    assert {
        name
        for name, spec in JSON_LISTS.items()
        if f"{spec.column}:" in read_schema(plan)
    } == {table} - {"movies"}


def test_json_is_parsed_once_and_partially_aggregated_before_shuffle(
    spark, bronze, plan_of
):
    plan = plan_of(read_current_credits(spark, bronze, actors=cast_ids))
    (shuffle,) = named(plan, "Exchange")
    assert (
        read_schema(plan)
        == "struct<movie_id:bigint,cast_json:string,export_seq:bigint>"
    )
    assert (
        "partial_max_by" in plan[plan.index(shuffle) - 1] and "cast_json" not in shuffle
    )
    assert "".join(plan).count("from_json") == 1


def test_current_movies_and_credits_join_without_extra_shuffle(spark, bronze, plan_of):
    joined_df = read_current_films(spark, bronze, "revenue").join(
        read_current_credits(spark, bronze, actors=cast_ids), "movie_id"
    )
    assert len(named(plan_of(joined_df), "Exchange")) == 2


def test_per_film_aggregation_reuses_partitioning(spark, bronze, plan_of):
    assert (
        len(named(plan_of(gender_share_by_department(spark, bronze)), "Exchange")) == 3
    )


def test_top_n_applies_partial_limit_before_shuffle(spark, bronze, plan_of):
    assert any(
        "Partial" in node
        for node in named(
            plan_of(top_rated_per_genre(spark, bronze)), "WindowGroupLimit"
        )
    )


def test_snapshot_read_prunes_nested_fields_without_shuffle(
    spark, tmp_path, bronze, plan_of
):
    catalogue_snapshot(spark, bronze, str(tmp_path))
    plan = plan_of(read_current_credits(spark, str(tmp_path), actors=cast_ids))
    assert not named(plan, "Exchange")
    assert read_schema(plan) == "struct<movie_id:bigint,cast:array<struct<id:int>>>"


@pytest.mark.parametrize(
    ("repeated", "shuffles", "sorts"),
    [(range(20), 1, 1), ([7] * 150, 2, 2), (range(1000), 2, 2)],
    ids=["few repeats", "one record many times", "every record twice"],
)
def test_compaction_shuffles_once_unless_duplicates_would_overload_a_task(
    spark, tmp_path, monkeypatch, plan_of, repeated, shuffles, sorts
):
    written_dfs = {}
    original_overwrite = Table.overwrite

    def overwrite_spy(table, df, **options):
        written_dfs[table.path] = df
        return original_overwrite(table, df, **options)

    monkeypatch.setattr(Table, "overwrite", overwrite_spy)
    films = [movie(None, seq, hours=seq % 10) for seq in [*range(1000), *repeated]]
    report_df = bronze_compaction(
        spark, write_catalogue(tmp_path, films), f"{tmp_path}/out", rows_per_file=300
    )
    assert [(row.rows_before, row.rows_after) for row in report_df.collect()] == [
        (len(films), 1000)
    ]
    plan = plan_of(written_dfs[f"{tmp_path}/out/movies"])
    assert (len(named(plan, "Exchange")), len(named(plan, ("Sort\n", "Sort ")))) == (
        shuffles,
        sorts,
    )


def test_recommendations_broadcast_only_tables_of_bounded_size(
    spark, tmp_path, monkeypatch, capsys
):
    def with_explain(func):
        def wrapper(df, *args):
            df.explain("formatted")
            return func(df, *args)

        return wrapper

    for name in ("materialize", "report_quality"):
        monkeypatch.setattr(
            recommendations, name, with_explain(getattr(recommendations, name))
        )
    assert (
        recommendations.crew_recommendations(
            spark, write_edge_case_catalogue(tmp_path)
        ).count()
        > 0
    )
    broadcasts = named(
        re.split(r"\n\(\d+\) ", capsys.readouterr().out), "BroadcastExchange"
    )
    # Hot keys, and an ordered scan's range boundaries and carry-over values, do not grow with the catalogue.
    bounded = [
        node for node in broadcasts if re.search("_slices|_cuts|_carried_", node)
    ]
    assert bounded and broadcasts == bounded
