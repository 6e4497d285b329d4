"""Change tracking for films across deliveries and published table versions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from silverreel.operators.conform import cast_columns
from silverreel.operators.merge import diff_rows
from silverreel.operators.ordered import with_window_columns
from silverreel.operators.ranking import get_latest_records
from silverreel.plans.current import list_elements
from silverreel.plans.silver.tables import build_silver_table
from silverreel.schemas import CREDITS, MOVIE_ATTRIBUTES, MOVIES
from silverreel.sources.bronze import read_bronze
from silverreel.sources.tables import Table, publish_parquet
from silverreel.workspace import scratch_dir

TRACKED_COLUMNS = ("title", "status", "release_date", "budget", "revenue")


def movie_history(
    spark: SparkSession, bronze_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish an SCD Type 2 history of each film's title, status, release date, budget and revenue.

    A bronze row starts a new version if any tracked column differs from the film's previous row.

    A version is valid from its row's ``export_seq`` and delivery date until those of the next version.
    ``to_seq`` and ``valid_to`` are null when ``is_current`` is true.
    """
    records = (
        cast_columns(
            read_bronze(spark, bronze_dir, MOVIES.name),
            {name: MOVIE_ATTRIBUTES[name] for name in TRACKED_COLUMNS},
        )
        .filter("id IS NOT NULL")
        .selectExpr(
            "id AS movie_id",
            *TRACKED_COLUMNS,
            "export_seq AS from_seq",
            "delivery_date AS valid_from",
        )
        .distinct()
    )
    state_sql = f"struct({', '.join(TRACKED_COLUMNS)})"
    changed_records = (
        with_window_columns(
            records, ["movie_id"], ["from_seq"], previous={"state_before": state_sql}
        )
        .filter(f"NOT state_before <=> {state_sql}")
        .drop("state_before")
    )
    versions = with_window_columns(
        changed_records,
        ["movie_id"],
        ["from_seq"],
        running={"number": "1"},
        following={"to_seq": "from_seq", "valid_to": "valid_from"},
    ).selectExpr(
        "movie_id",
        "int(number) AS version_no",
        *TRACKED_COLUMNS,
        "from_seq",
        "to_seq",
        "valid_from",
        "valid_to",
        "to_seq IS NULL AS is_current",
    )
    return publish_parquet(versions, "movie_history", out_dir)


def cast_change_feed(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Build a change feed of cast members ``added`` or ``removed`` in each version of a film's credits.

    Versions with a missing or unparsable cast are skipped, since removals cannot be inferred from them.
    """
    credits = read_bronze(spark, bronze_dir, CREDITS.name)
    cast_versions = (
        credits.filter("movie_id IS NOT NULL")
        .select(
            "movie_id",
            "export_seq",
            "delivery_date",
            list_elements("cast", "id")(credits)["id"].alias("people"),
        )
        .dropDuplicates(["export_seq"])
        .filter("people IS NOT NULL")
    )
    changes_sql = "map('added', array_except(people, people_before), 'removed', array_except(people_before, people))"
    return (
        with_window_columns(
            cast_versions,
            ["movie_id"],
            ["export_seq"],
            previous={"people_before": "people"},
        )
        .selectExpr("*", f"explode({changes_sql}) AS (change_type, changed)")
        .select(
            "movie_id",
            "export_seq",
            "delivery_date",
            explode("changed").alias("person_id"),
            "change_type",
        )
        .filter("person_id IS NOT NULL")
    )


def diff_latest_version(table: Table, key: str) -> DataFrame:
    """Return the row-level diff between a table's previous and latest versions."""
    return diff_rows(table.read(table.version().number - 1), table.read(), key)


def silver_version_diff(
    spark: SparkSession,
    bronze_dir: str,
    out_dir: str | None = None,
    since: str = "2024-04-05",
) -> DataFrame:
    """Publish the current movies as a new version of ``movie_snapshots`` and diff it against the previous one.

    The first run builds a baseline version from rows that landed before ``since``. Earlier versions
    remain readable. Returns one row per ``inserted`` or ``updated`` film with its ``changed_columns``.
    Films redelivered without changes are omitted.
    """
    bronze = read_bronze(spark, bronze_dir, MOVIES.name)
    table = Table(
        spark, f"{out_dir or scratch_dir(spark, 'snapshots')}/movie_snapshots"
    )

    def publish_snapshot(df: DataFrame) -> None:
        table.overwrite(
            build_silver_table("movies", get_latest_records(df, "id", "export_seq"))
        )

    if not table.exists():
        publish_snapshot(
            bronze.filter(
                f"landed_at < TIMESTAMP_NTZ '{datetime.fromisoformat(since)}'"
            )
        )
    publish_snapshot(bronze)
    return diff_latest_version(table, "movie_id")
