"""Film tables maintained by streaming upserts.

Per-film state is stored in a keyed table rather than the streaming state store. A film can be updated
at any time, so no watermark could safely evict its state. Each micro-batch writes only the films it contains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from silverreel.functions.measures import finite_or_null, positive_or_null
from silverreel.operators.exact_sums import exact_sums, total, with_units
from silverreel.operators.merge import MERGE_NO, KeyedTable
from silverreel.plans.current import film_table, genre_names, get_latest_film_records
from silverreel.plans.silver.tables import build_silver_table
from silverreel.schemas import MOVIES
from silverreel.sources.bronze import stream_bronze
from silverreel.sources.tables import Table
from silverreel.streaming.increments import (
    AVAILABLE_NOW,
    MicroBatch,
    Pace,
    run_micro_batches,
)
from silverreel.workspace import materialize, temporary_dir

_LIVE_ATTRIBUTES = (
    "title",
    "status",
    "revenue",
    "popularity",
    "vote_average",
    "vote_count",
    "export_seq",
)


def _merge_film_records(rows: DataFrame) -> DataFrame:
    """Aggregate to one row per film. Accepts its own output, so it can also merge stored rows with new ones."""
    return rows.groupBy("movie_id").agg(
        *(expr(f"max_by({name}, export_seq) AS {name}") for name in _LIVE_ATTRIBUTES),
        expr("min(first_delivery) AS first_delivery"),
        expr("max(peak_popularity) AS peak_popularity"),
        F.max(MERGE_NO).alias(MERGE_NO),
    )


def stream_movies_upsert(
    spark: SparkSession, bronze_dir: str, out_dir: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Maintain ``live_movies``: each film's latest attributes, first delivery date and peak popularity.

    A late-arriving older row never overwrites a newer one, but still counts toward the first delivery date and peak popularity.
    """
    table = KeyedTable(spark, f"{out_dir}/live_movies", _merge_film_records)
    bronze = stream_bronze(spark, bronze_dir, MOVIES, pace.file_options).filter(
        "id IS NOT NULL"
    )
    film_records = build_silver_table(
        "movies", bronze, carry=["export_seq", "delivery_date"]
    ).withColumns(
        {
            "first_delivery": col("delivery_date"),
            "peak_popularity": finite_or_null("popularity"),
        }
    )

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_new_to(table):
            table.merge(
                _merge_film_records(batch.rows.withColumn(MERGE_NO, lit(0))),
                batch.notes,
            )

    run_micro_batches(
        film_records.select(
            "movie_id", *_LIVE_ATTRIBUTES, "first_delivery", "peak_popularity"
        ),
        process_batch,
        table,
        pace,
    )
    return table.read()


def _update_genre_totals(
    films_table: KeyedTable, totals_table: Table, changes: DataFrame
) -> DataFrame:
    """Compute the genre totals that result from merging ``changes`` into ``films_table``.

    Each newer version is added and the superseded version is retracted. The sums are exact, so a retraction
    leaves no rounding error, even for a revenue that was wrong by many orders of magnitude.
    """
    existing_films = (
        films_table.read_keys(changes.select("movie_id"))
        if films_table.exists()
        else changes.filter("false")
    )
    version = struct("export_seq", "revenue", "genres")
    signed_changes = (
        changes.select("movie_id", version.alias("new"))
        .join(
            existing_films.select("movie_id", version.alias("old")), "movie_id", "left"
        )
        .filter("old IS NULL OR new.export_seq > old.export_seq")
        .selectExpr(
            "stack(2, 1, new.revenue, new.genres, -1, old.revenue, old.genres) AS (sign, revenue, genres)"
        )
    )
    genre_contributions = with_units(signed_changes, "revenue").selectExpr(
        "explode(genres) AS genre",
        "band",
        *(f"sign * {name} AS {name}" for name in ("units", "rows", "amounts")),
    )
    if totals_table.exists():
        existing_totals = totals_table.read().selectExpr(
            "*", "posexplode(exact) AS (place, band, units)"
        )
        genre_contributions = genre_contributions.union(
            existing_totals.selectExpr(
                "genre",
                "band",
                "units",
                "IF(place = 0, films, 0)",
                "IF(place = 0, films_with_revenue, 0)",
            )
        )
    return (
        exact_sums(genre_contributions, ["genre"])
        .filter("rows > 0")
        .selectExpr(
            "genre",
            "rows AS films",
            "amounts AS films_with_revenue",
            f"IF(amounts > 0, {total('exact')}, NULL) AS total_revenue",
            "exact",
        )
    )


def stream_genre_revenue(
    spark: SparkSession, bronze_dir: str, out_dir: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Maintain ``live_genre_revenue``: film count and revenue per genre, using each film's latest version.

    An updated film's previous revenue and genres are retracted, so once the stream has caught up the
    totals match ``genre_revenue``.
    """
    films_table = film_table(spark, f"{out_dir}/live_genre_films")
    totals_table = Table(spark, f"{out_dir}/live_genre_revenue")
    bronze = stream_bronze(spark, bronze_dir, MOVIES, pace.file_options)

    def process_batch(batch: MicroBatch) -> None:
        if not batch.is_new_to(films_table):
            return
        with temporary_dir(spark, "increment") as temp_dir:
            changes = get_latest_film_records(
                batch.rows, MOVIES, "revenue", genres=genre_names
            )
            changes = materialize(
                changes.withColumn("revenue", positive_or_null("revenue")), temp_dir
            )
            # Update the totals first, because they depend on the film state from before this micro-batch.
            if batch.is_new_to(totals_table):
                totals_table.overwrite(
                    _update_genre_totals(films_table, totals_table, changes),
                    batch.notes,
                )
            films_table.merge(changes, batch.notes)

    run_micro_batches(
        bronze.select("id", "export_seq", "revenue", "genres"),
        process_batch,
        totals_table,
        pace,
    )
    return totals_table.read().drop("exact")
