"""Readers for the latest version of every film, the input to reports, marts, networks and models.

Those jobs take a ``catalogue_dir`` and select only the attributes and list fields they need. The directory is

* bronze, whose lists are parsed and pruned before the single shuffle, so that no raw JSON
  is shuffled and movies and credits end up co-partitioned; or
* a snapshot maintained by ``catalogue_snapshot``, which is read with nested column pruning and needs
  no parsing. That is the cheaper way to run many jobs on the same day.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_union, arrays_zip, explode, expr

from silverreel.functions.json_lists import distinct_values, parse_json_array
from silverreel.functions.measures import positive_or_null
from silverreel.operators.conform import cast_columns
from silverreel.operators.merge import KeyedTable, latest_version_resolver
from silverreel.operators.ranking import get_latest_records
from silverreel.schemas import (
    CREDITS,
    JSON_LISTS,
    MOVIE_ATTRIBUTES,
    MOVIES,
    UNKNOWN_CODE,
    UNKNOWN_ID,
    Dataset,
)
from silverreel.sources.bronze import read_bronze

DIRECTOR = "Director"

# Builds a column expression from either a bronze or a snapshot DataFrame.
ColumnBuilder = Callable[[DataFrame], Column]


def list_elements(list_name: str, *fields: str) -> ColumnBuilder:
    """Return a builder that selects the given fields from a list's elements, keeping duplicates."""
    spec = JSON_LISTS[list_name]

    def build_column(rows: DataFrame) -> Column:
        if dict(rows.dtypes).get(spec.name, "").startswith("array"):
            return arrays_zip(*(rows[spec.name][name].alias(name) for name in fields))
        return parse_json_array(
            spec.column, {name: spec.delivered_fields[name] for name in fields}
        )

    return build_column


def _distinct_field_values(
    list_name: str, field: str, excluded_value: str | int | None = None
) -> ColumnBuilder:
    return lambda rows: distinct_values(
        list_elements(list_name, field)(rows)[field], excluded_value
    )


# The distinct values of one field per film, as non-null arrays with no null elements.
genre_names = _distinct_field_values("genres", "name")
keyword_ids = _distinct_field_values("keywords", "id", UNKNOWN_ID)
company_ids = _distinct_field_values("production_companies", "id", UNKNOWN_ID)
country_codes = _distinct_field_values(
    "production_countries", "iso_3166_1", UNKNOWN_CODE
)
cast_ids = _distinct_field_values("cast", "id")
crew_ids = _distinct_field_values("crew", "id")


def people_ids(rows: DataFrame) -> Column:
    """Return the distinct person ids across cast and crew."""
    return array_union(cast_ids(rows), crew_ids(rows))


def director_ids(crew_col: str) -> Column:
    """Return the distinct director ids from an array of crew structs with ``id`` and ``job``."""
    return distinct_values(
        F.filter(crew_col, lambda person: person.job == DIRECTOR)["id"]
    )


def film_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return a keyed table that retains the rows of each film's latest version."""
    return KeyedTable(spark, path, latest_version_resolver("movie_id", "export_seq"))


def snapshot_table(
    spark: SparkSession, snapshot_dir: str, dataset: Dataset
) -> KeyedTable:
    """Return the snapshot table that stores a dataset's latest records."""
    return film_table(spark, f"{snapshot_dir}/snapshot_{dataset.name}")


def _select_typed_columns(
    rows: DataFrame,
    id_col: str,
    attributes: Sequence[str],
    derived: Mapping[str, ColumnBuilder],
) -> DataFrame:
    derived_cols = [builder(rows).alias(name) for name, builder in derived.items()]
    selected = rows.select(
        expr(f"try_cast({id_col} AS bigint) AS movie_id"),
        "export_seq",
        *attributes,
        *derived_cols,
    )
    return cast_columns(
        selected,
        {
            name: MOVIE_ATTRIBUTES[name]
            for name in attributes
            if name in MOVIE_ATTRIBUTES
        },
    )


def get_latest_film_records(
    bronze: DataFrame, dataset: Dataset, *attributes: str, **derived: ColumnBuilder
) -> DataFrame:
    """Return the latest bronze record per film: ``movie_id``, ``export_seq``, typed ``attributes`` and ``derived``."""
    return get_latest_records(
        _select_typed_columns(bronze, dataset.id_column, attributes, derived),
        "movie_id",
        "export_seq",
    )


def read_current_records(
    spark: SparkSession,
    catalogue_dir: str,
    dataset: Dataset,
    *attributes: str,
    **derived: ColumnBuilder,
) -> DataFrame:
    """Read a dataset's latest record per film: ``movie_id``, ``attributes`` cast to silver types, and ``derived``."""
    snapshot = snapshot_table(spark, catalogue_dir, dataset)
    if snapshot.exists():
        rows = _select_typed_columns(snapshot.read(), "movie_id", attributes, derived)
    else:
        rows = get_latest_film_records(
            read_bronze(spark, catalogue_dir, dataset.name),
            dataset,
            *attributes,
            **derived,
        )
    return rows.drop("export_seq")


def read_current_films(
    spark: SparkSession, catalogue_dir: str, *attributes: str, **derived: ColumnBuilder
) -> DataFrame:
    """Read the current movie records. Budget and revenue are null unless finite and positive."""
    films = read_current_records(spark, catalogue_dir, MOVIES, *attributes, **derived)
    amounts = {
        name: positive_or_null(name)
        for name in ("budget", "revenue")
        if name in attributes
    }
    return films.withColumns(amounts) if amounts else films


def read_current_credits(
    spark: SparkSession, catalogue_dir: str, *attributes: str, **derived: ColumnBuilder
) -> DataFrame:
    """Read the current credits records."""
    return read_current_records(spark, catalogue_dir, CREDITS, *attributes, **derived)


def read_directed_films(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    """Return one row per film and ``director_id``, with the ids of all other crew members in ``team``."""
    crews = read_current_credits(
        spark, catalogue_dir, crew=list_elements("crew", "id", "job")
    )
    return crews.withColumn("director_id", explode(director_ids("crew"))).selectExpr(
        "movie_id",
        "director_id",
        "array_except(crew.id, array(director_id, NULL)) AS team",
    )
