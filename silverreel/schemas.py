"""Schemas of the two source datasets and their seven JSON array columns."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

# Metadata added to every bronze row at ingestion. A higher export_seq means a newer version of a movie.
INGESTION_COLUMNS = {
    "export_seq": "bigint",
    "delivery_date": "date",
    "landed_at": "timestamp_ntz",
    "batch_file": "string",
}

# Sentinel values that replace missing element keys in silver.
UNKNOWN_CREDIT = "0000000000"
UNKNOWN_ID = -9999
UNKNOWN_CODE = "XX"


def to_ddl(fields: Mapping[str, str]) -> str:
    """Format a mapping of column names to types as a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in fields.items())


@dataclass(frozen=True)
class Dataset:
    """A source feed from the movie catalogue. The first field is the movie id; all others arrive as strings."""

    name: str
    fields: tuple[str, ...]

    @property
    def id_column(self) -> str:
        return self.fields[0]

    @property
    def bronze_columns(self) -> dict[str, str]:
        return {
            **dict.fromkeys(self.fields, "string"),
            self.id_column: "bigint",
            **INGESTION_COLUMNS,
        }

    @property
    def lists(self) -> list[JsonList]:
        return [spec for spec in JSON_LISTS.values() if spec.dataset == self]


@dataclass(frozen=True)
class JsonList:
    """A bronze column containing a JSON array of objects, and the silver table ``name`` derived from it.

    ``fields`` are the element fields kept in silver; ``unused_fields`` are present in the source
    but dropped. Nulls in the ``key`` field are replaced with ``fill``.
    """

    name: str
    dataset: Dataset
    column: str
    fields: Mapping[str, str]
    key: str
    fill: str | int
    unused_fields: Mapping[str, str] | None = None

    @property
    def delivered_fields(self) -> dict[str, str]:
        return {**self.fields, **(self.unused_fields or {})}


CREDITS = Dataset("credits", ("movie_id", "title", "cast_json", "crew_json"))
MOVIES = Dataset(
    "movies",
    (
        "id",
        "title",
        "budget",
        "homepage",
        "original_language",
        "original_title",
        "overview",
        "popularity",
        "release_date",
        "revenue",
        "runtime",
        "status",
        "tagline",
        "vote_average",
        "vote_count",
        "genres",
        "keywords",
        "production_companies",
        "production_countries",
        "spoken_languages",
    ),
)
DATASETS = (CREDITS, MOVIES)

# Maps CSV header names, which other loaders keep in bronze, to canonical names. "cast" is a SQL keyword.
HEADER_RENAMES = {"cast": "cast_json", "crew": "crew_json"}

# Array element schemas, using the source's field names and types.
_CAST_FIELDS = {
    "cast_id": "int",
    "character": "string",
    "credit_id": "string",
    "gender": "int",
    "id": "int",
    "name": "string",
}
_CREW_FIELDS = {
    "credit_id": "string",
    "department": "string",
    "gender": "int",
    "id": "int",
    "job": "string",
    "name": "string",
}
_LABEL_FIELDS = {"id": "int", "name": "string"}
_COUNTRY_FIELDS = {"iso_3166_1": "string", "name": "string"}
_LANGUAGE_FIELDS = {"iso_639_1": "string", "name": "string"}

JSON_LISTS = {
    spec.name: spec
    for spec in (
        JsonList(
            "cast",
            CREDITS,
            "cast_json",
            _CAST_FIELDS,
            "credit_id",
            UNKNOWN_CREDIT,
            unused_fields={"order": "int"},
        ),
        JsonList(
            "crew", CREDITS, "crew_json", _CREW_FIELDS, "credit_id", UNKNOWN_CREDIT
        ),
        JsonList("genres", MOVIES, "genres", _LABEL_FIELDS, "id", UNKNOWN_ID),
        JsonList("keywords", MOVIES, "keywords", _LABEL_FIELDS, "id", UNKNOWN_ID),
        JsonList(
            "production_companies",
            MOVIES,
            "production_companies",
            _LABEL_FIELDS,
            "id",
            UNKNOWN_ID,
        ),
        JsonList(
            "production_countries",
            MOVIES,
            "production_countries",
            _COUNTRY_FIELDS,
            "iso_3166_1",
            UNKNOWN_CODE,
        ),
        JsonList(
            "spoken_languages",
            MOVIES,
            "spoken_languages",
            _LANGUAGE_FIELDS,
            "iso_639_1",
            UNKNOWN_CODE,
        ),
    )
}

# Names and types of the silver movies columns that follow movie_id.
MOVIE_ATTRIBUTES = {
    "title": "string",
    "budget": "double",
    "homepage": "string",
    "original_language": "string",
    "original_title": "string",
    "overview": "string",
    "popularity": "float",
    "release_date": "date",
    "revenue": "double",
    "runtime": "int",
    "status": "string",
    "tagline": "string",
    "vote_average": "float",
    "vote_count": "int",
}

# The eight silver tables in publishing order, each mapped to its source dataset.
SILVER_TABLES = {
    **{spec.name: CREDITS for spec in CREDITS.lists},
    "movies": MOVIES,
    **{spec.name: MOVIES for spec in MOVIES.lists},
}
