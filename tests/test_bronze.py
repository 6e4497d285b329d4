"""Tests for reading bronze directories with files written by different loaders."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from silverreel.operators.conform import MissingColumnsError
from silverreel.plans.current import cast_ids, read_current_credits, read_current_films
from silverreel.plans.history.compaction import bronze_compaction
from silverreel.plans.silver.refresh import bronze_to_silver, refresh_silver
from silverreel.plans.silver.tables import silver_movies_mixed_types
from silverreel.schemas import CREDITS, MOVIES
from silverreel.sources.landing import land_deliveries
from tests.catalogue import (
    NUMBER_TYPES,
    credit,
    write_csv_delivery,
    movie,
    with_ids,
    write_rows,
)
from tests.comparing import assert_same_rows

NAN = float("nan")
NUMBERS = [
    ("1", 100.0, None, 104),
    ("2", 2.0**53, NAN, 12_000_000),
    ("3", None, 0.25, None),
]


def write_parquet_with_mtime(path, mtime=0, **columns):
    pq.write_table(pa.table(columns), path)
    os.utime(path, (mtime, mtime))


@pytest.fixture
def mixed(tmp_path):
    """Write movie files with string and numeric types, and credit files with both list column naming variants."""
    typed_rows = [
        movie(2, 2, revenue=2**53 + 1, popularity=NAN, runtime=1.2e7),
        movie(3, 3, popularity=0.25, runtime=NAN),
    ]
    write_rows(
        tmp_path / "movies/a.parquet",
        MOVIES,
        [movie(1, 1, revenue="1e2", popularity="n/a", runtime="104.5")],
    )
    write_rows(
        tmp_path / "movies/day 2/b[1].parquet",
        MOVIES,
        typed_rows,
        {**NUMBER_TYPES, "id": pa.int32()},
    )
    write_rows(
        tmp_path / "credits/a.parquet", CREDITS, [credit(1, 1, cast=with_ids(5))]
    )
    write_parquet_with_mtime(
        tmp_path / "credits/b.parquet",
        movie_id=[2],
        title=["t"],
        cast=['[{"id": 6}]'],
        crew=["[]"],
    )
    return str(tmp_path)


def test_silver_includes_all_rows_from_mixed_schema_files(spark, mixed):
    tables = refresh_silver(spark, mixed)
    assert_same_rows(tables["cast"].select("movie_id", "id"), [(1, 5), (2, 6)])
    for movies_df in (tables["movies"], silver_movies_mixed_types(spark, mixed)):
        assert_same_rows(
            movies_df.select("movie_id", "revenue", "popularity", "runtime"), NUMBERS
        )


def test_reports_read_mixed_schema_files(spark, mixed):
    assert_same_rows(
        read_current_films(spark, mixed, "runtime"),
        [(1, 104), (2, 12_000_000), (3, None)],
    )
    assert_same_rows(
        read_current_credits(spark, mixed, actors=cast_ids), [(1, [5]), (2, [6])]
    )


def test_compaction_preserves_rows_from_mixed_schema_files(spark, mixed):
    totals_df = bronze_compaction(spark, mixed).groupBy("dataset").sum()
    assert_same_rows(
        totals_df, [("credits", 2, 2, 2, 24, 2), ("movies", 3, 1, 3, 0, 1)]
    )


def test_missing_column_in_one_file_fails_before_writing_silver(spark, tmp_path, mixed):
    write_parquet_with_mtime(
        tmp_path / "credits/c.parquet", movie_id=[3], title=["t"], cast=["[]"]
    )
    with pytest.raises(MissingColumnsError, match="crew_json"):
        bronze_to_silver(spark, mixed, f"{tmp_path}/silver")
    assert not (tmp_path / "silver").exists()


def test_files_without_export_seq_are_ordered_among_loads_by_mtime(spark, tmp_path):
    write_csv_delivery(
        tmp_path,
        CREDITS,
        ["movie_id,title,cast,crew", "1,landed,,", "2,landed,,"],
        day="2024-04-20",
    )
    land_deliveries(spark, f"{tmp_path}/source", str(tmp_path), CREDITS)
    write_parquet_with_mtime(
        tmp_path / "credits/of-2020.parquet",
        1_600_000_000,
        movie_id=[1],
        title=["older"],
    )
    write_parquet_with_mtime(
        tmp_path / "credits/of-2025.parquet",
        1_750_000_000,
        movie_id=["2"],
        title=["newer"],
    )
    assert_same_rows(
        read_current_credits(spark, str(tmp_path), "title"),
        [(1, "landed"), (2, "newer")],
    )
