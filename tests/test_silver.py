"""Tests for silver publishing, the daily refresh, and data quality checks."""

import json
from collections import Counter
from datetime import date, timedelta

import pyarrow.dataset as ds
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from silverreel import steps
from silverreel.operators.conform import MissingColumnsError
from silverreel.plans.silver import refresh
from silverreel.plans.silver.catalog import query_silver, share_silver
from silverreel.plans.silver.incremental import incremental_silver
from silverreel.plans.silver.inspection import (
    IncompleteSilverError,
    check_completeness,
    silver_join_integrity,
    silver_preview,
)
from silverreel.plans.silver.publishing import publish_silver, read_silver
from silverreel.plans.silver.refresh import bronze_to_silver, daily_refresh
from silverreel.plans.silver.tables import build_silver, silver_cast
from silverreel.schemas import CREDITS, DATASETS, MOVIES
from silverreel.sources.bronze import read_bronze
from silverreel.sources.tables import PlainTable, Table
from tests.catalogue import (
    credit,
    csv_record,
    write_csv_delivery,
    movie,
    with_ids,
    write_catalogue,
)
from tests.comparing import assert_same_rows

# Synthetic movie and credits records.
FILM = movie(
    41,
    1,
    title="Glass Harbour",
    budget="64000000",
    homepage="https://glass.example/",
    original_language="qa",
    original_title="Glashafen",
    overview='Two lines,\nand a "quote".',
    popularity="88.5",
    release_date="2011-08-19",
    revenue="3100200300",
    runtime="131.0",
    status="Released",
    tagline="Come ashore.",
    vote_average="7.25",
    vote_count="9400",
    genres=[{"id": 28, "name": "Chase"}, {"id": 12, "name": "Quest"}],
    keywords=[{"name": "harbour"}],
    production_companies=[],
    production_countries=[{"iso_3166_1": "QM", "name": "Marland"}],
    spoken_languages=[{"iso_639_1": "qa", "name": "Español"}, {"name": "Français"}],
)
FILM_CREDITS = credit(
    41,
    1,
    title="Glass Harbour",
    cast=[
        {
            "cast_id": 17,
            "character": "Pilot",
            "credit_id": "c1",
            "gender": 2,
            "id": 6,
            "name": "Ode Lin",
            "order": 0,
        }
    ],
    crew=[
        {
            "credit_id": "c2",
            "department": "Sound",
            "gender": 0,
            "id": 9,
            "job": "Designer",
            "name": "Ira Voss",
        },
        {
            "department": "Sound",
            "gender": 0,
            "id": 9,
            "job": "Editor",
            "name": "Ira Voss",
        },
    ],
)
EXPECTED_SILVER = {
    "cast": [(41, "Glass Harbour", 17, "Pilot", "c1", 2, 6, "Ode Lin")],
    "crew": [
        (41, "Glass Harbour", "c2", "Sound", 0, 9, "Designer", "Ira Voss"),
        (41, "Glass Harbour", "0000000000", "Sound", 0, 9, "Editor", "Ira Voss"),
    ],
    "movies": [
        (
            "41",
            "Glass Harbour",
            6.4e7,
            "https://glass.example/",
            "qa",
            "Glashafen",
            FILM["overview"],
            88.5,
        )
        + (date(2011, 8, 19), 3100200300.0, 131, "Released", "Come ashore.", 7.25, 9400)
    ],
    "genres": [("41", 28, "Chase"), ("41", 12, "Quest")],
    "keywords": [("41", -9999, "harbour")],
    "production_companies": [("41", -9999, None)],
    "production_countries": [("41", "QM", "Marland")],
    "spoken_languages": [("41", "qa", "Español"), ("41", "XX", "Français")],
}


def assert_silver(spark, silver_path, copies=1):
    for name, df in read_silver(spark, str(silver_path)).items():
        assert_same_rows(df, EXPECTED_SILVER[name] * copies)


def make_redelivered_row(row, days=1):
    """Return a copy of the row with its export sequence and delivery date advanced by `days`."""
    return {
        **row,
        "export_seq": row["export_seq"] + days,
        "delivery_date": row["delivery_date"] + timedelta(days),
    }


def build_silver_from_bronze(spark, bronze):
    return build_silver(
        *(read_bronze(spark, bronze, dataset.name) for dataset in DATASETS)
    )


@pytest.fixture
def bronze(tmp_path):
    return write_catalogue(tmp_path / "bronze", [FILM], [FILM_CREDITS])


@pytest.fixture
def pauses(monkeypatch):
    sleep_durations = []
    monkeypatch.setattr(steps, "sleep", sleep_durations.append)
    return sleep_durations


def write_row_delivery(base_dir, dataset, row, **kwargs):
    write_csv_delivery(
        base_dir,
        dataset,
        [",".join(dataset.fields), csv_record(*map(row.get, dataset.fields))],
        **kwargs,
    )


def run_daily(spark, base_dir):
    return daily_refresh(
        spark, f"{base_dir}/source", f"{base_dir}/bronze", f"{base_dir}/silver"
    )


def test_rerun_overwrites_tables(spark, tmp_path, bronze):
    for _ in range(2):
        bronze_to_silver(spark, bronze, f"{tmp_path}/silver")
    assert_silver(spark, tmp_path / "silver")


@pytest.mark.parametrize("table_format", ["orc", "json"])
def test_silver_supports_other_file_formats(spark, tmp_path, bronze, table_format):
    bronze_to_silver(spark, bronze, f"{tmp_path}/silver", table_format)
    assert_silver(spark, tmp_path / "silver")
    assert list(tmp_path.glob(f"silver/movies/*.{table_format}"))


def test_missing_column_fails_before_any_write(spark, tmp_path, bronze):
    read_bronze(spark, bronze, "credits").write.parquet(f"{tmp_path}/short/credits")
    read_bronze(spark, bronze, "movies").drop("spoken_languages").write.parquet(
        f"{tmp_path}/short/movies"
    )
    with pytest.raises(MissingColumnsError, match="spoken_languages"):
        bronze_to_silver(spark, f"{tmp_path}/short", f"{tmp_path}/silver")
    assert not (tmp_path / "silver").exists()


def test_accepts_bronze_with_header_names_and_no_arrival_columns(
    spark, tmp_path, bronze
):
    credits_df = (
        read_bronze(spark, bronze, "credits")
        .select(*CREDITS.fields)
        .toDF("movie_id", "title", "cast", "crew")
    )
    credits_df.write.parquet(f"{tmp_path}/plain/credits")
    assert_same_rows(silver_cast(spark, f"{tmp_path}/plain"), EXPECTED_SILVER["cast"])


def test_interrupted_publish_is_atomic_per_table_and_resumable(spark, tmp_path, bronze):
    silver_path = f"{tmp_path}/silver"
    publish_silver(spark, build_silver_from_bronze(spark, bronze), silver_path)
    doubled_tables = build_silver_from_bronze(
        spark, write_catalogue(tmp_path / "doubled", [FILM] * 2, [FILM_CREDITS] * 2)
    )
    failing_tables = {
        **doubled_tables,
        "genres": doubled_tables["genres"].withColumn(
            "name", raise_error("stop").cast("string")
        ),
    }
    with pytest.raises(PySparkException):
        publish_silver(spark, failing_tables, silver_path, run_id="second", workers=1)
    assert [
        df.count() / len(EXPECTED_SILVER[name])
        for name, df in read_silver(spark, silver_path).items()
    ] == [2] * 3 + [1] * 5

    publish_silver(spark, doubled_tables, silver_path, run_id="second")
    assert_silver(spark, silver_path, copies=2)
    assert {
        PlainTable(spark, f"{silver_path}/{name}").version().number
        for name in EXPECTED_SILVER
    } == {2}


def test_daily_refresh_ingests_each_delivery_once(spark, tmp_path):
    for copies, day in ((1, "2024-04-20"), (1, "2024-04-20"), (2, "2024-04-21")):
        write_row_delivery(tmp_path, MOVIES, FILM, day=day)
        write_row_delivery(tmp_path, CREDITS, FILM_CREDITS, day=day)
        summary = {
            row.table_name: row[1:] for row in run_daily(spark, tmp_path).collect()
        }
        assert summary["crew"] == (2 * copies, 1, copies)
    assert_silver(spark, tmp_path / "silver", copies=2)


def test_failed_step_is_retried_after_five_seconds(
    spark, tmp_path, monkeypatch, pauses
):
    write_row_delivery(tmp_path, MOVIES, FILM)
    write_row_delivery(tmp_path, CREDITS, FILM_CREDITS)
    original_land_deliveries = refresh.land_deliveries
    attempts = Counter()

    def flaky_land_deliveries(*args, **kwargs):
        original_land_deliveries(*args, **kwargs)
        attempts[args[-1]] += 1
        if args[-1] == MOVIES and attempts[MOVIES] == 1:
            raise OSError("connection lost")

    monkeypatch.setattr(refresh, "land_deliveries", flaky_land_deliveries)
    run_daily(spark, tmp_path)
    assert (attempts, pauses) == ({CREDITS: 1, MOVIES: 2}, [5])
    assert_silver(spark, tmp_path / "silver")


def test_silver_is_not_written_unless_both_datasets_land(spark, tmp_path, pauses):
    write_row_delivery(tmp_path, CREDITS, FILM_CREDITS)
    with pytest.raises(FileNotFoundError, match="movies"):
        run_daily(spark, tmp_path)
    assert pauses == [5]
    assert not (tmp_path / "silver").exists()


def test_completeness_check_fails_on_missing_and_extra_movies(spark, bronze):
    tables = build_silver_from_bronze(spark, bronze)
    tables["crew"] = tables["crew"].limit(0)
    tables["genres"] = tables["genres"].union(
        tables["genres"].withColumn("movie_id", lit(None))
    )
    with pytest.raises(IncompleteSilverError, match="in crew, genres$"):
        check_completeness(spark, bronze, tables)


def test_sql_query_reads_latest_published_version(spark, tmp_path, bronze):
    query = """
        SELECT m.title FROM cast c JOIN movies m ON m.movie_id = string(c.movie_id)
        WHERE c.name = 'Ode Lin' ORDER BY m.revenue DESC LIMIT 1"""
    updated_bronze = write_catalogue(
        tmp_path / "renamed", [{**FILM, "title": "Stone Harbour"}], [FILM_CREDITS]
    )
    for source, title in ((bronze, "Glass Harbour"), (updated_bronze, "Stone Harbour")):
        bronze_to_silver(spark, source, f"{tmp_path}/silver")
        assert_same_rows(query_silver(spark, f"{tmp_path}/silver", query), [(title,)])


def test_publish_makes_latest_rows_readable_by_path_and_table_name(spark, tmp_path):
    reader_session = spark.newSession()
    silver_path = f"{tmp_path}/Open-Silver"
    for copies in (2, 1):
        bronze_to_silver(
            spark,
            write_catalogue(
                tmp_path / "bronze", [FILM] * copies, [FILM_CREDITS] * copies
            ),
            silver_path,
        )
        for name, expected_rows in EXPECTED_SILVER.items():
            assert_same_rows(
                reader_session.sql(f"SELECT * FROM open_silver.{name}"),
                expected_rows * copies,
            )
            assert (
                ds.dataset(f"{silver_path}/{name}").count_rows()
                == len(expected_rows) * copies
            )
    for recursive in (False, True):
        assert_same_rows(
            reader_session.read.parquet(
                f"{silver_path}/crew", recursiveFileLookup=recursive
            ),
            EXPECTED_SILVER["crew"],
        )


@pytest.mark.parametrize("table_format", ["orc", "json"])
def test_single_table_is_published_and_registered_in_requested_format(
    spark, tmp_path, table_format
):
    for credits, expected_rows in (([], []), ([FILM_CREDITS], EXPECTED_SILVER["cast"])):
        silver_cast(
            spark,
            write_catalogue(tmp_path / "bronze", credits=credits),
            f"{tmp_path}/single",
            table_format,
        )
        assert_same_rows(spark.newSession().table("single.cast"), expected_rows)
    assert list(tmp_path.glob(f"single/cast/*.{table_format}"))


def test_join_integrity_counts_duplicates_orphans_and_fan_out(spark, tmp_path):
    movies = [
        movie(1, 1, revenue="NaN"),
        movie(1, 2, revenue="NaN"),
        movie(2, 3),
        movie(None, 4),
    ]
    credits = [
        credit(1, 1, cast=with_ids(5, 5, 6)),
        credit(2, 2),
        credit(3, 3),
        credit(None, 4),
        credit(None, 5),
    ]
    metrics = {
        row[0]: row[1:]
        for row in silver_join_integrity(
            spark, write_catalogue(tmp_path, movies, credits)
        ).collect()
    }
    assert metrics.keys() == EXPECTED_SILVER.keys()
    assert metrics["cast"] == (7, 2, 2, 1, 1, 3, 7)
    assert metrics["movies"] == metrics["genres"] == (4, 1, 1, 0, 1, 2, 5)


def test_shared_views_expose_latest_version_to_other_sessions(spark, tmp_path, bronze):
    redelivered_bronze = write_catalogue(
        tmp_path / "doubled",
        [FILM, make_redelivered_row(FILM)],
        [FILM_CREDITS, make_redelivered_row(FILM_CREDITS)],
    )
    for publish, source in (
        (bronze_to_silver, bronze),
        (incremental_silver, redelivered_bronze),
    ):
        publish(spark, source, f"{tmp_path}/silver")
        assert share_silver(spark, f"{tmp_path}/silver", "shared_silver").count() == 8
    reader_session = spark.newSession()
    for name, expected_rows in EXPECTED_SILVER.items():
        assert_same_rows(
            reader_session.sql(f"SELECT * FROM shared_silver.{name}"), expected_rows * 2
        )


def test_empty_incremental_tables_can_be_shared(spark, tmp_path):
    incremental_silver(spark, write_catalogue(tmp_path / "empty"), f"{tmp_path}/silver")
    share_silver(spark, f"{tmp_path}/silver", "empty_silver")
    genres_df = spark.table("empty_silver.genres")
    assert (genres_df.dtypes, genres_df.count()) == (
        [("movie_id", "string"), ("id", "int"), ("name", "string")],
        0,
    )


def test_incremental_run_rebuilds_only_changed_partitions(spark, tmp_path):
    def refresh_and_get_partitions(movies):
        incremental_silver(
            spark,
            write_catalogue(tmp_path / "bronze", movies, [FILM_CREDITS] * 2),
            f"{tmp_path}/silver",
        )
        return Table(spark, f"{tmp_path}/silver/genres").version().folders

    old_partitions = refresh_and_get_partitions(
        [
            FILM,
            {**make_redelivered_row(FILM), "title": "Withdrawn"},
            make_redelivered_row(FILM, days=2),
        ]
    )
    new_partitions = refresh_and_get_partitions(
        [FILM, {**make_redelivered_row(FILM), "export_seq": 77}]
    )
    assert list(new_partitions) == ["2024-03-30", "2024-03-31"]
    assert [
        old_partitions[day] == folder for day, folder in new_partitions.items()
    ] == [True, False]
    assert Table(spark, f"{tmp_path}/silver/cast").version().number == 1
    assert_silver(spark, tmp_path / "silver", copies=2)


def test_incremental_run_skips_bronze_files_for_unchanged_dates(spark, tmp_path):
    def land_and_publish(day, filename="delivery.csv"):
        for dataset, row in ((MOVIES, FILM), (CREDITS, FILM_CREDITS)):
            write_row_delivery(tmp_path, dataset, row, day=day, name=filename)
            refresh.land_deliveries(
                spark, f"{tmp_path}/source", f"{tmp_path}/bronze", dataset
            )
        incremental_silver(spark, f"{tmp_path}/bronze", f"{tmp_path}/silver")

    land_and_publish("2024-04-20")
    for old_file in tmp_path.glob("bronze/*/load-*/*.parquet"):
        old_file.write_bytes(bytes(old_file.stat().st_size))
    land_and_publish("2024-04-21")
    land_and_publish("2024-04-21", "late.csv")
    assert_silver(spark, tmp_path / "silver", copies=3)


def test_preview_shows_untruncated_rows_including_nulls(spark, tmp_path):
    bronze = write_catalogue(
        tmp_path,
        [{**FILM, "overview": "long " * 999}],
        [credit(1, 1, cast=with_ids(*range(9)))],
    )
    preview = {
        (row.table_name, row.row_no): json.loads(row.row_json)
        for row in silver_preview(spark, bronze).collect()
    }
    assert (
        len({preview["cast", row_no]["id"] for row_no in range(1, 6)}) == 5
        and ("cast", 6) not in preview
    )
    assert preview["production_companies", 1] == {
        "movie_id": "41",
        "id": -9999,
        "name": None,
    }
    assert (preview["movies", 1]["release_date"], preview["movies", 1]["overview"]) == (
        "2011-08-19",
        "long " * 999,
    )
    assert {name for name, _ in preview} == set(EXPECTED_SILVER)
