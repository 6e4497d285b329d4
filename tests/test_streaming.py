"""Streams give the same tables whatever the order of the files and wherever a run stops."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from silverreel.schemas import CREDITS, MOVIES
from silverreel.sources.storage import Storage
from silverreel.sources.tables import Table
from silverreel.streaming.arrivals import (
    stream_arrival_windows,
    stream_movies_credits_match,
)
from silverreel.streaming.increments import Pace
from silverreel.streaming.live_films import stream_genre_revenue, stream_movies_upsert
from silverreel.streaming.silver import (
    stream_silver_cast,
    stream_silver_crew,
    stream_silver_tables,
)
from tests.catalogue import credit, movie, named, with_ids, write_rows
from tests.comparing import assert_same_rows

ONE_FILE_PER_TRIGGER = Pace(files_per_increment=1)

MISTYPED = movie(
    1, 20, day=1, revenue="1e30", popularity="2", genres=named("Drama", "Gone")
)
REVISED = movie(
    1,
    30,
    day=1,
    hours=2.5,
    title="new",
    revenue="7",
    popularity="NaN",
    genres=named("Drama"),
)
REPEATED = credit(1, 30, day=1, hours=2.5, cast=with_ids(5, 6), crew=with_ids(8))
FILES = {
    MOVIES: [
        [MISTYPED, movie(None, 21, genres=named("Drama"))],
        [REVISED, movie(2, 31, day=30, revenue="0", genres=named("Drama", "Heist"))],
        [
            REVISED,
            movie(
                1, 10, title="old", revenue="5", popularity="9", genres=named("Gone")
            ),
        ],
    ],
    CREDITS: [
        [REPEATED, credit(None, 31, day=1, hours=2)],
        [credit(2, 32, day=30, hours=25), credit(3, 33, day=30, hours=25)],
        [REPEATED, credit(1, 10, hours=26.1, cast="cut off")],
    ],
}
NO_ID = "0000000000"
EXPECTED = {
    stream_silver_cast: [
        (1, None, None, None, NO_ID, None, person, None) for person in (5, 6, 5, 6)
    ]
    + [(film, None, None, None, NO_ID, None, None, None) for film in (None, 1, 2, 3)],
    stream_silver_crew: [(1, None, NO_ID, None, None, 8, None, None)] * 2
    + [(film, None, NO_ID, None, None, None, None, None) for film in (None, 1, 2, 3)],
    stream_silver_tables: [("movies", 6, 2, 0), ("genres", 8, 2, 0)]
    + [(spec.name, 6, 2, 6) for spec in MOVIES.lists[1:]],
    stream_movies_upsert: [
        ("1", "new", None, 7.0, float("nan"), None, None, 30, date(2024, 3, 30), 9.0),
        ("2", None, None, 0.0, None, None, None, 31, date(2024, 4, 29), None),
    ],
    stream_genre_revenue: [("Drama", 2, 1, 7.0), ("Heist", 1, 0, None)],
    stream_arrival_windows: [
        (datetime(2024, 3, 31, 2), 3, 1, 1, 1),
        (datetime(2024, 4, 30, 1), 2, 0, 2, 1),
    ],
    stream_movies_credits_match: [
        (
            1,
            date(2024, 3, 30),
            datetime(2024, 3, 30, 1),
            datetime(2024, 3, 31, 2, 6),
            "apart",
        ),
        (
            1,
            date(2024, 3, 31),
            datetime(2024, 3, 31, 1),
            datetime(2024, 3, 31, 2, 30),
            "together",
        ),
        (
            2,
            date(2024, 4, 29),
            datetime(2024, 4, 29, 1),
            datetime(2024, 4, 30, 1),
            "together",
        ),
        (3, date(2024, 4, 29), None, datetime(2024, 4, 30, 1), "credits_only"),
    ],
}

# The table whose publish fails. Where a job has several, the others already hold the increment then.
LAST_TABLE = {
    stream_silver_cast: "cast",
    stream_silver_crew: "crew",
    stream_silver_tables: "keywords",
    stream_movies_upsert: "live_movies",
    stream_genre_revenue: "live_genre_revenue",
    stream_arrival_windows: "credit_arrivals",
    stream_movies_credits_match: "delivery_matches",
}


def write_bronze_files(folder, *numbers):
    for dataset, files in FILES.items():
        for moment, number in enumerate(numbers, 1):
            write_rows(
                path := folder / "bronze" / dataset.name / f"{number}.parquet",
                dataset,
                files[number],
            )
            os.utime(path, (moment, moment))


def run_streaming_job(job, spark, folder):
    return job(spark, f"{folder}/bronze", f"{folder}/live", ONE_FILE_PER_TRIGGER)


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_a_run_that_stops_inside_an_increment_is_completed_exactly_once(
    spark, tmp_path, monkeypatch, settings, job
):
    # Clocks in this zone skip the hour from 02:00 on 2024-03-31, in which some of the rows land.
    settings({"spark.sql.session.timeZone": "Europe/Berlin"})
    write_bronze_files(tmp_path, 0, 1)
    move = Storage.move

    def unreliable(storage, source, target):
        if target.endswith(f"/{LAST_TABLE[job]}/_versions/{2:010d}.json"):
            raise OSError("connection lost")
        move(storage, source, target)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="connection lost"
    ):
        patch.setattr(Storage, "move", unreliable)
        run_streaming_job(job, spark, tmp_path)
    write_bronze_files(tmp_path, 2)
    for _ in range(2):
        assert_same_rows(run_streaming_job(job, spark, tmp_path), EXPECTED[job])
    assert Table(spark, f"{tmp_path}/live/{LAST_TABLE[job]}").version().number == 3


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_a_stream_may_start_before_the_first_file_and_get_them_in_any_order(
    spark, tmp_path, job
):
    for dataset in FILES:
        (tmp_path / "bronze" / dataset.name).mkdir(parents=True)
    assert not any(
        any(row[1:]) for row in run_streaming_job(job, spark, tmp_path).collect()
    )
    write_bronze_files(tmp_path, 2, 1, 0)
    assert_same_rows(run_streaming_job(job, spark, tmp_path), EXPECTED[job])


def test_a_stream_goes_on_after_its_folders_were_folded_into_one(spark, tmp_path):
    write_bronze_files(tmp_path, 0, 1)
    run_streaming_job(stream_silver_cast, spark, tmp_path)
    table = Table(spark, f"{tmp_path}/live/cast")
    table.overwrite(table.read(), table.notes())
    write_bronze_files(tmp_path, 2)
    assert_same_rows(
        run_streaming_job(stream_silver_cast, spark, tmp_path),
        EXPECTED[stream_silver_cast],
    )
    assert len(table.version().folders) == 2


def test_a_polling_stream_takes_in_files_until_it_is_stopped(spark, tmp_path):
    write_bronze_files(tmp_path / "waiting", 0, 1, 2)
    feed = tmp_path / "bronze" / "credits"
    table = Table(spark, f"{tmp_path}/live/crew")
    feed.mkdir(parents=True)
    with ThreadPoolExecutor(1) as pool:
        pace = Pace(poll_every="100 milliseconds")
        running = pool.submit(
            stream_silver_crew, spark, f"{tmp_path}/bronze", f"{tmp_path}/live", pace
        )
        deadline = time.monotonic() + 120
        for number, file in enumerate(
            sorted(tmp_path.glob("waiting/bronze/credits/*"))
        ):
            file.rename(feed / file.name)
            while (
                table.notes().get("increment") != number
                and not running.done()
                and time.monotonic() < deadline
            ):
                time.sleep(0.1)
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
    assert_same_rows(running.result(), EXPECTED[stream_silver_crew])
    assert table.version().number == 3


def test_a_table_that_another_job_wrote_is_not_appended_to(spark, tmp_path):
    write_bronze_files(tmp_path, 0)
    Table(spark, f"{tmp_path}/live/cast").overwrite(spark.range(1))
    with pytest.raises(StreamingQueryException, match="is at increment None"):
        run_streaming_job(stream_silver_cast, spark, tmp_path)


def test_files_of_another_loader_feed_silver_and_are_refused_where_arrival_matters(
    spark, tmp_path
):
    folder = tmp_path / "bronze" / "credits"
    folder.mkdir(parents=True)
    record = {"movie_id": 1, "title": "t", "cast": '[{"id": 5}]', "crew": "[]"}
    pq.write_table(pa.Table.from_pylist([record]), folder / "part.parquet")
    assert_same_rows(
        run_streaming_job(stream_silver_cast, spark, tmp_path).select("movie_id", "id"),
        [(1, 5)],
    )
    with pytest.raises(StreamingQueryException, match="a file of bronze credits lacks"):
        run_streaming_job(stream_arrival_windows, spark, tmp_path)
