"""Tests for merges, compaction and version diffs."""

import pyarrow.dataset as ds
import pytest

from silverreel import schemas
from silverreel.operators.merge import KeyedTable, diff_rows, latest_version_resolver
from silverreel.plans.current import film_table
from silverreel.plans.gold.publishing import gold_refresh
from silverreel.plans.history import merges
from silverreel.plans.history.changes import silver_version_diff
from silverreel.plans.history.compaction import (
    CompactionError,
    bronze_compaction,
    verify_compaction,
)
from silverreel.plans.history.merges import (
    catalogue_snapshot,
    crew_replace_merge,
    movies_upsert,
    rows_without_id,
    silver_changes,
)
from silverreel.sources.bronze import LANDED_MARKER, read_bronze
from silverreel.sources.landing import land_deliveries
from silverreel.sources.tables import Table
from silverreel.workspace import create_local_df
from tests.catalogue import (
    credit,
    csv_record,
    write_csv_delivery,
    movie,
    named,
    with_ids,
    write_catalogue,
    write_rows,
)
from tests.comparing import assert_same_rows

MOVIES = [
    movie(1, 10, day=0, title="first", tagline="kept only until replaced"),
    movie(None, 11, day=0, title="no id"),
    movie(2, 12, day=1, title="other"),
    movie(1, 30, day=4, title="newest"),
    movie(1, 30, day=4, title="newest"),
    movie(1, 20, day=2, hours=120, title="late"),
]
EXPECTED_CURRENT = [("1", "newest", None, 30), ("2", "other", None, 12)]


def select_attributes(df):
    return df.select("movie_id", "title", "tagline", "export_seq")


@pytest.mark.parametrize("loads", [1, 4])
def test_upsert_is_idempotent_and_independent_of_load_count(spark, tmp_path, loads):
    bronze_dir = write_catalogue(tmp_path, MOVIES)
    assert_same_rows(
        select_attributes(movies_upsert(spark, bronze_dir, f"{tmp_path}/out", loads)),
        EXPECTED_CURRENT,
    )
    table = film_table(spark, f"{tmp_path}/out/current_movies")
    assert table.version().number == loads
    table.merge(silver_changes("movies", read_bronze(spark, bronze_dir, "movies")))
    assert_same_rows(select_attributes(table.read()), EXPECTED_CURRENT)


def test_interrupted_merge_resumes_after_last_committed_load(
    spark, tmp_path, monkeypatch
):
    bronze_dir = write_catalogue(tmp_path, MOVIES)
    out_dir = f"{tmp_path}/out"
    attempted_loads = []

    def fail_on_second_load(name, load_df):
        attempted_loads.append({row.export_seq for row in load_df.collect()})
        if len(attempted_loads) == 2:
            raise OSError("connection lost")
        return silver_changes(name, load_df)

    monkeypatch.setattr(merges, "silver_changes", fail_on_second_load)
    with pytest.raises(OSError, match="connection lost"):
        movies_upsert(spark, bronze_dir, out_dir)
    for _ in range(2):
        assert_same_rows(
            select_attributes(movies_upsert(spark, bronze_dir, out_dir, loads=1)),
            EXPECTED_CURRENT,
        )
    assert attempted_loads == [{10, 11, 12}, {30}, {20, 30}]
    assert_same_rows(
        rows_without_id(Table(spark, f"{out_dir}/current_movies"))
        .read()
        .select("title"),
        [("no id",)],
    )


@pytest.mark.parametrize(
    ("job", "table_name"),
    [
        (movies_upsert, "current_movies"),
        (crew_replace_merge, "current_crew"),
        (catalogue_snapshot, "snapshot_credits"),
        (gold_refresh, "snapshot_movies"),
    ],
)
def test_merges_late_arriving_file_with_equal_or_earlier_timestamp(
    spark, tmp_path, job, table_name
):
    def write_bronze_files(name, *versions):
        movies = [
            movie(*version, title=name, genres=named(name)) for version in versions
        ]
        credits = [
            credit(*version, title=name, crew=with_ids(version[1]))
            for version in versions
        ]
        for dataset, rows in ((schemas.MOVIES, movies), (schemas.CREDITS, credits)):
            write_rows(tmp_path / dataset.name / f"{name}.parquet", dataset, rows)

    write_bronze_files("first", (1, 10, 5), (2, 11, 5), (None, 12, 5))
    job(spark, str(tmp_path), f"{tmp_path}/out")
    write_bronze_files(
        "straggler [2]", (1, 20, 5), (2, 1, 0), (3, 2, 0), (None, 3, 0), (None, 12, 5)
    )
    assert_same_rows(
        job(spark, str(tmp_path), f"{tmp_path}/out"),
        job(spark, str(tmp_path), f"{tmp_path}/fresh"),
    )
    table = film_table(spark, f"{tmp_path}/out/{table_name}")
    assert_same_rows(
        table.read().selectExpr("int(movie_id)", "export_seq"),
        [(1, 20), (2, 11), (3, 2)],
    )
    assert_same_rows(rows_without_id(table).read().select("export_seq"), [(3,), (12,)])


def test_incremental_merge_writes_only_new_rows_and_skips_processed_loads(
    spark, tmp_path
):
    def land_credits(day, movie_ids, crew):
        write_csv_delivery(
            tmp_path,
            schemas.CREDITS,
            [
                "movie_id,title,cast,crew",
                *(csv_record(n, "", "", crew) for n in movie_ids),
            ],
            day,
        )
        land_deliveries(
            spark, f"{tmp_path}/source", f"{tmp_path}/bronze", schemas.CREDITS
        )

    def merge():
        return crew_replace_merge(spark, f"{tmp_path}/bronze", f"{tmp_path}/out")

    land_credits("2024-04-20", range(2000), '[{"id": 7}, {"id": 7}]')
    merge()
    for old_file in tmp_path.glob("bronze/credits/*/*.parquet"):
        old_file.write_text("made unreadable for this test")
    land_credits("2024-04-21", range(0, 2000, 100), "cut off")

    # A load that has not been fully moved into bronze is deferred to the next run.
    marker = next(tmp_path.glob(f"bronze/credits/load-000002-*/{LANDED_MARKER}"))
    marker.unlink()
    assert merge().count() == 4000
    marker.touch()
    assert_same_rows(merge().groupBy("id").count(), [(7, 2 * 1980), (None, 20)])
    assert ds.dataset(tmp_path / "out/current_crew/_parts").count_rows() == 4000 + 20


def test_merge_can_run_before_first_file_arrives(spark, tmp_path):
    (tmp_path / "movies").mkdir()
    assert movies_upsert(spark, str(tmp_path), f"{tmp_path}/out").isEmpty()
    write_rows(tmp_path / "movies" / "first.parquet", schemas.MOVIES, MOVIES)
    assert_same_rows(
        select_attributes(movies_upsert(spark, str(tmp_path), f"{tmp_path}/out")),
        EXPECTED_CURRENT,
    )


def test_keyed_table_compacts_parts_and_preserves_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), latest_version_resolver("id", "version"))
    table.max_appended_parts = 3
    for version, num_rows in [(1, 20_000), (2, 3), (0, 5), (2, 3), (3, 1)]:
        table.merge(
            spark.range(num_rows, numPartitions=1).selectExpr(
                "id", f"{version} AS version"
            ),
            {"last": version},
        )
    for expected_parts in (3, 1):
        assert (len(table.folders()), table.notes()) == (expected_parts, {"last": 3})
        assert_same_rows(
            table.read().groupBy("version").count(), [(1, 19_997), (2, 2), (3, 1)]
        )
        table.compact()


def test_compaction_splits_large_partition_without_increasing_file_count(
    spark, tmp_path
):
    movies = [
        movie(seq, seq, day=seq % 2, hours=seq % 2 * (seq % 20)) for seq in range(400)
    ]
    report_rows = bronze_compaction(
        spark, write_catalogue(tmp_path, movies), rows_per_file=50
    ).collect()
    assert {row.files_before: row.files_after for row in report_rows} == {1: 1, 10: 4}


def test_compaction_is_idempotent_and_outputs_valid_bronze(spark, tmp_path):
    bronze_dir = write_catalogue(tmp_path / "bronze", MOVIES, [credit(1, 1)] * 2)
    bronze_compaction(spark, bronze_dir, f"{tmp_path}/once")
    second_report_df = bronze_compaction(spark, f"{tmp_path}/once", f"{tmp_path}/twice")
    assert all(
        row.rows_before == row.rows_after and row.files_after == 1
        for row in second_report_df.collect()
    )
    assert_same_rows(
        read_bronze(spark, f"{tmp_path}/twice", "movies"),
        read_bronze(spark, bronze_dir, "movies").distinct(),
    )
    assert read_bronze(spark, bronze_dir, "movies").count() == len(MOVIES)

    bronze_compaction(spark, bronze_dir, f"{tmp_path}/once")
    assert read_bronze(spark, f"{tmp_path}/once", "credits").count() == 1


def test_compaction_report_does_not_rescan_data(spark, tmp_path):
    report_df = bronze_compaction(
        spark, write_catalogue(tmp_path / "bronze", MOVIES), f"{tmp_path}/out"
    )
    assert not [file for file in report_df.inputFiles() if str(tmp_path) in file]


def test_compaction_report_handles_nulls_duplicates_and_split_files(
    spark, tmp_path, settings
):
    movies = [
        movie(None, None, genres="é\U0001f3ac"),
        movie(1, 1, keywords=""),
        movie(1, 2, hours=2, genres=[]),
    ]
    bronze_dir = write_catalogue(
        tmp_path,
        [*movies, *movies, *(movie(1, seq) for seq in range(3, 100))],
        [credit(None, 1)],
    )
    settings({"spark.sql.files.maxPartitionBytes": 2000})
    report_df = bronze_compaction(spark, bronze_dir).drop("delivery_date")
    assert_same_rows(
        report_df, [("movies", 103, 2, 100, 4, 1), ("credits", 1, 1, 1, 0, 1)]
    )


@pytest.mark.parametrize(
    "odd", [movie(2, 1), movie(1, 1, day=1), {**movie(1, -1), "delivery_date": None}]
)
def test_conflicting_export_seq_or_null_delivery_date_blocks_publish(
    spark, tmp_path, odd
):
    bronze_dir = write_catalogue(
        tmp_path / "bronze", [odd, *(movie(1, seq) for seq in range(50))]
    )
    with pytest.raises(CompactionError, match="^1 records"):
        bronze_compaction(spark, bronze_dir, f"{tmp_path}/out")
    assert not Table(spark, f"{tmp_path}/out/movies").exists()


@pytest.mark.parametrize(
    "rewritten",
    [[], [(1, "a", None)] * 2, [(1, None, "a")], [(1, "a", None), (2, "b", None)]],
)
def test_verify_compaction_detects_row_mismatch(spark, rewritten):
    schema = "export_seq bigint, title string, tagline string"
    with pytest.raises(CompactionError):
        verify_compaction(
            create_local_df(spark, [(1, "a", None)] * 2, schema),
            create_local_df(spark, rewritten, schema),
        )


def test_each_publish_is_diffed_against_previous_version(spark, tmp_path):
    def publish_and_diff(movies):
        return silver_version_diff(
            spark,
            write_catalogue(tmp_path, movies),
            f"{tmp_path}/out",
            since="2024-03-31",
        )

    assert_same_rows(
        publish_and_diff(MOVIES),
        [("1", "updated", "tagline,title"), ("2", "inserted", None)],
    )
    assert_same_rows(
        publish_and_diff([*MOVIES, movie(2, 40, day=9, title="renamed")]),
        [("2", "updated", "title")],
    )
    table = Table(spark, f"{tmp_path}/out/movie_snapshots")
    assert table.version().number == 3
    assert_same_rows(table.read(1).select("title"), [("first",)])


def test_diff_treats_null_and_nan_as_values(spark):
    nan = float("nan")
    schema = "id int, title string, budget double"
    old_df = create_local_df(
        spark, [(1, None, nan), (2, "a", 1.0), (3, None, None)], schema
    )
    new_df = create_local_df(
        spark, [(1, None, nan), (2, None, nan), (4, None, None)], schema
    )
    expected = [
        (2, "updated", "budget,title"),
        (3, "deleted", None),
        (4, "inserted", None),
    ]
    assert_same_rows(diff_rows(old_df, new_df, "id"), expected)
