"""Tests that reports give the same results on bronze, snapshots, and bronze without arrival columns."""

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from silverreel.jobs import JOBS
from silverreel.plain_sql import build_sql_query
from silverreel.plans.current import read_current_films
from silverreel.plans.history.merges import catalogue_snapshot, movies_upsert
from silverreel.schemas import MOVIES
from tests.catalogue import write_edge_case_catalogue, movie, write_rows
from tests.comparing import assert_matches_sql, assert_same_rows, results_ahead

# Together, these reports cover every access pattern that jobs use for each list column.
REPORTS = (
    "movie_mart",
    "person_dimension",
    "label_dimensions",
    "language_country_cube",
    "company_returns",
    "gender_share_by_department",
    "credit_id_collisions",
    "top_grossing_for_actor",
    "implausible_facts",
    "movies_credits_reconcile",
)


@pytest.fixture(scope="module")
def bronze(tmp_path_factory):
    return write_edge_case_catalogue(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory, bronze):
    """Yield report futures for a snapshot built from the earlier half of bronze, then updated with the rest."""
    partial_bronze = tmp_path_factory.mktemp("early")
    snapshot_path = str(tmp_path_factory.mktemp("snapshot"))
    for filename in ("bronze_movies.parquet", "bronze_credits.parquet"):
        table = pq.read_table(f"{bronze}/{filename}").sort_by("landed_at")
        pq.write_table(
            table.filter(pc.field("landed_at") <= table["landed_at"][len(table) // 2]),
            partial_bronze / filename,
        )
    for source in (str(partial_bronze), bronze):
        catalogue_snapshot(spark, source, snapshot_path)
    with results_ahead(
        request, "job", lambda job_name: JOBS[job_name](spark, snapshot_path)
    ) as futures:
        yield futures


@pytest.mark.parametrize("job", REPORTS)
def test_snapshot_report_matches_reference_sql_on_bronze(results, bronze, job):
    assert_matches_sql(results[job].result(), build_sql_query(job), bronze)


def test_deduplication_without_arrival_columns_keeps_last_row_of_latest_file(
    spark, tmp_path
):
    movies_by_file = {
        "b": [(1, "oldest"), (2, "only")],
        "a": [(1, "newer"), (1, "newest")],
    }
    for mtime, (name, movies) in enumerate(movies_by_file.items(), 1):
        path = tmp_path / "movies" / f"{name}.parquet"
        write_rows(
            path,
            MOVIES,
            [movie(movie_id, 0, title=title) for movie_id, title in movies],
        )
        pq.write_table(pq.read_table(path).select(MOVIES.fields), path)
        os.utime(path, (mtime, mtime))
    assert_same_rows(
        read_current_films(spark, str(tmp_path), "title"), [(1, "newest"), (2, "only")]
    )
    assert_same_rows(
        movies_upsert(spark, str(tmp_path), loads=2).select("title"),
        [("newest",), ("only",)],
    )
