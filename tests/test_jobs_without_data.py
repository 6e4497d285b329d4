"""Tests that batch jobs succeed on empty and single-film catalogues."""

import pytest

from silverreel.jobs import AREAS, JOBS
from tests.catalogue import credit, movie, named, with_ids, write_catalogue
from tests.comparing import results_ahead

BATCH_JOBS = [
    job.__name__
    for area, jobs in AREAS.items()
    if area not in ("deliveries", "streaming")
    for job in jobs
]

# Per-table, per-column and catalogue-level reports still return rows when the input is empty.
ROWS_WHEN_EMPTY = {
    "bronze_to_silver": 8,
    "incremental_silver": 8,
    "silver_completeness": 8,
    "silver_join_integrity": 8,
    "gold_refresh": 5,
    "silver_sql_catalog": 46,
    "imputation_audit": 7,
    "catalogue_snapshot": 7,
    "field_revisions": 14,
    "release_revenue_correlation": 1,
}


@pytest.fixture(scope="module")
def empty_results(request, spark, tmp_path_factory):
    catalogue_dir = write_catalogue(tmp_path_factory.mktemp("empty"))
    with results_ahead(
        request, "job", lambda name: JOBS[name](spark, catalogue_dir)
    ) as futures:
        yield futures


@pytest.mark.parametrize("job", BATCH_JOBS)
def test_empty_catalogue(empty_results, job):
    assert len(empty_results[job].result().rows) == ROWS_WHEN_EMPTY.get(job, 0)


@pytest.fixture(scope="module")
def lone_results(request, spark, tmp_path_factory):
    numeric_fields = dict.fromkeys(
        ("budget", "revenue", "vote_count", "vote_average"), "1"
    )
    movie_row = movie(
        1,
        1,
        release_date="2001-01-01",
        overview="alone",
        genres=named("Drama"),
        **numeric_fields
    )
    credit_row = credit(1, 1, cast=with_ids(5), crew=with_ids(5, job="Director"))
    catalogue_dir = write_catalogue(
        tmp_path_factory.mktemp("lone"), [movie_row], [credit_row]
    )
    with results_ahead(
        request, "name", lambda name: JOBS[name](spark, catalogue_dir)
    ) as futures:
        yield futures


@pytest.mark.parametrize(
    ("name", "expected"),
    {
        "release_revenue_correlation": [(1, None, None, None)],
        "collaboration_components": [(5, 5, 1)],
        "actor_separation": [(5, 5, 0)],
        "person_pagerank": [(5, 1, pytest.approx(1))],
        "crew_communities": [],
        "revenue_drivers": [
            (term, 0, 1)
            for term in ("intercept", "log_budget", "genre:Drama", "month:1")
        ],
        "revenue_forecast": [],
        "genre_from_overview": [],
        "overview_topics": [(None, None, 1, 1, 1, 1, "Drama", 1)],
        "movie_segments": [(1, 0)],
        "crew_recommendations": [],
    }.items(),
)
def test_single_film(lone_results, name, expected):
    assert list(map(tuple, lone_results[name].result().rows)) == expected
