"""Test reports on small synthetic datasets against hand-calculated results.

The cases cover ties, missing values, superseded versions, and revenues so different in magnitude that
floating-point subtraction would lose the smaller value.
"""

import json
import math
from datetime import date

import pytest

from silverreel.functions.json_lists import repair_truncated_array
from silverreel.jobs import JOBS
from silverreel.workspace import create_local_df
from tests.catalogue import credit, movie, named, with_ids, write_catalogue
from tests.comparing import assert_same_rows, results_ahead

DAY_0 = date(2024, 3, 30)
DAY_1 = date(2024, 3, 31)
DAY_3 = date(2024, 4, 2)
DIRECTOR = with_ids(1, job="Director")

FILMS = [
    movie(1, 1, revenue="999999", release_date="1950-01-01", genres=named("Replaced")),
    movie(
        1,
        2,
        revenue="10",
        budget="10",
        release_date="2000-01-01",
        genres=named("Drama", "Drama"),
    ),
    movie(
        2,
        3,
        revenue="1000",
        budget="10",
        release_date="2000-01-01",
        genres=named("Drama", "Heist"),
    ),
    movie(
        3,
        4,
        revenue="100",
        budget="10",
        release_date="2008-02-01",
        genres=named("Drama"),
    ),
    movie(4, 5, revenue="0", release_date="2008-03-01", genres=named("Heist", "Quiet")),
    movie(None, 6, revenue="7", release_date="2000-01-01", genres=named("Drama")),
]
CREDITS = [
    credit(1, 1, cast=with_ids(99), crew=DIRECTOR + with_ids(99, job="Replaced")),
    credit(
        1,
        2,
        cast=with_ids(20, 21),
        crew=DIRECTOR + with_ids(7, 8, job="Editor") + with_ids(7, job="Writer"),
    ),
    credit(2, 3, cast=with_ids(20, 22, 22), crew=DIRECTOR + with_ids(7, job="Editor")),
    credit(3, 4, cast="cut off", crew=DIRECTOR + with_ids(7, 9, None, job="Producer")),
]
MIXED_MAGNITUDE_MOVIES = [
    movie(
        1,
        1,
        revenue="1e20",
        original_language="qa",
        release_date="2000-01-01",
        genres=named("A", "B"),
    ),
    movie(
        2,
        2,
        revenue="1000.5",
        original_language="qa",
        release_date="2000-01-01",
        genres=named("A"),
    ),
    movie(
        3,
        3,
        revenue="n/a",
        original_language="qa",
        release_date="2000-01-08",
        genres=named("A", "B"),
    ),
]
REVISED = [
    movie(1, 1, day=0, title="a", revenue="5", popularity="1"),
    movie(1, 1, day=0, title="a", revenue="5", popularity="1"),
    movie(1, 3, day=1, title="b", revenue="6", popularity="n/a"),
    movie(1, 5, day=3, title="b", revenue="$6", popularity="4", tagline="new"),
    movie(2, 2, day=1, title="c", popularity="2"),
    movie(2, 6, day=3, title="c", popularity="9"),
    movie(2, 7, day=3, title="c", popularity="5"),
]
TRUNCATED_NESTED = '[{"id":1},{"id":2,"x":{"a":[1,"}"]}},{"id":3},{"id":4,"na'
TRUNCATED_SINGLE_QUOTED = """[{'id': 1, 'name': 'The "Kid'}, null, {'id': 2, 'x': {}"""

# Job name -> ((movies, credits), job options, result filter, expected rows).
CASES = {
    "genre_revenue": (
        (FILMS, []),
        {},
        "true",
        [
            ("Drama", 3, 3, 1110.0, 370.0, 100.0, 1000.0),
            ("Heist", 2, 1, *[1000.0] * 4),
            ("Quiet", 1, 0, *[None] * 4),
        ],
    ),
    "release_period_revenue": (
        (FILMS, []),
        {},
        "true",
        [
            ("month", 2000, 1, 2, 2, 1010.0, 505.0),
            ("month", 2008, 2, 1, 1, 100.0, 100.0),
            ("month", 2008, 3, 1, 0, None, None),
            ("year", 2000, None, 2, 2, 1010.0, 505.0),
            ("year", 2008, None, 2, 1, 100.0, 100.0),
            ("all", None, None, 4, 3, 1110.0, 370.0),
        ],
    ),
    "release_revenue_correlation": (
        (
            [
                movie(day, day, release_date=f"2000-01-0{day}", revenue=revenue)
                for day, revenue in enumerate("1127", 1)
            ],
            [],
        ),
        {},
        "true",
        [(4, 9.5 / math.sqrt(5 * 24.75), 4.5 / math.sqrt(5 * 4.5), 1.9)],
    ),
    "director_crew_pairs": (
        ([], CREDITS),
        {},
        "true",
        [(1, 7, 3, 3, 1.0), (1, 8, 1, 3, 1 / 3), (1, 9, 1, 3, 1 / 3)],
    ),
    "director_loyalty": (([], CREDITS), {}, "true", [(1, 3, 3, 1, 1, 0.6, False)]),
    "release_competition": (
        (MIXED_MAGNITUDE_MOVIES, []),
        {},
        "true",
        [
            (1, date(2000, 1, 1), 2, 1000.5, 1.0),
            (2, date(2000, 1, 1), 2, 1e20, 1.0005e-17),
            (3, date(2000, 1, 8), 2, 1e20, None),
        ],
    ),
    "genre_pair_revenue": (
        (MIXED_MAGNITUDE_MOVIES, []),
        {},
        "true",
        [("A", "B", 1, 1e20, 1000.5, None)],
    ),
    "director_actor_partnerships": (
        (
            MIXED_MAGNITUDE_MOVIES,
            [
                credit(n, n, cast=with_ids(1, actor), crew=DIRECTOR)
                for n, actor in ((1, 5), (2, 6), (3, 5))
            ],
        ),
        {},
        "true",
        [(1, 5, 2, 3, 1e20, 1000.5)],
    ),
    "cut_list_salvage": (
        (
            [],
            [
                credit(1, 1, cast=TRUNCATED_NESTED, crew=TRUNCATED_SINGLE_QUOTED),
                credit(2, 2, cast='[{"id": 1, "x": {}', crew="oops"),
            ],
        ),
        {},
        "true",
        [
            ("cast", 1, 1, '[{"id":1},{"id":2,"x":{"a":[1,"}"]}},{"id":3}]', 3),
            ("crew", 1, 1, """[{'id': 1, 'name': 'The "Kid'}, null]""", 2),
        ],
    ),
    "credit_id_collisions": (
        (
            [],
            [
                credit(1, 1, cast=with_ids(1, 2, credit_id="replaced")),
                credit(
                    1,
                    2,
                    cast=with_ids(5, credit_id="a") + with_ids(7, 8),
                    crew=with_ids(3, 4, credit_id="b"),
                ),
                credit(
                    2,
                    3,
                    cast=with_ids("6", credit_id="a")
                    + with_ids(None, None, credit_id="c"),
                ),
            ],
        ),
        {},
        "true",
        [("a", 2, True, False, 1), ("b", 2, False, True, 1), ("c", 2, False, False, 2)],
    ),
    "implausible_facts": (
        (
            [
                movie(1, 1, runtime="-5"),
                movie(1, 2, runtime="1440", budget="0", revenue="12", status="Planned"),
                movie(
                    2,
                    3,
                    vote_average="7",
                    vote_count="0",
                    popularity="Infinity",
                    revenue="5000",
                ),
            ],
            [],
        ),
        {},
        "true",
        [
            (1, "revenue", "tiny_amount", 12.0),
            (1, "revenue", "earned_before_release", 12.0),
            (2, "vote_average", "rated_without_votes", 7.0),
            (2, "popularity", "not_finite", math.inf),
        ],
    ),
    "delivery_drift": (
        (
            [
                movie(n, n, day=n // 8, revenue="1,200" if n >= 8 else "1200")
                for n in range(16)
            ],
            [],
        ),
        {},
        "column_name = 'revenue'",
        [
            ("movies", DAY_0, 8, "revenue", 0, 0.0, None, None, False),
            ("movies", DAY_1, 8, "revenue", 8, 1.0, 0.0, 4.0, True),
        ],
    ),
    "field_revisions": (
        (REVISED, []),
        {},
        "revised_share > 0",
        [
            ("title", 4, 0, 0, 1, 0.25),
            ("revenue", 4, 0, 1, 1, 0.5),
            ("popularity", 4, 1, 1, 2, 1.0),
            ("tagline", 4, 1, 0, 0, 0.25),
        ],
    ),
    "last_known_facts": ((REVISED, []), {}, "true", [(1, "revenue", "6", 3, DAY_1)]),
    "trending_films": (
        (REVISED, []),
        {},
        "true",
        [(DAY_3, 1, 1, "b", 4.0, 3.0, 3), (DAY_3, 2, 2, "c", 5.0, 3.0, 2)],
    ),
    "genre_revenue_gap": (
        (
            [
                movie(n, n, revenue=f"1e{n}", genres=named("Low" if n < 4 else "High"))
                for n in (1, 3, 4, 6)
            ],
            [],
        ),
        {},
        "true",
        [
            ("Low", 2, 100.0, 0.001, -3 / math.sqrt(2)),
            ("High", 2, 100_000.0, 1000.0, 3 / math.sqrt(2)),
        ],
    ),
    "box_office_concentration": (
        (FILMS, []),
        {},
        "true",
        [
            (2000, 2, 1010.0, 100 / 101, 100 / 101, 495 / 1010),
            (2008, 1, 100.0, 1.0, 1.0, 0.0),
        ],
    ),
    "actor_revenue_lift": (
        (FILMS, CREDITS),
        {"min_films": 1, "prior_films": 1},
        "true",
        [(20, 2, 1.0), (21, 1, 1 / math.sqrt(10)), (22, 1, math.sqrt(10))],
    ),
    "crew_job_moves": (
        (FILMS, CREDITS),
        {},
        "true",
        [("Writer", "Producer", 1, 2953 / 365.25)],
    ),
    "crew_cohort_retention": (
        (FILMS, CREDITS),
        {},
        "true",
        [(2000, 0, 4, 4, 1.0), (2000, 5, 3, 2, 2 / 3)],
    ),
    "film_series": (
        (
            FILMS,
            [
                credit(
                    movie_id,
                    movie_id,
                    cast=with_ids(*range(first_actor_id, first_actor_id + 6)),
                )
                for movie_id, first_actor_id in ((2, 0), (1, 2), (9, 4), (3, 50))
            ],
        ),
        {},
        "true",
        [
            (1, 3, 1, 1, None, date(2000, 1, 1), 10.0, None),
            (1, 3, 2, 2, None, date(2000, 1, 1), 1000.0, 100.0),
            (1, 3, 3, 9, None, None, None, None),
        ],
    ),
    "catalogue_snapshot": (
        (FILMS, CREDITS),
        {},
        "elements > 0",
        [("cast", 3, 2, 5), ("crew", 3, 3, 10), ("genres", 4, 4, 7)],
    ),
    "gold_refresh": (
        (FILMS, CREDITS),
        {},
        "true",
        [
            ("top_grossing_per_actor", 3),
            ("genre_revenue", 3),
            ("release_period_revenue", 6),
            ("director_crew_pairs", 3),
            ("crew_career", 9),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    cases_dir = tmp_path_factory.mktemp("cases")

    def run_job(job):
        rows, options, condition, _ = CASES[job]
        return JOBS[job](
            spark, write_catalogue(cases_dir / job, *rows), **options
        ).filter(condition)

    with results_ahead(request, "job", run_job) as futures:
        yield futures


@pytest.mark.parametrize("job", CASES)
def test_report_matches_expected_rows(results, job):
    assert_same_rows(results[job].result(), CASES[job][-1])


def test_repair_keeps_only_complete_elements_at_every_truncation_point(spark):
    elements = [
        {"id": 1, "name": 'a\\"]}, {😀'},
        None,
        {"links": {"to": [None, {"null": "it's"}]}},
        {},
    ]
    valid_arrays = [
        json.dumps(elements[:count], ensure_ascii=False)
        for count in range(1, len(elements) + 1)
    ]
    prefixes = [valid_arrays[-1][:length] for length in range(len(valid_arrays[-1]))]
    expected = [
        (
            prefix,
            next(
                (
                    text
                    for text in reversed(valid_arrays)
                    if len(text) - 1 <= len(prefix)
                ),
                None,
            ),
        )
        for prefix in prefixes
    ]
    assert_same_rows(
        create_local_df(spark, [(prefix,) for prefix in prefixes], "cut string").select(
            "cut", repair_truncated_array("cut")
        ),
        expected,
    )
