"""Tests for sketch estimates against exact counts, on data large enough to force approximation."""

import bisect
import random
from collections import Counter, defaultdict

import pytest

from silverreel.plans.gold.estimates import (
    PERCENTILES,
    approx_distinct_people,
    approx_frequent_keywords,
    approx_revenue_quantiles,
)
from tests.catalogue import credit, movie, named, with_ids, write_catalogue


@pytest.fixture(scope="module")
def films():
    rng = random.Random(4)
    return [
        {
            "year": rng.choice([1994, 1999, 2003, None]),
            "revenue": rng.choice([0, 500, *[int(rng.lognormvariate(15, 2)) + 1] * 4]),
            "genres": rng.sample(["Drama", "Heist", "Quest"], rng.randrange(3)),
            "people": rng.sample(range(90_000), rng.randrange(16)),
            "keywords": {int(10 ** (rng.random() * 6.5)) for _ in range(9)},
        }
        for _ in range(12_000)
    ]


@pytest.fixture(scope="module")
def bronze(films, tmp_path_factory):
    movies = [
        movie(0, -1, revenue="9", release_date="1950-01-01", genres=named("Old")),
        movie(None, -2, revenue="9"),
    ]
    credits = [credit(0, -1, cast=with_ids(-5))]
    for i, film in enumerate(films):
        scalar_fields = {
            "release_date": f"{film['year']}-06-01",
            "revenue": str(film["revenue"]),
            "budget": "NaN",
        }
        list_fields = {
            "genres": named(*film["genres"]),
            "keywords": with_ids(*film["keywords"], -9999),
        }
        credit_fields = {
            "cast": with_ids(*film["people"][:9], None),
            "crew": with_ids(*film["people"][6:]),
        }
        movies.append(movie(i, i, **scalar_fields, **list_fields))
        credits.append(credit(i, i, **credit_fields))
    return write_catalogue(tmp_path_factory.mktemp("large"), movies, credits)


def decades(film):
    return [str(film["year"] // 10 * 10), "ALL"] if film["year"] else []


def test_distinct_people_estimates_are_within_five_percent(
    spark, tmp_path, films, bronze
):
    film_counts = Counter()
    distinct_people = defaultdict(set)
    for film in films:
        if film["genres"] and film["people"]:
            for group_key in (
                (genre, decade)
                for genre in (*film["genres"], "ALL")
                for decade in decades(film)
            ):
                film_counts[group_key] += 1
                distinct_people[group_key].update(film["people"])
    rows = approx_distinct_people(spark, bronze, str(tmp_path)).collect()
    assert {row[:2]: row.films for row in rows} == film_counts
    assert all(
        row.people == pytest.approx(len(distinct_people[row[:2]]), rel=0.05)
        for row in rows
    )
    assert all(
        len(row.sketch) < 20_000
        for row in spark.read.parquet(f"{tmp_path}/people_sketches").collect()
    )


def test_quantiles_are_input_values_within_rank_tolerance(spark, films, bronze):
    rows = approx_revenue_quantiles(spark, bronze).collect()
    assert {row[:3] for row in rows} == {
        ("revenue", decade, p)
        for decade in ("1990", "2000", "ALL")
        for p in PERCENTILES
    }
    for row in rows:
        values = sorted(
            film["revenue"]
            for film in films
            if film["revenue"] and row.decade in decades(film)
        )
        min_rank = bisect.bisect_left(values, row.amount) + 1
        max_rank = bisect.bisect_right(values, row.amount)
        tolerance = len(values) / 200 + 1
        assert row.films == len(values) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= len(values) * row.percent / 100
            <= max_rank + tolerance
        )


def test_finds_all_frequent_keywords_and_excludes_rare_ones(spark, films, bronze):
    exact_counts = Counter(keyword for film in films for keyword in film["keywords"])
    total_pairs = exact_counts.total()
    rows = approx_frequent_keywords(spark, bronze).collect()
    assert len(exact_counts) > 30_000
    assert {
        keyword
        for keyword, count in exact_counts.items()
        if count >= 0.005 * total_pairs
    } <= {row.keyword_id for row in rows}
    for row in rows:
        assert (
            row.total_pairs == total_pairs
            and exact_counts[row.keyword_id] >= 0.004 * total_pairs
        )
        assert (
            abs(row.estimated_films - exact_counts[row.keyword_id])
            <= 0.001 * total_pairs
        )
