"""Test models against closed-form solutions and simple baselines, on held-out sample data and edge cases."""

import math
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest

from silverreel.operators.graph import ConvergenceError
from silverreel.plain_sql import build_sql_query
from silverreel.plans.models import revenue as revenue_models
from silverreel.plans.models.overviews import (
    genre_from_overview,
    overview_topics,
    suggest_genres,
)
from silverreel.plans.models.recommendations import crew_recommendations
from silverreel.plans.models.revenue import revenue_drivers, revenue_forecast
from silverreel.plans.models.segments import movie_segments
from silverreel.workspace import create_local_df
from tests.catalogue import (
    write_edge_case_catalogue,
    movie,
    named,
    with_ids,
    write_catalogue,
)
from tests.comparing import assert_same_rows, run_sql

TEST_START_DATE = date(2010, 1, 1)


@pytest.fixture(scope="module", params=["sf0.1", "awkward"])
def catalogue(request, data_dir, tmp_path_factory):
    if request.param == "awkward":
        return write_edge_case_catalogue(tmp_path_factory.mktemp("awkward"))
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def films(catalogue):
    """Return the latest record and genres for each film, keyed by movie ID."""
    rows = (
        run_sql(build_sql_query("current_movies"), catalogue)
        .to_arrow_table()
        .to_pylist()
    )
    films_by_id = {row["movie_id"]: {**row, "genres": set()} for row in rows}
    for movie_id, genre in run_sql(
        build_sql_query("film_genres"), catalogue
    ).fetchall():
        films_by_id[movie_id]["genres"].add(genre)
    return films_by_id


def read_model_metrics(spark, output_dir, model_name):
    return spark.read.parquet(f"{output_dir}/{model_name}_quality").first()


def is_in_train_split(film):
    return (film["release_date"] or date.max) < TEST_START_DATE


def is_in_test_split(film):
    return (film["release_date"] or date.min) >= TEST_START_DATE


def terms(film):
    indicators = [
        f"month:{film['release_date'].month}",
        *(f"genre:{name}" for name in film["genres"]),
    ]
    return {
        "intercept": 1,
        "log_budget": math.log(film["budget"]),
        **dict.fromkeys(indicators, 1),
    }


def fit_reference_ridge(films):
    names = sorted({name for film in films for name in terms(film)})
    x = np.array(
        [[values.get(name, 0) for name in names] for values in map(terms, films)]
    )
    penalty = np.diag([float(name != "intercept") for name in names])
    return dict(
        zip(
            names,
            np.linalg.solve(
                x.T @ x + penalty, x.T @ np.log([film["revenue"] for film in films])
            ),
        )
    )


def films_with_financials(films):
    return [
        film
        for film in films.values()
        if film["release_date"] and film["budget"] and film["revenue"]
    ]


def test_revenue_coefficients_match_closed_form_solution(spark, catalogue, films):
    rows = revenue_drivers(spark, catalogue).collect()
    assert {row.term: row.coefficient for row in rows} == pytest.approx(
        fit_reference_ridge(films_with_financials(films)), abs=1e-8
    )
    assert {row.term: row.films for row in rows} == Counter(
        name for film in films_with_financials(films) for name in terms(film)
    )


def test_revenue_drivers_handles_constant_features(spark, tmp_path):
    films = [
        {
            "release_date": date(2001, 5, 1),
            "budget": 10.0 + i,
            "revenue": 3.0**i,
            "genres": genres,
        }
        for i, genres in enumerate(
            [["Drama"], ["Drama", "Heist"], ["Drama"], ["Drama", "Heist"], ["Drama"]]
        )
    ]
    rows = [
        movie(
            i,
            i,
            **{name: str(value) for name, value in film.items()}
            | {"genres": named(*film["genres"])},
        )
        for i, film in enumerate(films)
    ]
    fitted = revenue_drivers(spark, write_catalogue(tmp_path, rows)).collect()
    assert {row.term: row.coefficient for row in fitted} == pytest.approx(
        fit_reference_ridge(films), abs=1e-7
    )


def test_forecast_rmse_is_comparable_to_ridge_baseline(
    spark, tmp_path, catalogue, films
):
    predictions = {
        row.movie_id: row
        for row in revenue_forecast(spark, catalogue, str(tmp_path)).collect()
    }
    test_films = {
        key: film
        for key, film in films.items()
        if film["budget"] and is_in_test_split(film)
    }
    assert {key: row.revenue for key, row in predictions.items()} == {
        key: film["revenue"] for key, film in test_films.items()
    }
    assert all(0 < row.predicted_revenue < math.inf for row in predictions.values())

    def log_rmse(predict_log):
        return math.sqrt(
            np.mean(
                [
                    (predict_log(film) - math.log(film["revenue"])) ** 2
                    for film in films_with_financials(test_films)
                ]
            )
        )

    train_films = [
        film
        for film in films_with_financials(films)
        if film["release_date"] < TEST_START_DATE
    ]
    weights = fit_reference_ridge(train_films)
    model_rmse = log_rmse(
        lambda film: math.log(predictions[film["movie_id"]].predicted_revenue)
    )
    assert read_model_metrics(
        spark, tmp_path, "revenue_forecast"
    ).log_rmse == pytest.approx(model_rmse)
    if len(train_films) >= 250:
        assert model_rmse <= 1.1 * log_rmse(
            lambda film: sum(
                weights.get(name, 0) * x for name, x in terms(film).items()
            )
        )


def test_forecast_has_no_target_leakage(spark, tmp_path):
    def run_forecast(outcome):
        train_rows = [
            movie(
                n,
                n,
                release_date="2005-01-01",
                budget=str(10**n),
                revenue=str(3 * 10**n),
            )
            for n in range(9)
        ]
        post_release_fields = dict.fromkeys(
            ("revenue", "popularity", "vote_count"), outcome
        )
        test_row = movie(
            99, 99, release_date="2010-01-01", budget="1000", **post_release_fields
        )
        return revenue_forecast(
            spark, write_catalogue(tmp_path / outcome, [*train_rows, test_row])
        ).drop("revenue")

    assert_same_rows(run_forecast("1"), run_forecast("900000000"))


@pytest.mark.parametrize("catalogue", ["sf0.1", "awkward", "sf0.01"], indirect=True)
def test_genre_predictions_beat_majority_class_baseline(
    spark, tmp_path, catalogue, films
):
    films_with_overview = {
        key: film
        for key, film in films.items()
        if any(map(str.isalpha, film["overview"] or ""))
    }
    train_ids = {
        key
        for key, film in films_with_overview.items()
        if film["genres"] and is_in_train_split(film)
    }
    genre_counts = Counter(genre for key in train_ids for genre in films[key]["genres"])
    rows = genre_from_overview(spark, catalogue, str(tmp_path)).collect()
    inference_ids = films_with_overview.keys() - train_ids
    assert sorted(row[:2] for row in rows) == sorted(
        (key, bool(films[key]["genres"])) for key in inference_ids
    )
    assert {row.predicted_genre for row in rows} <= set(genre_counts)

    predictions_and_labels = [
        (row.predicted_genre, films[row.movie_id]["genres"])
        for row in rows
        if row.has_genres
    ]
    accuracy = np.mean([genre in genres for genre, genres in predictions_and_labels])
    metrics = read_model_metrics(spark, tmp_path, "genre_from_overview")
    assert metrics.accuracy == pytest.approx(accuracy)
    if len(train_ids) >= 400:
        assert (
            accuracy
            >= np.mean(
                [
                    genre_counts.most_common(1)[0][0] in genres
                    for _, genres in predictions_and_labels
                ]
            )
            + 0.25
        )

    uppercase_rows = [
        (row.movie_id, films[row.movie_id]["overview"].upper()) for row in rows
    ]
    uppercase_df = create_local_df(
        spark, uppercase_rows, "movie_id bigint, overview string"
    )
    rescored_df = suggest_genres(uppercase_df, metrics.model_path).select(
        "movie_id", "predicted_genre"
    )
    assert_same_rows(rescored_df, [(row.movie_id, row.predicted_genre) for row in rows])


def test_segments_are_compact(spark, tmp_path, catalogue, films):
    feature_cols = ("budget", "revenue", "vote_count", "vote_average")
    features = {
        key: [film[column] or 0 for column in feature_cols]
        for key, film in films.items()
    }
    valid_features = {
        key: point
        for key, point in features.items()
        if all(0 < value < math.inf for value in point)
    }
    assignments = dict(movie_segments(spark, catalogue, str(tmp_path)).collect())
    assert assignments.keys() == valid_features.keys()
    assert len(
        {(*valid_features[key], assignments[key]) for key in valid_features}
    ) == len({tuple(point) for point in valid_features.values()})

    points = np.array(
        [[*np.log(point[:3]), point[3]] for point in valid_features.values()]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    segments = np.array([assignments[key] for key in valid_features])
    centroids = sorted(spark.read.parquet(f"{tmp_path}/segment_centres").collect())
    for row in centroids:
        assert row.films == sum(segments == row.segment)
        assert row.centre == pytest.approx(points[segments == row.segment].mean(axis=0))
    if len(valid_features) >= 100:
        distances = (
            (points[:, None] - np.array([row.centre for row in centroids])) ** 2
        ).sum(axis=2)
        assert set(segments) == set(range(8))
        assert np.mean(distances.argmin(axis=1) == segments) >= 0.95
        assert (
            distances[np.arange(len(points)), segments].sum() <= 0.4 * (points**2).sum()
        )


def test_recommendations_exclude_past_crew_and_beat_popularity_baseline(
    spark, tmp_path, catalogue, films
):
    crews = defaultdict(dict)
    train_hires = defaultdict(set)
    test_hires = defaultdict(set)
    for movie_id, person, is_director in run_sql(
        build_sql_query("film_crews"), catalogue
    ).fetchall():
        crews[movie_id][person] = is_director
    for movie_id, crew in crews.items():
        if release_date := films.get(movie_id, {}).get("release_date"):
            for director in (
                person
                for person, is_director in crew.items()
                if is_director and len(crew) > 1
            ):
                (train_hires if release_date < TEST_START_DATE else test_hires)[
                    director
                ] |= crew.keys() - {director}
    popularity = Counter(person for hired in train_hires.values() for person in hired)

    recommended = defaultdict(list)
    for director, rank, person in sorted(
        crew_recommendations(spark, catalogue, str(tmp_path)).collect()
    ):
        recommended[director].append(person)
        assert rank == len(recommended[director]) and director in train_hires
        assert (
            person in popularity
            and person != director
            and person not in train_hires[director]
        )
    for director, hired in train_hires.items():
        assert len(set(recommended[director])) == min(
            10, len(popularity) - len(hired) - (director in popularity)
        )

    new_hires = {
        director: {p for p in test_hires[director] - hired if p in popularity}
        for director, hired in train_hires.items()
    }
    new_hires = {director: people for director, people in new_hires.items() if people}
    hits = sum(
        not people.isdisjoint(recommended[director])
        for director, people in new_hires.items()
    )
    assert read_model_metrics(spark, tmp_path, "crew_recommendations")[:2] == (
        len(new_hires),
        hits,
    )
    if len(new_hires) >= 200:
        ranking = sorted(popularity, key=lambda person: (-popularity[person], person))
        baseline = {
            director_id: [
                p
                for p in ranking
                if p != director_id and p not in train_hires[director_id]
            ][:10]
            for director_id in new_hires
        }
        assert hits >= 1.5 * sum(
            not people.isdisjoint(baseline[director])
            for director, people in new_hires.items()
        )


def test_topics_recover_themes_shared_across_genres(spark, tmp_path):
    rng = np.random.default_rng(1)
    themes = {
        100: [f"sea{first}{second}" for first in "abcdefgh" for second in "abcde"]
    }
    themes[900] = [word.replace("sea", "sky") for word in themes[100]]
    rows = [movie(-1, -1, overview="the"), movie(-2, -2, overview="42"), movie(-3, -3)]
    for revenue, words in themes.items():
        for genre in ["Drama", "Heist"] * 150:
            overview = "The " + ", the ".join(rng.choice(words, 5, replace=False))
            rows.append(
                movie(
                    len(rows),
                    len(rows),
                    overview=overview,
                    revenue=str(revenue),
                    genres=named(genre),
                )
            )
    topics_df = overview_topics(spark, write_catalogue(tmp_path, rows), topics=2)
    topics = {row.mean_revenue: row for row in topics_df.collect()}
    assert topics.keys() == {None, 100, 900} and topics[None][:3] == (None, None, 1)
    for revenue, words in themes.items():
        assert set(topics[revenue].top_words.split()) <= set(words)
        assert (topics[revenue].films, topics[revenue].main_genre_share) == (300, 0.5)


def word(index):
    return "w" + "".join(chr(ord("a") + int(digit)) for digit in str(index))


def test_genre_classifier_does_not_truncate_labels_or_vocabulary(spark, tmp_path):
    filler = " ".join(word(i) for i in range(70_000))
    train_examples = [(filler, "Common")] * 2 + [
        (f"rare{word(i)}", f"Genre {i}") for i in range(200)
    ]
    rows = [
        movie(n, n, release_date="2000-01-01", overview=text, genres=named(genre))
        for n, (text, genre) in enumerate(train_examples)
    ]
    test_examples = [*train_examples[2:], ("nothing known", "Common")]
    rows += [
        movie(1000 + n, 1000 + n, overview=text.upper())
        for n, (text, _) in enumerate(test_examples)
    ]
    expected = [(1000 + n, False, genre) for n, (_, genre) in enumerate(test_examples)]
    assert_same_rows(
        genre_from_overview(spark, write_catalogue(tmp_path, rows)), expected
    )


def test_films_with_only_rare_words_are_assigned_a_topic(spark, tmp_path):
    texts = (
        [" ".join(word(i) for i in range(20_000))] * 3 + ["zebra"] * 2 + ["the"] * 30
    )
    rows = [movie(i, i, overview=text) for i, text in enumerate(texts)]
    topics = overview_topics(spark, write_catalogue(tmp_path, rows), topics=2).collect()
    assert sum(row.films for row in topics if row.topic is not None) == 5


def test_forecast_uses_all_genres_and_studios(spark, tmp_path):
    def make_film(movie_id, year, genre, studio, revenue=None):
        list_fields = {
            "genres": named(f"Genre {genre:03d}"),
            "production_companies": with_ids(studio),
        }
        return movie(
            movie_id,
            movie_id,
            release_date=f"{year}-01-01",
            budget="100",
            revenue=revenue,
            **list_fields,
        )

    train_rows = [
        make_film(n, 2000, n % 300, n, "100000" if n % 300 == 299 else "100")
        for n in range(900)
    ]
    train_rows += [make_film(1000 + n, 2000, n, 5000, "1000") for n in range(20)]
    test_rows = [
        make_film(2000, 2020, 100, -1),
        make_film(2001, 2020, 299, -1),
        make_film(2002, 2020, 100, 5000),
    ]
    baseline, rare_genre, high_revenue_studio = sorted(
        revenue_forecast(
            spark, write_catalogue(tmp_path, train_rows + test_rows)
        ).collect()
    )
    assert rare_genre.predicted_revenue > 50 * baseline.predicted_revenue
    assert high_revenue_studio.predicted_revenue > 3 * baseline.predicted_revenue


def test_iterative_solver_converges_or_raises(spark, tmp_path, monkeypatch):
    catalogue = write_edge_case_catalogue(tmp_path)
    exact = dict(revenue_drivers(spark, catalogue).drop("films").collect())
    monkeypatch.setattr(revenue_models, "_MAX_EXACT_TERMS", 2)
    assert dict(
        revenue_drivers(spark, catalogue).drop("films").collect()
    ) == pytest.approx(exact, abs=1e-5)
    monkeypatch.setattr(revenue_models, "_MAX_ITERATIONS", 2)
    with pytest.raises(ConvergenceError):
        revenue_drivers(spark, catalogue)
