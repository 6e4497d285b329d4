"""Ridge regressions of log revenue, for driver analysis and box office forecasting."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    ln,
    stddev_pop,
    when,
)

from silverreel.operators.graph import ConvergenceError
from silverreel.operators.skew import join_key_totals
from silverreel.plans.current import (
    cast_ids,
    company_ids,
    crew_ids,
    read_current_credits,
    read_current_films,
    genre_names,
)
from silverreel.plans.models.saving import (
    TEST_START_DATE,
    new_model_path,
    report_quality,
)
from silverreel.workspace import (
    materialize,
    materialize_with_metrics,
    scratch_dir,
    create_local_df,
)

# Feature limit of MLlib's exact, single-pass normal equation solver. Larger models need an iterative solver.
_MAX_EXACT_TERMS = 4096
_MAX_ITERATIONS = 5000

_GENRE_MONTH_TERMS_SQL = "array_append(transform(genres, name -> 'genre:' || name), 'month:' || month(release_date))"
_FORECAST_NUMERIC_FEATURES = {
    "log_budget": "ln(budget)",
    "hours": "IF(runtime BETWEEN 30 AND 300, runtime, 100) / 60",
    "log_cast": "log1p(coalesce(array_size(actors), 0))",
    "log_crew": "log1p(coalesce(array_size(crew), 0))",
}

# Smoothing prior: shrink each studio's mean toward the global mean as if it had this many extra average films.
_STUDIO_PRIOR_FILMS = 30


def _indicator_counts(films: DataFrame) -> DataFrame:
    term_counts = (
        films.select(explode("indicators").alias("term"))
        .groupBy("term")
        .agg(count("*").alias("films"))
    )
    return term_counts.orderBy(desc("films"), "term")


def _fit_ridge(
    films: DataFrame,
    numeric_features: Sequence[str],
    indicators: Sequence[str],
    rows: int,
    deviation: float,
) -> PipelineModel:
    """Fit a ridge regression of ``log_revenue`` with a unit L2 penalty on all coefficients except the intercept.

    MLlib averages the squared errors over the ``rows`` and divides its penalty by the label's standard
    ``deviation``; ``reg_param`` below compensates for both.
    """
    encoder = CountVectorizerModel.from_vocabulary(
        list(indicators), "indicators", "flags", binary=True
    )
    assembler = VectorAssembler(
        inputCols=[*numeric_features, "flags"], outputCol="features"
    )
    solver, reg_param = "normal", deviation / rows
    if len(numeric_features) + len(indicators) > _MAX_EXACT_TERMS:
        # L-BFGS divides by the sample standard deviation instead of the population standard deviation.
        solver = "l-bfgs"
        reg_param = reg_param * math.sqrt(rows / max(rows - 1, 1))
    regression = LinearRegression(
        labelCol="log_revenue", standardization=False, regParam=reg_param, solver=solver
    )
    model = (
        regression.setTol(1e-14)
        .setMaxIter(_MAX_ITERATIONS)
        .fit(assembler.transform(encoder.transform(films)))
    )
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        raise ConvergenceError(
            f"the regression has not converged after {_MAX_ITERATIONS} iterations"
        )
    return PipelineModel([encoder, assembler, model])


def revenue_drivers(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    """Estimate the effect of budget, each genre and each release month on log revenue, with film counts per term.

    Raw means per genre are confounded by budget. The terms are fitted jointly in a ridge regression, so
    a ``coefficient`` of 0.1 means that such films earn about 10% more at the same budget.
    """
    films, metrics = materialize_with_metrics(
        read_current_films(
            spark,
            catalogue_dir,
            "release_date",
            "budget",
            "revenue",
            genres=genre_names,
        )
        .dropna()
        .selectExpr(
            "ln(revenue) AS log_revenue",
            "ln(budget) AS log_budget",
            f"{_GENRE_MONTH_TERMS_SQL} AS indicators",
        ),
        deviation=stddev_pop("log_revenue"),
    )
    terms = []
    if num_films := metrics["rows"]:
        indicator_counts = dict(_indicator_counts(films).collect())
        model = _fit_ridge(
            films,
            ["log_budget"],
            list(indicator_counts),
            num_films,
            metrics["deviation"],
        ).stages[-1]
        film_counts = {
            "intercept": num_films,
            "log_budget": num_films,
            **indicator_counts,
        }
        coefficients = [model.intercept, *model.coefficients.toArray().tolist()]
        terms = [
            (term, value, film_counts[term])
            for term, value in zip(film_counts, coefficients)
        ]
    return create_local_df(
        spark, terms, "term string, coefficient double, films bigint"
    )


def _build_forecast_features(
    spark: SparkSession, catalogue_dir: str, test_from: str
) -> DataFrame:
    """Build features for films with a release date and budget. Only the training split has a ``log_revenue`` label."""
    attributes = ("release_date", "budget", "revenue", "runtime")
    films = read_current_films(
        spark, catalogue_dir, *attributes, genres=genre_names, studios=company_ids
    )
    credits = read_current_credits(spark, catalogue_dir, actors=cast_ids, crew=crew_ids)
    is_in_test_split = col("release_date") >= lit(test_from).cast("date")
    return (
        films.dropna(subset=["release_date", "budget"])
        .join(credits, "movie_id", "left")
        .select(
            "movie_id",
            "revenue",
            is_in_test_split.alias("later"),
            when(~is_in_test_split, ln("revenue")).alias("log_revenue"),
            "studios",
            expr(f"{_GENRE_MONTH_TERMS_SQL} AS indicators"),
            *(
                expr(sql).alias(name)
                for name, sql in _FORECAST_NUMERIC_FEATURES.items()
            ),
        )
    )


def _compute_studio_stats(training: DataFrame) -> DataFrame:
    """Return the number of ``films`` and the total ``surplus`` (excess log return) for each ``studio``."""
    film_studios = training.select(explode("studios").alias("studio"), "surplus")
    return film_studios.groupBy("studio").agg(
        count("*").alias("films"), F.sum("surplus").alias("all_surplus")
    )


def _with_studio_lift(films: DataFrame, studio_stats: DataFrame) -> DataFrame:
    """Add ``studio_lift``, the mean target encoding of a film's studios, using leave-one-out for training films."""
    lift_sql = f"(all_surplus - coalesce(surplus, 0)) / (films - int(surplus IS NOT NULL) + {_STUDIO_PRIOR_FILMS})"
    film_studios = films.select(
        "movie_id", "surplus", explode("studios").alias("studio")
    )
    lifts = (
        join_key_totals(film_studios, studio_stats, ["studio"], "films")
        .groupBy("movie_id")
        .agg(expr(f"avg({lift_sql}) AS studio_lift"))
    )
    return films.join(lifts, "movie_id", "left").fillna({"studio_lift": 0.0})


def revenue_forecast(
    spark: SparkSession,
    catalogue_dir: str,
    out_dir: str | None = None,
    test_from: str = TEST_START_DATE,
) -> DataFrame:
    """Predict revenue for films released on or after ``test_from``, training only on earlier films.

    Features are limited to what is known before release: budget, runtime, cast and crew sizes,
    genres, month and past studio performance. The model is saved and reloaded for scoring; its
    error is written to the table ``revenue_forecast_quality``. Without training data, the prediction
    falls back to the film's budget.
    """
    out_dir = out_dir or scratch_dir(spark, "models")
    films, metrics = materialize_with_metrics(
        _build_forecast_features(spark, catalogue_dir, test_from),
        training=count("log_revenue"),
        usual_return=expr("coalesce(avg(log_revenue - log_budget), 0)"),
        deviation=stddev_pop("log_revenue"),
    )
    films = films.withColumn(
        "surplus", expr("log_revenue - log_budget") - metrics["usual_return"]
    )
    films_to_score = films.filter("later")
    model_path = None
    if metrics["training"]:
        training, model_path = films.filter("log_revenue IS NOT NULL"), new_model_path(
            "revenue_forecast", out_dir
        )
        _compute_studio_stats(training).write.parquet(f"{model_path}/studios")
        studio_stats = spark.read.parquet(f"{model_path}/studios")
        indicators = [row.term for row in _indicator_counts(training).collect()]
        training, numeric_features = materialize(
            _with_studio_lift(training, studio_stats)
        ), [*_FORECAST_NUMERIC_FEATURES, "studio_lift"]
        model = _fit_ridge(
            training,
            numeric_features,
            indicators,
            metrics["training"],
            metrics["deviation"],
        )
        model.save(f"{model_path}/regression")
        scored = PipelineModel.load(f"{model_path}/regression").transform(
            _with_studio_lift(films_to_score, studio_stats)
        )
    else:
        scored = films_to_score.withColumn("prediction", col("log_budget"))
    # Clamp to [-700, 700] so that exp() neither overflows nor underflows to zero.
    forecast = materialize(
        scored.selectExpr(
            "movie_id",
            "revenue",
            "exp(least(greatest(prediction, -700), 700)) AS predicted_revenue",
        )
    )
    test_metrics = forecast.selectExpr(
        "count(revenue) AS tested_films",
        "sqrt(avg(pow(ln(predicted_revenue) - ln(revenue), 2))) AS log_rmse",
    )
    report_quality(test_metrics, "revenue_forecast", out_dir, model_path)
    return forecast
