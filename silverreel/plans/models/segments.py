"""Market segmentation using k-means clustering."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, stddev_pop, when

from silverreel.functions.measures import positive_or_null
from silverreel.plans.current import read_current_films
from silverreel.sources.tables import publish_parquet
from silverreel.workspace import materialize_with_metrics

_FEATURE_EXPRESSIONS = {
    "log_budget": "ln(budget)",
    "log_revenue": "ln(revenue)",
    "log_votes": "ln(vote_count)",
    "rating": "double(vote_average)",
}


def _mean_and_scale(feature: str) -> Column:
    """Return ``[mean, 1 / stddev]`` for standardizing a feature. The scale is 0 for a constant feature."""
    return array(
        avg(feature),
        when(F.min(feature) < F.max(feature), 1 / stddev_pop(feature)).otherwise(0),
    )


def movie_segments(
    spark: SparkSession,
    catalogue_dir: str,
    out_dir: str | None = None,
    segments: int = 8,
) -> DataFrame:
    """Group films into market segments by budget, revenue, audience size and rating, all weighted alike.

    Each segment's size and centre, in standard deviations and as a typical film, go to the table
    ``segment_centres``.
    """
    films, metrics = materialize_with_metrics(
        read_current_films(
            spark, catalogue_dir, "budget", "revenue", "vote_count", "vote_average"
        )
        .withColumns(
            {name: positive_or_null(name) for name in ("vote_count", "vote_average")}
        )
        .dropna()
        .selectExpr(
            "movie_id",
            *(f"{expr} AS {feature}" for feature, expr in _FEATURE_EXPRESSIONS.items()),
        ),
        **{feature: _mean_and_scale(feature) for feature in _FEATURE_EXPRESSIONS},
    )
    scaled = array(
        *(
            (col(feature) - metrics[feature][0]) * metrics[feature][1]
            for feature in _FEATURE_EXPRESSIONS
        )
    )
    features_df = films.withColumn("point", scaled).withColumn(
        "features", array_to_vector("point")
    )
    if metrics["rows"]:
        # Use the row solver: the block solver fails when there are fewer distinct points than clusters.
        kmeans = KMeans(
            k=segments,
            predictionCol="segment",
            maxIter=100,
            tol=0.01,
            solver="row",
            seed=1,
        )
        predictions = kmeans.fit(features_df).transform(features_df)
    else:
        predictions = features_df.withColumn("segment", lit(0))
    centroids = predictions.groupBy("segment").agg(
        count("*").alias("films"),
        array(
            *(avg(col("point")[index]) for index in range(len(_FEATURE_EXPRESSIONS)))
        ).alias("centre"),
        F.expr("exp(avg(log_budget)) AS typical_budget"),
        F.expr("exp(avg(log_revenue)) AS typical_revenue"),
        F.expr("exp(avg(log_votes)) AS typical_votes"),
        F.expr("avg(rating) AS typical_rating"),
    )
    publish_parquet(centroids, "segment_centres", out_dir)
    return predictions.select("movie_id", "segment")
