"""Genre classification and topic clustering of plot summaries."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import ElementwiseProduct, HashingTF
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    lit,
    ln,
    lower,
    regexp_extract_all,
    size,
    upper,
)

from silverreel.operators.ranking import top_k_per_group
from silverreel.operators.skew import (
    join_key_totals,
    find_hot_keys,
    materialize_sizes,
    salted_join,
)
from silverreel.plans.current import read_current_films, genre_names
from silverreel.plans.models.saving import (
    TEST_START_DATE,
    new_model_path,
    report_quality,
)
from silverreel.workspace import materialize, materialize_with_metrics, scratch_dir

_WORDS_PER_TOPIC = 10

# Weights are fixed-point integers (millionths) so that scores do not depend on summation order.
_WEIGHT_SCALE = 10**6


def _read_films_with_overview(
    spark: SparkSession, catalogue_dir: str, *attributes: str
) -> DataFrame:
    films = read_current_films(
        spark, catalogue_dir, "overview", *attributes, genres=genre_names
    )
    return films.filter(col("overview").rlike(r"\p{L}"))


def _words() -> Column:
    """Tokenize ``overview`` into lowercase words, in any Unicode script."""
    return regexp_extract_all(lower(upper("overview")), lit(r"[\p{L}\p{M}]+"), 0)


def _fit_genre_model(training: DataFrame, model_path: str) -> None:
    """Fit a naive Bayes genre classifier and save it as two tables. A film's genres are weighted equally.

    Complement naive Bayes (Rennie et al., ICML 2003) estimates each genre from the films outside it. The
    standard variant has too little data for rare genres and heavily overpredicts the majority class. Each
    in-vocabulary word contributes the genre's ``base`` score, plus a ``boost`` if the two co-occurred in
    training. Only co-occurring pairs need to be stored.
    """
    tokens = training.select(explode(_words()).alias("word"), "genres")
    word_genre_counts = materialize(
        tokens.selectExpr(
            "word", "1 / size(genres) AS share", "explode(genres) AS genre"
        )
        .groupBy("word", "genre")
        .agg(F.sum("share").alias("uses"))
    )
    word_totals, vocab_metrics = materialize_with_metrics(
        word_genre_counts.groupBy("word").agg(
            F.sum("uses").alias("all_uses"), count("*").alias("genres")
        ),
        uses=F.sum("all_uses"),
    )
    complement_total = vocab_metrics["uses"] + vocab_metrics["rows"] - F.sum("uses")
    base_scores = word_genre_counts.groupBy("genre").agg(
        (ln(complement_total) * _WEIGHT_SCALE).cast("long").alias("base"),
        count("*").alias("words"),
    )
    boost_sql = (
        f"bigint(ln((all_uses + 1) / (all_uses - uses + 1)) * {_WEIGHT_SCALE}) AS boost"
    )
    weights = join_key_totals(
        join_key_totals(word_genre_counts, word_totals, ["word"], "genres"),
        base_scores,
        ["genre"],
        "words",
    )
    weights.selectExpr("word", "genre", "base", boost_sql).write.parquet(
        f"{model_path}/weights"
    )
    film_counts = (
        training.select(explode("genres").alias("genre")).groupBy("genre").count()
    )
    base_scores.join(film_counts, "genre").selectExpr(
        "genre", "base", "count AS films"
    ).write.parquet(f"{model_path}/genres")


def suggest_genres(films: DataFrame, model_path: str) -> DataFrame:
    """Add a ``predicted_genre`` for each ``movie_id`` by joining its ``overview`` tokens to a saved model.

    Films with no in-vocabulary words fall back to the most frequent genre.
    """
    weights, genres = (
        films.sparkSession.read.parquet(f"{model_path}/{name}")
        for name in ("weights", "genres")
    )
    fallback = genres.selectExpr(
        "min_by(genre, struct(-films, genre)) AS commonest",
        "min(struct(-base AS cost, genre)) AS unboosted",
    ).first()
    tokens = films.select("movie_id", explode(_words()).alias("word"))
    hot_keys = find_hot_keys(tokens.groupBy("word").count(), ["word"], "count")
    # Among genres that share no word with a film, only the one with the highest base score can be predicted.
    # One extra row per vocabulary word adds it as a candidate and also counts the film's in-vocabulary tokens.
    candidate_weights = weights.unionByName(
        weights.select("word").distinct(), allowMissingColumns=True
    )
    genre_scores = (
        salted_join(tokens, candidate_weights, ["word"], hot_keys)
        .groupBy("movie_id", "genre", "base")
        .agg(F.sum("boost").alias("boost"), count("*").alias("words"))
        .withColumn("known", expr("max(words) OVER (PARTITION BY movie_id)"))
        .fillna(
            {
                "genre": fallback.unboosted.genre,
                "base": -fallback.unboosted.cost,
                "boost": 0,
            }
        )
    )
    best_genres = genre_scores.groupBy("movie_id").agg(
        expr("min_by(genre, struct(-known * base - boost, genre)) AS best")
    )
    predicted_genre = coalesce("best", lit(fallback.commonest))
    return (
        films.join(best_genres, "movie_id", "left")
        .withColumn("predicted_genre", predicted_genre)
        .drop("best")
    )


def genre_from_overview(
    spark: SparkSession,
    catalogue_dir: str,
    out_dir: str | None = None,
    test_from: str = TEST_START_DATE,
) -> DataFrame:
    """Predict a genre from the plot summary of every film outside the training set.

    The model is trained on films that have genres and were released before ``test_from``. It is saved and
    reloaded for scoring; its accuracy is written to the table ``genre_from_overview_quality``.
    """
    out_dir = out_dir or scratch_dir(spark, "models")
    is_in_train_split = coalesce(
        col("release_date") < lit(test_from).cast("date"), lit(False)
    )
    films, metrics = materialize_with_metrics(
        _read_films_with_overview(spark, catalogue_dir, "release_date")
        .withColumn("has_genres", size("genres") > 0)
        .withColumn("teaches", col("has_genres") & is_in_train_split),
        training=count_if("teaches"),
    )
    films_to_score = films.filter("NOT teaches")
    model_path = None
    if metrics["training"]:
        model_path = new_model_path("genre_from_overview", out_dir)
        _fit_genre_model(films.filter("teaches"), model_path)
        scored = suggest_genres(films_to_score, model_path)
    else:
        scored = films_to_score.withColumn("predicted_genre", lit(None).cast("string"))
    is_correct = array_contains("genres", col("predicted_genre")).alias("right")
    predictions = materialize(
        scored.select("movie_id", "has_genres", "predicted_genre", is_correct)
    )
    accuracy = predictions.filter("has_genres").selectExpr(
        "count(*) AS tested_films", "avg(int(right)) AS accuracy"
    )
    report_quality(accuracy, "genre_from_overview", out_dir, model_path)
    return predictions.drop("right")


def _cluster_documents(
    documents: DataFrame, num_films: int, topics: int, dimensions: int
) -> DataFrame:
    """Cluster documents by their ``words`` and add the cluster id as ``topic``."""
    hashed = HashingTF(
        inputCol="words", outputCol="present", numFeatures=dimensions, binary=True
    ).transform(documents)
    doc_frequencies = hashed.select(Summarizer.sum(col("present"))).first()[0].toArray()
    idf = Vectors.dense(np.log1p(num_films / np.maximum(doc_frequencies, 1)))
    tfidf = materialize(
        ElementwiseProduct(
            scalingVec=idf, inputCol="present", outputCol="features"
        ).transform(hashed)
    )
    kmeans = KMeans(
        k=topics,
        predictionCol="topic",
        distanceMeasure="cosine",
        initMode="random",
        solver="row",
    )
    return materialize(
        kmeans.setSeed(1)
        .fit(tfidf)
        .transform(tfidf)
        .select(*documents.columns, "topic")
    )


def _assign_topics(
    films: DataFrame, num_films: int, topics: int, dimensions: int
) -> tuple[DataFrame, DataFrame]:
    """Return the films with their ``topic``, and each topic's ``top_words`` (frequent in it, rare in others)."""
    tokens = films.select("movie_id", explode(array_distinct(_words())).alias("word"))
    doc_frequencies = tokens.groupBy("word").agg(count("*").alias("films"))
    vocabulary, hot_keys = materialize_sizes(
        doc_frequencies.filter(col("films").between(2, max(num_films / 10, 2))),
        ["word"],
        "films",
    )
    documents, metrics = materialize_with_metrics(
        salted_join(tokens, vocabulary, ["word"], hot_keys, "semi")
        .groupBy("movie_id")
        .agg(collect_list("word").alias("words"))
    )
    if metrics["rows"]:
        documents = _cluster_documents(documents, num_films, topics, dimensions)
    else:
        documents = documents.withColumn("topic", lit(None).cast("int"))
    topic_word_counts = (
        documents.select("topic", explode("words").alias("word"))
        .groupBy("topic", "word")
        .count()
    )
    relevance = expr(f"count / films * count * log1p({num_films} / films)")
    top_words = (
        top_k_per_group(
            topic_word_counts.join(vocabulary, "word"),
            ["topic"],
            [relevance.desc(), "word"],
            _WORDS_PER_TOPIC,
        )
        .groupBy("topic")
        .agg(
            expr(
                "array_join(sort_array(collect_list(struct(place, word))).word, ' ') AS top_words"
            )
        )
    )
    return films.join(documents.drop("words"), "movie_id", "left"), top_words


def overview_topics(
    spark: SparkSession, catalogue_dir: str, topics: int = 16, dimensions: int = 1 << 15
) -> DataFrame:
    """Cluster plot summaries into topics and return each topic's top words and revenue statistics.

    Summaries are too short for a topic mixture, so each is assigned one topic by k-means with cosine distance
    on TF-IDF vectors. The vocabulary is hashed into ``dimensions`` features. It contains the words found in
    at least two summaries and at most 10% of them, which removes stop words in any language without a stop
    word list. A low ``main_genre_share`` indicates a topic that spans several genres. Films with no
    in-vocabulary words are counted under the null topic.
    """
    films, metrics = materialize_with_metrics(
        _read_films_with_overview(spark, catalogue_dir, "revenue")
    )
    clustered_films, top_words = _assign_topics(
        films, metrics["rows"], topics, dimensions
    )
    # The null genre is the rollup row for all films in a topic.
    return (
        clustered_films.selectExpr(
            "topic", "revenue", "explode(array_append(genres, NULL)) AS genre"
        )
        .groupBy("topic", "genre")
        .agg(
            count("*").alias("films"),
            count("revenue").alias("known"),
            F.sum("revenue").alias("revenue"),
        )
        .groupBy("topic")
        .agg(
            expr(
                "first(struct(films, known, revenue)) FILTER (WHERE genre IS NULL) AS whole"
            ),
            expr(
                "min_by(struct(genre, films), struct(-films, genre)) FILTER (WHERE genre IS NOT NULL) AS main"
            ),
        )
        .join(top_words, "topic", "left")
        .selectExpr(
            "topic",
            "top_words",
            "whole.films AS films",
            "whole.known AS films_with_revenue",
            "whole.revenue AS total_revenue",
            "try_divide(whole.revenue, whole.known) AS mean_revenue",
            "main.genre AS main_genre",
            "main.films / whole.films AS main_genre_share",
        )
    )
