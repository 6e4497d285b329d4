"""Recommend crew to directors by collaborative filtering over colleagues: directors they share crew with.

Comparing all directors who share a crew member would be quadratic in that person's number of
directors. Instead, each person has one primary director (``home``), who hired them most often, and hiring
them links a director only to that primary director. A recommendation's score is the link strength times the
person's share of the colleague's hires. A global popularity ranking acts as a fallback colleague to fill every list.

Films, people and hires always use shuffle joins. Spark estimates their size from the compressed files
and ignores the rows added by explode, so it would otherwise try to broadcast millions of rows of ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    inline,
    isnotnull,
    least,
    lit,
    sequence,
    some,
    struct,
)

from silverreel.operators.ordered import with_window_columns
from silverreel.operators.ranking import top_k_per_group
from silverreel.operators.skew import (
    ROWS_PER_SALT_BUCKET,
    join_key_totals,
    find_hot_keys,
    salted_join,
)
from silverreel.plans.current import read_current_films, read_directed_films
from silverreel.plans.gold.directors import count_collaborations
from silverreel.plans.models.saving import TEST_START_DATE, report_quality
from silverreel.session import get_shuffle_partitions
from silverreel.workspace import materialize, scratch_dir

_PAIR_KEYS = ["director_id", "member_id"]

# Sentinel id for the global ranking across all directors; it cannot collide with a 32-bit person id.
_WHOLE_TRADE = 1 << 40


def _build_crew_profiles(hires: DataFrame) -> DataFrame:
    """Return each crew member with the number of ``directors`` who hired them and their primary director (``home``)."""
    return hires.groupBy("member_id").agg(
        count("*").alias("directors"),
        expr(
            "min_by(struct(director_id, people), struct(-shared_films, jobs, director_id)) AS home"
        ),
    )


def _build_director_links(hires: DataFrame, people: DataFrame, top: int) -> DataFrame:
    """Return each director's colleagues, with the link ``strength`` and the maximum rank to consider (``depth``).

    Only the director and their existing crew are excluded, so candidates ranked beyond ``depth`` in a
    colleague's list cannot reach the director's ``top`` recommendations.
    """

    def build_link(src: str, dst: str) -> Column:
        return struct(
            col(f"{src}.director_id").alias("director_id"),
            col(f"{dst}.director_id").cast("bigint").alias("colleague"),
            least(col(f"{src}.people") + top + 1, f"{dst}.people").alias("depth"),
        )

    director_links = (
        join_key_totals(hires, people, ["member_id"], "directors", always_shuffle=True)
        .filter("director_id != home.director_id")
        .withColumn("hirer", struct("director_id", "people"))
        .select(
            "shared_films",
            inline(array(build_link("hirer", "home"), build_link("home", "hirer"))),
        )
        .groupBy("director_id", "colleague", "depth")
        .agg(F.sum("shared_films").alias("strength"))
    )
    fallback_links = hires.selectExpr(
        "director_id", f"{_WHOLE_TRADE}L AS colleague", f"people + {top + 1} AS depth"
    )
    return director_links.unionByName(
        fallback_links.distinct(), allowMissingColumns=True
    )


def _rank_colleague_hires(hires: DataFrame, people: DataFrame) -> DataFrame:
    """Return the crew of each ``colleague``, with their ``rank`` and ``share`` of that colleague's hires."""
    director_shares = hires.selectExpr(
        "bigint(director_id) AS colleague", "member_id", "shared_films / jobs AS share"
    )
    global_popularity = people.selectExpr(
        f"{_WHOLE_TRADE}L AS colleague", "member_id", "double(directors) AS share"
    )
    candidates = director_shares.unionByName(global_popularity).withColumn(
        "descending", -col("share")
    )
    return with_window_columns(
        candidates, ["colleague"], ["descending", "member_id"], running={"rank": "1"}
    )


def _explode_ranks(links: DataFrame) -> DataFrame:
    """Explode each link to one row per ``rank`` up to its depth, repartitioning long ranges in chunks to limit skew."""
    chunks = links.withColumn(
        "first", explode(sequence(lit(1), "depth", lit(ROWS_PER_SALT_BUCKET)))
    )
    last_rank = least(col("first") + ROWS_PER_SALT_BUCKET - 1, "depth")
    repartitioned = chunks.repartition(
        get_shuffle_partitions(links.sparkSession), "director_id", "colleague", "first"
    )
    return repartitioned.withColumn("rank", explode(sequence("first", last_rank)))


def recommend(hires: DataFrame, top: int) -> DataFrame:
    """Return, for each director in ``hires``, the ``top`` crew members they have not hired, ranked by ``place``."""
    director_totals = hires.groupBy("director_id").agg(
        count("*").alias("people"), F.sum("shared_films").alias("jobs")
    )
    hires = materialize(
        join_key_totals(
            hires, director_totals, ["director_id"], "people", always_shuffle=True
        )
    )
    people = materialize(_build_crew_profiles(hires))
    # Fallback links have null strength, so their candidates rank below all others.
    score = coalesce(col("strength") * col("share"), -col("rank"))
    # Every director joins to the top of the global ranking, which skews the join on those keys.
    link_ranks = _explode_ranks(materialize(_build_director_links(hires, people, top)))
    join_keys = ["colleague", "rank"]
    hot_keys = find_hot_keys(link_ranks.groupBy(*join_keys).count(), join_keys, "count")
    candidates = (
        salted_join(
            link_ranks,
            _rank_colleague_hires(hires, people),
            join_keys,
            hot_keys,
            always_shuffle=True,
        )
        .filter("member_id != director_id")
        .groupBy(*_PAIR_KEYS)
        .agg(F.max(score).alias("merit"))
        .join(hires.withColumn("hired", lit(True)).hint("merge"), _PAIR_KEYS, "left")
        .filter("hired IS NULL")
    )
    top_candidates = top_k_per_group(
        candidates, ["director_id"], [desc("merit"), "member_id"], top
    )
    return top_candidates.select("director_id", "place", "member_id")


def hit_rate(
    recommendations: DataFrame, earlier: DataFrame, later: DataFrame
) -> DataFrame:
    """Compute the share of directors with a recommended hire, among those who later hired an eligible candidate."""
    known_crew = earlier.groupBy("member_id").agg(count("*").alias("directors"))
    new_pairs = later.join(earlier.hint("merge"), _PAIR_KEYS, "anti")
    new_hires = join_key_totals(
        new_pairs, known_crew, ["member_id"], "directors", "semi", always_shuffle=True
    )
    is_recommended = isnotnull("place")
    is_hired = isnotnull("shared_films")
    return (
        new_hires.join(recommendations, _PAIR_KEYS, "full")
        .groupBy("director_id")
        .agg(
            (some(is_recommended) & some(is_hired)).alias("testable"),
            some(is_recommended & is_hired).alias("hit"),
        )
        .filter("testable")
        .selectExpr(
            "count(*) AS testable_directors",
            "count_if(hit) AS hits",
            "avg(int(hit)) AS hit_rate",
        )
    )


def crew_recommendations(
    spark: SparkSession,
    catalogue_dir: str,
    out_dir: str | None = None,
    top: int = 10,
    test_from: str = TEST_START_DATE,
) -> DataFrame:
    """Recommend crew members each director has not worked with, based on films released before ``test_from``.

    The hit rate on the held-out later films is written to the table ``crew_recommendations_quality``.
    """
    out_dir = out_dir or scratch_dir(spark, "models")
    release_dates = read_current_films(spark, catalogue_dir, "release_date")
    films = materialize(
        read_directed_films(spark, catalogue_dir).join(
            release_dates.hint("merge"), "movie_id"
        )
    )
    is_in_test_split = col("release_date") >= lit(test_from).cast("date")
    train_hires = materialize(count_collaborations(films.filter(~is_in_test_split)))
    test_hires = count_collaborations(films.filter(is_in_test_split))
    recommendations = materialize(recommend(train_hires, top))
    report_quality(
        hit_rate(recommendations, train_hires, test_hires),
        "crew_recommendations",
        out_dir,
    )
    return recommendations
