"""Reports on crew careers, cohort retention and gender representation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    explode,
    expr,
    flatten,
    inline,
    isnull,
    lag,
    lit,
    sequence,
    some,
    struct,
    transform,
    trunc,
    when,
    year,
)

from silverreel.functions.measures import decade
from silverreel.operators.ordered import with_window_columns
from silverreel.operators.skew import join_key_totals
from silverreel.plans.current import (
    DIRECTOR,
    crew_ids,
    read_current_credits,
    read_current_films,
    list_elements,
)

CAST_DEPARTMENT = "Acting"


def _explode_crew(credits: DataFrame) -> DataFrame:
    """Explode ``crew`` into one row per element, dropping those with a null person id."""
    exploded = credits.select("*", inline("crew")).drop("crew")
    return exploded.withColumnRenamed("id", "person_id").filter("person_id IS NOT NULL")


def crew_career(
    spark: SparkSession, catalogue_dir: str, name: str | None = None
) -> DataFrame:
    """Return each crew member's films numbered in release order, with one row per department and job.

    If ``name`` is given, include only people who were ever credited under that name.

    ``film_no`` numbers a person's films from 1, with undated films last and ties broken by film id.
    Multiple jobs on one film share a number.
    """
    credits = read_current_credits(
        spark,
        catalogue_dir,
        "title",
        crew=list_elements("crew", "id", "name", "department", "job"),
    )
    crew_credits = _explode_crew(
        credits.join(
            read_current_films(spark, catalogue_dir, "release_date"), "movie_id", "left"
        )
    )
    if name is not None:
        matches_name = some(col("name") == name).alias("named")
        matching_people = (
            crew_credits.groupBy("person_id")
            .agg(count("*").alias("jobs"), matches_name)
            .filter("named")
        )
        crew_credits = join_key_totals(
            crew_credits, matching_people, ["person_id"], "jobs", "semi"
        )

    # Credits are already partitioned by film, so aggregating a person's roles per film needs no shuffle.
    person_film_keys = ["movie_id", "person_id", "title", "release_date"]
    person_films = (
        crew_credits.groupBy(*person_film_keys, "department", "job")
        .agg(F.min("name").alias("name"))
        .groupBy(*person_film_keys)
        .agg(collect_list(struct("name", "department", "job")).alias("roles"))
        .withColumn("undated", isnull("release_date"))
    )
    numbered = with_window_columns(
        person_films,
        ["person_id"],
        ["undated", "release_date", "movie_id"],
        running={"film_no": "1"},
    )
    return numbered.select("*", inline("roles")).selectExpr(
        "person_id",
        "name",
        "int(film_no) AS film_no",
        "movie_id",
        "title",
        "release_date",
        "department",
        "job",
    )


def crew_career_summary(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    """Summarize each crew member's film count, main job, first and last release, longest gap and directing debut.

    ``main_job`` is the job held on the most films, with ties broken alphabetically. Undated films count
    toward ``films`` and ``jobs``, but not the date-based metrics.
    """
    crew_credits = _explode_crew(
        read_current_credits(
            spark, catalogue_dir, crew=list_elements("crew", "id", "job")
        )
    )
    job_stats = (
        crew_credits.filter("job IS NOT NULL")
        .distinct()
        .groupBy("person_id", "job")
        .count()
        .groupBy("person_id")
        .agg(
            count("*").alias("jobs"),
            expr("min_by(job, struct(-count, job)) AS main_job"),
        )
    )
    # Pre-aggregating by day bounds each window partition to one row per date, even for prolific people.
    previous_release = lag("release_date").over(
        Window.partitionBy("person_id").orderBy("release_date")
    )
    same_day_release = when(col("films") > 1, col("release_date"))
    career_spans = (
        crew_credits.groupBy("movie_id", "person_id")
        .agg(some(col("job") == DIRECTOR).alias("directed"))
        .join(
            read_current_films(spark, catalogue_dir, "release_date"), "movie_id", "left"
        )
        .groupBy("person_id", "release_date")
        .agg(count("*").alias("films"), some("directed").alias("directed"))
        .withColumn(
            "pause",
            datediff("release_date", coalesce(previous_release, same_day_release)),
        )
        .groupBy("person_id")
        .agg(
            F.sum("films").alias("films"),
            F.min("release_date").alias("first_release"),
            F.max("release_date").alias("last_release"),
            F.max("pause").alias("longest_break_days"),
            expr("min(release_date) FILTER (WHERE directed) AS first_directed"),
        )
    )
    timeline_cols = (
        "first_release",
        "last_release",
        "longest_break_days",
        "first_directed",
    )
    return (
        career_spans.join(job_stats, "person_id", "left")
        .fillna({"jobs": 0})
        .select("person_id", "films", "jobs", "main_job", *timeline_cols)
    )


def crew_job_moves(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    """Count transitions between crew jobs and compute how long they take on average.

    Each person's jobs are ordered by first release date, then by name. For each ``from_job`` and
    ``to_job``, returns the number of ``people`` who started the second on a strictly later date, and the
    ``mean_years`` between the two start dates.
    """
    credits = read_current_credits(
        spark, catalogue_dir, crew=list_elements("crew", "id", "job")
    )
    job_starts = (
        _explode_crew(
            credits.join(
                read_current_films(spark, catalogue_dir, "release_date"), "movie_id"
            )
        )
        .dropna()
        .groupBy("person_id", "job")
        .agg(F.min("release_date").alias("since"))
    )
    return (
        with_window_columns(
            job_starts,
            ["person_id"],
            ["since", "job"],
            previous={"from_job": "job", "from_since": "since"},
        )
        .filter("from_since < since")
        .groupBy("from_job", col("job").alias("to_job"))
        .agg(
            count("*").alias("people"),
            (avg(datediff("since", "from_since")) / 365.25).alias("mean_years"),
        )
    )


def crew_cohort_retention(
    spark: SparkSession, catalogue_dir: str, step_years: int = 5
) -> DataFrame:
    """Compute crew retention for cohorts defined by debut decade.

    At every ``step_years`` after debut, ``observed`` counts people who debuted at least that long
    before the catalogue's last release year, and ``still_working`` counts those of them with a film then
    or later. Excluding the rest keeps right-censored careers from being counted as short ones.
    """
    dated_films = read_current_films(spark, catalogue_dir, "release_date").dropna()
    # Aggregate to at most one row per (debut year, last year) before exploding by step.
    career_counts = (
        read_current_credits(spark, catalogue_dir, crew=crew_ids)
        .join(dated_films, "movie_id")
        .select(explode("crew").alias("person_id"), "release_date")
        .groupBy("person_id")
        .agg(
            F.min("release_date").alias("debut"), F.max("release_date").alias("latest")
        )
        .groupBy(
            trunc("debut", "year").alias("debut"), year("latest").alias("last_year")
        )
        .count()
    )
    years_observed = col("catalogue_end") - year("debut")
    is_retained = col("last_year") - year("debut") >= col("years_after")
    return (
        career_counts.withColumn(
            "catalogue_end", lit(career_counts.agg(F.max("last_year")).scalar())
        )
        .withColumn(
            "years_after", explode(sequence(lit(0), years_observed, lit(step_years)))
        )
        .groupBy(decade("debut").alias("debut_decade"), "years_after")
        .agg(
            F.sum("count").alias("observed"),
            F.sum(col("count") * is_retained.cast("int")).alias("still_working"),
        )
        .withColumn("retention", col("still_working") / col("observed"))
    )


def gender_share_by_department(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    """Compute the female share of credits per department and decade, counting the cast as "Acting".

    A credit is one person in one department of one film. Its gender is unknown if the values in the
    film's entries are missing or conflicting.
    """
    credit_builders = {
        "roles": list_elements("cast", "id", "gender"),
        "crew": list_elements("crew", "id", "gender", "department"),
    }
    cast_credits = transform(
        "roles", lambda role: role.withField("department", lit(CAST_DEPARTMENT))
    )
    all_credits = flatten(array_compact(array(cast_credits, "crew")))
    dated_films = read_current_films(spark, catalogue_dir, "release_date").dropna()
    return (
        read_current_credits(spark, catalogue_dir, **credit_builders)
        .join(dated_films, "movie_id")
        .select("movie_id", decade("release_date").alias("decade"), inline(all_credits))
        .filter("id IS NOT NULL AND department IS NOT NULL")
        .groupBy("movie_id", "decade", "id", "department")
        .agg(expr("any(gender <=> 1) AS female"), expr("any(gender <=> 2) AS male"))
        .groupBy("decade", "department")
        .agg(
            expr("count_if(female AND NOT male) AS female_credits"),
            expr("count_if(male AND NOT female) AS male_credits"),
            expr("count_if(female = male) AS unknown_credits"),
        )
        .withColumn(
            "female_share",
            expr("try_divide(female_credits, female_credits + male_credits)"),
        )
    )
