"""Registry of the jobs exposed by the CLI, grouped by area."""

from __future__ import annotations

from silverreel.plans import ingest
from silverreel.plans.gold import (
    actors,
    careers,
    directors,
    estimates,
    genres,
    keywords,
    lookalikes,
    markets,
    publishing,
    releases,
)
from silverreel.plans.history import changes, compaction, merges, revisions
from silverreel.plans.marts import dimensions, movie_mart
from silverreel.plans.models import overviews, recommendations, revenue, segments
from silverreel.plans.network import people
from silverreel.plans.quality import deliveries, films, lists, plausibility
from silverreel.plans.silver import catalog, incremental, inspection, refresh, tables
from silverreel.streaming import arrivals, live_films, silver

AREAS = {
    "deliveries": (
        refresh.daily_refresh,
        ingest.ingest_credits_csv,
        ingest.ingest_movies_csv,
    ),
    "silver": (
        refresh.bronze_to_silver,
        incremental.incremental_silver,
        tables.silver_cast,
        tables.silver_crew,
        tables.silver_movies,
        tables.silver_genres,
        tables.silver_keywords,
        tables.silver_production_companies,
        tables.silver_production_countries,
        tables.silver_spoken_languages,
        tables.silver_movies_mixed_types,
        catalog.silver_sql_catalog,
        inspection.silver_completeness,
        inspection.silver_join_integrity,
        inspection.silver_preview,
    ),
    "quality": (
        deliveries.csv_reject_report,
        deliveries.delivery_audit,
        lists.broken_list_quarantine,
        lists.cut_list_salvage,
        lists.imputation_audit,
        lists.json_schema_drift,
        films.conversion_failures,
        films.movies_credits_reconcile,
        films.duplicate_film_entries,
        plausibility.implausible_facts,
        plausibility.credit_id_collisions,
        plausibility.delivery_drift,
    ),
    "history": (
        compaction.bronze_compaction,
        merges.movies_upsert,
        merges.crew_replace_merge,
        merges.catalogue_snapshot,
        changes.movie_history,
        changes.cast_change_feed,
        changes.silver_version_diff,
        revisions.field_revisions,
        revisions.last_known_facts,
        revisions.trending_films,
    ),
    "marts": (
        dimensions.person_dimension,
        dimensions.label_dimensions,
        movie_mart.movie_mart,
    ),
    "gold": (
        publishing.gold_refresh,
        actors.top_grossing_for_actor,
        actors.top_grossing_per_actor,
        actors.costar_pairs,
        actors.cast_track_record,
        actors.actor_revenue_lift,
        genres.genre_revenue,
        genres.genre_revenue_gap,
        genres.genre_revenue_trend,
        genres.genre_pair_revenue,
        genres.top_rated_per_genre,
        releases.release_period_revenue,
        releases.release_revenue_correlation,
        releases.release_seasonality,
        releases.release_competition,
        releases.box_office_concentration,
        directors.director_crew_pairs,
        directors.director_loyalty,
        directors.director_crew_turnover,
        directors.director_actor_partnerships,
        careers.crew_career,
        careers.crew_career_summary,
        careers.crew_job_moves,
        careers.crew_cohort_retention,
        careers.gender_share_by_department,
        markets.company_returns,
        markets.country_coproductions,
        markets.language_country_cube,
        keywords.genre_signature_keywords,
        keywords.frequent_tag_sets,
        lookalikes.similar_movies,
        lookalikes.shared_casts,
        lookalikes.film_series,
        estimates.approx_distinct_people,
        estimates.approx_revenue_quantiles,
        estimates.approx_frequent_keywords,
    ),
    "network": (
        people.collaboration_components,
        people.actor_separation,
        people.person_pagerank,
        people.crew_communities,
    ),
    "models": (
        revenue.revenue_drivers,
        revenue.revenue_forecast,
        overviews.genre_from_overview,
        overviews.overview_topics,
        segments.movie_segments,
        recommendations.crew_recommendations,
    ),
    "streaming": (
        silver.stream_silver_cast,
        silver.stream_silver_crew,
        silver.stream_silver_tables,
        live_films.stream_movies_upsert,
        live_films.stream_genre_revenue,
        arrivals.stream_arrival_windows,
        arrivals.stream_movies_credits_match,
    ),
}

JOBS = {job.__name__: job for jobs in AREAS.values() for job in jobs}
