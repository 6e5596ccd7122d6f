"""Every job expressible in SQL matches its reference query on typical, edge-case and empty exports."""

import pytest

from tests.support import assert_matches_sql, physical_plan
from trophylake.analytics import (
    achievements,
    catalogue,
    co_ownership,
    estimates,
    networks,
    pricing,
    standings,
)
from trophylake.entities import games, libraries, players, prices
from trophylake.incremental import (
    growing_fact,
    late_dimensions,
    ownership,
    price_versions,
    stable_keys,
    upserts,
)
from trophylake.plans import gold, latest_only, silver
from trophylake.quality import csv_files, keys, profile, rejects, star, timeliness

JOBS_WITH_SAME_NAME_SQL = [
    silver.silver_games_titles,
    silver.silver_achievements,
    silver.silver_games_prices,
    silver.silver_achievements_history,
    silver.silver_purchased_games,
    silver.silver_players,
    gold.gold_publishers_bridge,
    gold.gold_genres_bridge,
    gold.gold_developers_bridge,
    gold.gold_languages_bridge,
    gold.gold_dim_players,
    gold.gold_dim_prices,
    gold.gold_dim_achievement,
    gold.gold_dim_games,
    gold.gold_games_flat,
    gold.gold_fact_achievement,
    gold.fact_all_price_versions,
    gold.fact_optional_lookups,
    gold.fact_loss_reconciliation,
    latest_only.fact_latest_dimensions,
    games.game_list_members,
    prices.price_versions_all_currencies,
    players.player_country_history,
    libraries.library_changes,
    csv_files.csv_files_by_header,
    csv_files.csv_header_drift,
    rejects.silver_rejected_rows,
    profile.raw_column_profile,
    keys.duplicate_key_audit,
    keys.orphan_reference_audit,
    keys.achievement_id_audit,
    timeliness.price_snapshot_gaps,
    timeliness.late_delivery_report,
    timeliness.unlock_date_audit,
    timeliness.delivery_volume_audit,
    star.star_integrity_audit,
    achievements.achievement_unlock_rates,
    achievements.player_game_completion,
    achievements.game_completion_funnel,
    achievements.rarity_grade_calibration,
    catalogue.monthly_top_games,
    catalogue.genre_activity_cube,
    catalogue.language_coverage_by_genre,
    catalogue.publisher_portfolio,
    pricing.daily_price_index,
    pricing.discount_player_lift,
    pricing.cross_console_price_gap,
    co_ownership.games_owned_together,
    standings.country_leaderboard,
    standings.library_value_and_backlog,
    networks.studio_groups,
    networks.title_families,
]
STATEMENT_BY_JOB = {
    **{job: job.__name__ for job in JOBS_WITH_SAME_NAME_SQL},
    silver.silver_layer_run: "silver_row_counts",
    gold.gold_layer_run: "gold_view_sizes",
    gold.games_flat_from_bridges: "gold_games_flat",
    csv_files.csv_malformed_quarantine: "csv_file_health",
    upserts.players_upsert: "current_players",
    upserts.games_upsert: "current_games",
    upserts.first_unlocks_merge: "first_unlocks",
    ownership.library_ownership_sync: "ownership",
    price_versions.price_versions_merge: "price_version_status",
    stable_keys.dim_players_stable_keys: "stable_player_keys",
    late_dimensions.fact_late_dimensions: "unlock_readiness",
    growing_fact.fact_stable_keys: "reports_with_stable_keys",
    estimates.approx_days_to_unlock: "days_to_unlock",
    co_ownership.approx_similar_libraries: "similar_libraries",
}

UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")

parametrize_jobs = pytest.mark.parametrize(
    "job", STATEMENT_BY_JOB, ids=lambda job: job.__name__
)


@parametrize_jobs
def test_job_matches_reference_sql(spark, landing_dir, written_plans, job):
    result = job(spark, landing_dir)
    assert_matches_sql(result, landing_dir, STATEMENT_BY_JOB[job])
    plan = "".join([*written_plans, physical_plan(result)])
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@parametrize_jobs
def test_job_matches_reference_sql_on_empty_exports(spark, empty_landing, job):
    assert_matches_sql(job(spark, empty_landing), empty_landing, STATEMENT_BY_JOB[job])
