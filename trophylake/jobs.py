"""Registry of the reports and incremental tables that can be run by name."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from trophylake.analytics import (
    achievements,
    catalogue,
    co_ownership,
    engagement,
    estimates,
    networks,
    pricing,
    standings,
)
from trophylake.entities import games, libraries, players, prices
from trophylake.entities.reader import Entities
from trophylake.incremental import upserts
from trophylake.incremental.batches import IncrementalTable
from trophylake.incremental.growing_fact import GrowingFactTable
from trophylake.incremental.late_dimensions import GatedUnlockTable
from trophylake.incremental.ownership import OwnershipTable
from trophylake.incremental.price_versions import PriceVersionTable
from trophylake.incremental.stable_keys import player_key_table
from trophylake.models import (
    account_links,
    anomalies,
    churn,
    genres,
    list_prices,
    recommendations,
    scorecard,
    segments,
)
from trophylake.operators.rows import union_by_name
from trophylake.plans import gold
from trophylake.quality import csv_files, keys, profile, rejects, timeliness
from trophylake.sources.exports import (
    ACHIEVEMENTS,
    GAMES,
    HISTORY,
    LIBRARIES,
    PLAYERS,
    PRICES,
    Export,
)
from trophylake.sources.records import Records
from trophylake.sources.warehouse import Warehouse
from trophylake.streaming.current_prices import current_price_table
from trophylake.streaming.daily_activity import DailyActivityTable
from trophylake.streaming.enriched_unlocks import EnrichedUnlockTable
from trophylake.streaming.game_completions import GameCompletionTable
from trophylake.streaming.play_sessions import PlaySessionTable


class IncrementalTableSpec(NamedTuple):
    """An incremental table's factory, its input exports, and whether it needs an ``Entities``."""

    table: Callable[..., IncrementalTable]
    exports: tuple[Export, ...]
    reads_entities: bool = False

    def open(self, warehouse: Warehouse, source_dir: str) -> IncrementalTable:
        if self.reads_entities:
            return self.table(warehouse, Entities(warehouse.spark, source_dir))
        return self.table(warehouse)


INCREMENTAL_TABLES = {
    "current_players": IncrementalTableSpec(upserts.player_table, (PLAYERS,)),
    "current_games": IncrementalTableSpec(upserts.game_table, (GAMES,)),
    "first_unlocks": IncrementalTableSpec(upserts.unlock_table, (HISTORY,)),
    "ownership": IncrementalTableSpec(OwnershipTable, (LIBRARIES,)),
    "price_versions": IncrementalTableSpec(PriceVersionTable, (PRICES,)),
    "player_keys": IncrementalTableSpec(player_key_table, (PLAYERS,)),
    "ready_unlocks": IncrementalTableSpec(
        GatedUnlockTable, (HISTORY, PLAYERS, GAMES, ACHIEVEMENTS)
    ),
    "keyed_reports": IncrementalTableSpec(
        GrowingFactTable, (HISTORY, PLAYERS, GAMES, ACHIEVEMENTS)
    ),
    "daily_player_sketches": IncrementalTableSpec(
        estimates.DailySketchTable, (HISTORY,)
    ),
    "daily_game_activity": IncrementalTableSpec(DailyActivityTable, (HISTORY,)),
    "current_prices": IncrementalTableSpec(current_price_table, (PRICES,)),
    "play_sessions": IncrementalTableSpec(PlaySessionTable, (HISTORY,)),
    "enriched_unlocks": IncrementalTableSpec(
        EnrichedUnlockTable, (HISTORY,), reads_entities=True
    ),
    "game_completions": IncrementalTableSpec(
        GameCompletionTable, (HISTORY,), reads_entities=True
    ),
}

# Reports read from a landing zone or a warehouse and do not write any tables.
REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    report.__name__: report
    for report in (
        games.game_list_members,
        players.player_country_history,
        prices.price_versions_all_currencies,
        libraries.library_changes,
        gold.fact_all_price_versions,
        gold.fact_optional_lookups,
        gold.fact_loss_reconciliation,
        csv_files.csv_header_drift,
        profile.raw_column_profile,
        keys.duplicate_key_audit,
        keys.orphan_reference_audit,
        keys.achievement_id_audit,
        timeliness.price_snapshot_gaps,
        timeliness.late_delivery_report,
        timeliness.unlock_date_audit,
        timeliness.delivery_volume_audit,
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
        standings.country_leaderboard,
        standings.library_value_and_backlog,
        engagement.cohort_retention,
        engagement.rolling_active_players,
        engagement.unlock_streaks,
        engagement.unlock_bursts,
        engagement.monthly_activity_by_country,
        estimates.approx_days_to_unlock,
        estimates.approx_dominant_ids,
        estimates.approx_genre_audience_overlap,
        co_ownership.games_owned_together,
        co_ownership.approx_similar_libraries,
        co_ownership.game_communities,
        networks.studio_groups,
        networks.title_families,
        networks.game_flow_rank,
        recommendations.game_recommendations,
        segments.player_segments,
        churn.player_churn_model,
        genres.genre_from_achievement_text,
        list_prices.list_price_model,
        account_links.cross_console_account_linking,
        anomalies.account_anomaly_scores,
        scorecard.model_scorecard,
    )
}


def run_quarantine(warehouse: Warehouse, reader: Records) -> DataFrame:
    """Overwrite the quarantine tables and return their row counts by source and reason."""
    quarantined_dfs = [
        rejects.quarantine_rejects(warehouse, reader).selectExpr(
            "table_name AS source", "reason"
        )
    ]
    if reader.has_files():
        csv_files.quarantine_malformed_records(warehouse, reader.files())
        quarantined_dfs.append(
            warehouse.table(csv_files.QUARANTINE_TABLE).selectExpr(
                "file_name AS source", "reason"
            )
        )
    return (
        union_by_name(quarantined_dfs)
        .groupBy("source", "reason")
        .count()
        .orderBy("source", "reason")
    )
