"""Streaming daily activity counts per game."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct

from trophylake.entities import GAME_KEY_COLS, UNLOCK_KEY_COLS
from trophylake.entities.unlocks import unlock_reports
from trophylake.operators.joins import lookup
from trophylake.sources.event_log import DatedEventLog
from trophylake.sources.ledger import BatchLedger
from trophylake.sources.merged_table import MergedTable
from trophylake.sources.warehouse import Warehouse

_GAME_DAY_KEY = (*GAME_KEY_COLS, "activity_date")


def compute_daily_counts(reports_df: DataFrame) -> DataFrame:
    """Count distinct reports and distinct players per game and day."""
    deduplicated_df = reports_df.select(
        *_GAME_DAY_KEY, "playerid", "achievementid"
    ).distinct()
    return deduplicated_df.groupBy(*_GAME_DAY_KEY).agg(
        count("*").alias("n_reports"), count_distinct("playerid").alias("n_players")
    )


class DailyActivityTable:
    """``gold.daily_game_activity``: distinct report and player counts per game and day, built from history records.

    Counts for each game and day in a batch are recomputed from the event log. Duplicate reports therefore
    have no effect, and late reports count toward their activity date regardless of when they arrive.
    """

    def __init__(self, warehouse: Warehouse):
        self.log = DatedEventLog(warehouse, "silver.daily_reports", "activity_date")
        self.table = MergedTable(
            warehouse, "gold.daily_game_activity", _GAME_DAY_KEY, "activity_date"
        )
        self.ledger = BatchLedger(warehouse, self.table.name)

    def apply(self, batch_id: int, history_df: DataFrame) -> None:
        reports_df = unlock_reports(history_df).selectExpr(
            *UNLOCK_KEY_COLS, "gameid", "unlocked_on AS activity_date"
        )
        affected_keys_df = (
            self.log.add(batch_id, reports_df.distinct())
            .select(*_GAME_DAY_KEY)
            .distinct()
        )
        counts_df = compute_daily_counts(
            lookup(
                self.log.in_months_of(batch_id), affected_keys_df, _GAME_DAY_KEY, "semi"
            )
        )
        self.table.replace_keys(affected_keys_df, counts_df)

    def rows(self) -> DataFrame:
        return self.table.rows()
