"""Sessionize each player's unlock events, which may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trophylake.entities import PLAYER_KEY_COLS, UNLOCK_KEY_COLS
from trophylake.entities.unlocks import get_timestamped_reports
from trophylake.functions.parsing import from_epoch_seconds, to_epoch_seconds
from trophylake.operators.intervals import merge_sessions
from trophylake.sources.event_log import BATCH_ID, DatedEventLog
from trophylake.sources.ledger import BatchLedger
from trophylake.sources.merged_table import MergedTable
from trophylake.sources.warehouse import Warehouse

SESSION_GAP_SECONDS = 1800


class PlaySessionTable:
    """Maintain ``gold.play_sessions`` from history records, splitting each player's events on inactivity gaps.

    Events are deduplicated against earlier batches and merged with the stored sessions, without rebuilding
    those sessions from their events. A late event may extend a session or merge two sessions.
    """

    def __init__(self, warehouse: Warehouse, gap_seconds: int = SESSION_GAP_SECONDS):
        self.gap_seconds = gap_seconds
        self.log = DatedEventLog(warehouse, "silver.timed_reports", "unlocked_at")
        self.table = MergedTable(
            warehouse, "gold.play_sessions", PLAYER_KEY_COLS, "session_start"
        )
        self.ledger = BatchLedger(warehouse, self.table.name)

    def apply(self, batch_id: int, history_df: DataFrame) -> None:
        self.log.add(batch_id, get_timestamped_reports(history_df))
        new_sessions_df = (
            self.log.in_months_of(batch_id)
            .groupBy(*UNLOCK_KEY_COLS, "unlocked_at")
            .agg(F.min(BATCH_ID).alias("first_batch"))
            .where(f"first_batch = {batch_id}")
            .selectExpr(
                *PLAYER_KEY_COLS,
                "unlocked_at AS session_start",
                "unlocked_at AS session_end",
                "1L AS n_events",
            )
        )
        self.table.fold(new_sessions_df, self._merged, batch_id)

    def rows(self) -> DataFrame:
        return self.table.rows()

    def _merged(self, sessions_df: DataFrame) -> DataFrame:
        intervals_df = sessions_df.withColumns(
            {
                "first_second": to_epoch_seconds("session_start"),
                "last_second": to_epoch_seconds("session_end"),
            }
        )
        return merge_sessions(intervals_df, PLAYER_KEY_COLS, self.gap_seconds).select(
            *PLAYER_KEY_COLS,
            from_epoch_seconds("first_second").alias("session_start"),
            from_epoch_seconds("last_second").alias("session_end"),
            "n_events",
        )
