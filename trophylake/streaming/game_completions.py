"""Emit a completion event when a player has reported every achievement of a game."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from trophylake.entities import (
    ACHIEVEMENT_KEY_COLS,
    PLAYER_GAME_KEY_COLS,
    UNLOCK_KEY_COLS,
)
from trophylake.entities.reader import Entities
from trophylake.entities.unlocks import with_achievement_count
from trophylake.functions.parsing import read_integer
from trophylake.operators.joins import lookup
from trophylake.operators.rows import select_parsed
from trophylake.runtime import checkpoint
from trophylake.sources.event_log import BATCH_ID, EventLog
from trophylake.sources.ledger import BatchLedger
from trophylake.sources.warehouse import LOAD_ID, Warehouse


class GameCompletionTable:
    """Maintain ``gold.game_completions`` from history records received in delivery order.

    Only the player-game pairs in the current batch are checked. Each completion is appended exactly once,
    by the first batch that contains its last missing achievement.
    """

    NAME = "gold.game_completions"

    def __init__(self, warehouse: Warehouse, entity_reader: Entities):
        self.warehouse = warehouse
        self.ledger = BatchLedger(warehouse, self.NAME)
        self.listed = checkpoint(with_achievement_count(entity_reader.achievements()))
        self.log = EventLog(warehouse, "silver.listed_reports", PLAYER_GAME_KEY_COLS)

    def apply(self, batch_id: int, history_df: DataFrame) -> None:
        reports_df = select_parsed(
            history_df,
            expr("source_folder AS console"),
            "achievementid",
            "delivered_on",
            playerid=read_integer("playerid"),
        )
        earliest_reports_df = reports_df.groupBy(*UNLOCK_KEY_COLS).agg(
            F.min("delivered_on").alias("delivered_on")
        )
        affected_keys = self.log.add(
            batch_id, lookup(earliest_reports_df, self.listed, ACHIEVEMENT_KEY_COLS)
        )
        completions_df = (
            self.log.rows_of(affected_keys)
            .groupBy(*PLAYER_GAME_KEY_COLS, "n_listed", "achievementid")
            .agg(
                F.min("delivered_on").alias("arrived_on"),
                F.min(BATCH_ID).alias("first_batch"),
            )
            .groupBy(*PLAYER_GAME_KEY_COLS, "n_listed")
            .agg(
                count("*").alias("n_reported"),
                F.max("arrived_on").alias("completed_in"),
                F.max("first_batch").alias("completing_batch"),
            )
            .where(f"n_reported = n_listed AND completing_batch = {batch_id}")
        )
        self.warehouse.append(
            self.NAME,
            completions_df.select(*PLAYER_GAME_KEY_COLS, "n_listed", "completed_in"),
            batch_id,
        )

    def rows(self) -> DataFrame:
        return self.warehouse.table(self.NAME).drop(LOAD_ID)
