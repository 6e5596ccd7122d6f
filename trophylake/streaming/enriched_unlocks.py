"""Enrich unlock reports with the game title and the price and country as of the unlock date."""

from pyspark.sql import DataFrame

from trophylake.entities import GAME_KEY_COLS, PLAYER_KEY_COLS, UNLOCK_KEY_COLS
from trophylake.entities.reader import Entities
from trophylake.entities.unlocks import unlock_reports
from trophylake.operators.joins import Salt, lookup, lookup_as_of
from trophylake.runtime import checkpoint, run_concurrently
from trophylake.sources.ledger import BatchLedger
from trophylake.sources.warehouse import LOAD_ID, Warehouse


class EnrichedUnlockTable:
    """Maintain ``gold.enriched_unlocks`` from history records, with one row per valid unlock report.

    The title, price and country lookups are computed once at stream startup and reused by every batch.
    """

    NAME = "gold.enriched_unlocks"

    def __init__(self, warehouse: Warehouse, entity_reader: Entities):
        self.warehouse = warehouse
        self.ledger = BatchLedger(warehouse, self.NAME)
        lookup_dfs = [
            entity_reader.games().select(*GAME_KEY_COLS, "title"),
            entity_reader.price_versions(),
            entity_reader.countries(),
        ]
        self.titles, self.prices, self.countries = run_concurrently(
            warehouse.spark, checkpoint, lookup_dfs
        )

    def apply(self, batch_id: int, history_df: DataFrame) -> None:
        unlocks_df = unlock_reports(history_df).selectExpr(
            *UNLOCK_KEY_COLS, "gameid", "unlocked_on AS date_acquired"
        )
        salt = Salt.of(unlocks_df, GAME_KEY_COLS, PLAYER_KEY_COLS)
        unlocks_df = lookup(unlocks_df, self.titles, GAME_KEY_COLS, "left", salt=salt)
        unlocks_df = lookup_as_of(
            unlocks_df, self.prices, GAME_KEY_COLS, "date_acquired", salt=salt
        )
        unlocks_df = lookup_as_of(
            unlocks_df, self.countries, PLAYER_KEY_COLS, "date_acquired", salt=salt
        )
        self.warehouse.append(self.NAME, unlocks_df, batch_id)

    def rows(self) -> DataFrame:
        return self.warehouse.table(self.NAME).drop(LOAD_ID)
