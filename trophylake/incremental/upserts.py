"""Upsert tables for current players, current games and first unlocks.

Each table is an aggregate that can be re-aggregated with new records. The result is therefore unaffected
by duplicate rows, replayed batches or batch order, and Spark can partially aggregate hot keys
before the shuffle.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trophylake.entities import GAME_KEY_COLS, PLAYER_KEY_COLS, UNLOCK_KEY_COLS
from trophylake.entities.games import catalogue_entries, latest_entries
from trophylake.entities.players import latest_profiles, profiles
from trophylake.entities.reader import GAMES_TABLE, PLAYERS_TABLE, UNLOCKS_TABLE
from trophylake.entities.unlocks import earliest_reports, unlock_reports
from trophylake.incremental.batches import backfill
from trophylake.operators.joins import lookup
from trophylake.operators.screening import split_by_bloom_filter
from trophylake.sources.ledger import BatchLedger
from trophylake.sources.merged_table import MergedTable
from trophylake.sources.records import Records
from trophylake.sources.warehouse import Warehouse


@dataclass(frozen=True)
class UpsertTable:
    """A table that transforms each batch with ``read`` and merges it into the existing rows with ``combine``."""

    table: MergedTable
    read: Callable[[DataFrame], DataFrame]
    combine: Callable[[DataFrame], DataFrame]
    hidden: Sequence[str] = ()

    @property
    def ledger(self) -> BatchLedger:
        return BatchLedger(self.table.warehouse, self.table.name)

    def apply(self, batch_id: int, batch_df: DataFrame) -> None:
        self.table.fold(self.read(batch_df), self.combine)

    def retract(self, delivery_date: date, records_df: DataFrame) -> None:
        """Recompute the rows for keys delivered on ``delivery_date`` from the other deliveries in ``records_df``."""
        affected_keys_df = (
            self.read(records_df.where(col("delivered_on") == delivery_date))
            .select(self.table.key)
            .distinct()
        )
        candidates_df = split_by_bloom_filter(
            self.read(records_df.where(col("delivered_on") != delivery_date)),
            affected_keys_df,
            self.table.key,
        ).possible
        self.table.replace_keys(
            affected_keys_df,
            lookup(
                self.combine(candidates_df), affected_keys_df, self.table.key, "semi"
            ),
        )

    def rows(self) -> DataFrame:
        return self.table.rows().drop(*self.hidden)


def player_table(warehouse: Warehouse) -> UpsertTable:
    """``silver.current_players``: each player's latest profile, fed with player records."""
    return UpsertTable(
        MergedTable(warehouse, PLAYERS_TABLE, PLAYER_KEY_COLS, "last_delivered_on"),
        profiles,
        latest_profiles,
    )


def game_table(warehouse: Warehouse) -> UpsertTable:
    """Return the ``silver.current_games`` table: each game's latest entry, loaded from catalogue records."""
    target_table = MergedTable(warehouse, GAMES_TABLE, GAME_KEY_COLS, "delivered_on")
    return UpsertTable(
        target_table, catalogue_entries, latest_entries, hidden=["entry"]
    )


def unlock_table(warehouse: Warehouse) -> UpsertTable:
    """Return the ``silver.first_unlocks`` table: the earliest unlock per player and achievement in history records."""
    return UpsertTable(
        MergedTable(warehouse, UNLOCKS_TABLE, UNLOCK_KEY_COLS, "unlocked_on"),
        unlock_reports,
        earliest_reports,
    )


def players_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the current record for each player. An older delivery never overwrites a newer one."""
    return backfill(
        player_table(Warehouse.scratch(spark)), Records(spark, source_dir).players()
    )


def games_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the current catalogue row for each game, with the names in its list columns intact."""
    return backfill(
        game_table(Warehouse.scratch(spark)), Records(spark, source_dir).games()
    )


def first_unlocks_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the first unlock per player and achievement. A late-arriving report can move its date earlier."""
    return backfill(
        unlock_table(Warehouse.scratch(spark)), Records(spark, source_dir).history()
    )
