"""Incremental sync of game ownership from library snapshots."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trophylake.entities import PLAYER_KEY_COLS
from trophylake.entities.libraries import (
    latest_snapshot_days,
    explode_snapshot_games,
    get_snapshot_rows,
)
from trophylake.entities.reader import OWNERSHIP_TABLE
from trophylake.incremental.batches import backfill
from trophylake.operators.joins import lookup
from trophylake.runtime import checkpoint
from trophylake.sources.ledger import BatchLedger
from trophylake.sources.merged_table import MergedTable
from trophylake.sources.records import Records
from trophylake.sources.warehouse import Warehouse


class OwnershipTable:
    """``silver.ownership``: one row per player and game of their latest snapshot, fed with library records.

    The day of each player's latest snapshot has a table of its own, because an empty library leaves
    no rows that could fend off an older snapshot. Parts of one snapshot may come in different batches.
    """

    def __init__(self, warehouse: Warehouse):
        self.snapshot_days = MergedTable(
            warehouse, "silver.library_snapshot_days", PLAYER_KEY_COLS, "as_of"
        )
        self.table = MergedTable(warehouse, OWNERSHIP_TABLE, PLAYER_KEY_COLS, "as_of")
        self.ledger = BatchLedger(warehouse, OWNERSHIP_TABLE)

    def apply(self, batch_id: int, libraries: DataFrame) -> None:
        snapshots_df = get_snapshot_rows(libraries)
        incoming_df = snapshots_df.select(*PLAYER_KEY_COLS, "as_of")
        self.snapshot_days.fold(incoming_df, latest_snapshot_days)
        latest_df = checkpoint(
            lookup(
                self.snapshot_days.rows_of(incoming_df),
                incoming_df.distinct(),
                incoming_df.columns,
                "semi",
            )
        )
        games_df = explode_snapshot_games(snapshots_df, latest_df)
        if self.table.exists():
            games_df = games_df.unionByName(
                lookup(
                    self.table.rows_of(latest_df),
                    latest_df,
                    incoming_df.columns,
                    "semi",
                )
            )
        self.table.replace_keys(latest_df.select(*PLAYER_KEY_COLS), games_df.distinct())

    def retract(self, delivery_date: date, libraries: DataFrame) -> None:
        """Reset the players delivered on ``delivery_date`` to their latest remaining snapshot in ``libraries``."""
        snapshots_df = get_snapshot_rows(libraries)
        affected_players_df = (
            snapshots_df.where(col("as_of") == delivery_date)
            .select(*PLAYER_KEY_COLS)
            .distinct()
        )
        remaining_df = snapshots_df.where(col("as_of") != delivery_date)
        latest_df = checkpoint(
            lookup(
                latest_snapshot_days(remaining_df),
                affected_players_df,
                PLAYER_KEY_COLS,
                "semi",
            )
        )
        self.snapshot_days.replace_keys(affected_players_df, latest_df)
        self.table.replace_keys(
            affected_players_df,
            explode_snapshot_games(remaining_df, latest_df).distinct(),
        )

    def rows(self) -> DataFrame:
        return self.table.rows()


def library_ownership_sync(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sync ownership to each player's latest library snapshot, deleting games that are no longer in it."""
    return backfill(
        OwnershipTable(Warehouse.scratch(spark)), Records(spark, source_dir).libraries()
    )
