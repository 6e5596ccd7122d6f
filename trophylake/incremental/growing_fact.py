"""An append-only fact table, for a history too large to reassign surrogate keys on every delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from trophylake.entities.unlocks import unlock_reports
from trophylake.incremental.batches import backfill
from trophylake.incremental.stable_keys import (
    achievement_key_table,
    game_key_table,
    player_key_table,
)
from trophylake.operators.joins import Salt
from trophylake.runtime import checkpoint, run_concurrently
from trophylake.sources.ledger import BatchLedger
from trophylake.sources.records import Records
from trophylake.sources.warehouse import LOAD_ID, Warehouse


class GrowingFactTable:
    """``gold.keyed_reports``: one row per valid unlock record with stable surrogate keys, built from four exports.

    Records whose player, game or achievement has no key yet are held in ``gold.unkeyed_reports`` and
    retried with every batch. A batch reads its own records, the pending records and the key tables, but
    never the fact table. Pending records are written last, with the batch id, so retries are idempotent.
    """

    FACT = "gold.keyed_reports"
    WAITING = "gold.unkeyed_reports"

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.ledger = BatchLedger(warehouse, self.FACT)
        self.key_tables = [
            player_key_table(warehouse),
            game_key_table(warehouse),
            achievement_key_table(warehouse),
        ]

    def apply(
        self,
        batch_id: int,
        history: DataFrame,
        players: DataFrame,
        games: DataFrame,
        achievements: DataFrame,
    ) -> None:
        if self.warehouse.has_load(self.WAITING, batch_id):
            return
        unlock_records = unlock_reports(history)
        if self.warehouse.exists(self.WAITING):
            unlock_records = unlock_records.unionByName(
                self.warehouse.table(self.WAITING)
            )

        dfs_by_table = dict(
            zip(self.key_tables, (players, games, achievements), strict=True)
        )
        run_concurrently(
            self.warehouse.spark,
            lambda table: table.apply(batch_id, dfs_by_table[table]),
            dfs_by_table,
        )
        keyed_df = checkpoint(self._with_keys(unlock_records))

        key_cols = [table.key for table in self.key_tables]
        has_all_keys = expr(" AND ".join(f"{key} IS NOT NULL" for key in key_cols))
        facts = keyed_df.where(has_all_keys).select(
            col("unlocked_on").alias("date_acquired"), "console", *key_cols
        )
        self.warehouse.append(self.FACT, facts, batch_id)
        pending_df = keyed_df.where(~has_all_keys).select(unlock_records.columns)
        self.warehouse.replace(
            self.WAITING, pending_df, loads=self.warehouse.entry(self.FACT).loads
        )

    def rows(self) -> DataFrame:
        return (
            self.warehouse.table(self.FACT)
            .withColumn("batch_no", col(LOAD_ID).cast("int"))
            .drop(LOAD_ID)
        )

    def _with_keys(self, unlock_records: DataFrame) -> DataFrame:
        salt = Salt.of(
            unlock_records, *(table.natural_key for table in self.key_tables)
        )
        for table in self.key_tables:
            unlock_records = table.add_key_to(unlock_records, salt)
        return unlock_records


def fact_stable_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return unlock records with stable player, game and achievement keys, and the batch that appended each."""
    reader = Records(spark, source_dir)
    source_dfs = (
        reader.history(),
        reader.players(),
        reader.games(),
        reader.achievements(),
    )
    return backfill(GrowingFactTable(Warehouse.scratch(spark)), *source_dfs)
