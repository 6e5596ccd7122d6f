"""Sequential surrogate keys for players, games and achievements that never change once assigned."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trophylake.entities.games import game_arrivals
from trophylake.entities.players import player_arrivals
from trophylake.entities.unlocks import achievement_definitions
from trophylake.functions.text import qualified_id
from trophylake.incremental.batches import backfill
from trophylake.operators.joins import Salt, lookup
from trophylake.operators.numbering import with_surrogate_key
from trophylake.sources.ledger import BatchLedger
from trophylake.sources.records import Records
from trophylake.sources.warehouse import LOAD_ID, Warehouse


@dataclass(frozen=True)
class SurrogateKeyTable:
    """Maintains the append-only table ``gold.<key>s``, assigning surrogate keys in order of first delivery.

    ``read`` transforms source records into rows with ``console``, the ID column and ``delivered_on``.
    """

    warehouse: Warehouse
    key: str
    id_column: str
    read: Callable[[DataFrame], DataFrame]

    @property
    def name(self) -> str:
        return f"gold.{self.key}s"

    @property
    def natural_key(self) -> list[str]:
        return ["console", self.id_column]

    @property
    def ledger(self) -> BatchLedger:
        return BatchLedger(self.warehouse, self.name)

    def apply(self, batch_id: int, batch_df: DataFrame) -> None:
        """Append the batch's new IDs, continuing from the highest existing surrogate key."""
        if self.warehouse.has_load(self.name, batch_id):
            return
        new_ids_df = (
            self.read(batch_df)
            .groupBy(self.natural_key)
            .agg(F.min("delivered_on").alias("first_delivered_on"))
        )
        max_key = 0
        if self.warehouse.exists(self.name):
            new_ids_df = lookup(
                new_ids_df,
                self.rows().select(self.natural_key),
                self.natural_key,
                "anti",
            )
            max_key = self.rows().agg(F.max(self.key)).first()[0] or 0
        order_cols = ["first_delivered_on", qualified_id(self.id_column, "console")]
        self.warehouse.append(
            self.name,
            with_surrogate_key(new_ids_df, self.key, order_cols, max_key + 1),
            batch_id,
        )

    def rows(self) -> DataFrame:
        return self.warehouse.table(self.name).selectExpr(
            self.key,
            *self.natural_key,
            "first_delivered_on",
            f"int({LOAD_ID}) AS batch_no",
        )

    def add_key_to(self, df: DataFrame, salt: Salt) -> DataFrame:
        """Left join the surrogate key onto ``df``. It is null for IDs that haven't been delivered yet."""
        return lookup(
            df,
            self.rows().select(*self.natural_key, self.key),
            self.natural_key,
            "left",
            salt=salt,
        )


def player_key_table(warehouse: Warehouse) -> SurrogateKeyTable:
    """Return the ``gold.player_keys`` table, loaded from player records."""
    return SurrogateKeyTable(warehouse, "player_key", "playerid", player_arrivals)


def game_key_table(warehouse: Warehouse) -> SurrogateKeyTable:
    """Return the ``gold.game_keys`` table, loaded from catalogue records."""
    return SurrogateKeyTable(warehouse, "game_key", "gameid", game_arrivals)


def achievement_key_table(warehouse: Warehouse) -> SurrogateKeyTable:
    """Return the ``gold.achievement_keys`` table, loaded from achievement records."""
    return SurrogateKeyTable(
        warehouse, "achievement_key", "achievementid", achievement_definitions
    )


def dim_players_stable_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign player surrogate keys in order of first delivery, so later deliveries never change existing keys."""
    return backfill(
        player_key_table(Warehouse.scratch(spark)), Records(spark, source_dir).players()
    )
