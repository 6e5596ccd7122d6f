"""Unlock fact table that handles late-arriving player, game and achievement dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, isnull, when

from trophylake.entities import UNLOCK_KEY_COLS
from trophylake.entities.games import game_arrivals
from trophylake.entities.players import player_arrivals
from trophylake.entities.unlocks import achievement_definitions, unlock_reports
from trophylake.incremental.batches import backfill
from trophylake.operators.joins import Salt, lookup
from trophylake.operators.rows import union_by_name
from trophylake.runtime import checkpoint
from trophylake.sources.event_log import EventLog
from trophylake.sources.ledger import BatchLedger
from trophylake.sources.merged_table import MergedTable
from trophylake.sources.records import Records
from trophylake.sources.warehouse import Warehouse

# The ID column of each required dimension, in the order in which missing dimensions are reported.
_DIMENSION_ID_COLS = {
    "player": "playerid",
    "game": "gameid",
    "achievement": "achievementid",
}
_ARRIVAL_KEY_COLS = ("console", "need", "id")


def _get_dimension_arrivals(
    players: DataFrame, games: DataFrame, achievements: DataFrame
) -> DataFrame:
    """Union the arrival records of all three dimensions, with their IDs cast to strings."""
    dimension_dfs = {
        "player": player_arrivals(players),
        "game": game_arrivals(games),
        "achievement": achievement_definitions(achievements),
    }
    return union_by_name(
        dimension_dfs[dim].selectExpr(
            "console", f"'{dim}' AS need", f"string({id_col}) AS id", "delivered_on"
        )
        for dim, id_col in _DIMENSION_ID_COLS.items()
    )


def _get_first_arrivals(arrivals_df: DataFrame) -> DataFrame:
    return arrivals_df.groupBy(*_ARRIVAL_KEY_COLS).agg(
        F.min("delivered_on").alias("delivered_on")
    )


class GatedUnlockTable:
    """``gold.ready_unlocks`` and ``gold.pending_unlocks``, fed with four exports in order of delivery.

    Every batch retries the pending unlocks together with its own. The fact is appended to before the
    pending table is replaced, so a failure between the two loses nothing and the retry doubles nothing.
    """

    FACT = "gold.ready_unlocks"
    PENDING = "gold.pending_unlocks"

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.ledger = BatchLedger(warehouse, self.FACT)
        self.fact = EventLog(warehouse, self.FACT, UNLOCK_KEY_COLS)
        self.arrivals = MergedTable(
            warehouse, "gold.dimension_arrivals", _ARRIVAL_KEY_COLS, "delivered_on"
        )

    def apply(
        self,
        batch_id: int,
        history: DataFrame,
        players: DataFrame,
        games: DataFrame,
        achievements: DataFrame,
    ) -> None:
        self.arrivals.fold(
            _get_dimension_arrivals(players, games, achievements), _get_first_arrivals
        )
        unlocks_df = checkpoint(
            self._with_readiness(checkpoint(self._unreleased(history)))
        )
        self.fact.add(
            batch_id, unlocks_df.where("waiting_for IS NULL").drop("waiting_for")
        )
        self.warehouse.replace(
            self.PENDING, unlocks_df.where("waiting_for IS NOT NULL").drop("ready_on")
        )

    def rows(self) -> DataFrame:
        all_unlocks_df = union_by_name(
            map(self.warehouse.table, (self.FACT, self.PENDING))
        )
        return all_unlocks_df.select(
            *UNLOCK_KEY_COLS, "arrived_on", "ready_on", "waiting_for"
        )

    def _unreleased(self, history: DataFrame) -> DataFrame:
        reports_df = unlock_reports(history).drop("unlocked_on")
        if self.warehouse.exists(self.PENDING):
            reports_df = reports_df.unionByName(
                self.warehouse.table(self.PENDING).drop("waiting_for")
            )
        unlocks_df = reports_df.groupBy(*UNLOCK_KEY_COLS, "gameid").agg(
            F.min("arrived_on").alias("arrived_on")
        )
        if self.warehouse.exists(self.FACT):
            return lookup(
                unlocks_df,
                self.fact.rows_of(unlocks_df).select(*UNLOCK_KEY_COLS),
                UNLOCK_KEY_COLS,
                "anti",
            )
        return unlocks_df

    def _with_readiness(self, unlocks_df: DataFrame) -> DataFrame:
        joined_df = unlocks_df
        arrivals_df = self.arrivals.rows()
        dtypes = dict(unlocks_df.dtypes)
        salt = Salt.of(
            unlocks_df, *(["console", id_col] for id_col in _DIMENSION_ID_COLS.values())
        )
        for dim, id_col in _DIMENSION_ID_COLS.items():
            dim_arrivals_df = arrivals_df.where(f"need = '{dim}'").selectExpr(
                "console",
                f"try_cast(id AS {dtypes[id_col]}) AS {id_col}",
                f"delivered_on AS {dim}_on",
            )
            joined_df = lookup(
                joined_df, dim_arrivals_df, ["console", id_col], "left", salt=salt
            )
        first_missing_dim = coalesce(
            *(when(isnull(f"{dim}_on"), dim) for dim in _DIMENSION_ID_COLS)
        )
        latest_arrival_date = greatest(
            "arrived_on", *(f"{dim}_on" for dim in _DIMENSION_ID_COLS)
        )
        return joined_df.select(
            *unlocks_df.columns,
            when(first_missing_dim.isNull(), latest_arrival_date).alias("ready_on"),
            first_missing_dim.alias("waiting_for"),
        )


def fact_late_dimensions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each unlock with the date it became ready for the fact table, or its first missing dimension."""
    reader = Records(spark, source_dir)
    export_dfs = (
        reader.history(),
        reader.players(),
        reader.games(),
        reader.achievements(),
    )
    return backfill(GatedUnlockTable(Warehouse.scratch(spark)), *export_dfs)
