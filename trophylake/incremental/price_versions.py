"""USD price history (SCD Type 2), updated incrementally from new and late-arriving snapshots."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    explode,
    expr,
    isnull,
    lit,
    when,
)

from trophylake.entities import GAME_KEY_COLS
from trophylake.entities.prices import (
    STAR_CURRENCY,
    dollar_snapshots,
    build_price_versions,
)
from trophylake.entities.reader import PRICE_VERSIONS_TABLE
from trophylake.incremental.batches import (
    BACKFILL_WRITER,
    ingest_batch,
    split_delivery_batches,
)
from trophylake.operators.joins import lookup
from trophylake.operators.months import (
    MONTH_COLUMN,
    month_sql,
    collect_distinct_months,
    with_month,
)
from trophylake.runtime import checkpoint
from trophylake.sources.event_log import BATCH_ID, EventLog
from trophylake.sources.ledger import BatchLedger
from trophylake.sources.merged_table import MergedTable
from trophylake.sources.records import Records
from trophylake.sources.warehouse import Warehouse


class PriceVersionTable:
    """``silver.price_versions``: the versions of all snapshots so far, fed with price records.

    A late snapshot can split a version, and only the snapshots that repeated the old price tell when
    it returned. So snapshots are kept in an append-only table. A game is redone from the earliest day
    that the batch reports for it; before that day its stored versions stand in for their snapshots.
    The log is bucketed by game and month, so a hot game is split and only the months to be redone are shuffled.
    """

    def __init__(self, warehouse: Warehouse):
        self.log = EventLog(
            warehouse, "silver.price_snapshots", [*GAME_KEY_COLS, MONTH_COLUMN]
        )
        self.table = MergedTable(
            warehouse, PRICE_VERSIONS_TABLE, GAME_KEY_COLS, "start_date"
        )
        self.ledger = BatchLedger(warehouse, PRICE_VERSIONS_TABLE)

    def apply(self, batch_id: int, prices: DataFrame) -> None:
        incoming_df = self.log.add(
            batch_id, with_month(dollar_snapshots(prices).distinct(), "seen_on")
        )
        snapshots_df = self.log.rows().drop(BATCH_ID, MONTH_COLUMN)
        affected_games_df = incoming_df.groupBy(*GAME_KEY_COLS).agg(
            F.min("seen_on").alias("redo_from")
        )
        if self.table.exists():
            existing_df = (
                self.table.rows_of(affected_games_df)
                .withColumnRenamed("start_date", "seen_on")
                .drop("end_date")
            )
            unchanged_df = lookup(
                existing_df,
                affected_games_df,
                GAME_KEY_COLS,
                "semi",
                also=expr("seen_on < redo_from"),
            )
            recent_df = self._reopened_months(
                affected_games_df,
                min(collect_distinct_months(incoming_df), default=None),
            )
            replay_df = lookup(
                recent_df,
                affected_games_df,
                GAME_KEY_COLS,
                "semi",
                also=expr("seen_on >= redo_from"),
            )
            snapshots_df = unchanged_df.unionByName(replay_df)
        self.table.replace_keys(
            affected_games_df.select(*GAME_KEY_COLS),
            build_price_versions(snapshots_df).drop("previous"),
        )

    def _reopened_months(
        self, affected_games_df: DataFrame, first_month: int | None
    ) -> DataFrame:
        """Read each game's snapshots from its ``redo_from`` month onward, which must not precede ``first_month``."""
        is_recent = col(MONTH_COLUMN) >= lit(first_month)
        months = lit(collect_distinct_months(self.log.rows().where(is_recent))).cast(
            "array<int>"
        )
        game_months_df = affected_games_df.withColumn(
            MONTH_COLUMN, explode(months)
        ).where(f"{MONTH_COLUMN} >= {month_sql('redo_from')}")
        return (
            self.log.rows_of(game_months_df)
            .where(is_recent)
            .drop(BATCH_ID, MONTH_COLUMN)
        )

    def retract(self, delivery_date: date, prices: DataFrame) -> None:
        """Delete the snapshots delivered on ``delivery_date`` and recompute the games they cover in ``prices``."""
        is_retracted = col("delivered_on") == delivery_date
        self.log.warehouse.remove_rows(
            self.log.name, lambda df: df.withColumn("is_removed", is_retracted)
        )
        affected_games_df = (
            dollar_snapshots(prices.where(is_retracted))
            .select(*GAME_KEY_COLS)
            .distinct()
        )
        snapshots_df = lookup(
            self.log.rows().drop(BATCH_ID, MONTH_COLUMN),
            affected_games_df,
            GAME_KEY_COLS,
            "semi",
        )
        self.table.replace_keys(
            affected_games_df, build_price_versions(snapshots_df).drop("previous")
        )

    def rows(self) -> DataFrame:
        return self.table.rows().selectExpr(
            "console AS source_folder",
            "gameid",
            "price",
            f"'{STAR_CURRENCY}' AS currency",
            "start_date",
            "end_date",
        )


def with_change_status(versions_df: DataFrame, previous_df: DataFrame) -> DataFrame:
    """Mark each version as 'kept', 'end_changed' or 'new' relative to the table state in ``previous_df``."""
    join_keys = ["source_folder", "gameid", "price", "start_date"]
    # Versions sharing a join key have at most two end dates: all but one were superseded on their start date.
    end_date = expr("coalesce(end_date, DATE '9999-12-31')")
    end_dates_df = previous_df.groupBy(*join_keys).agg(
        array(F.min(end_date), F.max(end_date)).alias("earlier_ends")
    )
    status = (
        when(isnull("earlier_ends"), "new")
        .when(array_contains("earlier_ends", end_date), "kept")
        .otherwise("end_changed")
    )
    return lookup(versions_df, end_dates_df, join_keys, "left").select(
        *versions_df.columns, status.alias("status")
    )


def price_versions_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the version table batch by batch and return each version with its change status in the last batch."""
    table = PriceVersionTable(Warehouse.scratch(spark))
    *earlier_batches, last_batch = split_delivery_batches(
        Records(spark, source_dir).prices()
    )
    for batch_number, prices in enumerate(earlier_batches, start=1):
        ingest_batch(table, BACKFILL_WRITER, batch_number, prices)
    previous_df = checkpoint(table.rows())
    ingest_batch(table, BACKFILL_WRITER, len(earlier_batches) + 1, last_batch)
    return with_change_status(table.rows(), previous_df)
