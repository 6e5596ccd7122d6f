"""Roll back a faulty delivery after later ones have been merged, restoring the rows it overwrote."""

from collections.abc import Callable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from trophylake.incremental import upserts
from trophylake.incremental.batches import backfill
from trophylake.incremental.ownership import OwnershipTable
from trophylake.incremental.price_versions import PriceVersionTable
from trophylake.operators.differences import row_counts, unpaired_totals
from trophylake.operators.rows import union_by_name
from trophylake.plans.bronze import load_landed
from trophylake.runtime import run_concurrently
from trophylake.sources.exports import (
    EXPORTS,
    GAMES,
    HISTORY,
    LIBRARIES,
    PLAYERS,
    PRICES,
    Export,
)
from trophylake.sources.records import DELIVERY_DAY, Records
from trophylake.sources.warehouse import Warehouse

# The delivery that :func:`delivery_retraction` rolls back.
FAULTY_DELIVERY = date(2024, 7, 1)


class _RepairSpec(NamedTuple):
    """A merged table, its source export, the id column to report changes by, and internal columns excluded from diffs."""

    open: Callable[
        [Warehouse], upserts.UpsertTable | OwnershipTable | PriceVersionTable
    ]
    export: Export
    entity: str
    unseen: Sequence[str] = ()


_REPAIR_SPECS = {
    "players_upsert": _RepairSpec(upserts.player_table, PLAYERS, "playerid"),
    "games_upsert": _RepairSpec(upserts.game_table, GAMES, "gameid", ["entry"]),
    "first_unlocks_merge": _RepairSpec(upserts.unlock_table, HISTORY, "playerid"),
    "library_ownership_sync": _RepairSpec(OwnershipTable, LIBRARIES, "playerid"),
    "price_versions_merge": _RepairSpec(
        PriceVersionTable, PRICES, "gameid", ["delivered_on"]
    ),
}


def retract_delivery(warehouse: Warehouse, delivery_date: date) -> DataFrame | None:
    """Delete the bronze rows delivered on ``delivery_date`` and repair each of the five merged tables that exists.

    Only the players and games in that delivery are recomputed, from their remaining bronze rows, so bronze must
    contain everything that was merged. Bronze is updated last, so an interrupted retraction can be rerun and
    rerunning a completed one is a no-op. The silver layer and star schema pick up the change on their next run.

    Returns, per merged table, each player or game whose rows changed, or None if no merged table exists.
    """
    records = Records(warehouse.spark, warehouse.root)
    tables = {name: spec.open(warehouse) for name, spec in _REPAIR_SPECS.items()}
    existing_tables = [name for name, table in tables.items() if table.table.exists()]
    for name in existing_tables:
        warehouse.attach(_REPAIR_SPECS[name].export.bronze)

    def repair_table(name: str) -> DataFrame:
        spec, table = _REPAIR_SPECS[name], tables[name]
        bronze_df = records.read(spec.export)
        entry_before = warehouse.entry(table.table.name)
        if not bronze_df.where(col("delivered_on") == delivery_date).isEmpty():
            table.retract(delivery_date, bronze_df)
        entry_after = warehouse.entry(table.table.name)
        snapshots = (
            warehouse.read_version(entry).drop(*spec.unseen)
            for entry in (entry_before, entry_after)
        )
        return (
            row_counts(*snapshots)
            .groupBy(
                lit(name).alias("table_name"),
                "console",
                col(spec.entity).alias("entity_id"),
            )
            .agg(*unpaired_totals(), F.sum("n_new").alias("n_after"))
            .where("n_removed + n_added > 0")
        )

    def delete_from_bronze(export: Export) -> None:
        if warehouse.exists(export.bronze):
            warehouse.remove_rows(
                export.bronze,
                lambda df: df.withColumn(
                    "is_removed", col(DELIVERY_DAY) == delivery_date
                ),
            )

    changes = run_concurrently(warehouse.spark, repair_table, existing_tables)
    run_concurrently(warehouse.spark, delete_from_bronze, EXPORTS)
    return union_by_name(changes) if changes else None


def delivery_retraction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge all deliveries into the five tables, roll back the faulty one, and report the changed players and games."""
    warehouse = Warehouse.scratch(spark)
    records = Records(spark, source_dir)

    def build_table(spec: _RepairSpec) -> None:
        load_landed(warehouse, records, spec.export)
        backfill(spec.open(warehouse), records.read(spec.export), cuts=[])

    run_concurrently(spark, build_table, _REPAIR_SPECS.values())
    return retract_delivery(warehouse, FAULTY_DELIVERY)
