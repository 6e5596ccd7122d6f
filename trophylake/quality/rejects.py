"""Quarantine the rows that the silver layer drops, recording a rejection reason for each."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, isnull, when

from trophylake.entities.prices import dollar_snapshots
from trophylake.functions.parsing import (
    read_achievement_id,
    read_date,
    read_integer,
    read_price,
)
from trophylake.operators.rows import select_parsed, union_by_name
from trophylake.plans.silver import clean_achievements, clean_games
from trophylake.sources.exports import ACHIEVEMENTS, GAMES, PRICES, Export
from trophylake.sources.records import Records
from trophylake.sources.warehouse import Warehouse

QUARANTINE_TABLE = "quarantine.silver_rejects"


class ReconciliationError(RuntimeError):
    """Raised when accepted and rejected row counts do not add up to the source row count."""


class _NotNullCheck(NamedTuple):
    reason: str
    field: str
    value: Column | str


def _build_not_null_checks() -> dict[Export, list[_NotNullCheck]]:
    """Return the not-null checks for each export, in evaluation order."""
    return {
        GAMES: [_NotNullCheck("null_title", "title", "title")],
        ACHIEVEMENTS: [
            _NotNullCheck(
                "bad_achievement_id",
                "achievementid",
                read_achievement_id("achievementid"),
            ),
            _NotNullCheck("null_game_id", "gameid", "gameid"),
        ],
        PRICES: [
            _NotNullCheck("null_price", "usd", "usd"),
            _NotNullCheck("bad_price", "usd", read_price("usd")),
            _NotNullCheck("bad_game_id", "gameid", read_integer("gameid")),
            _NotNullCheck("bad_date", "date_acquired", read_date("date_acquired")),
        ],
    }


# The silver transformations that determine which rows are accepted.
_CLEANING_RULES = {
    GAMES: clean_games,
    ACHIEVEMENTS: clean_achievements,
    PRICES: dollar_snapshots,
}


def _find_rejected_rows(
    records: DataFrame, export: Export, checks: list[_NotNullCheck]
) -> DataFrame:
    violations = [
        when(
            isnull(check.value),
            expr(f"struct('{check.reason}' AS reason, {check.field} AS bad_value)"),
        )
        for check in checks
    ]
    map_entries = ", ".join(f"'{column}', {column}" for column in export.columns)
    return select_parsed(records, "*", fault=coalesce(*violations)).selectExpr(
        f"'{export.landed_name}' AS table_name",
        "source_folder AS console",
        "delivered_on",
        f"{export.id_column} AS natural_id",
        "fault.*",
        f"map({map_entries}) AS record",
    )


def reconcile_row_counts(reader: Records, rejects: DataFrame) -> None:
    """Raise unless the accepted rows and ``rejects`` add up to each landed table's row count."""
    count_deltas = [rejects.selectExpr("table_name", "-1 AS n")]
    for export, rule in _CLEANING_RULES.items():
        records = reader.bronze(export)
        name_expr = f"'{export.landed_name}' AS table_name"
        count_deltas += [
            records.selectExpr(name_expr, "1 AS n"),
            rule(records).selectExpr(name_expr, "-1 AS n"),
        ]
    count_diffs = (
        union_by_name(count_deltas)
        .groupBy("table_name")
        .agg(F.sum("n").alias("n"))
        .where("n != 0")
    )
    if mismatches := dict(count_diffs.collect()):
        raise ReconciliationError(f"Rows neither accepted nor rejected: {mismatches}")


def quarantine_rejects(warehouse: Warehouse, reader: Records) -> DataFrame:
    """Stage the full rejected records, reconcile row counts, then overwrite the quarantine table."""
    rejects = union_by_name(
        _find_rejected_rows(reader.read(export), export, checks)
        for export, checks in _build_not_null_checks().items()
    )
    staged = warehouse.stage(QUARANTINE_TABLE, rejects)
    reconcile_row_counts(reader, warehouse.read_staged(staged))
    warehouse.publish(staged)
    return warehouse.table(QUARANTINE_TABLE)


def silver_rejected_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each rejected game, achievement and price row with its first failed check and the invalid value."""
    return quarantine_rejects(
        Warehouse.scratch(spark), Records(spark, source_dir)
    ).drop("record")
