"""Permanently delete players from every warehouse table and audit the result.

Players are added to the suppression list first, so loads cannot reinsert them and an interrupted erasure can be rerun.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit

from trophylake.entities import PLAYER_KEY_COLS
from trophylake.functions.parsing import read_integer
from trophylake.incremental.growing_fact import GrowingFactTable
from trophylake.incremental.stable_keys import player_key_table
from trophylake.operators.joins import lookup, salted_lookup
from trophylake.operators.rows import select_parsed, union_by_name
from trophylake.plans import gold
from trophylake.plans.bronze import load_landed
from trophylake.plans.silver import refine
from trophylake.runtime import checkpoint, run_concurrently
from trophylake.sources.erased_players import (
    ERASED_PLAYERS_TABLE,
    mark_players,
    find_player_columns,
)
from trophylake.sources.exports import EXPORTS, HISTORY, LIBRARIES, PLAYERS
from trophylake.sources.records import Records
from trophylake.sources.warehouse import Warehouse

_AUDITED_TABLES = [
    name
    for export in (PLAYERS, LIBRARIES, HISTORY)
    for name in (export.bronze, export.silver)
]
_DIMENSION = "gold.dim_players"
_FACT = f"gold.{gold.FACT}"


class IncompleteErasureError(RuntimeError):
    """Raised when rows remain for an erased player."""


class ErasureResult(NamedTuple):
    """The audit per player and object (``proof``), and earlier runs' ``old_folders`` that may still hold erased rows."""

    proof: DataFrame
    old_folders: list[str]


def _count_rows_per_player(warehouse: Warehouse) -> DataFrame:
    """Return ``(object, console, playerid, count)`` for the stored bronze, silver and gold tables and views."""

    def count_by_player(
        name: str, df: DataFrame, console_col: str, weight_expr: str = "1"
    ) -> DataFrame:
        player_cols = [
            col(console_col).alias("console"),
            read_integer(col("playerid").cast("string")).alias("playerid"),
        ]
        return df.groupBy(lit(name).alias("object"), *player_cols).agg(
            expr(f"sum({weight_expr}) AS count")
        )

    existing_tables = [name for name in _AUDITED_TABLES if warehouse.exists(name)]
    counts = [
        count_by_player(name, warehouse.table(name), "source_folder")
        for name in existing_tables
    ]
    if gold.get_current_release(warehouse):
        gold.create_views(warehouse)
        players, facts = map(warehouse.spark.table, (_DIMENSION, _FACT))
        fact_counts = lookup(
            facts.groupBy("player_key").count(), players, ["player_key"], "left"
        )
        counts += [
            count_by_player(_DIMENSION, players, "console"),
            count_by_player(_FACT, fact_counts, "console", "count"),
        ]
    empty_counts = count_by_player(
        "", warehouse.table(ERASED_PLAYERS_TABLE).limit(0), "console"
    )
    return checkpoint(union_by_name([empty_counts, *counts]))


def _remove_rows(warehouse: Warehouse, players: DataFrame) -> None:
    if warehouse.exists(GrowingFactTable.FACT):
        # This fact table references players only by surrogate key, so delete from it before the key mapping table.
        keys = lookup(player_key_table(warehouse).rows(), players, PLAYER_KEY_COLS)
        keys = keys.selectExpr("player_key", "true AS is_removed")
        warehouse.remove_rows(
            GrowingFactTable.FACT,
            lambda df: salted_lookup(df, keys, ["player_key"], how="left"),
        )

    tables = set(warehouse.table_names()) - {ERASED_PLAYERS_TABLE, *gold.STORED_TABLES}
    player_tables = sorted(
        name for name in tables if find_player_columns(warehouse.table(name))
    )
    run_concurrently(
        warehouse.spark,
        partial(warehouse.remove_rows, mark=partial(mark_players, players=players)),
        player_tables,
    )

    if gold.get_current_release(warehouse):
        if (
            not mark_players(warehouse.spark.table(_DIMENSION), players)
            .where("is_removed")
            .isEmpty()
        ):
            gold.publish_star(warehouse)
        gold.retire_other_releases(warehouse)


def _build_erasure_audit(
    players: DataFrame, counts_before: DataFrame, counts_after: DataFrame
) -> DataFrame:
    audit = players.withColumn(
        "object", explode(lit([*_AUDITED_TABLES, _DIMENSION, _FACT]))
    )
    for name, counts in (("n_erased", counts_before), ("n_left", counts_after)):
        audit = lookup(
            audit,
            counts.withColumnRenamed("count", name),
            ["object", *PLAYER_KEY_COLS],
            "left",
        )
    totals = counts_after.groupBy("object").agg(F.sum("count").alias("n_kept"))
    name_exprs = [
        "split_part(object, '.', 1) AS layer",
        "split_part(object, '.', 2) AS object_name",
    ]
    audit = lookup(audit, totals, ["object"], "left")
    return audit.selectExpr(
        *PLAYER_KEY_COLS, *name_exprs, "n_erased", "n_left", "n_kept"
    ).fillna(0)


def erase_players(warehouse: Warehouse, requests: DataFrame) -> ErasureResult:
    """Erase each player in ``requests(source_folder, playerid)`` whose id can be parsed. Raise if any row remains.

    Rows are deleted from every table with a player id column, rewriting only the affected partitions, and the star
    schema is rebuilt. Superseded files are deleted only if this run wrote them. The library does not delete files
    from earlier runs, so the erasure is complete only when the caller has removed the returned ``old_folders``.
    """
    players = select_parsed(
        requests, expr("source_folder AS console"), playerid=read_integer("playerid")
    )
    players = checkpoint(players.distinct())
    previously_erased = (
        [warehouse.table(ERASED_PLAYERS_TABLE)]
        if warehouse.exists(ERASED_PLAYERS_TABLE)
        else []
    )
    warehouse.replace(
        ERASED_PLAYERS_TABLE, union_by_name([players, *previously_erased]).distinct()
    )

    counts_before = _count_rows_per_player(warehouse)
    _remove_rows(warehouse, warehouse.table(ERASED_PLAYERS_TABLE))
    retired_folders = [
        folder
        for name in warehouse.table_names()
        for folder in warehouse.retired_folders(name)
    ]
    old_folders = [
        folder
        for folder in retired_folders
        if not warehouse.files.delete_if_own(folder)
    ]

    audit = checkpoint(
        _build_erasure_audit(players, counts_before, _count_rows_per_player(warehouse))
    )
    if remaining := audit.where("n_left > 0").take(3):
        raise IncompleteErasureError(
            f"Erased players still have rows, such as {remaining}"
        )
    return ErasureResult(audit, old_folders)


def player_erasure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build all three layers, apply the erasure requests, and return those players' row counts before and after."""
    warehouse = Warehouse.scratch(spark)
    records = Records(spark, source_dir)
    run_concurrently(spark, partial(load_landed, warehouse, records), EXPORTS)
    run_concurrently(spark, partial(refine, warehouse), EXPORTS)
    gold.publish_star(warehouse)
    return erase_players(warehouse, records.erasure_requests()).proof
