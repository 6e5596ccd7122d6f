"""Persistent suppression list of erased players, checked on every load to prevent re-ingesting their data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from trophylake.functions.parsing import read_integer
from trophylake.operators.joins import salted_lookup
from trophylake.operators.rows import union_by_name
from trophylake.operators.screening import split_by_bloom_filter
from trophylake.sources.warehouse import Warehouse

ERASED_PLAYERS_TABLE = "privacy.erased_players"

# Maps each player ID column to its candidate console columns, in order of precedence.
_PLAYER_COLUMNS = {
    "playerid": ("source_folder", "console"),
    "playerid_a": ("console_a", "console"),
    "playerid_b": ("console_b", "console"),
}


def find_player_columns(rows: DataFrame) -> list[tuple[str, str]]:
    """Return the (console, player ID) column pairs present in ``rows``."""
    existing_cols = {column.lower() for column in rows.columns}
    return [
        (
            next(
                console_col
                for console_col in console_cols
                if console_col in existing_cols
            ),
            player_col,
        )
        for player_col, console_cols in _PLAYER_COLUMNS.items()
        if player_col in existing_cols and existing_cols.intersection(console_cols)
    ]


def mark_players(rows: DataFrame, players: DataFrame) -> DataFrame:
    """Flag rows that reference ``players`` (which must be distinct) as ``is_removed``, comparing IDs as integers."""
    join_keys = ["_console", "_playerid"]
    lookup_df = players.select("console", "playerid", lit(True)).toDF(
        *join_keys, "_is_listed"
    )
    flagged_df = rows.withColumn("is_removed", lit(False))
    for console_col, player_col in find_player_columns(rows):
        keyed_df = flagged_df.withColumns(
            dict(
                zip(
                    join_keys,
                    (col(console_col), read_integer(col(player_col).cast("string"))),
                )
            )
        )
        candidates_df, unmatched_df = split_by_bloom_filter(
            keyed_df, lookup_df, join_keys
        )
        joined_df = union_by_name(
            [
                salted_lookup(candidates_df, lookup_df, join_keys, how="left"),
                unmatched_df,
            ]
        )
        flagged_df = joined_df.withColumn(
            "is_removed", expr("is_removed OR _is_listed IS TRUE")
        ).drop(*lookup_df.columns)
    return flagged_df


def exclude_erased_players(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Filter out records that reference an erased player."""
    if not (find_player_columns(df) and warehouse.exists(ERASED_PLAYERS_TABLE)):
        return df
    return (
        mark_players(df, warehouse.table(ERASED_PLAYERS_TABLE))
        .where("NOT is_removed")
        .drop("is_removed")
    )
