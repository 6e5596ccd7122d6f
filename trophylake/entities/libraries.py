"""Game ownership, derived from player library snapshots.

A snapshot is all games listed in one player's rows of one delivery. Snapshots can span multiple
rows and are compared game by game, so a library is never collected into a single value.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lag, lead

from trophylake.entities import GAME_KEY_COLS, PLAYER_KEY_COLS
from trophylake.entities.prices import price_versions
from trophylake.functions.lists import integer_members
from trophylake.functions.parsing import read_integer
from trophylake.operators.joins import lookup_as_of, salted_lookup
from trophylake.operators.rows import select_parsed
from trophylake.sources.records import Records


def get_snapshot_rows(libraries: DataFrame) -> DataFrame:
    """Return snapshot rows with the delivery date as ``as_of``. Private (null) libraries are excluded."""
    return select_parsed(
        libraries.where("library IS NOT NULL"),
        expr("source_folder AS console"),
        expr("delivered_on AS as_of"),
        "library",
        playerid=read_integer("playerid"),
    )


def latest_snapshot_days(rows: DataFrame) -> DataFrame:
    """Return the date of each player's latest snapshot."""
    return rows.groupBy(*PLAYER_KEY_COLS).agg(F.max("as_of").alias("as_of"))


def explode_snapshot_games(rows: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Explode the given ``snapshots`` into one row per listed game, keeping duplicates and their extra columns."""
    matched_rows = salted_lookup(rows, snapshots, [*PLAYER_KEY_COLS, "as_of"])
    extra_cols = [
        column for column in snapshots.columns if column not in PLAYER_KEY_COLS
    ]
    return matched_rows.select(
        *PLAYER_KEY_COLS,
        explode(integer_members("library")).alias("gameid"),
        *extra_cols
    )


def ownership(libraries: DataFrame) -> DataFrame:
    """Return one row per player and game in their latest snapshot."""
    snapshot_rows = get_snapshot_rows(libraries)
    return (
        explode_snapshot_games(snapshot_rows, latest_snapshot_days(snapshot_rows))
        .drop("as_of")
        .distinct()
    )


def get_ever_owned_games(libraries: DataFrame) -> DataFrame:
    """Return one row per player and game in any of their snapshots."""
    game_id_col = explode(integer_members("library")).alias("gameid")
    return get_snapshot_rows(libraries).select(*PLAYER_KEY_COLS, game_id_col).distinct()


def get_ownership_changes(libraries: DataFrame) -> DataFrame:
    """Return the games 'added' or 'removed' between each snapshot and the player's previous one."""
    snapshot_rows = get_snapshot_rows(libraries)
    player_window = Window.partitionBy(*PLAYER_KEY_COLS).orderBy("as_of")
    comparable_snapshots = (
        snapshot_rows.select(*PLAYER_KEY_COLS, "as_of")
        .distinct()
        .withColumns(
            {
                "before": lag("as_of").over(player_window),
                "after": lead("as_of").over(player_window),
            }
        )
        .where("before IS NOT NULL OR after IS NOT NULL")
    )
    snapshot_games = explode_snapshot_games(
        snapshot_rows, comparable_snapshots
    ).distinct()
    # Each game counts +1 in the diff with the previous snapshot and -1 in the diff with the next.
    deltas = snapshot_games.selectExpr(
        *PLAYER_KEY_COLS,
        "gameid",
        "stack(2, as_of, before, 1, after, as_of, -1) AS (seen_on, previous_on, vote)"
    )
    return (
        deltas.where("seen_on IS NOT NULL AND previous_on IS NOT NULL")
        .groupBy(*PLAYER_KEY_COLS, "seen_on", "gameid", "previous_on")
        .agg(F.sum("vote").alias("balance"))
        .where("balance != 0")
        .selectExpr(
            *PLAYER_KEY_COLS,
            "seen_on",
            "gameid",
            "if(balance > 0, 'added', 'removed') AS change",
            "previous_on"
        )
    )


def library_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return purchases and removals between library snapshots, with the price as of the date observed."""
    reader = Records(spark, source_dir)
    return lookup_as_of(
        get_ownership_changes(reader.libraries()),
        price_versions(reader.prices()),
        GAME_KEY_COLS,
        "seen_on",
    )
