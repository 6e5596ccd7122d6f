"""Achievement definitions and player unlock records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from trophylake.entities import (
    ACHIEVEMENT_KEY_COLS,
    GAME_KEY_COLS,
    PLAYER_GAME_KEY_COLS,
    UNLOCK_KEY_COLS,
)
from trophylake.functions.parsing import (
    read_achievement_id,
    read_date,
    read_game_prefix,
    read_integer,
    read_time,
    to_epoch_seconds,
)
from trophylake.operators.joins import lookup
from trophylake.operators.rows import select_parsed


def achievement_definitions(achievements: DataFrame) -> DataFrame:
    """Return the definitions that pass cleaning, including duplicates. ``gameid`` comes from the id's prefix."""
    return select_parsed(
        achievements.where("gameid IS NOT NULL"),
        expr("source_folder AS console"),
        "achievementid",
        "title",
        "description",
        "delivered_on",
        gameid=read_game_prefix("achievementid"),
    )


def get_listed_achievements(achievements: DataFrame) -> DataFrame:
    """Return one row per achievement defined for a game."""
    return (
        achievement_definitions(achievements)
        .select(*ACHIEVEMENT_KEY_COLS, "gameid")
        .distinct()
    )


def with_achievement_count(achievements: DataFrame) -> DataFrame:
    """Add ``n_listed``, the number of achievements defined for the game."""
    return lookup(
        achievements,
        achievements.groupBy(*GAME_KEY_COLS).agg(count("*").alias("n_listed")),
        GAME_KEY_COLS,
    )


def unlock_reports(history: DataFrame) -> DataFrame:
    """Return the history rows with a valid player id, achievement id and date, including duplicates."""
    unlock_records = select_parsed(
        history,
        expr("source_folder AS console"),
        "achievementid",
        expr("delivered_on AS arrived_on"),
        playerid=read_integer("playerid"),
        gameid=read_game_prefix("achievementid"),
        unlocked_on=read_date("date_acquired"),
    )
    return unlock_records.select(
        *UNLOCK_KEY_COLS, "gameid", "unlocked_on", "arrived_on"
    )


def earliest_reports(unlock_records: DataFrame) -> DataFrame:
    """Deduplicate unlock records to the earliest unlock and arrival dates. The result can be re-aggregated."""
    return unlock_records.groupBy(*UNLOCK_KEY_COLS, "gameid").agg(
        F.min("unlocked_on").alias("unlocked_on"),
        F.min("arrived_on").alias("arrived_on"),
    )


def first_unlocks(history: DataFrame) -> DataFrame:
    """Return the first unlock per player and achievement, however often it was reported or earned again."""
    return earliest_reports(unlock_reports(history))


def game_starts(unlock_records: DataFrame) -> DataFrame:
    """Return the date of each player's first unlock in each game. The input need not be deduplicated."""
    return unlock_records.groupBy(*PLAYER_GAME_KEY_COLS).agg(
        F.min("unlocked_on").alias("started_on")
    )


def get_timestamped_reports(history: DataFrame) -> DataFrame:
    """Return the history rows with a valid player id, achievement id and timestamp, including duplicates."""
    return select_parsed(
        history,
        expr("source_folder AS console"),
        playerid=read_integer("playerid"),
        achievementid=read_achievement_id("achievementid"),
        unlocked_at=read_time("date_acquired"),
    )


def get_unlock_events(history: DataFrame) -> DataFrame:
    """Return distinct unlock events with their time in epoch seconds (``second``). Date-only rows are dropped."""
    return (
        get_timestamped_reports(history)
        .select(*UNLOCK_KEY_COLS, to_epoch_seconds("unlocked_at").alias("second"))
        .distinct()
    )
