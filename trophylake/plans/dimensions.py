"""Build the star schema's dimensions from silver tables.

Surrogate keys are row numbers in an explicit sort order, so the same silver tables always produce the
same keys. Duplicate rows are kept, and each gets its own key.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, lit

from trophylake.functions.text import qualified_id
from trophylake.operators.joins import lookup
from trophylake.operators.numbering import with_surrogate_key
from trophylake.sources.exports import GAME_LIST_COLUMNS

GAME_COLUMNS = ("game_key", "gameid", "title", "console", "platform", "release_date")


def game_dimension(games: DataFrame) -> DataFrame:
    """Build the game dimension, keeping the four array columns used by the bridge tables and the flat view."""
    df = games.selectExpr(
        "unique_gameid",
        "gameid",
        "title",
        "platform AS console",
        "subplatform AS platform",
        "release_date",
        *GAME_LIST_COLUMNS,
    )
    array_sort_cols = [array_join(name, ",") for name in GAME_LIST_COLUMNS]
    keyed_df = with_surrogate_key(
        df,
        "game_key",
        ["unique_gameid", "title", "platform", "release_date", *array_sort_cols],
    )
    return keyed_df.select(*GAME_COLUMNS, *GAME_LIST_COLUMNS)


def player_dimension(players: DataFrame, libraries: DataFrame) -> DataFrame:
    """Build the player dimension, with one row per player and library and that library's game count.

    Either table may be heavily skewed on one id. Spark splits a skewed key on both sides of an inner join
    but only on the left side of a left join, so players without a library come from a separate anti join.
    """
    join_keys = ["unique_playerid"]
    profiles = players.selectExpr(
        *join_keys, "playerid", "nickname", "country", "source_folder AS console"
    )
    library_sizes = libraries.where("playerid IS NOT NULL").selectExpr(
        *join_keys, "no_purchased_games AS total_owned_games"
    )
    unmatched_df = lookup(
        profiles, library_sizes.select(join_keys).distinct(), join_keys, "anti"
    )
    df = lookup(profiles, library_sizes, join_keys).unionByName(
        unmatched_df.withColumn("total_owned_games", lit(0))
    )
    sort_cols = ["unique_playerid", "nickname", "country", "total_owned_games"]
    return with_surrogate_key(df, "player_key", sort_cols).drop("unique_playerid")


def price_dimension(price_versions: DataFrame) -> DataFrame:
    """Build the price dimension. Each game's price versions get consecutive keys in chronological order."""
    df = price_versions.selectExpr(
        "gameid",
        "source_folder AS console",
        "price",
        "currency",
        "start_date",
        "end_date",
        "delivered_on",
    ).withColumn("unique_gameid", qualified_id("gameid", "console"))
    sort_cols = ["unique_gameid", "start_date", "delivered_on", "price"]
    return with_surrogate_key(df, "price_key", sort_cols).drop(
        "unique_gameid", "delivered_on"
    )


def achievement_dimension(achievements: DataFrame) -> DataFrame:
    """Build the achievement dimension, keeping the full achievement id."""
    df = achievements.selectExpr(
        "unique_achievementid",
        "achievementid",
        "source_folder AS console",
        "title",
        "description",
    )
    sort_cols = ["unique_achievementid", "title", "description"]
    return with_surrogate_key(df, "achievement_key", sort_cols).drop(
        "unique_achievementid"
    )
