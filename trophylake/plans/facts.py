"""Build the unlock fact table and its variants by joining history rows to the four dimensions' surrogate keys."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, isnotnull, lit

from trophylake.entities import ACHIEVEMENT_KEY_COLS, GAME_KEY_COLS, PLAYER_KEY_COLS
from trophylake.functions.parsing import (
    is_achievement_id,
    read_game_prefix,
    read_integer,
)
from trophylake.operators.joins import (
    SALT_SAMPLE_FRACTION,
    WHOLE_ROW_SQL,
    Salt,
    is_effective_on,
    lookup,
    lookup_as_of,
)
from trophylake.operators.numbering import with_surrogate_key
from trophylake.operators.rows import select_once, select_parsed
from trophylake.runtime import checkpoint

FACT_COLUMNS = (
    "fact_key",
    "date_acquired",
    "console",
    "game_key",
    "player_key",
    "price_key",
    "achievement_key",
)


class Dimensions(NamedTuple):
    """The four dimensions referenced by the fact table."""

    players: DataFrame
    games: DataFrame
    achievements: DataFrame
    prices: DataFrame

    def keys(self) -> "Dimensions":
        """Select only the surrogate keys and join columns, with ids cast to the history table's types."""
        return Dimensions(
            select_parsed(
                self.players, "console", "player_key", playerid=read_integer("playerid")
            ),
            select_parsed(
                self.games, "console", "game_key", gameid=read_integer("gameid")
            ),
            self.achievements.select(*ACHIEVEMENT_KEY_COLS, "achievement_key"),
            self.prices.select(*GAME_KEY_COLS, "price_key", "start_date", "end_date"),
        )


def select_history_columns(history: DataFrame) -> DataFrame:
    """Select the silver history columns the fact table needs, in the sort order used to assign ``fact_key``."""
    return history.selectExpr(
        "date_acquired", "source_folder AS console", "playerid", "achievementid"
    )


def numbered_history(history: DataFrame) -> DataFrame:
    """Assign a ``fact_key`` to every silver history row. Rows dropped from a fact table leave gaps in the keys."""
    df = select_history_columns(history)
    return with_surrogate_key(df, "fact_key", df.columns)


def _with_game_id(df: DataFrame) -> DataFrame:
    return select_once(df, "*", gameid=read_game_prefix("achievementid"))


def _build_salt(keyed_history: DataFrame) -> Salt:
    """Build a salt for the skewed player, game and achievement keys in a sample of the history."""
    sample_df = _with_game_id(keyed_history.sample(SALT_SAMPLE_FRACTION, seed=1))
    return Salt.from_sample(
        sample_df, "fact_key", PLAYER_KEY_COLS, GAME_KEY_COLS, ACHIEVEMENT_KEY_COLS
    )


def _join_dimension_keys(
    keyed_history: DataFrame, dim_keys: Dimensions, salt: Salt
) -> DataFrame:
    # An achievement id contains its game id, so join games to the achievements rather than to the history.
    achievements = lookup(
        _with_game_id(dim_keys.achievements), dim_keys.games, GAME_KEY_COLS
    )
    # Join players first: their key replaces their id, whereas achievements add columns to every later shuffle.
    df = lookup(keyed_history, dim_keys.players, PLAYER_KEY_COLS, salt=salt)
    return lookup(df, achievements, ACHIEVEMENT_KEY_COLS, salt=salt)


def build_unlock_fact(keyed_history: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return the history rows that match a player, game, achievement and a price effective on the unlock date.

    An id that is duplicated in a dimension produces one row per surrogate key.
    """
    dim_keys = dimensions.keys()
    salt = _build_salt(keyed_history)
    priced_df = lookup_as_of(
        _join_dimension_keys(keyed_history, dim_keys, salt),
        dim_keys.prices,
        GAME_KEY_COLS,
        "date_acquired",
        "inner",
        salt,
    )
    return priced_df.select(*FACT_COLUMNS)


def build_unlock_fact_with_all_prices(
    keyed_history: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Like :func:`build_unlock_fact`, but with all the game's price versions; ``in_force`` flags the effective one."""
    dim_keys = dimensions.keys()
    salt = _build_salt(keyed_history)
    priced_df = lookup(
        _join_dimension_keys(keyed_history, dim_keys, salt),
        dim_keys.prices,
        GAME_KEY_COLS,
        salt=salt,
    )
    return priced_df.select(
        *FACT_COLUMNS,
        coalesce(is_effective_on("date_acquired"), lit(False)).alias("in_force")
    )


def build_complete_unlock_fact(
    keyed_history: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Return exactly one row per history row, with a null key for no match and the lowest key for multiple matches."""
    dim_keys = dimensions.keys()
    salt = _build_salt(keyed_history)
    df = _with_game_id(keyed_history)
    for dim_df, join_keys, surrogate_key in (
        (dim_keys.achievements, ACHIEVEMENT_KEY_COLS, "achievement_key"),
        (dim_keys.players, PLAYER_KEY_COLS, "player_key"),
        (dim_keys.games, GAME_KEY_COLS, "game_key"),
    ):
        df = lookup(
            df,
            dim_df.groupBy(*join_keys).agg(F.min(surrogate_key).alias(surrogate_key)),
            join_keys,
            "left",
            salt=salt,
        )
    return lookup_as_of(
        df, dim_keys.prices, GAME_KEY_COLS, "date_acquired", salt=salt
    ).select(*FACT_COLUMNS)


def count_dropped_fact_rows(
    history: DataFrame,
    players: DataFrame,
    libraries: DataFrame,
    games: DataFrame,
    achievements: DataFrame,
    prices: DataFrame,
) -> DataFrame:
    """Count the silver history rows :func:`build_unlock_fact` drops, by reason, and the fact rows the rest produce.

    Matches are counted per id and multiplied, which avoids building surrogate keys or the fact table. Each id column
    is dropped after its join, so a player's rows aggregate into a few groups before the final join.
    """
    library_counts = (
        libraries.where("playerid IS NOT NULL").groupBy("unique_playerid").count()
    )
    player_counts = (
        lookup(players, library_counts, ["unique_playerid"], "left")
        .groupBy(
            expr("source_folder AS console"), read_integer("playerid").alias("playerid")
        )
        .agg(expr("sum(coalesce(count, 1)) AS n_players"))
    )
    game_counts = games.groupBy(
        expr("platform AS console"), read_integer("gameid").alias("gameid")
    ).agg(count("*").alias("n_games"))
    achievement_counts = achievements.groupBy(
        expr("source_folder AS console"), "achievementid"
    ).agg(count("*").alias("n_achievements"))
    # Price versions have no date gaps, so a game always has an effective price from its first version onward.
    first_price_dates = prices.groupBy(expr("source_folder AS console"), "gameid").agg(
        F.min("start_date").alias("priced_from")
    )

    unlocks = select_history_columns(history)
    salt = Salt.from_sample(
        _with_game_id(unlocks.sample(SALT_SAMPLE_FRACTION, seed=0)),
        WHOLE_ROW_SQL,
        ACHIEVEMENT_KEY_COLS,
        PLAYER_KEY_COLS,
        GAME_KEY_COLS,
    )
    df = (
        _with_game_id(
            lookup(unlocks, achievement_counts, ACHIEVEMENT_KEY_COLS, "left", salt=salt)
        )
        .withColumn("well_formed", is_achievement_id("achievementid"))
        .drop("achievementid")
    )
    df = (
        lookup(
            df,
            game_counts.join(first_price_dates, list(GAME_KEY_COLS), "left"),
            GAME_KEY_COLS,
            "left",
            salt=salt,
        )
        .withColumns(
            {
                "is_priced": isnotnull("priced_from"),
                "is_dated": isnotnull("date_acquired"),
            }
        )
        .withColumn("is_early", expr("date_acquired < priced_from"))
        .groupBy(
            *PLAYER_KEY_COLS,
            "well_formed",
            "n_achievements",
            "n_games",
            "is_priced",
            "is_dated",
            "is_early"
        )
        .count()
    )
    df = lookup(df, player_counts, PLAYER_KEY_COLS, "left")
    outcome = expr("""CASE WHEN NOT well_formed THEN 'bad_achievement_id'
                WHEN playerid IS NULL THEN 'bad_player_id'
                WHEN NOT is_dated THEN 'bad_date'
                WHEN n_players IS NULL THEN 'no_player'
                WHEN n_games IS NULL THEN 'no_game'
                WHEN n_achievements IS NULL THEN 'no_achievement'
                WHEN NOT is_priced THEN 'no_price'
                WHEN is_early THEN 'before_first_price'
                ELSE 'kept' END""")
    return (
        df.withColumn("outcome", outcome)
        .groupBy("console", "outcome")
        .agg(
            F.sum("count").alias("n_history_rows"),
            expr(
                "sum(if(outcome = 'kept', count * n_players * n_games * n_achievements, 0)) AS n_fact_rows"
            ),
        )
    )
