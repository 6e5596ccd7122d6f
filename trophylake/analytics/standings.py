"""Player leaderboard and library value reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnull,
    lit,
    rank,
    when,
)

from trophylake.entities import GAME_KEY_COLS, PLAYER_KEY_COLS, PLAYER_GAME_KEY_COLS
from trophylake.entities.reader import Entities
from trophylake.entities.unlocks import achievement_definitions
from trophylake.operators.joins import lookup

LEADERBOARD_TOP_N = 10


def build_leaderboards(
    players: DataFrame, unlocks: DataFrame, top_n: int = LEADERBOARD_TOP_N
) -> DataFrame:
    """Return the top players by unlock count per console and country. Ties share a rank.

    Spark applies the rank limit within each task before the shuffle, so even the largest country
    sends only a few rows from each task to its final partition.
    """
    player_totals = unlocks.groupBy(*PLAYER_KEY_COLS).agg(
        count("*").alias("n_unlocks"), count_distinct("gameid").alias("n_games")
    )
    rank_window = Window.partitionBy("console", "country").orderBy(desc("n_unlocks"))
    return (
        players.join(player_totals, list(PLAYER_KEY_COLS))
        .select("console", "country", "playerid", "nickname", "n_unlocks", "n_games")
        .withColumn("place", rank().over(rank_window))
        .where(f"place <= {top_n}")
        .withColumn("place", col("place").cast("bigint"))
    )


def compute_library_values(
    players: DataFrame,
    ownership: DataFrame,
    prices: DataFrame,
    achievements: DataFrame,
    game_starts: DataFrame,
) -> DataFrame:
    """Compute the size and value of each player's library and backlog (unstarted games that have achievements)."""
    games_with_achievements = (
        achievements.select(*GAME_KEY_COLS)
        .distinct()
        .withColumn("has_achievements", lit(True))
    )
    games = prices.where("price >= 0").join(
        games_with_achievements, list(GAME_KEY_COLS), "full"
    )
    owned_games = lookup(
        ownership.join(game_starts, list(PLAYER_GAME_KEY_COLS), "left"),
        games,
        GAME_KEY_COLS,
        "left",
    )
    in_backlog = col("has_achievements") & isnull("started_on")
    measures = {
        "n_owned": count("*"),
        "n_priced": count("price"),
        "library_value": F.sum("price"),
        "n_backlog": count_if(in_backlog),
        "backlog_value": F.sum(when(in_backlog, col("price"))),
    }
    player_totals = owned_games.groupBy(*PLAYER_KEY_COLS).agg(
        *(measure.alias(name) for name, measure in measures.items())
    )
    return (
        players.join(player_totals, list(PLAYER_KEY_COLS), "left")
        .select(*PLAYER_KEY_COLS, *measures)
        .fillna(0, list(measures))
    )


def country_leaderboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the top ten players per console and country by achievements unlocked."""
    entities = Entities(spark, source_dir)
    return build_leaderboards(entities.players(), entities.unlocks())


def library_value_and_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the value of each player's library and backlog of unstarted games at current prices."""
    entities = Entities(spark, source_dir)
    return compute_library_values(
        entities.players(),
        entities.ownership(),
        entities.current_prices(),
        achievement_definitions(entities.records.achievements()),
        entities.game_starts(),
    )
