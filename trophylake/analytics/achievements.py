"""Achievement rarity and game completion reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, datediff, expr

from trophylake.entities import (
    ACHIEVEMENT_KEY_COLS,
    GAME_KEY_COLS,
    PLAYER_GAME_KEY_COLS,
)
from trophylake.entities.reader import Entities
from trophylake.entities.unlocks import with_achievement_count
from trophylake.functions.text import strip_quotes
from trophylake.operators.joins import lookup
from trophylake.operators.latest import get_latest_records
from trophylake.operators.numbering import with_rank
from trophylake.runtime import checkpoint

MILESTONE_PERCENTS = (25, 50, 75, 100)


def compute_unlock_rates(unlocks: DataFrame, achievements: DataFrame) -> DataFrame:
    """Compute each listed achievement's unlock rate among its game's players and its rank, rarest first."""
    # Count unlocks per achievement and players per game in one pass. Player counts have a null achievementid.
    counts = checkpoint(
        lookup(
            unlocks,
            achievements.select(*ACHIEVEMENT_KEY_COLS),
            ACHIEVEMENT_KEY_COLS,
            "semi",
        )
        .groupingSets(
            [[*GAME_KEY_COLS, "achievementid"], [*GAME_KEY_COLS, "playerid"]],
            *GAME_KEY_COLS,
            "achievementid",
            "playerid",
        )
        .count()
        .groupBy(*GAME_KEY_COLS, "achievementid")
        .agg(expr("sum(if(achievementid IS NULL, 1, count)) AS n"))
    )
    player_counts = counts.where("achievementid IS NULL").selectExpr(
        *GAME_KEY_COLS, "n AS n_game_players"
    )
    unlock_counts = achievements.join(
        counts, [*GAME_KEY_COLS, "achievementid"], "left"
    ).selectExpr(*ACHIEVEMENT_KEY_COLS, "gameid", "coalesce(n, 0) AS n_unlockers")
    return lookup(
        with_rank(unlock_counts, "rarity_rank", GAME_KEY_COLS, "n_unlockers"),
        player_counts,
        GAME_KEY_COLS,
        "left",
    ).selectExpr(
        *unlock_counts.columns,
        "coalesce(n_game_players, 0) AS n_game_players",
        "n_unlockers / n_game_players AS unlock_rate",
        "rarity_rank",
    )


def compute_game_progress(unlocks: DataFrame, achievements: DataFrame) -> DataFrame:
    """Compute achievement completion for each player and game with at least one unlock."""
    return (
        lookup(
            unlocks.drop("gameid"),
            with_achievement_count(achievements),
            ACHIEVEMENT_KEY_COLS,
        )
        .groupBy(*PLAYER_GAME_KEY_COLS, "n_listed")
        .agg(
            count("*").alias("n_unlocked"),
            F.min("unlocked_on").alias("started_on"),
            F.max("unlocked_on").alias("last_on"),
        )
        .selectExpr(
            *PLAYER_GAME_KEY_COLS,
            "n_unlocked",
            "n_listed",
            "n_unlocked / n_listed AS completion",
            "started_on",
            "if(n_unlocked = n_listed, last_on, NULL) AS completed_on",
        )
    )


def with_finish_rank(progress: DataFrame) -> DataFrame:
    """Add ``finish_rank``, which ranks each game's players by completion date. Ties share a rank."""
    return with_rank(checkpoint(progress), "finish_rank", GAME_KEY_COLS, "completed_on")


def build_completion_funnels(progress: DataFrame) -> DataFrame:
    """Compute each game's player count per milestone and mean days to completion."""
    milestone_counts = [
        expr(
            f"count_if(n_unlocked * 100 >= n_listed * {percent}) AS n_reached_{percent}"
        )
        for percent in MILESTONE_PERCENTS
    ]
    days_to_complete = datediff("completed_on", "started_on")
    return progress.groupBy(*GAME_KEY_COLS, "n_listed").agg(
        count("*").alias("n_players"),
        *milestone_counts,
        avg(days_to_complete).alias("mean_days_to_complete"),
    )


def aggregate_rates_by_grade(rates: DataFrame, achievements: DataFrame) -> DataFrame:
    """Aggregate unlock rates by console and rarity grade, using each achievement's latest delivered grade.

    Rates from small samples are noisy, so ``pooled_rate`` weights each achievement by its game's player count.
    """
    grades = achievements.select(
        expr("source_folder AS console"),
        "achievementid",
        "delivered_on",
        strip_quotes("rarity").alias("grade"),
    )
    latest_grades = get_latest_records(
        grades.where("grade != ''"), ACHIEVEMENT_KEY_COLS, ["delivered_on"]
    )
    return (
        rates.where("unlock_rate IS NOT NULL")
        .join(latest_grades, list(ACHIEVEMENT_KEY_COLS))
        .groupBy("console", "grade")
        .agg(
            count("*").alias("n_achievements"),
            F.min("unlock_rate").alias("lowest_rate"),
            avg("unlock_rate").alias("mean_rate"),
            F.max("unlock_rate").alias("highest_rate"),
            expr(
                "sum(unlock_rate * n_game_players) / sum(n_game_players) AS pooled_rate"
            ),
        )
    )


def achievement_unlock_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each achievement's unlock rate among the players of its game."""
    entities = Entities(spark, source_dir)
    return compute_unlock_rates(entities.unlocks(), entities.achievements())


def player_game_completion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report progress, completion date and finish rank per player and game."""
    entities = Entities(spark, source_dir)
    return with_finish_rank(
        compute_game_progress(entities.unlocks(), entities.achievements())
    )


def game_completion_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each game's player drop-off from first unlock to full completion."""
    entities = Entities(spark, source_dir)
    return build_completion_funnels(
        compute_game_progress(entities.unlocks(), entities.achievements())
    )


def rarity_grade_calibration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each console's rarity grades with observed unlock rates."""
    entities = Entities(spark, source_dir)
    return aggregate_rates_by_grade(
        compute_unlock_rates(entities.unlocks(), entities.achievements()),
        entities.records.achievements(),
    )
