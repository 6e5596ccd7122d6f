"""Current and historical player profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from trophylake.entities import PLAYER_KEY_COLS
from trophylake.functions.parsing import read_integer
from trophylake.functions.text import tidy
from trophylake.operators.intervals import build_daily_versions
from trophylake.operators.rows import select_parsed
from trophylake.sources.records import Records


def profiles(players: DataFrame) -> DataFrame:
    """Return every profile with a valid id, cleaned, with the same columns as :func:`latest_profiles`."""
    return select_parsed(
        players,
        expr("source_folder AS console"),
        tidy("nickname").alias("nickname"),
        tidy("country").alias("country"),
        expr("delivered_on AS first_delivered_on"),
        expr("delivered_on AS last_delivered_on"),
        playerid=read_integer("playerid"),
    )


def player_arrivals(players: DataFrame) -> DataFrame:
    """Return the player key and delivery date of every profile with a valid id."""
    return profiles(players).selectExpr(
        *PLAYER_KEY_COLS, "first_delivered_on AS delivered_on"
    )


def latest_profiles(rows: DataFrame) -> DataFrame:
    """Deduplicate to each player's latest profile, breaking ties by the greatest nickname, then country."""
    aggregated_df = rows.groupBy(*PLAYER_KEY_COLS).agg(
        F.max(struct("last_delivered_on", "nickname", "country")).alias("latest"),
        F.min("first_delivered_on").alias("first_delivered_on"),
    )
    return aggregated_df.select(
        *PLAYER_KEY_COLS,
        "latest.nickname",
        "latest.country",
        "first_delivered_on",
        "latest.last_delivered_on"
    )


def current_players(players: DataFrame) -> DataFrame:
    """Return one row per player, from their latest delivery."""
    return latest_profiles(profiles(players))


def build_country_periods(players: DataFrame) -> DataFrame:
    """Build the validity intervals (SCD Type 2) of each player's country."""
    daily_countries = (
        profiles(players)
        .groupBy(*PLAYER_KEY_COLS, expr("last_delivered_on AS day"))
        .agg(expr("max(struct(nickname, country)).country AS country"))
    )
    periods = build_daily_versions(daily_countries, PLAYER_KEY_COLS, "day", "country")
    return periods.select(
        *PLAYER_KEY_COLS, "version_no", "country", "start_date", "end_date"
    )


def player_country_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each player's country history, for point-in-time attribution of activity to countries."""
    return build_country_periods(Records(spark, source_dir).players())
