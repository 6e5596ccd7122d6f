"""Catalogue reports on games, genres, languages and publishers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    desc,
    explode,
    expr,
    trunc,
    year,
)

from trophylake.entities import GAME_KEY_COLS, PLAYER_KEY_COLS, PLAYER_GAME_KEY_COLS
from trophylake.entities.reader import Entities
from trophylake.functions.text import UNKNOWN
from trophylake.operators.joins import lookup
from trophylake.operators.numbering import with_row_number
from trophylake.plans.silver import clean_games
from trophylake.sources.exports import GAMES
from trophylake.sources.records import Records

CHART_TOP_N = 10


def build_monthly_charts(
    unlocks: DataFrame, games: DataFrame, top_n: int = CHART_TOP_N
) -> DataFrame:
    """Return the most played games per console and month, with their previous month's rank among all games."""
    partition_cols = ["console", "month"]
    activity = unlocks.groupBy(
        "console", trunc("unlocked_on", "month").alias("month"), "gameid"
    ).agg(count_distinct("playerid").alias("n_players"), count("*").alias("n_unlocks"))
    ranked = with_row_number(
        activity,
        "place",
        partition_cols,
        [desc("n_players"), desc("n_unlocks"), "gameid"],
    )
    previous_ranks = ranked.selectExpr(
        *GAME_KEY_COLS, "add_months(month, 1) AS month", "place AS previous_place"
    )
    top_games = lookup(
        ranked.where(f"place <= {top_n}"),
        previous_ranks,
        [*partition_cols, "gameid"],
        "left",
    )
    return lookup(
        top_games, games.select(*GAME_KEY_COLS, "title"), GAME_KEY_COLS, "left"
    ).select(
        *partition_cols,
        "place",
        "gameid",
        "title",
        "n_players",
        "n_unlocks",
        "previous_place",
    )


def build_genre_cube(unlocks: DataFrame, games: DataFrame) -> DataFrame:
    """Count unlocks, players and games by console, genre and year. A null dimension marks a subtotal.

    A plain cube over exploded genres would double-count multi-genre games in the subtotals, so a null for
    "all genres" is appended to each game's array instead. IDs are scoped to a console, so counts are
    additive across consoles.
    """
    activity = unlocks.groupBy(
        *PLAYER_GAME_KEY_COLS, year("unlocked_on").alias("year")
    ).count()
    genres_expr = f"if(size(genres) > 0, genres, array('{UNKNOWN}'))"
    measures = {
        "n_unlocks": F.sum("count"),
        "n_players": count_distinct("playerid"),
        "n_games": count_distinct("gameid"),
    }
    per_console = (
        lookup(activity, games.select(*GAME_KEY_COLS, "genres"), GAME_KEY_COLS, "left")
        .selectExpr("*", f"explode(array_append({genres_expr}, string(NULL))) AS genre")
        .selectExpr("*", "explode(array(year, NULL)) AS unlock_year")
        .groupBy("console", "genre", "unlock_year")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    return (
        per_console.withColumn("console", expr("explode(array(console, NULL))"))
        .groupBy("console", "genre", "unlock_year")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )


def compute_language_coverage(silver_games: DataFrame) -> DataFrame:
    """Compute the share of games that support each language, per console and genre.

    The results match the flat view, but only the genre and language arrays are exploded.
    """
    group_cols = ["console", "genre"]
    game_genres = silver_games.where(f"gameid != '{UNKNOWN}'").selectExpr(
        "platform AS console",
        "gameid",
        f"explode(array_remove(genres, '{UNKNOWN}')) AS genre",
        f"array_remove(supported_languages, '{UNKNOWN}') AS languages",
    )
    genre_totals = game_genres.groupBy(*group_cols).agg(
        count_distinct("gameid").alias("n_genre_games")
    )
    language_counts = (
        game_genres.withColumn("language", explode("languages"))
        .groupBy(*group_cols, "language")
        .agg(count_distinct("gameid").alias("n_games"))
    )
    return lookup(language_counts, genre_totals, group_cols).selectExpr(
        "*", "n_games / n_genre_games AS coverage"
    )


def build_publisher_portfolios(
    games: DataFrame, ownership: DataFrame, prices: DataFrame
) -> DataFrame:
    """Aggregate games, copies, owners and list value per publisher. Co-publishers split a game's value evenly."""
    publisher_shares = games.join(
        prices.where("price >= 0"), list(GAME_KEY_COLS), "left"
    ).selectExpr(
        *GAME_KEY_COLS,
        "explode(publishers) AS publisher_name",
        "double(price) / size(publishers) AS share",
    )
    game_counts = publisher_shares.groupBy("publisher_name").agg(
        count("*").alias("n_games")
    )
    sales = (
        lookup(ownership, publisher_shares, GAME_KEY_COLS)
        .groupBy("publisher_name")
        .agg(
            count("*").alias("n_copies"),
            count_distinct(*PLAYER_KEY_COLS).alias("n_owners"),
            F.sum("share").alias("list_value"),
        )
    )
    return game_counts.join(sales, "publisher_name", "left").fillna(0)


def monthly_top_games(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the ten most played games per console and month."""
    entities = Entities(spark, source_dir)
    return build_monthly_charts(entities.unlocks(), entities.games())


def genre_activity_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report activity by console, genre and year, with subtotals that count multi-genre games once."""
    entities = Entities(spark, source_dir)
    return build_genre_cube(entities.unlocks(), entities.games())


def language_coverage_by_genre(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the share of each genre's games that support each language."""
    return compute_language_coverage(
        clean_games(Records(spark, source_dir).bronze(GAMES))
    )


def publisher_portfolio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each publisher's catalogue size, audience size and list-price value."""
    entities = Entities(spark, source_dir)
    return build_publisher_portfolios(
        entities.games(), entities.ownership(), entities.current_prices()
    )
