"""The game catalogue, with list columns parsed to preserve spaces and punctuation in names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, expr, posexplode, struct, trim

from trophylake.entities import GAME_KEY_COLS
from trophylake.functions.lists import quoted_members
from trophylake.functions.parsing import read_date, read_integer
from trophylake.functions.text import device_name, match_key
from trophylake.operators.rows import select_once, select_parsed
from trophylake.sources.exports import GAME_LIST_COLUMNS
from trophylake.sources.records import Records

# Deduplication keeps each game's max by these columns: latest delivery, with the raw text as a tie-breaker.
_DEDUP_ORDER_COLS = (
    "delivered_on",
    "title",
    "platform",
    *GAME_LIST_COLUMNS,
    "release_date",
)


def catalogue_entries(games: DataFrame) -> DataFrame:
    """Return the entries that have a title and a valid id, leaving the other fields unparsed."""
    return select_parsed(
        games.where("title IS NOT NULL"),
        expr("source_folder AS console"),
        *_DEDUP_ORDER_COLS,
        gameid=read_integer("gameid"),
    ).select(*GAME_KEY_COLS, struct(*_DEDUP_ORDER_COLS).alias("entry"))


def game_arrivals(games: DataFrame) -> DataFrame:
    """Return the game key and delivery date of every valid catalogue entry."""
    return catalogue_entries(games).select(*GAME_KEY_COLS, "entry.delivered_on")


def latest_entries(entries: DataFrame) -> DataFrame:
    """Return each game's latest entry, parsed. The raw text stays in ``entry`` so the result can be merged again."""
    return (
        entries.groupBy(*GAME_KEY_COLS)
        .agg(F.max("entry").alias("entry"))
        .select(
            *GAME_KEY_COLS,
            trim("entry.title").alias("title"),
            device_name("entry.platform").alias("platform"),
            read_date("entry.release_date").alias("release_date"),
            *(
                array_distinct(quoted_members(f"entry.{name}")).alias(name)
                for name in GAME_LIST_COLUMNS
            ),
            "entry.delivered_on",
            "entry",
        )
    )


def current_games(games: DataFrame) -> DataFrame:
    """Return one typed row per game, from its latest delivery."""
    return latest_entries(catalogue_entries(games)).drop("entry")


def get_title_keys(games: DataFrame) -> DataFrame:
    """Return each current game's ``title_key``, used to match games across consoles. Empty keys are dropped."""
    return select_once(games, *GAME_KEY_COLS, title_key=match_key("title")).where(
        "title_key != ''"
    )


def game_list_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Explode every raw developer, publisher, genre and language list into elements with 1-based positions."""
    games = (
        Records(spark, source_dir).games().withColumnRenamed("source_folder", "console")
    )
    return (
        games.unpivot(list(GAME_KEY_COLS), list(GAME_LIST_COLUMNS), "list_name", "text")
        .select(*GAME_KEY_COLS, "list_name", posexplode(quoted_members("text")))
        .selectExpr(
            *GAME_KEY_COLS, "list_name", "pos + 1 AS member_no", "col AS member"
        )
    )
