"""Market basket analysis of game co-ownership and player library similarity."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from trophylake.entities.reader import Entities
from trophylake.operators.baskets import find_frequent_pairs, find_similar_baskets
from trophylake.operators.graphs import detect_communities
from trophylake.operators.joins import lookup
from trophylake.runtime import checkpoint

MIN_SHARED_OWNERS = 5
MIN_COMMUNITY_LIFT = 2

# Exclude smaller libraries, which can be similar by chance.
MIN_LIBRARY_GAMES = 5
MIN_LIBRARY_SIMILARITY = Fraction(4, 5)


def _to_baskets(ownership: DataFrame) -> DataFrame:
    return checkpoint(
        ownership.selectExpr("console AS scope", "playerid AS basket", "gameid AS item")
    )


def find_co_owned_games(
    ownership: DataFrame, min_owners: int = MIN_SHARED_OWNERS
) -> DataFrame:
    """Find game pairs with at least ``min_owners`` shared owners.

    Each pair includes the owner count of each game and the console's total owner count, ``n_players``.
    """
    baskets = _to_baskets(ownership)
    player_counts = baskets.groupBy("scope").agg(
        count_distinct("basket").alias("n_players")
    )
    return lookup(
        find_frequent_pairs(baskets, min_owners), player_counts, ["scope"]
    ).withColumnsRenamed(
        {"scope": "console", "item_a": "gameid_a", "item_b": "gameid_b"}
    )


def detect_game_communities(pairs: DataFrame) -> DataFrame:
    """Detect communities in the graph of co-owned games with a lift of at least ``MIN_COMMUNITY_LIFT``."""
    decimal_type = "decimal(38, 0)"
    edges = checkpoint(
        pairs.where(
            f"CAST(n_both AS {decimal_type}) * n_players >= CAST(n_a AS {decimal_type}) * n_b * {MIN_COMMUNITY_LIFT}"
        ).selectExpr(
            "console AS scope",
            "gameid_a AS source",
            "gameid_b AS target",
            "n_both AS weight",
        )
    )
    members = detect_communities(edges)
    community_sizes = members.groupBy("scope", "community").agg(
        count("*").alias("community_games")
    )
    return lookup(members, community_sizes, ["scope", "community"]).selectExpr(
        "scope AS console",
        "node AS gameid",
        "strength",
        "community AS community_id",
        "community_games",
        "modularity",
    )


def games_owned_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report co-owned game pairs with Jaccard similarity and lift, for bundles and recommendations."""
    pairs = find_co_owned_games(Entities(spark, source_dir).ownership())
    return pairs.selectExpr(
        "* EXCEPT (n_players)",
        "n_both / (n_a + n_b - n_both) AS jaccard",
        "double(n_both) * n_players / (double(n_a) * n_b) AS lift",
    )


def approx_similar_libraries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report player pairs with near-duplicate libraries, which suggest alternate or shared accounts.

    The search has no false negatives.
    """
    baskets = _to_baskets(Entities(spark, source_dir).ownership())
    return find_similar_baskets(
        baskets, MIN_LIBRARY_SIMILARITY, MIN_LIBRARY_GAMES
    ).withColumnsRenamed(
        {"scope": "console", "basket_a": "playerid_a", "basket_b": "playerid_b"}
    )


def game_communities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report game communities based on co-ownership, independent of catalogue genres."""
    return detect_game_communities(
        find_co_owned_games(Entities(spark, source_dir).ownership())
    )
