"""Graph analytics: studio clustering, fuzzy title matching and PageRank over player transitions between games."""

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_except, concat, count, count_distinct, expr, lit

from trophylake.entities import PLAYER_KEY_COLS
from trophylake.entities.reader import Entities
from trophylake.functions.text import UNKNOWN
from trophylake.operators.graphs import page_rank, with_component
from trophylake.operators.intervals import with_previous
from trophylake.operators.joins import lookup
from trophylake.operators.numbering import with_surrogate_key
from trophylake.operators.spelling import find_single_edit_edges
from trophylake.runtime import checkpoint

STUDIO_PLACEHOLDERS = (UNKNOWN, "None")

# In shorter titles, a single-character edit is more likely a different word than a typo.
MIN_TYPO_LENGTH = 10

_GLOBAL_SCOPE_EXPR = "0 AS scope"


def cluster_studios(games: DataFrame) -> DataFrame:
    """Assign each studio to a connected component, with the component's studio and game counts.

    Linking each of a game's studios to the first in sort order connects them without generating all pairs.
    """
    studios = array_except(
        concat("developers", "publishers"), lit(list(STUDIO_PLACEHOLDERS))
    )
    edges = checkpoint(
        games.select(studios.alias("studios"))
        .selectExpr("array_min(studios) AS lead", "studios")
        .selectExpr(_GLOBAL_SCOPE_EXPR, "lead", "explode(studios) AS node")
        .groupBy("scope", "node", "lead")
        .count()
    )
    nodes = edges.groupBy("scope", "node").agg(
        expr("sum(if(node = lead, count, 0)) AS n_led")
    )
    components = with_component(
        nodes, edges.selectExpr("scope", "node AS source", "lead AS target")
    )
    component_sizes = components.groupBy("component").agg(
        count("*").alias("group_studios"), F.sum("n_led").alias("group_games")
    )
    return lookup(components, component_sizes, ["component"]).selectExpr(
        "node AS studio", "component AS group_name", "group_studios", "group_games"
    )


def cluster_titles(titles: DataFrame) -> DataFrame:
    """Cluster games by exact or fuzzy title match, with each cluster's game and console counts.

    Identical titles are first deduplicated into one node. Digit edits never count as typos, because
    digits distinguish sequels.
    """
    titles = checkpoint(titles)
    nodes = with_surrogate_key(
        titles.select("title_key").distinct(), "node", ["title_key"]
    )
    fuzzy_candidates = nodes.where(f"length(title_key) >= {MIN_TYPO_LENGTH}")
    edges = find_single_edit_edges(
        fuzzy_candidates, "node", "title_key", fixed=string.digits
    )
    # Use sort-merge joins: both sides grow with the catalogue, though compression makes them look small.
    components = with_component(
        nodes.selectExpr(_GLOBAL_SCOPE_EXPR, "*").hint("merge"),
        edges.selectExpr(_GLOBAL_SCOPE_EXPR, "*"),
    )
    games = lookup(
        titles.hint("merge"), components.select("title_key", "component"), ["title_key"]
    )
    component_sizes = games.groupBy("component").agg(
        F.min("title_key").alias("family_key"),
        count("*").alias("family_games"),
        count_distinct("console").alias("family_consoles"),
    )
    return lookup(games, component_sizes, ["component"]).drop("component")


def compute_transition_page_rank(game_starts: DataFrame) -> DataFrame:
    """Compute PageRank per game, weighting edges by the number of players who started one game after another."""
    transitions = checkpoint(
        with_previous(game_starts, "source", PLAYER_KEY_COLS, "started_on", "gameid")
        .groupBy(expr("console AS scope"), "source", expr("gameid AS target"))
        .agg(count("*").alias("weight"))
    )
    # A player's first game has a null source, so it contributes a node but no edge.
    node_weights = checkpoint(
        transitions.selectExpr(
            "scope",
            "stack(2, target, nvl2(source, weight, 0L), 0L, source, 0L, weight) AS (node, incoming, outgoing)",
        )
        .where("node IS NOT NULL")
        .groupBy("scope", "node")
        .agg(
            F.sum("incoming").alias("in_weight"), F.sum("outgoing").alias("out_weight")
        )
    )
    scores = page_rank(
        node_weights.select("scope", "node"), transitions.where("source IS NOT NULL")
    )
    return node_weights.join(scores, ["scope", "node"]).withColumnsRenamed(
        {"scope": "console", "node": "gameid"}
    )


def studio_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report groups of developers and publishers that are connected through shared games."""
    return cluster_studios(Entities(spark, source_dir).games())


def title_families(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group catalogue entries for the same title across consoles, ignoring case, punctuation and typos."""
    return cluster_titles(Entities(spark, source_dir).titles())


def game_flow_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each game's PageRank based on player transitions from other games."""
    return compute_transition_page_rank(Entities(spark, source_dir).game_starts())
