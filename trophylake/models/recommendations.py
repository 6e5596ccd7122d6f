"""Recommend games based on the libraries of similar players.

Players are assigned to a fixed number of clusters (the ``taste`` column), each a distribution over games (a mixture
of multinomials, fitted with hard EM). Training and ranking are linear in the number of owned games: players are
neither compared pairwise nor scored against the whole catalogue.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    count,
    desc,
    expr,
    posexplode,
    row_number,
)

from trophylake.entities import GAME_KEY_COLS, PLAYER_KEY_COLS, PLAYER_GAME_KEY_COLS
from trophylake.entities.reader import Entities
from trophylake.operators.joins import lookup
from trophylake.operators.numbering import with_row_number
from trophylake.runtime import checkpoint

N_RECOMMENDATIONS = 10
N_CLUSTERS = 24
MIN_GAMES_FOR_HOLDOUT = 5

# Weight of overall popularity in each cluster's distribution, which keeps small clusters from overfitting.
POPULARITY_WEIGHT = 0.3

# SQL template for a game's probability in cluster ``{taste}``.
_GAME_PROBABILITY_SQL = (
    f"{1 - POPULARITY_WEIGHT}D * taste_owners[{{taste}}] / greatest(taste_copies[{{taste}}], 1)"
    f" + {POPULARITY_WEIGHT}D * (n_owners / n_copies)"
)

# Training stops when every console's log-likelihood per owned game improves by less than this in an iteration.
CONVERGENCE_TOLERANCE = 0.01
_MAX_ITERATIONS = 200


def with_holdout_games(ownership: DataFrame) -> DataFrame:
    """Flag one holdout game as ``is_hidden`` in each sufficiently large library, selected by player id."""
    numbered = with_row_number(
        ownership, "place", PLAYER_KEY_COLS, ["gameid"], size="n_games"
    )
    holdout_condition = (
        f"n_games >= {MIN_GAMES_FOR_HOLDOUT} AND place = pmod(playerid, n_games) + 1"
    )
    return numbered.selectExpr(
        *PLAYER_GAME_KEY_COLS, f"{holdout_condition} AS is_hidden"
    )


def _initialize_clusters(ownership: DataFrame, n_tastes: int) -> DataFrame:
    """Seed clusters with each console's most owned games, and assign players by the least popular seed they own."""
    popularity_window = Window.partitionBy("console").orderBy(desc("count"), "gameid")
    seed_games = (
        ownership.groupBy(*GAME_KEY_COLS)
        .count()
        .withColumn("taste", row_number().over(popularity_window))
    )
    seed_games = seed_games.where(f"taste < {n_tastes}").drop("count")
    return (
        lookup(ownership, seed_games, GAME_KEY_COLS, "left")
        .groupBy(*PLAYER_KEY_COLS)
        .agg(expr("coalesce(max(taste), 0) AS taste"))
    )


def _aggregate_per_cluster(sql_template: str, n_tastes: int) -> Column:
    """Build an array of ``sql_template`` evaluated per ``{taste}``, so one row per game or player covers all clusters."""
    return array(
        *(expr(sql_template.format(taste=cluster_id)) for cluster_id in range(n_tastes))
    )


def _count_owners(ownership: DataFrame, players: DataFrame, n_tastes: int) -> DataFrame:
    """Count each game's owners in total (``n_owners``) and per cluster (the ``taste_owners`` array)."""
    owners_per_cluster = _aggregate_per_cluster(
        "int(count_if(taste = {taste}))", n_tastes
    )
    return checkpoint(
        lookup(ownership, players.select(*PLAYER_KEY_COLS, "taste"), PLAYER_KEY_COLS)
        .groupBy(*GAME_KEY_COLS)
        .agg(count("*").alias("n_owners"), owners_per_cluster.alias("taste_owners"))
    )


def _with_console_totals(
    df: DataFrame, owner_counts: DataFrame, n_tastes: int
) -> DataFrame:
    """Add the per-console totals of :func:`_count_owners`, which ``_GAME_PROBABILITY_SQL`` requires."""
    console_totals = owner_counts.groupBy("console").agg(
        F.sum("n_owners").alias("n_copies"),
        _aggregate_per_cluster("sum(taste_owners[{taste}])", n_tastes).alias(
            "taste_copies"
        ),
    )
    return df.join(broadcast(console_totals), "console")


def _assign_clusters(
    ownership: DataFrame, owner_counts: DataFrame, n_tastes: int
) -> DataFrame:
    """Return each player's game count, maximum-likelihood cluster, and log-likelihood (``fit``) in that cluster.

    Counts are small and compress well, so they are converted to probabilities only after the shuffle.
    """
    return (
        _with_console_totals(
            lookup(ownership, owner_counts, GAME_KEY_COLS)
            .drop("gameid")
            .repartition(*PLAYER_KEY_COLS),
            owner_counts,
            n_tastes,
        )
        .groupBy(*PLAYER_KEY_COLS)
        .agg(
            count("*").alias("n_owned"),
            _aggregate_per_cluster(f"sum(ln({_GAME_PROBABILITY_SQL}))", n_tastes).alias(
                "fits"
            ),
        )
        .withColumn("fit", array_max("fits"))
        .selectExpr(
            *PLAYER_KEY_COLS,
            "n_owned",
            "fit",
            "int(array_position(fits, fit)) - 1 AS taste",
        )
    )


def _fit_clusters(ownership: DataFrame, n_tastes: int) -> DataFrame:
    players, prev_log_likelihoods = _initialize_clusters(ownership, n_tastes), {}
    for _ in range(_MAX_ITERATIONS):
        players = checkpoint(
            _assign_clusters(
                ownership, _count_owners(ownership, players, n_tastes), n_tastes
            )
        )
        log_likelihoods = dict(
            players.groupBy("console").agg(expr("sum(fit) / sum(n_owned)")).collect()
        )
        if all(
            current - prev_log_likelihoods.get(console, -math.inf)
            < CONVERGENCE_TOLERANCE
            for console, current in log_likelihoods.items()
        ):
            return players
        prev_log_likelihoods = log_likelihoods
    raise RuntimeError(f"The tastes did not settle in {_MAX_ITERATIONS} passes")


def recommend_games(
    ownership: DataFrame,
    n_recommendations: int = N_RECOMMENDATIONS,
    n_tastes: int = N_CLUSTERS,
) -> DataFrame:
    """Return each owner's top unowned games, with their rank (``place``) and ``score``.

    For a player who owns n games, the top k unowned games are always within the first n + k of their cluster's
    ranking, so limiting the candidates to those gives an exact result.
    """
    players = _fit_clusters(ownership, n_tastes)
    owner_counts = _count_owners(ownership, players, n_tastes)
    probabilities = posexplode(
        _aggregate_per_cluster(_GAME_PROBABILITY_SQL, n_tastes)
    ).alias("taste", "score")
    scores = _with_console_totals(owner_counts, owner_counts, n_tastes).select(
        *GAME_KEY_COLS, probabilities
    )
    rankings = with_row_number(
        scores, "rank", ["console", "taste"], [desc("score"), "gameid"]
    )
    candidate_ranks = players.selectExpr(
        *PLAYER_KEY_COLS,
        "taste",
        f"explode(sequence(1, n_owned + {n_recommendations})) AS rank",
    )
    unowned = lookup(
        lookup(candidate_ranks, rankings, ["console", "taste", "rank"]),
        ownership,
        PLAYER_GAME_KEY_COLS,
        "anti",
    )
    return (
        unowned.withColumn(
            "place",
            row_number().over(Window.partitionBy(*PLAYER_KEY_COLS).orderBy("rank")),
        )
        .where(f"place <= {n_recommendations}")
        .select(*PLAYER_KEY_COLS, "place", "gameid", "score")
    )


def game_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recommend ten games per owner after holding out one game per eligible library. ``is_hidden`` marks the hits."""
    holdout_split = checkpoint(
        with_holdout_games(Entities(spark, source_dir).ownership())
    )
    recommendations = recommend_games(
        holdout_split.where("NOT is_hidden").drop("is_hidden")
    )
    return lookup(
        recommendations, holdout_split.where("is_hidden"), PLAYER_GAME_KEY_COLS, "left"
    ).fillna({"is_hidden": False})
