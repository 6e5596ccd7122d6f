"""Predict a game's main genre from its achievement text.

The model is naive Bayes, stored as a table of word weights and applied with a join, so the vocabulary
can be any size.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    lit,
    ln,
    log1p,
    lower,
    split,
    when,
)

from trophylake.entities import GAME_KEY_COLS
from trophylake.entities.reader import Entities
from trophylake.entities.unlocks import achievement_definitions
from trophylake.functions.text import UNKNOWN
from trophylake.models import is_held_out
from trophylake.operators.joins import lookup
from trophylake.runtime import checkpoint

# Rare words are mostly place and character names. A word found in this many training games gets half weight.
WORD_SMOOTHING_GAMES = 3

# Weight of a genre's own word frequencies relative to those across all genres.
GENRE_SMOOTHING = 50

# Sentinel token added to every game. Its weight is the genre's prior.
_ALL_GAMES_SENTINEL = ""

# Maximum number of weights to broadcast, taken from the most frequent words.
_BROADCAST_WEIGHTS = 100_000


def extract_game_words(definitions: DataFrame) -> DataFrame:
    """Tokenize each game's achievement titles and descriptions into distinct lowercase words."""
    words = split(lower(concat_ws(" ", "title", "description")), r"\P{L}+")
    return definitions.select(
        *GAME_KEY_COLS,
        explode(array_union(words, lit([_ALL_GAMES_SENTINEL]))).alias("word"),
    ).distinct()


def compute_word_weights(train_df: DataFrame) -> DataFrame:
    """Compute the ``weight`` of each ``word`` for each ``genre``. Unseen pairs are omitted and add nothing to a score."""
    counts = train_df.groupBy("word", expr("known_genre AS genre")).agg(
        count("*").alias("n")
    )
    totals = counts.groupBy("genre").agg(F.sum("n").alias("total"))
    word_window = Window.partitionBy("word")
    frequency = expr("n / total")
    raw_weight = log1p(GENRE_SMOOTHING * frequency / F.sum(frequency).over(word_window))
    n_games = F.sum("n").over(word_window)
    weight = when(col("word") == _ALL_GAMES_SENTINEL, ln("n")).otherwise(
        raw_weight * n_games / (n_games + WORD_SMOOTHING_GAMES)
    )
    return lookup(counts, totals, ["genre"]).select(
        "word", "genre", weight.alias("weight")
    )


def _select_broadcast_words(examples: DataFrame, weights: DataFrame) -> DataFrame:
    """Select the most frequent words whose weights fit the broadcast limit. A rare genre adds rows only for its words."""
    weight_counts = weights.groupBy("word").agg(count("*").alias("n_weights"))
    sort_cols = [desc("count"), "word"]
    top_words = (
        examples.groupBy("word")
        .count()
        .join(weight_counts, "word")
        .orderBy(*sort_cols)
        .limit(_BROADCAST_WEIGHTS)
    )
    cumulative_counts = top_words.withColumn(
        "n_taken", F.sum("n_weights").over(Window.orderBy(*sort_cols))
    )
    return cumulative_counts.where(col("n_taken") <= _BROADCAST_WEIGHTS).select("word")


def _join_word_weights(examples: DataFrame, weights: DataFrame) -> DataFrame:
    """Join each game's words to their ``weight`` per ``genre``, and partition the result by game.

    Frequent words have weights for nearly every genre, so their fan-out is deferred until after the last shuffle.
    """
    common_words = broadcast(checkpoint(_select_broadcast_words(examples, weights)))
    common_weights = weights.join(common_words, "word", "semi").toDF(
        "word", "common_genre", "common_weight"
    )
    return (
        lookup(examples.join(common_words, "word", "anti"), weights, ["word"], "left")
        .unionByName(
            examples.join(common_words, "word", "semi"), allowMissingColumns=True
        )
        .repartition(*GAME_KEY_COLS)
        .join(broadcast(common_weights), "word", "left")
        .withColumns(
            {name: coalesce(name, f"common_{name}") for name in ("genre", "weight")}
        )
    )


def predict_genres(games: DataFrame, definitions: DataFrame) -> DataFrame:
    """Return the known and predicted main genre of each game that has achievements."""
    labels = games.select(
        *GAME_KEY_COLS,
        expr(f"lower(nullif(get(genres, 0), '{UNKNOWN}')) AS known_genre"),
        is_held_out("gameid"),
    )
    examples = checkpoint(
        lookup(extract_game_words(definitions), labels, GAME_KEY_COLS)
    )
    weights = checkpoint(
        compute_word_weights(examples.where("NOT is_test AND known_genre IS NOT NULL"))
    )
    return (
        _join_word_weights(examples, weights)
        .groupBy(*labels.columns, "genre")
        .agg(F.sum("weight").alias("score"))
        .groupBy(*labels.columns)
        .agg(expr("max(struct(score, genre)).genre AS predicted_genre"))
    )


def genre_from_achievement_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict a main genre for every game with achievements, to impute genres missing from the catalogue."""
    entities = Entities(spark, source_dir)
    return predict_genres(
        entities.games(), achievement_definitions(entities.records.achievements())
    )
