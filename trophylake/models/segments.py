"""Segment players by library size and activity."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_distinct,
    lit,
    log1p,
)

from trophylake.entities import PLAYER_KEY_COLS, PLAYER_GAME_KEY_COLS
from trophylake.entities.reader import Entities
from trophylake.models.scaling import standardised
from trophylake.runtime import checkpoint

N_SEGMENTS = 5
FEATURE_COLUMNS = ("n_unlocks", "n_games", "n_days", "n_owned")


def player_measures(unlocks: DataFrame, ownership: DataFrame) -> DataFrame:
    """Count unlocks, games played, active days and games owned for each player with at least one unlock."""
    # Repartition so partial aggregation is effective. Otherwise nearly every unlock is a new game and day in its task.
    activity = (
        unlocks.repartition(*PLAYER_GAME_KEY_COLS)
        .groupBy(*PLAYER_KEY_COLS)
        .agg(
            count("*").alias("n_unlocks"),
            count_distinct("gameid").alias("n_games"),
            count_distinct("unlocked_on").alias("n_days"),
        )
    )
    library_sizes = ownership.groupBy(*PLAYER_KEY_COLS).agg(count("*").alias("n_owned"))
    return activity.join(library_sizes, list(PLAYER_KEY_COLS), "left").fillna(
        {"n_owned": 0}
    )


def with_segments(
    player_features: DataFrame, n_segments: int = N_SEGMENTS, seed: int = 7
) -> DataFrame:
    """Add a k-means ``segment`` based on standardised log features, numbered from 1 for the least engaged players.

    Many players have identical counts, so the model is fitted on distinct points weighted by frequency.
    """
    player_features = checkpoint(player_features)
    feature_vector = array_to_vector(
        array(*standardised(player_features, [log1p(name) for name in FEATURE_COLUMNS]))
    )
    points = checkpoint(
        player_features.groupBy(*FEATURE_COLUMNS)
        .count()
        .select(feature_vector.alias("features"), "count")
    )
    if len(points.take(2)) < 2:
        return player_features.withColumn("segment", lit(1))
    model = KMeans(
        k=n_segments, weightCol="count", seed=seed, maxIter=200, tol=0.002
    ).fit(points)

    centroid_sums = [centroid.sum() for centroid in model.clusterCenters()]
    sorted_cluster_ids = sorted(
        range(len(centroid_sums)), key=centroid_sums.__getitem__
    )
    segment = array_position(lit(sorted_cluster_ids), col("prediction")).cast("int")
    predictions = model.transform(
        player_features.withColumn("features", feature_vector)
    )
    return predictions.select(*player_features.columns, segment.alias("segment"))


def player_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster players into five segments by library size and activity."""
    entities = Entities(spark, source_dir)
    return with_segments(player_measures(entities.unlocks(), entities.ownership()))
