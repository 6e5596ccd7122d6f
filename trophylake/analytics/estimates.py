"""Approximate aggregations that use mergeable sketches to avoid shuffling every distinct ID."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    xxhash64,
)

from trophylake.entities import GAME_KEY_COLS, PLAYER_KEY_COLS
from trophylake.entities.reader import Entities
from trophylake.functions.parsing import (
    read_achievement_id,
    read_date,
    read_game_prefix,
    read_integer,
)
from trophylake.functions.text import UNKNOWN
from trophylake.operators.joins import lookup
from trophylake.operators.numbering import compute_percentiles, with_surrogate_key
from trophylake.operators.rows import select_once, select_parsed
from trophylake.sources.ledger import BatchLedger
from trophylake.sources.merged_table import MergedTable
from trophylake.sources.records import Records
from trophylake.sources.warehouse import Warehouse

DAILY_SKETCHES_TABLE = "gold.daily_player_sketches"

# Sketches with 2^14 entries have a standard error of 0.8%, so a 5% error is six standard deviations.
SKETCH_BITS = 14

HEAVY_HITTER_SHARE = 0.002
SKETCH_SHARDS = 4096


def daily_player_sketches(history: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of player IDs (at most 17 kB) per console and day."""
    parsed_history = select_parsed(
        history,
        expr("source_folder AS console"),
        playerid=read_integer("playerid"),
        day=read_date("date_acquired"),
    )
    return parsed_history.groupBy("console", "day").agg(
        count("*").alias("n_rows"),
        hll_sketch_agg("playerid", SKETCH_BITS).alias("players"),
    )


def _union_sketches(sketches: DataFrame) -> DataFrame:
    return sketches.groupBy("console", "day").agg(
        F.sum("n_rows").alias("n_rows"), hll_union_agg("players").alias("players")
    )


class DailySketchTable:
    """Incrementally maintain ``gold.daily_player_sketches`` from history records.

    Late-arriving records are merged into the sketch for their event date.
    """

    def __init__(self, warehouse: Warehouse):
        self.table = MergedTable(
            warehouse, DAILY_SKETCHES_TABLE, ["console", "day"], "day"
        )
        self.ledger = BatchLedger(warehouse, DAILY_SKETCHES_TABLE)

    def apply(self, batch_id: int, history: DataFrame) -> None:
        self.table.fold(daily_player_sketches(history), _union_sketches, batch_id)

    def rows(self) -> DataFrame:
        return self.table.rows()


def estimate_players_per_period(sketches: DataFrame) -> DataFrame:
    """Roll up daily row counts and distinct player estimates per console by month, year and all time."""
    periods_expr = "array(left(string(day), 7), left(string(day), 4), 'all')"
    return (
        sketches.selectExpr("*", f"explode({periods_expr}) AS period")
        .groupBy("console", "period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("players")).alias("approx_players"),
        )
    )


def days_to_unlock(unlocks: DataFrame, games: DataFrame) -> DataFrame:
    """Compute percentiles of the days from release to unlock, per console and genre.

    Uses a histogram with one bin per day, which is exact and no larger than a quantile sketch.
    """
    daily_counts = unlocks.groupBy(*GAME_KEY_COLS, "unlocked_on").count()
    histogram = (
        lookup(
            daily_counts,
            games.select(*GAME_KEY_COLS, "release_date", "genres"),
            GAME_KEY_COLS,
        )
        .where("unlocked_on >= release_date")
        .selectExpr(
            "console",
            "explode(genres) AS genre",
            "datediff(unlocked_on, release_date) AS age",
            "count",
        )
        .groupBy("console", "genre", "age")
        .agg(F.sum("count").alias("n"))
    )
    percentiles = {"p50_days": 50, "p90_days": 90, "p99_days": 99}
    return compute_percentiles(
        histogram,
        ["console", "genre"],
        "age",
        "n",
        percentiles,
        F.sum("n").alias("n_unlocks"),
    )


def find_heavy_hitters(
    history: DataFrame, share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find every player, game and achievement with at least ``share`` of all rows, and none below ``share / 2``.

    Frequent-items sketches are built in one scan, without shuffling raw IDs. They are sharded by input
    partition so that no single task merges them all, and the counts of each shard's top IDs are then summed.
    A sketch with m counters has an error below 3.5 / m of its rows, and an ID outside its top k accounts
    for at most about 1 / k of them. Both bounds are limited to a tenth of ``share``.
    """
    id_exprs = {
        "player": read_integer("playerid"),
        "game": read_game_prefix("achievementid"),
        "achievement": read_achievement_id("achievementid"),
    }
    top_k = math.ceil(10 / share)
    n_counters = math.ceil(35 / share)
    sketches_sql = ", ".join(
        f"'{kind}', approx_top_k(concat(string({kind}), ' ', source_folder), {top_k}, {n_counters})"
        for kind in id_exprs
    )
    n_rows = history.agg(count("*")).scalar()
    return (
        select_once(history, "source_folder", **id_exprs)
        .withColumn("shard", spark_partition_id() % SKETCH_SHARDS)
        .groupBy("shard")
        .agg(expr(f"map({sketches_sql}) AS frequent"))
        .selectExpr("explode(frequent) AS (kind, items)")
        .select("kind", inline("items"))
        .groupBy("kind", "item")
        .agg(F.sum("count").alias("approx_rows"))
        .where(isnotnull("item") & (col("approx_rows") >= n_rows * 0.75 * share))
        .selectExpr(
            "kind",
            "split(item, ' ', 2)[1] AS console",
            "split(item, ' ', 2)[0] AS id",
            "approx_rows",
        )
    )


def estimate_audience_overlap(ownership: DataFrame, games: DataFrame) -> DataFrame:
    """For each genre pair, estimate the distinct owners of each genre and of their intersection.

    Owners are aggregated into one fixed-size theta sketch per genre. The self-join runs on these
    sketches rather than on players, producing one sketch pair per output row.
    """
    genres = games.select(
        *GAME_KEY_COLS, array_remove("genres", UNKNOWN).alias("genres")
    )
    genre_sketches = (
        lookup(ownership, genres, GAME_KEY_COLS)
        .select(
            explode("genres").alias("genre"), xxhash64(*PLAYER_KEY_COLS).alias("player")
        )
        .groupBy("genre")
        .agg(theta_sketch_agg("player", SKETCH_BITS).alias("owners"))
    )
    indexed_sketches = with_surrogate_key(genre_sketches, "number", ["genre"])
    sketches_a = indexed_sketches.selectExpr(
        "number", "genre AS genre_a", "owners AS a"
    )
    sketches_b = indexed_sketches.where("number > 1").selectExpr(
        "explode(sequence(1, number - 1)) AS number", "genre AS genre_b", "owners AS b"
    )
    return sketches_b.join(sketches_a, "number").select(
        "genre_a",
        "genre_b",
        theta_sketch_estimate("a").alias("approx_a"),
        theta_sketch_estimate("b").alias("approx_b"),
        theta_sketch_estimate(theta_intersection("a", "b")).alias("approx_both"),
    )


def approx_active_players(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store one sketch per console and day, and merge them to estimate active players per period."""
    sketch_table = DailySketchTable(Warehouse.scratch(spark))
    sketch_table.apply(1, Records(spark, source_dir).history())
    return estimate_players_per_period(sketch_table.rows())


def approx_days_to_unlock(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report percentiles of the days from game release to achievement unlock, per console and genre."""
    entities = Entities(spark, source_dir)
    return days_to_unlock(entities.unlocks(), entities.games())


def approx_dominant_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the heavy hitters among the player, game and achievement IDs in the history records."""
    return find_heavy_hitters(Records(spark, source_dir).history())


def approx_genre_audience_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the estimated number of players shared by each pair of genres."""
    entities = Entities(spark, source_dir)
    return estimate_audience_overlap(entities.ownership(), entities.games())
