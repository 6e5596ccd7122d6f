"""Key audits: duplicate keys, orphaned references and inconsistent ids."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    when,
    xxhash64,
)

from trophylake.functions.lists import integer_members
from trophylake.functions.parsing import (
    is_achievement_id,
    read_achievement_id,
    read_game_prefix,
    read_integer,
)
from trophylake.functions.text import split_composite_id
from trophylake.operators.joins import lookup
from trophylake.operators.rows import select_parsed, union_by_name
from trophylake.sources.exports import (
    ACHIEVEMENTS,
    GAMES,
    HISTORY,
    LIBRARIES,
    PLAYERS,
    PRICES,
    Export,
)
from trophylake.sources.records import Records

# Columns that should uniquely identify a row of each export within a console.
NATURAL_KEYS = {
    GAMES: ("gameid",),
    ACHIEVEMENTS: ("achievementid",),
    PLAYERS: ("playerid",),
    LIBRARIES: ("playerid",),
    HISTORY: ("playerid", "achievementid"),
    PRICES: ("gameid", "date_acquired"),
}


def _select_natural_keys(reader: Records, export: Export) -> DataFrame:
    key_cols = NATURAL_KEYS[export]
    first_key, second_key = (*key_cols, "''")[:2]
    non_key_cols = ", ".join(
        column for column in export.columns if column not in key_cols
    )
    return reader.read(export).selectExpr(
        f"'{export.landed_name}' AS table_name",
        "source_folder AS console",
        f"{first_key} AS key_1",
        f"{second_key} AS key_2",
        f"array({non_key_cols}) AS variant",
        "delivered_on",
    )


def duplicate_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find duplicate natural keys, which would cause join fan-out in the star schema.

    ``n_variants`` is 1 for exact duplicates and higher for conflicting rows. A first pass shuffles only
    the key hashes, and only rows with a duplicate hash are compared in full.
    """
    reader = Records(spark, source_dir)
    key_cols = ["table_name", "console", "key_1", "key_2"]
    keyed_rows = union_by_name(
        _select_natural_keys(reader, export) for export in NATURAL_KEYS
    )
    keyed_rows = keyed_rows.where("key_1 IS NOT NULL AND key_2 IS NOT NULL").withColumn(
        "digest", xxhash64(*key_cols)
    )
    duplicate_hashes = keyed_rows.groupBy("digest").count().where("count > 1")
    return (
        lookup(keyed_rows, duplicate_hashes, ["digest"], "semi")
        .groupBy(*key_cols)
        .agg(
            count("*").alias("n_rows"),
            count_distinct("variant").alias("n_variants"),
            count_distinct("delivered_on").alias("n_deliveries"),
        )
        .where("n_rows > 1")
    )


def _select_valid_ids(records: DataFrame, id_expr: Column) -> DataFrame:
    return select_parsed(
        records, expr("source_folder AS console"), "delivered_on", id=id_expr
    )


def _find_orphan_keys(
    relation: str, foreign_keys: DataFrame, parent_keys: DataFrame
) -> DataFrame:
    """Find foreign keys that have no matching parent key.

    Uses a single aggregation over the union of both sides, so a task holds each id once and avoids a sort.
    """
    id_counts = (
        union_by_name(
            [
                foreign_keys.withColumn("is_target", lit(False)),
                parent_keys.selectExpr("console", "id", "true is_target"),
            ]
        )
        .groupBy("console", "id")
        .agg(
            count("*").alias("n_rows"),
            F.min("delivered_on").alias("first_seen"),
            F.max("is_target").alias("found"),
        )
    )
    return id_counts.where("NOT found").selectExpr(
        f"'{relation}' AS relation",
        "console",
        "string(id) AS missing_id",
        "n_rows",
        "first_seen",
    )


def orphan_reference_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find player, game and achievement ids that are referenced but missing from their parent export."""
    reader = Records(spark, source_dir)
    history = reader.history()
    achievements = reader.achievements()
    libraries = reader.libraries()
    player_id = read_integer("playerid")
    game_id = read_integer("gameid")
    achievement_id = read_achievement_id("achievementid")
    players = _select_valid_ids(reader.players(), player_id)
    games = _select_valid_ids(reader.games(), game_id)
    owned_games = libraries.withColumn(
        "member", explode(array_distinct(integer_members("library")))
    )
    return union_by_name(
        [
            _find_orphan_keys(
                "history_player", _select_valid_ids(history, player_id), players
            ),
            _find_orphan_keys(
                "library_player", _select_valid_ids(libraries, player_id), players
            ),
            _find_orphan_keys(
                "history_achievement",
                _select_valid_ids(history, achievement_id),
                _select_valid_ids(achievements, achievement_id),
            ),
            _find_orphan_keys(
                "achievement_game", _select_valid_ids(achievements, game_id), games
            ),
            _find_orphan_keys(
                "price_game", _select_valid_ids(reader.prices(), game_id), games
            ),
            _find_orphan_keys(
                "library_game", _select_valid_ids(owned_games, col("member")), games
            ),
        ]
    )


def achievement_id_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split each achievement id into game prefix and number, and check its format and consistency with ``gameid``."""
    achievements = Records(spark, source_dir).achievements()
    id_counts = achievements.groupBy(
        expr("source_folder AS console"), "achievementid", "gameid"
    ).count()
    prefix, suffix = split_composite_id("achievementid")
    game_id = read_integer("gameid")
    verdict = (
        when(~is_achievement_id("achievementid"), "malformed")
        .when(game_id.isNull(), "no_game")
        .when(game_id == read_game_prefix("achievementid"), "match")
        .otherwise("mismatch")
    )
    return id_counts.select(
        "console",
        "achievementid",
        "gameid",
        prefix.alias("game_prefix"),
        suffix.alias("number_suffix"),
        verdict.alias("verdict"),
        col("count").alias("n_rows"),
    )
