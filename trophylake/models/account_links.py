"""Link accounts on different consoles that belong to the same person.

Accounts are blocked by nickname and by MinHash values of their libraries. Oversized blocks are split on further
blocking keys until they are small enough or no keys remain. Candidate pairs are then scored Fellegi-Sunter style:
the score starts at the prior log-odds that two accounts match, and agreement on rarer values adds more weight.
There are no labeled matches to train on, so the weights are hardcoded and the score ranks links but is not
a probability.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    cos,
    count,
    count_distinct,
    desc,
    element_at,
    explode,
    expr,
    greatest,
    hypot,
    isnotnull,
    lit,
    ln,
    log1p,
    lower,
    min_by,
    pmod,
    posexplode,
    sequence,
    sin,
    try_divide,
    when,
    xxhash64,
)

from trophylake.entities import GAME_KEY_COLS, PLAYER_KEY_COLS
from trophylake.entities.reader import Entities
from trophylake.functions.text import UNKNOWN, match_key
from trophylake.operators.joins import lookup, salted_lookup
from trophylake.runtime import checkpoint, get_shuffle_partitions

# Nickname match keys that are treated as missing values.
NICKNAME_PLACEHOLDERS = ("", "na", "null", "none")

NICKNAME_MATCH_WEIGHT = 2.0
NICKNAME_MISMATCH_WEIGHT = -1.0
COUNTRY_MATCH_WEIGHT = 1.5
COUNTRY_MISMATCH_WEIGHT = -3.0
# Titles in the same genre are correlated, so each contributes only this fraction of its rarity.
SHARED_TITLE_WEIGHT = 0.5
HOURS_MATCH_WEIGHT = 1.0
MIN_LINK_SCORE = 1.0

# Larger blocks are split on the next key in their blocking path. Paths order the keys differently, because
# splitting on a key that one console doesn't report separates all its accounts from those of other consoles.
_SMALL_BLOCK_SIZE = 12
_N_MIN_HASHES = 8
_BLOCKING_PATHS = (
    ("nickname", "title_0", "title_1", "library", "hours", "country"),
    ("nickname", "hours", "title_2", "library"),
    *(
        (
            *(f"title_{(start + offset) % _N_MIN_HASHES}" for offset in range(4)),
            "library",
            "country",
            "hours",
        )
        for start in range(_N_MIN_HASHES)
    ),
    ("title_0", "country", "hours", "title_4", "library"),
    ("title_1", "hours", "title_5", "library"),
)
# Blocks that remain oversized are self-joined in tiles of about this many accounts.
_TILE_SIZE = 128

_SECONDS_PER_DAY = 86_400
_PAIR_KEY = ("console_a", "playerid_a", "console_b", "playerid_b")


def _get_cross_platform_titles(
    ownership: DataFrame, titles: DataFrame, n_accounts: int
) -> DataFrame:
    """Return each account's cross-platform titles with their ``rarity``. Exclusives cannot match across consoles."""
    cross_platform_titles = (
        titles.groupBy("title_key")
        .agg(count_distinct("console").alias("n"))
        .where("n > 1")
    )
    games = lookup(titles, cross_platform_titles, ["title_key"], "semi")
    account_titles = checkpoint(
        lookup(ownership, games, GAME_KEY_COLS)
        .select(*PLAYER_KEY_COLS, "title_key")
        .distinct()
    )
    rarities = account_titles.groupBy("title_key").agg(
        log1p(n_accounts / count("*")).alias("rarity")
    )
    return salted_lookup(account_titles, rarities, ["title_key"])


def _compute_activity_hours(events: DataFrame) -> DataFrame:
    """Return each account's circular mean vector of unlock time of day. Few or dispersed unlocks give a short vector."""
    angle = pmod("second", lit(_SECONDS_PER_DAY)) * (2 * math.pi / _SECONDS_PER_DAY)
    smoothed_count = count("*") + 1
    return events.groupBy(*PLAYER_KEY_COLS).agg(
        (F.sum(sin(angle)) / smoothed_count).alias("clock_x"),
        (F.sum(cos(angle)) / smoothed_count).alias("clock_y"),
    )


def _build_account_features(
    players: DataFrame, account_titles: DataFrame, events: DataFrame
) -> DataFrame:
    """Build the blocking and scoring features for each account. Unknown values are null."""
    libraries = account_titles.groupBy(*PLAYER_KEY_COLS).agg(
        F.sum("rarity").alias("rarity"),
        bit_xor(xxhash64("title_key")).alias("library"),
        *(
            F.min(xxhash64(lit(seed), "title_key")).alias(f"title_{seed}")
            for seed in range(_N_MIN_HASHES)
        ),
    )
    activity_hours = _compute_activity_hours(events).withColumn(
        "hours", expr("floor(atan2(clock_x, clock_y) * 2 / pi())")
    )
    nickname = match_key("nickname")
    profiles = players.select(
        *PLAYER_KEY_COLS,
        when(~nickname.isin(*NICKNAME_PLACEHOLDERS), nickname).alias("nickname"),
        when(~col("country").isin("", UNKNOWN), lower("country")).alias("country"),
    )
    nickname_counts = profiles.groupBy("nickname").agg(
        (count("*") - 1).alias("n_namesakes")
    )
    profiles = salted_lookup(profiles, nickname_counts, ["nickname"], how="left")
    return profiles.join(libraries, list(PLAYER_KEY_COLS), "left").join(
        activity_hours, list(PLAYER_KEY_COLS), "left"
    )


def _score_upper_bound(n_accounts: int) -> Column:
    """Return an account's score against a candidate that matches on every feature, plus a rounding margin."""
    nickname_weight = NICKNAME_MATCH_WEIGHT + ln(
        try_divide(lit(n_accounts), "n_namesakes")
    )
    return (
        coalesce(nickname_weight, lit(0.0))
        + when(isnotnull("country"), COUNTRY_MATCH_WEIGHT).otherwise(0.0)
        + SHARED_TITLE_WEIGHT * coalesce("rarity", lit(0.0))
        + HOURS_MATCH_WEIGHT * coalesce(hypot("clock_x", "clock_y"), lit(0.0))
        - math.log(n_accounts)
        + 1e-6
    )


def _generate_block_pairs(members: DataFrame) -> DataFrame:
    """Generate all pairs within each ``block`` of at most ``count`` accounts, using one join key per pair of tiles."""
    n_tiles = ceil(col("count") / _TILE_SIZE)
    tile = pmod(xxhash64(*PLAYER_KEY_COLS), n_tiles)
    all_tiles = explode(sequence(lit(0), n_tiles - 1))
    tiled = members.select(
        *PLAYER_KEY_COLS, "block", tile.alias("tile"), all_tiles.alias("other")
    )
    join_keys = ["block", "tile_a", "tile_b"]
    n_partitions = get_shuffle_partitions(members.sparkSession)
    left, right = (
        _suffix_columns(tiled, side, "block", "other")
        .withColumnRenamed("other", f"tile_{other_side}")
        .repartition(n_partitions, *join_keys)
        for side, other_side in ("ab", "ba")
    )
    return left.join(right, join_keys).select(*_PAIR_KEY)


def _generate_candidate_pairs(accounts: DataFrame, n_accounts: int) -> DataFrame:
    """Pair accounts that share the first small block on a blocking path, or its last block regardless of size.

    All accounts count towards block sizes, but those whose score upper bound is below ``MIN_LINK_SCORE``
    are not paired.
    """

    def build_block_keys(path_index: int, path: tuple[str, ...]) -> Column:
        block_keys = [
            xxhash64(lit(path_index), lit(depth), *path[: depth + 1])
            for depth in range(len(path))
        ]
        return when(isnotnull(path[0]), array(*block_keys))

    paths = posexplode(
        array(
            *(
                build_block_keys(*indexed_path)
                for indexed_path in enumerate(_BLOCKING_PATHS)
            )
        )
    ).alias("path", "blocks")

    def explode_blocks(df: DataFrame) -> DataFrame:
        return df.select(*PLAYER_KEY_COLS, paths).select(
            *PLAYER_KEY_COLS, "path", posexplode("blocks").alias("depth", "block")
        )

    eligible_accounts = accounts.where(_score_upper_bound(n_accounts) >= MIN_LINK_SCORE)
    block_sizes = checkpoint(
        explode_blocks(accounts).groupBy("block").count().where("count > 1")
    )
    small_blocks = block_sizes.where(col("count") <= _SMALL_BLOCK_SIZE)
    members = salted_lookup(
        explode_blocks(eligible_accounts),
        small_blocks.select("block"),
        ["block"],
        how="semi",
    ).groupBy(*PLAYER_KEY_COLS, "path")
    selected_blocks = checkpoint(members.agg(min_by("block", "depth").alias("block")))
    left, right = (_suffix_columns(selected_blocks, side, "block") for side in "ab")

    leaf_blocks = eligible_accounts.select(*PLAYER_KEY_COLS, paths).select(
        *PLAYER_KEY_COLS, element_at("blocks", -1).alias("block")
    )
    oversized_blocks = salted_lookup(
        leaf_blocks.where("block IS NOT NULL"),
        block_sizes.where(col("count") > _SMALL_BLOCK_SIZE),
        ["block"],
    )
    pairs = (
        left.join(right, "block")
        .select(*_PAIR_KEY)
        .union(_generate_block_pairs(checkpoint(oversized_blocks)))
    )
    return pairs.where("console_a < console_b").distinct()


def _suffix_columns(df: DataFrame, suffix: str, *excluded_cols: str) -> DataFrame:
    return df.withColumnsRenamed(
        {
            column: f"{column}_{suffix}"
            for column in df.columns
            if column not in excluded_cols
        }
    )


def _score_candidate_pairs(
    candidates: DataFrame,
    accounts: DataFrame,
    account_titles: DataFrame,
    n_accounts: int,
) -> DataFrame:
    titles_a = lookup(
        candidates,
        _suffix_columns(account_titles, "a", "title_key", "rarity"),
        _PAIR_KEY[:2],
    )
    shared_titles = lookup(
        titles_a,
        _suffix_columns(account_titles, "b", "title_key"),
        [*_PAIR_KEY[2:], "title_key"],
        "semi",
    )
    overlaps = shared_titles.groupBy(*_PAIR_KEY).agg(
        count("*").alias("n_shared"), F.sum("rarity").alias("shared")
    )
    pairs = candidates.join(overlaps, list(_PAIR_KEY), "left")
    pairs = lookup(
        lookup(pairs, _suffix_columns(accounts, "a"), _PAIR_KEY[:2]),
        _suffix_columns(accounts, "b"),
        _PAIR_KEY[2:],
    )
    comparisons = pairs.selectExpr(
        *_PAIR_KEY,
        "nickname_a = nickname_b AS same_nickname",
        "country_a = country_b AS same_country",
        "coalesce(n_shared, 0) AS n_shared_titles",
        # Large libraries share titles by chance, so scale the shared rarity by the weighted Jaccard similarity.
        "coalesce(shared * shared / (rarity_a + rarity_b - shared), 0) AS library_agreement",
        "clock_x_a * clock_x_b + clock_y_a * clock_y_b AS hours_agreement",
        "n_namesakes_a",
    )
    nickname_rarity = ln(try_divide(lit(n_accounts), "n_namesakes_a"))
    score = (
        _match_weight(
            "same_nickname",
            NICKNAME_MATCH_WEIGHT + nickname_rarity,
            NICKNAME_MISMATCH_WEIGHT,
        )
        + _match_weight("same_country", COUNTRY_MATCH_WEIGHT, COUNTRY_MISMATCH_WEIGHT)
        + SHARED_TITLE_WEIGHT * col("library_agreement")
        + HOURS_MATCH_WEIGHT * coalesce("hours_agreement", lit(0.0))
        - math.log(n_accounts)
    )
    return comparisons.withColumn("score", F.round(score, 6)).drop("n_namesakes_a")


def _match_weight(
    match_col: str, match_weight: Column | float, mismatch_weight: float
) -> Column:
    """Return a field's contribution to the score, or zero if it is null for either account."""
    return (
        when(col(match_col), match_weight)
        .when(~col(match_col), mismatch_weight)
        .otherwise(0.0)
    )


def link_accounts(
    players: DataFrame, ownership: DataFrame, titles: DataFrame, events: DataFrame
) -> DataFrame:
    """Return the mutual best matches for each pair of consoles, excluding ties, with their comparison features."""
    players = checkpoint(players)
    n_accounts = max(players.count(), 1)
    account_titles = checkpoint(
        _get_cross_platform_titles(ownership, titles, n_accounts)
    )
    accounts = checkpoint(_build_account_features(players, account_titles, events))
    scored_pairs = _score_candidate_pairs(
        checkpoint(_generate_candidate_pairs(accounts, n_accounts)),
        accounts,
        account_titles,
        n_accounts,
    )
    rank_windows = (
        Window.partitionBy("console_a", "console_b", f"playerid_{side}").orderBy(
            desc("score")
        )
        for side in "ab"
    )
    max_rank = greatest(*(count("*").over(window) for window in rank_windows))
    return (
        scored_pairs.where(f"score >= {MIN_LINK_SCORE}")
        .withColumn("n", max_rank)
        .where("n = 1")
        .drop("n")
    )


def cross_console_account_linking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Link each person's accounts across consoles by nickname, country, library and activity hours."""
    entities = Entities(spark, source_dir)
    return link_accounts(
        entities.players(),
        entities.ownership(),
        entities.titles(),
        entities.events(),
    )
