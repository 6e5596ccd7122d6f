"""Cleaning rules that deduplicate dimensions to prevent join fan-out in the fact table.

The default rules keep every delivered row, so a player delivered twice gets two surrogate keys and two fact
rows per unlock. These rules keep only the latest row for each game, achievement, player and library.
Pass them to :func:`~trophylake.plans.silver.run_silver` or :func:`~trophylake.plans.refresh.run_refresh`.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from trophylake.functions.parsing import read_integer
from trophylake.operators.joins import lookup
from trophylake.operators.latest import get_latest_records
from trophylake.plans.gold import FACT, publish_scratch_star
from trophylake.plans.silver import CLEANING_RULES, CleaningRule
from trophylake.sources.exports import ACHIEVEMENTS, GAMES, LIBRARIES, PLAYERS, Export
from trophylake.sources.records import with_key


def clean_latest(export: Export, bronze: DataFrame) -> DataFrame:
    """Apply the export's default cleaning rule and keep the latest delivered row per id and console.

    Integer ids are normalized first, since fact joins treat ``07`` and ``7`` as the same id. Rows with a
    null id are deduplicated to one row per console.
    """
    normalized_id = coalesce(
        read_integer(export.id_column).cast("string"), export.id_column
    )
    cleaned_df = CLEANING_RULES[export](
        with_key(bronze.withColumn(export.id_column, normalized_id), export)
    )
    return get_latest_records(cleaned_df, [export.key_column], ["delivered_on"])


LATEST_ONLY_RULES: Mapping[Export, CleaningRule] = {
    export: partial(clean_latest, export)
    for export in (GAMES, ACHIEVEMENTS, PLAYERS, LIBRARIES)
}

# Each dimension's join key, followed by the label columns it adds to the fact table. A join leaves equal labels
# adjacent, so they compress well in the next shuffle. Dimensions are therefore joined coarse to fine, players last.
_LABELS = {
    "dim_prices": ("price_key", "price"),
    "dim_games": ("game_key", "title AS game_title"),
    "dim_achievement": (
        "achievement_key",
        "achievementid",
        "title AS achievement_title",
    ),
    "dim_players": ("player_key", "playerid", "nickname", "country"),
}
_LABEL_ORDER = (
    "playerid",
    "nickname",
    "country",
    "game_title",
    "achievementid",
    "achievement_title",
    "price",
)


def fact_latest_dimensions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the fact table over latest-only dimensions and return it with their labels, without join fan-out."""
    publish_scratch_star(spark, source_dir, [FACT], LATEST_ONLY_RULES)
    fact_df = spark.table(f"gold.{FACT}")
    for view, (join_key, *label_cols) in _LABELS.items():
        fact_df = lookup(
            fact_df,
            spark.table(f"gold.{view}").selectExpr(join_key, *label_cols),
            [join_key],
        ).drop(join_key)
    return fact_df.select(*fact_df.drop(*_LABEL_ORDER).columns, *_LABEL_ORDER)
