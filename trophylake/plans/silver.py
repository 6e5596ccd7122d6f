"""The silver layer: cleaned and typed bronze tables.

A cleaning rule is a plain ``DataFrame -> DataFrame`` function. Rules never fail on invalid values or
deduplicate rows, and they pass through lineage and unknown columns. Only the price rule shuffles.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    struct,
)

from trophylake.entities.prices import (
    STAR_CURRENCY,
    dollar_snapshots,
    build_price_versions,
)
from trophylake.functions.lists import compact_members, integer_members
from trophylake.functions.parsing import is_achievement_id, read_date, read_integer
from trophylake.functions.text import (
    device_name,
    coalesce_unknown,
    composite_id,
    qualified_id,
    strip_quotes,
    tidy,
)
from trophylake.operators.rows import quoted_name, union_by_name
from trophylake.plans.bronze import load_landed
from trophylake.runtime import run_concurrently
from trophylake.sources.csv_exports import LINEAGE_COLUMNS
from trophylake.sources.exports import (
    ACHIEVEMENTS,
    EXPORTS,
    GAME_LIST_COLUMNS,
    GAMES,
    HISTORY,
    LIBRARIES,
    PLAYERS,
    PRICES,
    Export,
)
from trophylake.sources.records import Records, conform_to_export_schema
from trophylake.sources.warehouse import Warehouse

CleaningRule = Callable[[DataFrame], DataFrame]

PROVENANCE_COLUMNS = ("delivered_on", *LINEAGE_COLUMNS)


def _get_extra_columns(bronze: DataFrame, export: Export) -> list[str]:
    """Return the provenance columns and any columns outside the export's expected schema."""
    known_cols = {
        *export.columns,
        export.key_column,
        "source_folder",
        *PROVENANCE_COLUMNS,
    }
    return [
        *PROVENANCE_COLUMNS,
        *(
            quoted_name(name)
            for name in bronze.columns
            if name.lower() not in known_cols
        ),
    ]


def clean_games(bronze: DataFrame) -> DataFrame:
    """Drop games with a null title, parse list columns into arrays and set ``platform`` to the console."""
    return bronze.where("title IS NOT NULL").select(
        "unique_gameid",
        coalesce_unknown("gameid").alias("gameid"),
        "title",
        col("source_folder").alias("platform"),
        device_name("platform").alias("subplatform"),
        *(compact_members(name).alias(name) for name in GAME_LIST_COLUMNS),
        read_date("release_date").alias("release_date"),
        *_get_extra_columns(bronze, GAMES),
    )


def clean_achievements(bronze: DataFrame) -> DataFrame:
    """Keep achievements with a well-formed id and a non-null game id, and strip quotes around their text."""
    return bronze.where(
        is_achievement_id("achievementid") & isnotnull("gameid")
    ).select(
        "unique_achievementid",
        "achievementid",
        "gameid",
        *(
            coalesce_unknown(strip_quotes(name)).alias(name)
            for name in ("title", "description")
        ),
        "source_folder",
        *_get_extra_columns(bronze, ACHIEVEMENTS),
    )


def clean_prices(bronze: DataFrame) -> DataFrame:
    """Collapse snapshots into USD price versions, taking other columns from each version's first snapshot."""
    extra_cols = [
        name for name in _get_extra_columns(bronze, PRICES) if name != "delivered_on"
    ]
    snapshots = dollar_snapshots(
        bronze.withColumn("snapshot", struct("eur", "jpy", *extra_cols)), "snapshot"
    )
    return build_price_versions(snapshots).select(
        qualified_id("gameid", "console").alias("unique_gameid"),
        col("console").alias("source_folder"),
        "gameid",
        "price",
        lit(STAR_CURRENCY).alias("currency"),
        "start_date",
        "end_date",
        col("previous").alias("prev_price"),
        "delivered_on",
        "snapshot.*",
    )


def clean_history(bronze: DataFrame) -> DataFrame:
    """Parse player id and date, and key each row by player, achievement and console. No rows are dropped."""
    return bronze.select(
        composite_id("playerid", "unique_achievementid").alias("unique_achievementid"),
        read_integer("playerid").alias("playerid"),
        "achievementid",
        read_date("date_acquired").alias("date_acquired"),
        "source_folder",
        *_get_extra_columns(bronze, HISTORY),
    )


def clean_libraries(bronze: DataFrame) -> DataFrame:
    """Parse each library into an array of game ids and count them. Private libraries get a count of 0."""
    return bronze.withColumn("library", integer_members("library")).select(
        "unique_playerid",
        "playerid",
        "library",
        coalesce(array_size("library"), lit(0))
        .cast("bigint")
        .alias("no_purchased_games"),
        "source_folder",
        *_get_extra_columns(bronze, LIBRARIES),
    )


def clean_players(bronze: DataFrame) -> DataFrame:
    """Fill missing text and trim nickname and country."""
    return bronze.select(
        "unique_playerid",
        coalesce_unknown("playerid").alias("playerid"),
        tidy("nickname").alias("nickname"),
        tidy("country").alias("country"),
        "source_folder",
        *_get_extra_columns(bronze, PLAYERS),
    )


# Listed in build order: game tables first, then player tables.
CLEANING_RULES: Mapping[Export, CleaningRule] = {
    GAMES: clean_games,
    ACHIEVEMENTS: clean_achievements,
    PRICES: clean_prices,
    HISTORY: clean_history,
    LIBRARIES: clean_libraries,
    PLAYERS: clean_players,
}


def refine(
    warehouse: Warehouse, export: Export, rule: CleaningRule | None = None
) -> None:
    """Rebuild an export's silver table from its bronze table, using ``rule`` or the default cleaning rule."""
    bronze = conform_to_export_schema(warehouse.table(export.bronze), export)
    cleaned = bronze.transform(rule or CLEANING_RULES[export])
    warehouse.replace(
        export.silver, cleaned, loads=warehouse.entry(export.bronze).loads
    )


def process_new_loads(
    warehouse: Warehouse,
    export: Export,
    rule: CleaningRule | None = None,
    row_wise: bool = False,
) -> None:
    """Update an export's silver table with the loads appended to its bronze table.

    Row-wise rules run incrementally: only new loads are cleaned and appended. All default rules except the
    price rule are row-wise; set ``row_wise`` if a custom rule is too. For other rules, or after a full load,
    the table is rebuilt.
    """
    rule = rule or CLEANING_RULES[export]
    row_wise = row_wise or (rule is CLEANING_RULES[export] and export != PRICES)
    loads = warehouse.entry(export.bronze).loads
    silver = warehouse.entry(export.silver)
    if silver and silver.loads == loads:
        return
    if (
        row_wise
        and silver
        and silver.loads
        and silver.loads == loads[: len(silver.loads)]
    ):
        for load in loads[len(silver.loads) :]:
            warehouse.append(
                export.silver,
                rule(
                    conform_to_export_schema(
                        warehouse.load(export.bronze, load), export
                    )
                ),
                load,
            )
    else:
        refine(warehouse, export, rule)


def run_silver(
    warehouse: Warehouse, rules: Mapping[Export, CleaningRule] | None = None
) -> DataFrame:
    """Clean all six bronze tables and return :func:`silver_report`. ``rules`` override the defaults."""
    effective_rules = {**CLEANING_RULES, **(rules or {})}
    run_concurrently(
        warehouse.spark,
        lambda export: refine(warehouse, export, effective_rules[export]),
        effective_rules,
    )
    return silver_report(warehouse)


def silver_report(warehouse: Warehouse) -> DataFrame:
    """Return bronze and silver row counts per table and console, read from the stored tables."""

    def tag_rows(export: Export, table: str, console_col: str) -> DataFrame:
        return warehouse.table(table).selectExpr(
            f"'{export.table}' AS table_name",
            f"{console_col} AS console",
            f"{table == export.silver} AS cleaned",
        )

    bronze = [tag_rows(export, export.bronze, "source_folder") for export in EXPORTS]
    silver = [
        tag_rows(
            export, export.silver, "platform" if export == GAMES else "source_folder"
        )
        for export in EXPORTS
    ]
    return (
        union_by_name(bronze + silver)
        .groupBy("table_name", "console")
        .agg(
            expr("count_if(NOT cleaned) AS n_bronze"),
            expr("count_if(cleaned) AS n_silver"),
        )
    )


def _build_scratch_table(
    spark: SparkSession, source_dir: str, export: Export
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    load_landed(warehouse, Records(spark, source_dir), export)
    refine(warehouse, export)
    return warehouse.table(export.silver).drop(*PROVENANCE_COLUMNS)


def silver_games_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return the cleaned game catalogue."""
    return _build_scratch_table(spark, source_dir, GAMES)


def silver_achievements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return the valid achievement definitions."""
    return _build_scratch_table(spark, source_dir, ACHIEVEMENTS)


def silver_games_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return the USD price versions."""
    versions = _build_scratch_table(spark, source_dir, PRICES)
    return versions.select(
        "source_folder", "gameid", "price", "currency", "start_date", "end_date"
    )


def silver_achievements_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return the typed unlock history."""
    return _build_scratch_table(spark, source_dir, HISTORY)


def silver_purchased_games(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return the libraries as arrays of game ids."""
    return _build_scratch_table(spark, source_dir, LIBRARIES)


def silver_players(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return the cleaned player records."""
    return _build_scratch_table(spark, source_dir, PLAYERS)


def silver_layer_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest the landed records into bronze, clean all six tables and report input and output row counts."""
    warehouse = Warehouse.scratch(spark)
    reader = Records(spark, source_dir)
    run_concurrently(
        spark, lambda export: load_landed(warehouse, reader, export), EXPORTS
    )
    return run_silver(warehouse)
