"""Gold layer: a star schema of fourteen persistent views.

Assigning surrogate keys in a view would sort the whole table on every read, so each view reads a backing
table, ``gold.stored_<view>``, whose keys are assigned once per run. Keys change between runs, so a reader must
never mix two runs. Each run (a release) is therefore a partition of every backing table, and all views filter
on the release id in the ``releases.current`` view. Replacing that view switches the whole star schema at once.
Within a release, the fact table is partitioned by month, so date filters skip the files of other months.
"""

import dataclasses
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, trunc

from trophylake.operators.distinct import key_counts
from trophylake.operators.joins import lookup
from trophylake.operators.months import MONTH_COLUMN, month_sql, with_month
from trophylake.operators.rows import create_literal_df, union_by_name
from trophylake.operators.star import bridge, flatten_bridges, build_value_dimension
from trophylake.plans import dimensions, facts
from trophylake.plans.silver import CLEANING_RULES, CleaningRule
from trophylake.runtime import run_concurrently
from trophylake.sources.catalog import Layout, TableEntry, parse_partition_values
from trophylake.sources.exports import (
    ACHIEVEMENTS,
    EXPORTS,
    GAMES,
    HISTORY,
    LIBRARIES,
    PLAYERS,
    PRICES,
    Export,
)
from trophylake.sources.records import Records
from trophylake.sources.warehouse import LOAD_ID, Warehouse, as_load_partition


@dataclass(frozen=True)
class GameListSpec:
    """An array column of the games table, with the key and value column names of its dimension."""

    column: str
    key: str
    value: str

    @property
    def dimension(self) -> str:
        return f"dim_{self.column}"

    @property
    def bridge(self) -> str:
        return f"bridge_game_{self.column}"

    def build_dimension(self, silver_games: DataFrame) -> DataFrame:
        return build_value_dimension(silver_games, self.column, self.value, self.key)

    def build_bridge(self, keyed_games: DataFrame, dimension: DataFrame) -> DataFrame:
        return bridge(keyed_games, "game_key", self.column, dimension)


# Published column names for the four multivalued dimensions: array column, key and value.
PUBLISHERS = GameListSpec("publishers", "publishers_key", "publisher_name")
DEVELOPERS = GameListSpec("developers", "developers_key", "developer_name")
GENRES = GameListSpec("genres", "genres_key", "genre")
LANGUAGES = GameListSpec("supported_languages", "languages_key", "language")
GAME_LIST_SPECS = (PUBLISHERS, DEVELOPERS, GENRES, LANGUAGES)

FACT = "fact_achievement"
FLAT_VIEW = "games_flat"
_NUMBERED_HISTORY = "numbered_history"
_FACT_INPUTS = (
    _NUMBERED_HISTORY,
    "dim_players",
    "dim_games",
    "dim_achievement",
    "dim_prices",
)


class _BuildStep(NamedTuple):
    """A table's build function, input tables and storage layout."""

    build: Callable[..., DataFrame]
    inputs: Sequence[Export | str]
    layout: Layout = Layout()

    def run(self, read_table: Callable[..., DataFrame]) -> DataFrame:
        return self.build(*map(read_table, self.inputs))


def _build_fact(keyed_history: DataFrame, *dim_dfs: DataFrame) -> DataFrame:
    # The writer needs this sort by month anyway. Keys increase with the date, so filters on either skip row groups.
    fact_df = facts.build_unlock_fact(keyed_history, facts.Dimensions(*dim_dfs))
    return with_month(fact_df, "date_acquired").sortWithinPartitions(
        MONTH_COLUMN, "fact_key"
    )


# Phase 1: tables that are built from silver and assigned surrogate keys.
_KEYED_STEPS = {
    _NUMBERED_HISTORY: _BuildStep(facts.numbered_history, [HISTORY]),
    "dim_players": _BuildStep(dimensions.player_dimension, [PLAYERS, LIBRARIES]),
    "dim_prices": _BuildStep(dimensions.price_dimension, [PRICES]),
    "dim_achievement": _BuildStep(dimensions.achievement_dimension, [ACHIEVEMENTS]),
    "dim_games": _BuildStep(dimensions.game_dimension, [GAMES]),
    **{
        spec.dimension: _BuildStep(spec.build_dimension, [GAMES])
        for spec in GAME_LIST_SPECS
    },
}

# Phase 2: fact and bridge tables that reference those keys, built from the phase 1 tables.
_LINKED_STEPS = {
    FACT: _BuildStep(
        _build_fact,
        _FACT_INPUTS,
        Layout([MONTH_COLUMN], {MONTH_COLUMN: month_sql("date_acquired")}),
    ),
    **{
        spec.bridge: _BuildStep(spec.build_bridge, ["dim_games", spec.dimension])
        for spec in GAME_LIST_SPECS
    },
}

# Each view's leading key column, with the views in dependency order.
VIEWS = {
    "dim_players": "player_key",
    "dim_prices": "price_key",
    "dim_achievement": "achievement_key",
    "dim_games": "game_key",
    **{spec.dimension: spec.key for spec in GAME_LIST_SPECS},
    **{spec.bridge: "game_key" for spec in GAME_LIST_SPECS},
    FLAT_VIEW: "game_key",
    FACT: "fact_key",
}


def _backing_table_name(view: str) -> str:
    return f"gold.stored_{'dim_games' if view == FLAT_VIEW else view}"


STORED_TABLES = sorted(set(map(_backing_table_name, VIEWS)))
_CURRENT_RELEASE = "releases.current"

StarSchema = Mapping[str, DataFrame]


def _build_view_query(view: str, source: str) -> str:
    game_columns = ", ".join(dimensions.GAME_COLUMNS)
    if view == FLAT_VIEW:
        # Exploding each game's arrays produces the same rows as the eight-way star join, without a shuffle.
        value_columns = ", ".join(spec.value for spec in GAME_LIST_SPECS)
        lateral_views = " ".join(
            f"LATERAL VIEW OUTER explode(array_distinct({spec.column})) AS {spec.value}"
            for spec in GAME_LIST_SPECS
        )
        return f"SELECT {game_columns}, {value_columns} FROM {source} {lateral_views}"
    columns_by_view = {"dim_games": game_columns, FACT: ", ".join(facts.FACT_COLUMNS)}
    return f"SELECT {columns_by_view.get(view, '*')} FROM {source}"


def _get_release_partitions(
    entry: TableEntry, release_id: str | None
) -> dict[str, str]:
    return {
        path: folder
        for path, folder in entry.partitions.items()
        if parse_partition_values(path)[0] == release_id
    }


def _resolve_build_steps(views: Collection[str]) -> tuple[list[str], list[str]]:
    """Return the names of the keyed and linked build steps required for ``views``."""
    if unknown_views := set(views) - set(VIEWS):
        raise ValueError(f"The star has no view {', '.join(sorted(unknown_views))}")
    required_names = {
        *views,
        *(spec.bridge for spec in GAME_LIST_SPECS if FLAT_VIEW in views),
    }
    linked_names = [name for name in _LINKED_STEPS if name in required_names]
    required_names.update(*(_LINKED_STEPS[name].inputs for name in linked_names))
    return [name for name in _KEYED_STEPS if name in required_names], linked_names


@dataclass(frozen=True)
class StagedStar:
    """A star schema that has been written but is not yet visible to readers."""

    warehouse: Warehouse
    tables: Mapping[str, TableEntry]
    view_names: Collection[str]
    release_id: str

    def views(self) -> StarSchema:
        """Return a preview of each view over the staged tables."""
        staged_dfs = {
            entry.name: self.warehouse.read_staged(entry)
            for entry in self.tables.values()
        }
        sql = self.warehouse.spark.sql
        return {
            view: sql(
                _build_view_query(view, "{rows}"),
                rows=staged_dfs[_backing_table_name(view)],
            )
            for view in self.view_names
        }

    def release(self) -> None:
        """Atomically replace the published star schema with this one. Safe to retry after a failure."""
        warehouse = self.warehouse
        current_release_id = get_current_release(self.warehouse)

        def add_partition(staged_entry: TableEntry) -> None:
            existing_entry = warehouse.entry(staged_entry.name)
            new_entry = as_load_partition(staged_entry, self.release_id)
            if not existing_entry or existing_entry.location != staged_entry.location:
                current_partitions = (
                    _get_release_partitions(existing_entry, current_release_id)
                    if existing_entry
                    else {}
                )
                warehouse.publish(
                    dataclasses.replace(
                        new_entry, partitions=current_partitions | new_entry.partitions
                    )
                )

        run_concurrently(warehouse.spark, add_partition, self.tables.values())
        warehouse.files.write_text(
            f"{warehouse.root}/_releases/{len(_list_release_folders(warehouse)) + 1:06d}",
            self.release_id,
        )
        create_views(warehouse, self.view_names)


def _list_release_folders(warehouse: Warehouse) -> list[str]:
    releases_dir = f"{warehouse.root}/_releases"
    return [
        f"{releases_dir}/{name}"
        for name in warehouse.files.names(releases_dir)
        if name.isdigit()
    ]


def get_current_release(warehouse: Warehouse) -> str | None:
    """Return the id of the latest committed release, or None if there is none."""
    release_paths = _list_release_folders(warehouse)
    return warehouse.files.read_text(release_paths[-1]) if release_paths else None


def _get_silver_versions(warehouse: Warehouse) -> list[str]:
    entries = (warehouse.entry(export.silver) for export in EXPORTS)
    return [f"{entry.name}@{entry.version}" for entry in entries if entry]


def is_star_current(warehouse: Warehouse) -> bool:
    """Return whether the published star schema was built from the current silver table versions."""
    fact_entry = warehouse.entry(_backing_table_name(FACT))
    return fact_entry is not None and fact_entry.loads == [
        get_current_release(warehouse),
        *_get_silver_versions(warehouse),
    ]


def stage_star(
    warehouse: Warehouse, views: Collection[str] = tuple(VIEWS)
) -> StagedStar:
    """Stage ``views`` and their dependencies from the silver tables, leaving the published release unchanged."""
    keyed_names, linked_names = _resolve_build_steps(views)
    staged_entries: dict[str, TableEntry] = {}
    release_id = uuid.uuid4().hex[:12]
    load_ids = [release_id, *_get_silver_versions(warehouse)]

    def build_keyed_table(name: str) -> DataFrame:
        df = _KEYED_STEPS[name].run(lambda export: warehouse.table(export.silver))
        if name not in VIEWS:
            return df
        staged_entries[name] = warehouse.stage(
            _backing_table_name(name), df, loads=load_ids
        )
        return warehouse.read_staged(staged_entries[name])

    def build_linked_table(name: str) -> None:
        staged_entries[name] = warehouse.stage(
            _backing_table_name(name),
            _LINKED_STEPS[name].run(keyed_dfs.get),
            _LINKED_STEPS[name].layout,
            load_ids,
        )

    keyed_dfs = dict(
        zip(
            keyed_names,
            run_concurrently(warehouse.spark, build_keyed_table, keyed_names),
            strict=True,
        )
    )
    run_concurrently(warehouse.spark, build_linked_table, linked_names)
    return StagedStar(warehouse, staged_entries, {*staged_entries, *views}, release_id)


def publish_star(warehouse: Warehouse, views: Collection[str] = tuple(VIEWS)) -> None:
    """Build and release a star schema. Views left out of it become empty, since their keys would no longer match."""
    stage_star(warehouse, views).release()


def create_views(warehouse: Warehouse, views: Collection[str] = tuple(VIEWS)) -> None:
    """Register the current release's views in the session catalog."""
    for view in views:
        warehouse.attach(_backing_table_name(view))
    warehouse.create_view(
        _CURRENT_RELEASE, f"SELECT '{get_current_release(warehouse)}' AS release"
    )

    def register_view(view: str) -> None:
        release_filter = f"{LOAD_ID} = (SELECT release FROM {_CURRENT_RELEASE})"
        source = f"(SELECT * EXCEPT ({LOAD_ID}) FROM {_backing_table_name(view)} WHERE {release_filter})"
        warehouse.create_view(f"gold.{view}", _build_view_query(view, source))

    run_concurrently(warehouse.spark, register_view, views)


def published_star(spark: SparkSession) -> StarSchema:
    """Return the fourteen gold views from the session catalog, keyed by name."""
    return {view: spark.table(f"gold.{view}") for view in VIEWS}


def retire_other_releases(warehouse: Warehouse) -> None:
    """Drop all but the current release from the backing tables, which otherwise retain one more for active readers."""
    release_id = get_current_release(warehouse)

    def drop_stale_partitions(name: str) -> None:
        entry = warehouse.entry(name)
        if stale_partitions := entry.partitions.keys() - _get_release_partitions(
            entry, release_id
        ):
            empty_entry = warehouse.stage(
                name, warehouse.table(name).limit(0), entry.layout, entry.loads
            )
            warehouse.publish_partitions(empty_entry, stale_partitions)

    run_concurrently(
        warehouse.spark, drop_stale_partitions, filter(warehouse.exists, STORED_TABLES)
    )


def run_gold(warehouse: Warehouse) -> DataFrame:
    """Publish the full star schema from the stored silver tables and return :func:`gold_report`."""
    publish_star(warehouse)
    return gold_report(warehouse.spark)


def gold_report(spark: SparkSession) -> DataFrame:
    """Report the row count, distinct leading key count and maximum key of each gold view in the catalog."""
    keys_df = union_by_name(
        spark.table(f"gold.{view}").selectExpr(
            f"'{view}' AS view_name", f"{key} AS key"
        )
        for view, key in VIEWS.items()
    )
    # Add a null-key placeholder row per view so that empty views still appear in the report.
    placeholder_df = create_literal_df(spark, view_name=list(VIEWS))
    return key_counts(union_by_name([keys_df, placeholder_df]), ["view_name"], "key")


def monthly_fact_summary(spark: SparkSession) -> DataFrame:
    """Summarize published facts per console and month: fact, history row, player and game counts, and total price."""
    group_cols = ["console", "month"]
    fact_df = spark.table(f"gold.{FACT}").withColumn(
        "month", trunc("date_acquired", "month")
    )
    prices = spark.table("gold.dim_prices").select("price_key", "price")
    agg_exprs = [
        "sum(count) n_facts",
        "count(DISTINCT game_key) n_game_keys",
        "sum(price * count) price_total",
    ]
    priced_df = lookup(
        fact_df.groupBy(*group_cols, "game_key", "price_key").count(),
        prices,
        ["price_key"],
    )
    summary = priced_df.groupBy(*group_cols).agg(*map(expr, agg_exprs))
    # Multiple distinct counts in one aggregation would expand every fact row once per count.
    for key, alias in (("fact_key", "n_history_rows"), ("player_key", "n_player_keys")):
        summary = summary.join(
            key_counts(fact_df, group_cols, key).selectExpr(
                *group_cols, f"n_keys AS {alias}"
            ),
            group_cols,
            "left",
        )
    count_cols = ["n_facts", "n_history_rows", "n_player_keys", "n_game_keys"]
    return summary.select(
        *group_cols, *count_cols, col("price_total").cast("decimal(22, 2)")
    )


def _clean_export(records: Records, export: Export) -> DataFrame:
    return CLEANING_RULES[export](records.bronze(export))


def publish_scratch_star(
    spark: SparkSession,
    source_dir: str,
    views: Collection[str],
    rule_overrides: Mapping[Export, CleaningRule] | None = None,
) -> None:
    """Write the silver tables required for ``views`` to a scratch warehouse and publish the views from them."""
    warehouse = Warehouse.scratch(spark)
    records = Records(spark, source_dir)
    cleaning_rules = {**CLEANING_RULES, **(rule_overrides or {})}

    def write_silver(export: Export) -> None:
        warehouse.replace(export.silver, cleaning_rules[export](records.bronze(export)))

    keyed_names, _ = _resolve_build_steps(views)
    run_concurrently(
        spark,
        write_silver,
        dict.fromkeys(
            export for name in keyed_names for export in _KEYED_STEPS[name].inputs
        ),
    )
    publish_star(warehouse, views)


def _build_scratch_view(spark: SparkSession, source_dir: str, view: str) -> DataFrame:
    publish_scratch_star(spark, source_dir, [view])
    return spark.table(f"gold.{view}")


def _build_scratch_bridge(
    spark: SparkSession, source_dir: str, spec: GameListSpec
) -> DataFrame:
    bridge_df = _build_scratch_view(spark, source_dir, spec.bridge)
    return lookup(bridge_df, spark.table(f"gold.{spec.dimension}"), [spec.key])


def _build_fact_inputs(
    spark: SparkSession, source_dir: str
) -> tuple[DataFrame, facts.Dimensions]:
    build_silver = partial(_clean_export, Records(spark, source_dir))
    keyed_history, *dim_dfs = run_concurrently(
        spark, lambda name: _KEYED_STEPS[name].run(build_silver), _FACT_INPUTS
    )
    return keyed_history, facts.Dimensions(*dim_dfs)


def gold_dim_players(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish and return the player dimension."""
    return _build_scratch_view(spark, source_dir, "dim_players")


def gold_dim_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish and return the price dimension."""
    return _build_scratch_view(spark, source_dir, "dim_prices")


def gold_dim_achievement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish and return the achievement dimension."""
    return _build_scratch_view(spark, source_dir, "dim_achievement")


def gold_dim_games(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish and return the game dimension."""
    return _build_scratch_view(spark, source_dir, "dim_games")


def gold_publishers_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the publisher dimension and its bridge table; return each bridge row with the publisher name."""
    return _build_scratch_bridge(spark, source_dir, PUBLISHERS)


def gold_developers_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the developer dimension and its bridge table; return each bridge row with the developer name."""
    return _build_scratch_bridge(spark, source_dir, DEVELOPERS)


def gold_genres_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the genre dimension and its bridge table; return each bridge row with the genre."""
    return _build_scratch_bridge(spark, source_dir, GENRES)


def gold_languages_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the language dimension and its bridge table; return each bridge row with the language."""
    return _build_scratch_bridge(spark, source_dir, LANGUAGES)


def gold_games_flat(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish and return each game with every combination of publisher, developer, genre and language."""
    return _build_scratch_view(spark, source_dir, FLAT_VIEW)


def games_flat_from_bridges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the flat view by joining the published dimensions and bridge tables, as a downstream query would."""
    publish_scratch_star(spark, source_dir, [spec.bridge for spec in GAME_LIST_SPECS])
    bridge_dim_pairs = [
        (spark.table(f"gold.{spec.bridge}"), spark.table(f"gold.{spec.dimension}"))
        for spec in GAME_LIST_SPECS
    ]
    return flatten_bridges(spark.table("gold.dim_games"), bridge_dim_pairs)


def gold_fact_achievement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the unlock fact table and its four dimensions, and return the fact table."""
    return _build_scratch_view(spark, source_dir, FACT)


def gold_layer_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish all fourteen views and report their sizes."""
    publish_scratch_star(spark, source_dir, VIEWS)
    return gold_report(spark)


def fact_all_price_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each unlock with every price version of its game, to compare prices before, at and after the unlock."""
    return facts.build_unlock_fact_with_all_prices(
        *_build_fact_inputs(spark, source_dir)
    )


def fact_optional_lookups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a fact table with one row per history row, even when dimension rows are missing or duplicated."""
    return facts.build_complete_unlock_fact(*_build_fact_inputs(spark, source_dir))


def fact_loss_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile fact and history row counts: rows dropped by each join and rows added by duplicate matches."""
    records = Records(spark, source_dir)
    inputs = (HISTORY, PLAYERS, LIBRARIES, GAMES, ACHIEVEMENTS, PRICES)
    return facts.count_dropped_fact_rows(
        *(_clean_export(records, export) for export in inputs)
    )
