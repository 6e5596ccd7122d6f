"""Check physical plan properties that query results on small datasets cannot reveal."""

import re

import pytest
from pyspark.sql.functions import trunc

from tests.support import assert_matches_sql, largest_task_share, physical_plan, rows_of
from trophylake.analytics import standings
from trophylake.entities.unlocks import first_unlocks
from trophylake.incremental.batches import split_delivery_batches
from trophylake.models.recommendations import recommend_games
from trophylake.models.segments import player_measures
from trophylake.operators.intervals import (
    compute_rolling_counts,
    build_validity_intervals,
)
from trophylake.plans.gold import (
    fact_loss_reconciliation,
    gold_fact_achievement,
    gold_layer_run,
    monthly_fact_summary,
)
from trophylake.plans.latest_only import fact_latest_dimensions
from trophylake.plans.silver import CLEANING_RULES
from trophylake.quality import timeliness
from trophylake.quality.keys import orphan_reference_audit
from trophylake.sources.exports import ACHIEVEMENTS, GAMES, HISTORY, LIBRARIES, PLAYERS
from trophylake.sources.records import Records


@pytest.fixture(autouse=True)
def whole_scan_details(configure):
    configure("spark.sql.maxMetadataStringLength", 10_000)


def test_late_delivery_report_prunes_unused_columns(spark, small_landing):
    plan = physical_plan(timeliness.late_delivery_report(spark, small_landing))
    assert (
        "ReadSchema: struct<date_acquired:string,source_folder:string,delivered_on:date>"
        in plan
    )


def test_batch_date_filter_is_pushed_down_and_strings_are_parsed_once(
    spark, small_landing
):
    _, batch, _ = split_delivery_batches(Records(spark, small_landing).history())
    plan = physical_plan(first_unlocks(batch))
    assert (
        "GreaterThanOrEqual(delivered_on,2024-01-01), LessThan(delivered_on,2024-07-01)"
        in plan
    )
    assert plan.count("RLIKE") == 3
    assert plan.count("Exchange") == 1


@pytest.mark.parametrize(
    "export",
    [GAMES, ACHIEVEMENTS, HISTORY, LIBRARIES, PLAYERS],
    ids=lambda export: export.table,
)
def test_cleaning_non_price_exports_does_not_shuffle(spark, small_landing, export):
    assert "Exchange" not in physical_plan(
        CLEANING_RULES[export](Records(spark, small_landing).bronze(export))
    )


def test_leaderboard_applies_top_n_limit_before_shuffle(spark, small_landing):
    plan = physical_plan(standings.country_leaderboard(spark, small_landing))
    assert re.search("WindowGroupLimit .*, 10, Partial", plan)


@pytest.mark.usefixtures("many_partitions")
def test_validity_intervals_spread_skewed_key_across_tasks(spark):
    snapshots = spark.range(50_000).selectExpr(
        "1 AS key", "date_from_unix_date(id % 730) AS day", "id AS price"
    )
    assert (
        largest_task_share(build_validity_intervals(snapshots, ["key"], "day", "price"))
        < 0.6
    )


@pytest.mark.usefixtures("many_partitions")
def test_rolling_counts_spread_skewed_key_across_tasks(spark):
    events = spark.range(50_000).selectExpr("1 AS key", "id * 7 AS second")
    assert (
        largest_task_share(
            compute_rolling_counts(events, ["key"], "second", 60).where("load > 0")
        )
        < 0.6
    )


@pytest.mark.usefixtures("many_partitions")
def test_each_fact_file_contains_one_month_after_shuffle_joins(spark, small_landing):
    fact_df = gold_fact_achievement(spark, small_landing)
    assert_matches_sql(fact_df, small_landing, "gold_fact_achievement")
    assert "EqualTo(date_acquired,2024-03-01)" in physical_plan(
        fact_df.where("date_acquired = DATE '2024-03-01'")
    )

    stored_df = spark.table("gold.stored_fact_achievement")
    files, months = zip(
        *rows_of(
            stored_df.select(
                "_metadata.file_path", trunc("date_acquired", "month")
            ).distinct()
        )
    )
    assert len(set(months)) > 12
    assert len(set(files)) == len(files)


@pytest.mark.usefixtures("many_partitions")
def test_player_attributes_are_joined_last(spark, small_landing):
    last_join = re.search(
        ".*Join.*", physical_plan(fact_latest_dimensions(spark, small_landing))
    )
    assert "player_key" in last_join[0]


@pytest.mark.usefixtures("many_partitions")
def test_recommender_does_not_shuffle_per_player_log_likelihoods(spark, written_plans):
    ownership = spark.range(40).selectExpr(
        "string(id % 2) AS console", "id div 4 AS playerid", "id % 7 AS gameid"
    )
    recommend_games(ownership, n_tastes=2)
    assert any("partial_sum(ln(" in plan for plan in written_plans)
    assert not any(
        re.search(r"Exchange.*\n.*playerid.*partial_sum", plan)
        for plan in written_plans
    )


def test_loss_reconciliation_does_not_materialize_history(
    spark, small_landing, written_plans
):
    plan = physical_plan(fact_loss_reconciliation(spark, small_landing))
    assert re.search(
        r"HashAggregate\(keys=\[console#\d+, playerid#\d+L, well_formed", plan
    )
    assert not written_plans


def test_unlocks_are_partitioned_by_player_and_game_before_distinct_counts(
    spark, small_landing
):
    unlocks = first_unlocks(Records(spark, small_landing).history())
    plan = physical_plan(player_measures(unlocks, unlocks))
    assert re.search(
        r"Expand.*\n.*Exchange hashpartitioning\(console#\d+, playerid#\d+L, gameid",
        plan,
    )


def test_orphan_audit_uses_one_shuffle_per_relation_and_no_joins(spark, small_landing):
    plan = physical_plan(orphan_reference_audit(spark, small_landing))
    assert plan.count("Exchange") == 6
    assert "Join" not in plan


@pytest.mark.usefixtures("many_partitions")
def test_fact_joins_players_before_achievements_widen_rows(
    spark, small_landing, written_plans
):
    gold_fact_achievement(spark, small_landing)
    join_keys = re.findall(r"Join .*?(playerid|achievementid)", written_plans[-1])
    assert join_keys == ["achievementid", "playerid"]


def test_view_row_counts_use_bitmap_aggregation(spark, small_landing):
    assert "partial_bitmap_construct_agg" in physical_plan(
        gold_layer_run(spark, small_landing)
    )


def test_monthly_summary_does_not_shuffle_at_fact_grain(spark, small_landing):
    gold_fact_achievement(spark, small_landing)
    assert not re.search(
        "Exchange.*(fact_key|player_key)", physical_plan(monthly_fact_summary(spark))
    )


def test_snapshots_are_deduplicated_without_extra_shuffle(spark):
    days = spark.range(270).selectExpr("id % 90 AS number")
    snapshots = days.selectExpr(
        "1 AS key", "date_from_unix_date(number) AS day", "number div 40 AS price"
    )
    versions = build_validity_intervals(snapshots, ["key"], "day", "price")
    assert physical_plan(versions).count("Exchange") == 2
    intervals = versions.selectExpr(
        "price",
        "unix_date(start_date) AS first",
        "unix_date(end_date) AS last",
        "previous",
    )
    assert rows_of(intervals) == [(0, 0, 39, None), (1, 40, 79, 0), (2, 80, None, 1)]
