"""End-to-end warehouse tests using hand-written CSV files that omit one console and several columns."""

import dataclasses
from datetime import date
from decimal import Decimal

import pytest

from tests.hand_made import EXPECTED_FACTS
from tests.support import assert_matches_sql, assert_rows, rows_of, write_csv
from trophylake.cli import main
from trophylake.plans.bronze import load_export
from trophylake.plans.gold import (
    STORED_TABLES,
    VIEWS,
    create_views,
    monthly_fact_summary,
    publish_star,
)
from trophylake.plans.silver import clean_history, refine
from trophylake.sources.exports import ACHIEVEMENTS, GAMES, HISTORY, PLAYERS, PRICES


def failing_history(bronze_df):
    return clean_history(bronze_df).where(
        "assert_true(playerid < 8, 'planned') IS NULL"
    )


def test_cli_runs_each_layer_separately(spark, raw, tmp_path, capsys):
    common_args = ["--warehouse", str(tmp_path / "warehouse")]
    for command in (["bronze", "--raw", raw.root], ["silver"], ["gold"], ["audit"]):
        main(command + common_args)
    assert "dangling_languages_key" in capsys.readouterr().out

    assert {row.viewName for row in spark.sql("SHOW VIEWS IN gold").collect()} == set(
        VIEWS
    )
    assert_rows(spark.table("gold.fact_achievement"), EXPECTED_FACTS)
    assert_rows(
        spark.table("gold.dim_players"),
        [(1, "7", "N/A", "Avenia", "steam", 2), (2, "8", "N/A", "N/A", "steam", 0)],
    )
    assert_rows(
        spark.table("gold.dim_publishers"), [("Ann", 1), ("BigCo", 2), ("N/A", 3)]
    )
    assert_rows(
        spark.table("gold.bridge_game_publishers"), [(1, 1), (1, 2), (2, 3), (3, 2)]
    )
    assert_rows(
        spark.table("gold.games_flat").groupBy("game_key").count(),
        [(1, 4), (2, 1), (3, 1)],
    )
    assert_rows(
        monthly_fact_summary(spark),
        [("steam", date(2024, 3, 1), 2, 2, 2, 1, Decimal("18.00"))],
    )


def collect_published_star(spark):
    query = " UNION ALL ".join(
        f"SELECT '{view}', to_json(struct(*)) FROM gold.{view}" for view in VIEWS
    )
    return rows_of(spark.sql(query))


def test_duplicate_players_do_not_fan_out_facts_in_latest_only_mode(
    spark, raw, tmp_path
):
    deliveries = [
        ("7", "Brelia", "2024-01-01"),
        ("07", "Avenia", "2024-02-01"),
        ("8", None, "2024-01-01"),
    ]
    write_csv(
        tmp_path / "raw/steam/players.csv",
        ("playerid", "country", "delivered_on"),
        *deliveries,
    )
    main(
        [
            "refresh",
            "--latest-only",
            "--raw",
            raw.root,
            "--warehouse",
            str(tmp_path / "warehouse"),
        ]
    )
    assert_rows(spark.table("gold.fact_achievement"), EXPECTED_FACTS)
    assert_rows(
        spark.table("gold.dim_players").where("player_key = 1"),
        [(1, "7", "N/A", "Avenia", "steam", 2)],
    )


def test_unknown_columns_pass_through_to_silver(spark, warehouse, raw, tmp_path):
    snapshots = [
        ("1", "10", "2024-03-01", "8"),
        ("1", "10", "2024-03-02", "9"),
        ("1", "5", "2024-03-03", "4"),
    ]
    write_csv(
        tmp_path / "raw/steam/prices.csv",
        ("gameid", "USD", "date_acquired", "gbp.net"),
        *snapshots,
    )
    write_csv(
        tmp_path / "raw/steam/players.csv", ("playerid", "created"), ("7", "2020")
    )
    for export in (PRICES, PLAYERS):
        load_export(warehouse, raw, export)
        refine(warehouse, export)
    assert_rows(
        spark.table(PRICES.silver).selectExpr(
            "unique_gameid", "int(price)", "int(prev_price)", "`gbp.net`"
        ),
        [("1-steam", 10, None, "8"), ("1-steam", 5, 10, "4")],
    )
    assert_rows(
        spark.table(PLAYERS.silver).select("playerid", "created"), [("7", "2020")]
    )


def test_publish_star_rejects_unknown_views(warehouse):
    with pytest.raises(ValueError, match="no view dim_moons"):
        publish_star(warehouse, ["dim_moons"])


def test_cli_runs_merge_report_quarantine_and_files_commands(
    spark, small_landing, tmp_path
):
    common_args = ["--warehouse", str(tmp_path), "--landing", small_landing]
    main(
        [
            "merge",
            "current_players",
            "--batch",
            "1",
            "--before",
            "2024-01-01",
            *common_args,
        ]
    )
    main(
        [
            "merge",
            "current_players",
            "--batch",
            "2",
            "--since",
            "2024-01-01",
            *common_args,
        ]
    )
    main(["report", "late_delivery_report", *common_args])
    main(["quarantine", *common_args])
    main(["files", "achievements", *common_args])
    bronze_df = spark.table("bronze.achievements_files").drop("ingestion_timestamp")
    assert_matches_sql(bronze_df, small_landing, "csv_files_by_header")
    assert_matches_sql(
        spark.table("silver.current_players").drop("month_no"),
        small_landing,
        "current_players",
    )
    assert_matches_sql(
        spark.table("reports.late_delivery_report"),
        small_landing,
        "late_delivery_report",
    )
    assert_matches_sql(
        spark.table("quarantine.silver_rejects").drop("record"),
        small_landing,
        "silver_rejected_rows",
    )
