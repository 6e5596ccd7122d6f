"""Incremental tables reach the same state when batches are replayed, arrive out of order or partially fail."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import (
    assert_matches_sql,
    assert_rows,
    create_df,
    run_reference_sql,
    rows_of,
)
from trophylake.incremental.batches import backfill, split_delivery_batches
from trophylake.incremental.ownership import OwnershipTable
from trophylake.incremental.price_versions import PriceVersionTable
from trophylake.incremental.stable_keys import player_key_table
from trophylake.jobs import INCREMENTAL_TABLES
from trophylake.sources.exports import LIBRARIES, PRICES
from trophylake.sources.ledger import BatchOrderError, BatchLedger
from trophylake.sources.records import Records, build_landing_schema
from trophylake.sources.warehouse import Warehouse


def apply_batch(name, warehouse, reader, batch_id):
    feed = INCREMENTAL_TABLES[name]
    table = feed.open(warehouse, reader.folder)
    table.apply(
        batch_id,
        *(
            split_delivery_batches(reader.read(export))[batch_id - 1]
            for export in feed.exports
        ),
    )
    return table


@pytest.mark.parametrize(
    ("name", "statement", "order"),
    [
        ("current_players", "current_players", [3, 1, 2, 1]),
        ("current_games", "current_games", [3, 1, 2, 1]),
        ("first_unlocks", "first_unlocks", [3, 1, 2, 1]),
        ("ownership", "ownership", [3, 1, 2, 1]),
        ("price_versions", "silver_games_prices", [3, 1, 2, 1]),
        ("player_keys", "stable_player_keys", [1, 2, 3, 2]),
        ("ready_unlocks", "unlock_readiness", [1, 2, 3, 2]),
        ("keyed_reports", "reports_with_stable_keys", [1, 2, 2, 3, 1]),
        ("current_prices", "current_price_ranges", [3, 1, 2, 1]),
        ("daily_game_activity", "daily_game_activity", [3, 1, 2, 1]),
        ("enriched_unlocks", "enriched_unlocks", [3, 1, 2, 1]),
        ("play_sessions", "play_sessions", [1, 2, 3, 2]),
        ("game_completions", "game_completions", [1, 2, 3, 2]),
    ],
)
def test_replayed_and_out_of_order_batches_give_same_result(
    spark, tmp_path, odd_landing, name, statement, order
):
    for batch_id in order:
        table = apply_batch(
            name, Warehouse(spark, str(tmp_path)), Records(spark, odd_landing), batch_id
        )
    assert_matches_sql(table.rows(), odd_landing, statement)


@pytest.mark.parametrize(
    ("name", "statement", "last_written"),
    [
        ("ownership", "ownership", "silver.ownership"),
        ("price_versions", "silver_games_prices", "silver.price_versions"),
        ("ready_unlocks", "unlock_readiness", "gold.pending_unlocks"),
        ("keyed_reports", "reports_with_stable_keys", "gold.unkeyed_reports"),
    ],
)
def test_batch_can_be_retried_after_failure_between_table_writes(
    spark, warehouse, odd_landing, fail_next_publish, name, statement, last_written
):
    reader = Records(spark, odd_landing)
    apply_batch(name, warehouse, reader, 1)
    fail_next_publish(last_written)
    with pytest.raises(OSError, match="planned"):
        apply_batch(name, warehouse, reader, 2)
    apply_batch(name, warehouse, reader, 2)
    assert_matches_sql(
        apply_batch(name, warehouse, reader, 3).rows(), odd_landing, statement
    )


@pytest.mark.parametrize(
    ("name", "statement"),
    [
        ("current_games", "current_games"),
        ("first_unlocks", "first_unlocks"),
        ("ownership", "ownership"),
        ("price_versions", "silver_games_prices"),
        ("current_prices", "current_price_ranges"),
        ("daily_game_activity", "daily_game_activity"),
        ("play_sessions", "play_sessions"),
    ],
)
def test_month_partitioned_tables_match_reference_sql(
    spark, warehouse, odd_landing, name, statement
):
    for batch_id in (1, 2, 3, 2):
        table = apply_batch(name, warehouse, Records(spark, odd_landing), batch_id)
    assert warehouse.entry(table.table.name).partitions
    assert_matches_sql(table.rows(), odd_landing, statement)


def test_ledger_assigns_batch_ids_and_enforces_batch_order(warehouse):
    applied = []

    def submit_batch(writer, writer_batch_id, apply=applied.append):
        BatchLedger(warehouse, "gold.any").run_once(writer, writer_batch_id, apply)

    for writer, writer_batch_id in (
        ("merge", 5),
        ("stream_a", 0),
        ("merge", 5),
        ("stream_b", 0),
        ("stream_a", 0),
    ):
        submit_batch(writer, writer_batch_id)
    with pytest.raises(BatchOrderError, match="comes after batch 5"):
        submit_batch("merge", 4)
    with pytest.raises(ZeroDivisionError):
        submit_batch("merge", 6, lambda batch_id: batch_id / 0)
    with pytest.raises(BatchOrderError, match="stopped midway"):
        submit_batch("stream_a", 1)
    submit_batch("merge", 6)
    submit_batch("stream_a", 1)
    assert applied == [1, 2, 3, 4, 5]


def test_stale_or_private_library_snapshots_do_not_overwrite_ownership(
    spark, warehouse
):
    table = OwnershipTable(warehouse)
    batches = [
        [("1", "[5, 6]", 1), ("2", "[5]", 1)],
        [("1", "[]", 3), ("2", None, 3)],
        [("1", "[7]", 2)],
    ]
    for batch_id, batch in enumerate(batches):
        records = [
            (player, library, "xbox", date(2024, 1, day))
            for player, library, day in batch
        ]
        table.apply(
            batch_id, create_df(spark, build_landing_schema(LIBRARIES), records)
        )
    assert_rows(table.rows(), [("xbox", 2, 5, date(2024, 1, 1))])


def test_snapshot_split_across_batches_is_merged(spark, warehouse):
    table = OwnershipTable(warehouse)
    day = date(2024, 1, 1)
    for batch_id, library in enumerate(["[5, 6]", "[6, 7]"]):
        table.apply(
            batch_id,
            create_df(
                spark, build_landing_schema(LIBRARIES), [("1", library, "xbox", day)]
            ),
        )
    assert_rows(table.rows(), [("xbox", 1, game, day) for game in (5, 6, 7)])


def test_late_arriving_snapshot_splits_existing_version(spark, warehouse):
    table = PriceVersionTable(warehouse)
    for batch_id, batch in enumerate([[("10", 1), ("10", 20)], [("8", 10)]], start=1):
        records = [
            ("1", usd, None, None, f"2024-01-{day}", "xbox", date(2024, 2, batch_id))
            for usd, day in batch
        ]
        table.apply(batch_id, create_df(spark, build_landing_schema(PRICES), records))
    assert_rows(
        table.rows().selectExpr("price", "day(start_date)", "day(end_date)"),
        [
            (Decimal("10.00"), 1, 9),
            (Decimal("8.00"), 10, 19),
            (Decimal("10.00"), 20, None),
        ],
    )


def test_player_keys_are_independent_of_batch_boundaries(spark, warehouse, odd_landing):
    result = backfill(
        player_key_table(warehouse),
        Records(spark, odd_landing).players(),
        cuts=[date(2023, 12, 26)],
    )
    columns = ["player_key", "console", "playerid"]
    expected = run_reference_sql(odd_landing, "stable_player_keys")[columns]
    assert set(rows_of(result.select(columns))) == set(
        expected.itertuples(index=False, name=None)
    )
