"""Test streams that restart after each delivery and replay a micro-batch that fails between writes."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_matches_sql,
    assert_rows,
    run_reference_sql,
    rows_of,
    write_csv,
    write_landing,
    write_records,
)
from trophylake.cli import main
from trophylake.jobs import INCREMENTAL_TABLES
from trophylake.sources.csv_exports import LINEAGE_COLUMNS
from trophylake.sources.exports import HISTORY
from trophylake.sources.records import Records
from trophylake.sources.warehouse import Warehouse
from trophylake.streaming.history_feed import HistorySink
from trophylake.streaming.runner import process_available_files, read_landing_stream


def march(day):
    return date(2024, 3, day)


@pytest.fixture
def land(spark, tmp_path, fail_next_publish):
    """Provide a function that writes a batch of Xbox records, runs the named table's stream and returns its rows."""
    delivery_metadata = ("xbox", march(2))
    landing_dir = write_landing(
        tmp_path / "landing",
        raw_games=[("1", " Silent Harbor ", *[None] * 6, *delivery_metadata)],
        raw_achievements=[
            (achievementid, "1", None, None, None, *delivery_metadata)
            for achievementid in ("1_1", "1_2", "1_2", "2_1")
        ],
        raw_players=[
            ("7", None, "Avenia", *delivery_metadata),
            ("7", None, "Brelia", "xbox", march(5)),
        ],
        raw_prices=[
            ("1", usd, None, None, str(march(day)), *delivery_metadata)
            for usd, day in (("10", 2), ("8", 4))
        ],
    )
    batches = []

    def ingest_batch(table_name, *records, failing=False):
        batches.append(
            [(*record, "xbox", date(2024, 4, len(batches) + 1)) for record in records]
        )
        table_spec = INCREMENTAL_TABLES[table_name]
        (export,) = table_spec.exports
        write_records(
            tmp_path / f"inbox/{len(batches)}.parquet", export.landed_name, batches[-1]
        )
        table = table_spec.open(
            Warehouse(spark, str(tmp_path / "warehouse")), landing_dir
        )
        stream = read_landing_stream(spark, str(tmp_path / "inbox"), export)
        checkpoint_dir = str(tmp_path / "progress")
        if failing:
            fail_next_publish(f"gold.{table_name}")
            with pytest.raises(StreamingQueryException, match="planned"):
                process_available_files(stream, table, checkpoint_dir)
        process_available_files(stream, table, checkpoint_dir)
        return table.rows()

    return ingest_batch


def test_daily_counts_ignore_duplicates_and_include_late_events(land):
    event = ("7", "1_1", "2024-03-01 10:00:00")
    counts = land(
        "daily_game_activity",
        event,
        event,
        ("7", "1_1", "2024-03-02"),
        ("x", "1_1", "2024-03-01"),
    )
    assert_rows(counts, [("xbox", 1, march(1), 1, 1), ("xbox", 1, march(2), 1, 1)])
    late_events = [
        ("07", "1_1", "2024-3-1"),
        ("7", "1_2", "2024-03-01"),
        ("8", "1_1", "2024-03-01"),
    ]
    counts = land("daily_game_activity", *late_events, failing=True)
    assert_rows(counts, [("xbox", 1, march(1), 3, 2), ("xbox", 1, march(2), 1, 1)])


def test_late_snapshots_move_current_price_start_date_earlier_or_later(land):
    def make_snapshot(usd, day):
        return "1", usd, None, None, str(march(day))

    def make_expected(start_day, min_price):
        return [
            (
                "xbox",
                1,
                Decimal("10.00"),
                march(start_day),
                march(20),
                Decimal(min_price),
                Decimal("10.00"),
            )
        ]

    assert_rows(
        land("current_prices", make_snapshot("10", 10), make_snapshot("10", 20)),
        make_expected(10, "10.00"),
    )
    assert_rows(
        land(
            "current_prices",
            make_snapshot("10", 5),
            make_snapshot("Free", 25),
            failing=True,
        ),
        make_expected(5, "10.00"),
    )
    assert_rows(
        land("current_prices", make_snapshot("8", 10)), make_expected(20, "8.00")
    )


def test_unlocks_are_enriched_with_price_and_country_as_of_event_date(land):
    land(
        "enriched_unlocks",
        ("7", "1_1", "2024-03-05"),
        ("7", "1_1", "2024-03-05"),
        ("7", "oops", "2024-03-05"),
    )
    late_events = [
        ("7", "1_2", "2024-03-03"),
        ("7", "1_2", "2024-03-01"),
        ("9", "3_1", "2024-03-03"),
    ]
    assert_rows(
        land("enriched_unlocks", *late_events, failing=True).select(
            "date_acquired", "title", "price", "country"
        ),
        [
            *[(march(5), "Silent Harbor", Decimal("8.00"), "Brelia")] * 2,
            (march(3), "Silent Harbor", Decimal("10.00"), "Avenia"),
            (march(1), "Silent Harbor", None, None),
            (march(3), None, None, None),
        ],
    )


def test_late_event_merges_two_sessions(land):
    def make_events(*times):
        return [("7", "1_1", f"2024-03-01 {time}") for time in times]

    def make_session(start, end, n_events):
        return (
            "xbox",
            7,
            *(datetime.fromisoformat(f"2024-03-01 {time}") for time in (start, end)),
            n_events,
        )

    start_times = ("10:00:00", "11:00:00", "11:30:01")
    assert_rows(
        land("play_sessions", *make_events(*start_times, "")),
        [make_session(time, time, 1) for time in start_times],
    )
    assert_rows(
        land("play_sessions", *make_events("10:30:00", "10:00:00"), failing=True),
        [
            make_session("10:00:00", "11:00:00", 3),
            make_session("11:30:01", "11:30:01", 1),
        ],
    )


def test_game_completion_is_emitted_once_by_batch_with_final_unlock(land):
    assert_rows(
        land(
            "game_completions",
            ("7", "1_1", None),
            ("7", "1_1", None),
            ("7", "1_3", None),
        ),
        [],
    )
    expected = [("xbox", 7, 1, 2, date(2024, 4, 2))]
    assert_rows(
        land("game_completions", ("7", "1_2", None), ("8", "1_2", None), failing=True),
        expected,
    )
    assert_rows(
        land("game_completions", ("7", "1_1", None), ("7", "1_2", None)), expected
    )


@pytest.mark.parametrize(
    ("name", "statement"),
    [
        ("current_players", "current_players"),
        ("current_games", "current_games"),
        ("first_unlocks", "first_unlocks"),
        ("ownership", "ownership"),
        ("price_versions", "silver_games_prices"),
        ("player_keys", "stable_player_keys"),
        ("current_prices", "current_price_ranges"),
        ("daily_game_activity", "daily_game_activity"),
        ("daily_player_sketches", None),
        ("enriched_unlocks", "enriched_unlocks"),
        ("play_sessions", "play_sessions"),
        ("game_completions", "game_completions"),
    ],
)
def test_stream_resumes_after_batch_backfill(
    spark, tmp_path, odd_landing, name, statement
):
    table_spec = INCREMENTAL_TABLES[name]
    warehouse_dir = str(tmp_path / "warehouse")
    inbox = str(tmp_path / "inbox")
    common_args = [name, "--warehouse", warehouse_dir, "--landing", odd_landing]
    backfill_command = ["merge", *common_args, "--batch", "1", "--before", "2024-01-01"]
    main(backfill_command)
    for since, before in (
        (date(2024, 1, 1), date(2024, 7, 1)),
        (date(2024, 7, 1), None),
    ):
        Records(spark, odd_landing).read(
            *table_spec.exports, since, before
        ).write.parquet(inbox, mode="append")
        main(["stream", *common_args, "--inbox", inbox])
    main(backfill_command)

    result = table_spec.open(Warehouse(spark, warehouse_dir), odd_landing).rows()
    if statement:
        assert_matches_sql(result, odd_landing, statement)
    else:
        events = run_reference_sql(odd_landing, "typed_history").dropna(
            subset=["playerid", "acquired_on"]
        )
        assert_rows(result.selectExpr("sum(n_rows)"), [[len(events)]])


def test_history_files_are_ingested_into_bronze_and_silver_exactly_once(
    spark, tmp_path, fail_next_publish
):
    header = ("playerid", "achievementid", "date_acquired")
    inbox = tmp_path / "inbox"
    warehouse_dir = tmp_path / "warehouse"
    command = [
        "feed",
        "--inbox",
        str(inbox),
        "--warehouse",
        str(warehouse_dir),
        "--consoles",
        "steam",
        "xbox",
    ]
    write_csv(inbox / "steam/1.csv", header, *[("7", "1_1", "2024-03-01 10:00:00")] * 2)
    write_csv(inbox / "xbox/1.csv", header)
    main(command)
    write_csv(
        inbox / "xbox/2.csv", header, ("7x", "two\nlines", "never"), (None, None, None)
    )
    fail_next_publish(HISTORY.silver)
    with pytest.raises(StreamingQueryException, match="planned"):
        main(command)
    main(command)

    assert_rows(
        HistorySink(Warehouse(spark, str(warehouse_dir))).rows(),
        [
            *[("7_1_1-steam", 7, "1_1", march(1), "steam")] * 2,
            ("7x_two\nlines-xbox", None, "two\nlines", None, "xbox"),
            ("xbox", None, None, None, "xbox"),
        ],
    )
    bronze_df, silver_df = (
        spark.table(name).select(*LINEAGE_COLUMNS)
        for name in (HISTORY.bronze, HISTORY.silver)
    )
    assert rows_of(bronze_df) == rows_of(silver_df)
