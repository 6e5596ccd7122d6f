"""Test erasure, retraction and compaction, using warehouses that never held the removed rows as the baseline."""

from collections import Counter
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_matches_sql,
    assert_rows,
    database,
    create_df,
    write_filtered_landing,
    rows_of,
    write_csv,
)
from trophylake.cli import main
from trophylake.incremental.batches import backfill
from trophylake.jobs import INCREMENTAL_TABLES
from trophylake.maintenance import compaction
from trophylake.maintenance.erasure import (
    IncompleteErasureError,
    erase_players,
    player_erasure,
)
from trophylake.maintenance.retraction import (
    FAULTY_DELIVERY,
    delivery_retraction,
    retract_delivery,
)
from trophylake.plain_sql import load_sql
from trophylake.plans.bronze import append_drop, load_landed
from trophylake.plans.silver import process_new_loads
from trophylake.sources.csv_exports import RawZone
from trophylake.sources.exports import HISTORY
from trophylake.sources.records import Records
from trophylake.sources.warehouse import Warehouse

# (report name, feed name, reference SQL statement) for each table that a retraction repairs.
MERGED_TABLES = [
    ("players_upsert", "current_players", "current_players"),
    ("games_upsert", "current_games", "current_games"),
    ("first_unlocks_merge", "first_unlocks", "first_unlocks"),
    ("library_ownership_sync", "ownership", "ownership"),
    ("price_versions_merge", "price_versions", "silver_games_prices"),
]


def create_erasure_requests(spark, *players):
    return create_df(spark, "source_folder string, playerid string", players)


def read_player_ids_from_files(warehouse):
    """Return the player IDs in all current and superseded Parquet files, excluding the list of erased players."""
    files = (
        path
        for path in Path(urlparse(warehouse.root).path).rglob("*.parquet")
        if "privacy" not in path.parts
    )
    tables = (pq.ParquetFile(path).read() for path in files)
    columns = (
        table["playerid"] for table in tables if "playerid" in table.column_names
    )
    return {str(player) for column in columns for player in column.to_pylist()}


def test_erasure_report_matches_reference_sql(spark, small_landing):
    assert_matches_sql(
        player_erasure(spark, small_landing), small_landing, "erasure_proof"
    )


def test_files_from_previous_runs_are_reported_but_not_deleted(
    spark, warehouse, raw, monkeypatch
):
    append_drop(warehouse, raw, HISTORY, 1)
    original_location = warehouse.entry(HISTORY.bronze).location
    reopened = Warehouse(spark, warehouse.root)
    assert erase_players(
        reopened, create_erasure_requests(spark, ("steam", "7"))
    ).old_folders == [original_location]
    assert read_player_ids_from_files(reopened) == {"7", "8"}
    assert_rows(reopened.table(HISTORY.bronze).select("playerid").distinct(), [["8"]])

    monkeypatch.setattr(Warehouse, "remove_rows", lambda *_, **__: None)
    with pytest.raises(IncompleteErasureError):
        erase_players(reopened, create_erasure_requests(spark, ("steam", "8")))


def write_landing_without_day(landing_dir, day, output_dir):
    return write_filtered_landing(
        landing_dir, pc.field("delivered_on") != day, output_dir
    )


def compute_expected_changes(before_dir, after_dir):
    for name, _, statement in MERGED_TABLES:
        before, after = (
            Counter(
                (row[:2], repr(row))
                for row in database(folder).sql(load_sql(statement)).fetchall()
            )
            for folder in (before_dir, after_dir)
        )
        groups = (before - after, after - before, after)
        removed, added, remaining = (
            Counter(key for key, _ in rows.elements()) for rows in groups
        )
        yield from (
            (name, *key, removed[key], added[key], remaining[key])
            for key in removed | added
        )


def test_retraction_matches_rebuild_without_the_delivery(
    spark, medium_landing, tmp_path
):
    expected = compute_expected_changes(
        medium_landing,
        write_landing_without_day(medium_landing, FAULTY_DELIVERY, tmp_path / "rest"),
    )
    assert_rows(delivery_retraction(spark, medium_landing), expected)


def test_retraction_is_retryable_and_idempotent(
    spark, warehouse, odd_landing, tmp_path, fail_next_publish
):
    reader, tables = Records(spark, odd_landing), {}
    for _, name, statement in MERGED_TABLES:
        feed = INCREMENTAL_TABLES[name]
        load_landed(warehouse, reader, *feed.exports)
        tables[statement] = feed.open(warehouse, odd_landing)
        backfill(tables[statement], reader.read(*feed.exports), cuts=[])
    fail_next_publish("silver.ownership")
    with pytest.raises(OSError, match="planned"):
        retract_delivery(warehouse, FAULTY_DELIVERY)
    retract_delivery(warehouse, FAULTY_DELIVERY)

    baseline_dir = write_landing_without_day(
        odd_landing, FAULTY_DELIVERY, tmp_path / "rest"
    )
    for statement, table in tables.items():
        assert_matches_sql(table.rows(), baseline_dir, statement)
    assert_rows(
        Records(spark, warehouse.root).history(),
        rows_of(Records(spark, baseline_dir).history()),
    )
    entries = list(map(warehouse.entry, warehouse.table_names()))
    assert_rows(retract_delivery(warehouse, FAULTY_DELIVERY), [])
    assert list(map(warehouse.entry, warehouse.table_names())) == entries


@pytest.mark.parametrize("job", [delivery_retraction, player_erasure])
def test_empty_input_returns_empty_report(spark, empty_landing, job):
    assert_rows(job(spark, empty_landing), [])


def test_compaction_preserves_rows_and_rewrites_only_changed_partitions(
    spark, warehouse, tmp_path, monkeypatch
):
    def append_history(drop_no, *days):
        write_csv(
            tmp_path / f"{drop_no}/steam/history.csv",
            HISTORY.columns,
            *(("7", "1_1", day) for day in days),
        )
        append_drop(warehouse, RawZone(str(tmp_path / str(drop_no))), HISTORY, drop_no)
        process_new_loads(warehouse, HISTORY)

    append_history(1, "2024-03-01", "2024-03-01", "never")
    append_history(2, "2024-03-31", "2024-04-01")
    columns = warehouse.rows(HISTORY.silver).columns
    entry = warehouse.entry(HISTORY.silver)
    rows = rows_of(warehouse.rows(HISTORY.silver))
    with monkeypatch.context() as patch, pytest.raises(
        compaction.CompactionMismatchError
    ):
        patch.setattr(compaction, "_in_files", lambda df, _: df.distinct())
        compaction.compact_history(warehouse)
    assert warehouse.entry(HISTORY.silver) == entry

    assert [compaction.compact_history(warehouse) for _ in range(2)] == [True, False]
    assert_rows(warehouse.table(HISTORY.silver).select(columns), rows)
    append_history(2, "2024-03-31", "2024-04-01")
    append_history(3, "2024-04-02")
    main(["compact", "--warehouse", warehouse.root])
    reopened = Warehouse(spark, warehouse.root)
    assert_rows(
        compaction.file_report(reopened).select("month", "n_rows", "n_keys", "n_files"),
        [("2024-03", 3, 1, 1), ("2024-04", 2, 1, 1), ("unknown", 1, 1, 1)],
    )
    rewritten = reopened.read_staged(reopened.entry(HISTORY.silver))
    assert_rows(rewritten.select("date_acquired"), [[date(2024, 4, n)] for n in (1, 2)])
