from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests.odd_exports import EDGE_CASE_TEXTS
from tests.support import assert_rows, physical_plan, rows_of, write_csv
from trophylake.plans.bronze import append_drop, load_export, load_report
from trophylake.sources.csv_exports import (
    LINEAGE_COLUMNS,
    MissingExportError,
    RawZone,
    scan_export,
)
from trophylake.sources.exports import PLAYERS
from trophylake.sources.records import Records

HEADER = ("playerid", "nickname")


def make_raw_zone(folder, **settings):
    return RawZone(str(folder), **settings)


@pytest.fixture
def raw(tmp_path):
    folder = tmp_path / "raw"
    write_csv(
        folder / "playstation/players.csv", HEADER, ("7", "ann"), (None, "nobody")
    )
    write_csv(folder / "xbox/players.csv", ("country", "playerid"), ("Avenia", "7"))
    write_csv(folder / "unlisted/players.csv", HEADER, ("8", "ignored"))
    return folder


EXPECTED_BRONZE_ROWS = [
    ("7", "ann", None, "playstation", "7-playstation"),
    (None, "nobody", None, "playstation", "playstation"),
    ("7", None, "Avenia", "xbox", "7-xbox"),
]


def test_unions_consoles_by_column_name_and_reports_missing_export(
    warehouse, raw, caplog
):
    scan = load_export(warehouse, make_raw_zone(raw), PLAYERS)
    assert_rows(
        warehouse.rows(PLAYERS.bronze).drop(*LINEAGE_COLUMNS), EXPECTED_BRONZE_ROWS
    )
    assert "steam/players.csv" in caplog.text
    assert_rows(
        load_report(warehouse, PLAYERS, scan, n_countries="country"),
        [
            ("playstation", "loaded", 2, 0),
            ("steam", "missing", 0, 0),
            ("xbox", "loaded", 1, 1),
        ],
    )


def test_lineage_records_source_file_and_single_load_time(warehouse, raw):
    load_export(warehouse, make_raw_zone(raw), PLAYERS)
    lineage = rows_of(
        warehouse.table(PLAYERS.bronze).select("source_folder", *LINEAGE_COLUMNS)
    )
    assert all(
        source_file.endswith(f"raw/{console}/players.csv")
        for console, source_file, _ in lineage
    )
    assert len({load_time for _, _, load_time in lineage}) == 1


def test_load_without_files_fails_and_leaves_table_unchanged(warehouse, raw, tmp_path):
    load_export(warehouse, make_raw_zone(raw), PLAYERS)
    with pytest.raises(MissingExportError):
        load_export(warehouse, make_raw_zone(tmp_path / "nowhere"), PLAYERS)
    assert_rows(
        warehouse.rows(PLAYERS.bronze).drop(*LINEAGE_COLUMNS), EXPECTED_BRONZE_ROWS
    )


def test_part_files_with_different_headers_fail_instead_of_shifting_columns(
    warehouse, raw
):
    load_export(warehouse, make_raw_zone(raw), PLAYERS)
    write_csv(raw / "steam/players.csv/part-1.csv", HEADER, ("1", "ann"))
    write_csv(raw / "steam/players.csv/part-2.csv", HEADER[::-1], ("bo", "2"))
    with pytest.raises((PySparkException, Py4JJavaError), match="FAILED_READ_FILE"):
        load_export(warehouse, make_raw_zone(raw), PLAYERS)
    assert_rows(
        warehouse.rows(PLAYERS.bronze).drop(*LINEAGE_COLUMNS), EXPECTED_BRONZE_ROWS
    )


def test_csv_round_trip_preserves_edge_case_text(spark, tmp_path):
    records = [(text, text) for text in [*EDGE_CASE_TEXTS, "x" * 100_000]]
    write_csv(tmp_path / "steam/players.csv", HEADER, *records)
    scan = scan_export(spark, make_raw_zone(tmp_path), "players.csv")
    assert_rows(
        scan.rows.select(*HEADER),
        [(player_id or None, nickname or None) for player_id, nickname in records],
    )


def test_strips_byte_order_mark_and_crlf(spark, tmp_path):
    (tmp_path / "steam").mkdir()
    (tmp_path / "steam/players.csv").write_bytes(
        '﻿playerid,nickname\r\n\r\n7,""\r\n8,bo\r\n'.encode()
    )
    assert_rows(
        scan_export(spark, make_raw_zone(tmp_path), "players.csv").rows.select(*HEADER),
        [("7", None), ("8", "bo")],
    )


@pytest.mark.parametrize("csv_options", [{}, {"multiLine": "false"}])
def test_unescaped_quote_does_not_corrupt_other_records(spark, tmp_path, csv_options):
    records = [
        (str(player_id), 'the 5" disc' if player_id == 10 else "ann")
        for player_id in range(1_000)
    ]
    (tmp_path / "steam").mkdir()
    (tmp_path / "steam/players.csv").write_text(
        "\n".join(map(",".join, [HEADER, *records]))
    )
    scan = scan_export(
        spark, make_raw_zone(tmp_path, csv_options=csv_options), "players.csv"
    )
    assert_rows(scan.rows.select(*HEADER), records)


def test_splits_large_file_into_partitions_when_multiline_is_disabled(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", 1024)
    write_csv(
        tmp_path / "steam/players.csv",
        HEADER,
        *((player_id, "ann") for player_id in range(500)),
    )
    df = scan_export(
        spark,
        make_raw_zone(tmp_path, csv_options={"multiLine": "false"}),
        "players.csv",
    ).rows
    assert df.rdd.getNumPartitions() > 1
    assert df.count() == 500


def test_full_refresh_overwrites_schema_and_allows_missing_id_column(
    warehouse, raw, tmp_path
):
    load_export(warehouse, make_raw_zone(raw), PLAYERS)
    write_csv(tmp_path / "new/steam/players.csv", ["home.town"], ["Dorwen"])
    load_export(warehouse, make_raw_zone(tmp_path / "new"), PLAYERS)
    bronze_df = warehouse.rows(PLAYERS.bronze).drop(*LINEAGE_COLUMNS)
    assert bronze_df.columns == ["home.town", "source_folder"]
    assert_rows(bronze_df, [("Dorwen", "steam")])


def test_append_drop_is_idempotent_and_preserves_existing_rows(
    warehouse, raw, tmp_path
):
    assert append_drop(warehouse, make_raw_zone(raw), PLAYERS, 1)
    initial_rows = rows_of(warehouse.load(PLAYERS.bronze, 1))
    write_csv(tmp_path / "second/steam/players.csv", HEADER, ("9", "cy"), ("9", "cy"))
    write_csv(tmp_path / "third/steam/players.csv", HEADER)
    drops = [("second", 2), ("third", 3), ("second", 2)]
    assert [
        append_drop(warehouse, make_raw_zone(tmp_path / name), PLAYERS, drop_no)
        for name, drop_no in drops
    ] == [True, True, False]
    assert rows_of(warehouse.load(PLAYERS.bronze, 1)) == initial_rows
    assert warehouse.table(PLAYERS.bronze).count() == 5


def test_delivery_date_filter_prunes_partitions_and_row_groups(
    spark, warehouse, tmp_path, configure
):
    configure("spark.sql.maxMetadataStringLength", 10_000)
    delivery_dates = [
        "2023-12-25",
        "2024-2-4",
        "2024-02-05",
        "2024-03-31",
        "2024-04-01",
        "junk",
    ]
    write_csv(
        tmp_path / "raw/steam/players.csv",
        ("playerid", "delivered_on"),
        *enumerate(delivery_dates),
    )
    load_export(warehouse, make_raw_zone(tmp_path / "raw"), PLAYERS)
    batch_df = Records(spark, warehouse.root).read(
        PLAYERS, date(2024, 2, 5), date(2024, 4, 1)
    )
    assert_rows(batch_df.select("playerid"), [["2"], ["3"]])
    partition_filters, pushed_filters = (
        physical_plan(batch_df).split("PartitionFilters")[1].split("PushedFilters")
    )
    assert ">= 2024-01-01" in partition_filters
    assert "< 2024-04-01" in partition_filters
    assert "GreaterThanOrEqual(delivery_day,2024-02-05)" in pushed_filters
