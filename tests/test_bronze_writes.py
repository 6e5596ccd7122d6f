"""Test that bronze loads stream rows to concurrent file writers, since one task may read a very large CSV file."""

import re

import pytest

from tests.support import assert_rows, physical_plan, write_csv
from trophylake.plans import bronze
from trophylake.runtime import build_session
from trophylake.sources.csv_exports import RawZone
from trophylake.sources.exports import HISTORY
from trophylake.sources.warehouse import Warehouse

MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
TIME_ZONE_CONF = "spark.sql.session.timeZone"


@pytest.fixture
def write_settings(spark, configure, monkeypatch):
    """Capture (write session's max writers, shared session's max writers, write session's time zone) per write."""
    configure(TIME_ZONE_CONF, "Asia/Tokyo")
    captured, original_stage = [], Warehouse.stage

    def record_and_stage(self, name, df, *args, **options):
        write_conf = df.sparkSession.conf
        captured.append(
            (
                write_conf.get(MAX_WRITERS_CONF),
                spark.conf.get(MAX_WRITERS_CONF),
                write_conf.get(TIME_ZONE_CONF),
            )
        )
        return original_stage(self, name, df, *args, **options)

    monkeypatch.setattr(Warehouse, "stage", record_and_stage)
    return captured


def test_load_handles_more_partitions_than_concurrent_writers(
    warehouse, tmp_path, write_settings
):
    records = [(str(i), f"{1970 + i % 60}-02-01") for i in range(300)]
    write_csv(
        tmp_path / "raw/steam/history.csv", ("playerid", "delivered_on"), *records
    )
    bronze.load_export(warehouse, RawZone(str(tmp_path / "raw")), HISTORY)
    bronze_df = warehouse.table(HISTORY.bronze).selectExpr(
        "playerid", "string(add_months(delivery_quarter, 1))"
    )
    assert_rows(bronze_df, records)
    assert write_settings == [("40", "0", "Asia/Tokyo")]


def test_append_uses_concurrent_writers(warehouse, raw, write_settings):
    for drop_no in (1, 2):
        bronze.append_drop(warehouse, raw, HISTORY, drop_no)
    assert write_settings == [("40", "0", "Asia/Tokyo")] * 2


def test_parallel_loads_all_use_concurrent_writers(warehouse, raw, write_settings):
    bronze.run_bronze(warehouse, raw)
    assert write_settings == [("40", "0", "Asia/Tokyo")] * 6


def test_load_succeeds_when_session_is_reused_with_different_startup_config(
    warehouse, raw
):
    build_session("trophylake-tests", settings={"spark.task.maxFailures": "5"})
    bronze.load_export(warehouse, raw, HISTORY)
    assert warehouse.exists(HISTORY.bronze)


def test_report_uses_separate_key_only_aggregation_per_table(warehouse, raw):
    plan = physical_plan(bronze.run_bronze(warehouse, raw))
    key_only_agg_pattern = r"Exchange.*\n.*HashAggregate\(keys=\[source_folder#\d+, unique_\w+#\d+\], functions=\[\]"
    assert len(re.findall(key_only_agg_pattern, plan)) == 6
