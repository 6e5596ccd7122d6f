import re
from datetime import date
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, create_df, physical_plan, rows_of
from trophylake.incremental.price_versions import PriceVersionTable
from trophylake.sources.event_log import DatedEventLog
from trophylake.sources.exports import PRICES
from trophylake.sources.merged_table import MergedTable
from trophylake.sources.records import build_landing_schema
from trophylake.sources.warehouse import Warehouse

NAME = "scratch.visits"


def create_visits_df(spark, *rows):
    """Create a DataFrame from (id, month of 2024, count) tuples."""
    return create_df(
        spark,
        "id long, day date, n long",
        [(key, date(2024, month, 1), n) for key, month, n in rows],
    )


def totals(rows):
    return rows.groupBy("id").agg(F.min("day").alias("day"), F.sum("n").alias("n"))


def open_table(spark, warehouse):
    """Open the table through a new Warehouse instance, as a subsequent Spark application would."""
    return MergedTable(Warehouse(spark, warehouse.root), NAME, ["id"], "day")


def rewritten_months(table):
    entry = table.warehouse.entry(NAME)
    return {
        path[-6:]
        for path, folder in entry.partitions.items()
        if folder.startswith(entry.location)
    }


def test_each_batch_id_is_applied_exactly_once(spark, warehouse):
    for batch_id in (0, 2, 1, 2, 0):
        open_table(spark, warehouse).fold(
            create_visits_df(spark, (1, 1, 5)), totals, batch_id
        )
    assert_rows(open_table(spark, warehouse).rows().select("id", "n"), [(1, 15)])


def test_merge_rewrites_only_changed_partitions(spark, warehouse):
    table = open_table(spark, warehouse)
    table.fold(create_visits_df(spark, (1, 1, 1), (2, 2, 1), (3, 2, 1)), totals)
    assert rewritten_months(table) == {"202401", "202402"}
    table.fold(create_visits_df(spark, (4, 3, 1), (5, 4, 1)), totals)
    assert rewritten_months(table) == {"202403", "202404"}

    unchanged = (1, 6, 0)
    backdated = (5, 2, 1)
    new = (6, 5, 1)
    table.fold(create_visits_df(spark, unchanged, backdated, new), totals)
    assert rewritten_months(table) == {"202402", "202405"}
    assert "month_no=202404" not in table.warehouse.entry(NAME).partitions

    table.replace_keys(
        create_df(spark, "id long", [[1], [2], [4]]),
        create_visits_df(spark, (1, 1, 1), (4, 3, 9)),
    )
    assert rewritten_months(table) == {"202402", "202403"}
    table.fold(create_visits_df(spark), totals)
    assert rewritten_months(table) == set()

    spark.sql(f"DROP TABLE {NAME}")
    expected = create_visits_df(
        spark, (1, 1, 1), (3, 2, 1), (4, 3, 9), (5, 2, 2), (6, 5, 1)
    )
    assert_rows(open_table(spark, warehouse).rows(), rows_of(expected))


def shuffles_stored_rows(plan, name=NAME):
    """Return whether the table scan feeds an Exchange before reaching a join."""
    operators = re.findall(rf"Join|Exchange|FileScan \w+ \S*{name}", plan)
    return any(
        parent == "Exchange" and child.startswith("FileScan")
        for parent, child in pairwise(operators)
    )


@pytest.mark.usefixtures("many_partitions")
def test_merge_does_not_shuffle_stored_rows(spark, warehouse, configure, written_plans):
    table = open_table(spark, warehouse)
    table.fold(create_visits_df(spark, (1, 1, 1), (2, 2, 1)), totals)
    configure("spark.sql.shuffle.partitions", 7)
    table.fold(create_visits_df(spark, (2, 2, 1)), totals)
    scan_plans = [plan for plan in written_plans if NAME in plan]
    assert len(scan_plans) == 2
    assert not any(map(shuffles_stored_rows, scan_plans))
    assert shuffles_stored_rows(
        physical_plan(table.rows().join(create_visits_df(spark, (2, 2, 1)), "n"))
    )


@pytest.mark.usefixtures("many_partitions")
def test_late_arriving_price_is_merged_without_shuffling_log(
    spark, warehouse, written_plans
):
    table = PriceVersionTable(warehouse)
    constant_prices = [(game, "10", month) for game in "12" for month in (1, 3, 5)]
    for batch_id, batch in enumerate(
        [constant_prices, [("1", "8", 2), ("2", "9", 6)]], start=1
    ):
        records = [
            (game, usd, None, None, f"2024-{n}", "xbox", date(2024, 7, batch_id))
            for game, usd, n in batch
        ]
        written_plans.clear()
        table.apply(batch_id, create_df(spark, build_landing_schema(PRICES), records))
    scan_plans = [plan for plan in written_plans if table.log.name in plan]
    assert any(
        "GreaterThanOrEqual(month_no,202402)" in plan and "Bucketed: true" in plan
        for plan in scan_plans
    )
    plans_without_batch_scan = [
        re.sub(r"FileScan .*\(load_id#\d+ = 2\).*", "Join", plan) for plan in scan_plans
    ]
    assert not any(
        shuffles_stored_rows(plan, table.log.name) for plan in plans_without_batch_scan
    )
    assert_rows(
        table.rows().selectExpr("gameid", "int(price)", "month(start_date)"),
        [(1, 10, 1), (1, 8, 2), (1, 10, 3), (2, 10, 1), (2, 9, 6)],
    )


def test_dated_log_reads_only_months_in_batch(spark, warehouse):
    log = DatedEventLog(warehouse, "scratch.events", "day")
    log.add(1, create_visits_df(spark, (1, 1, 1), (2, 2, 1)))
    log.add(2, create_visits_df(spark, (3, 2, 1), (4, 3, 1)))
    assert_rows(log.add(2, create_visits_df(spark)).select("id"), [[3], [4]])
    assert_rows(log.in_months_of(2).select("id", "batch_id"), [(2, 1), (3, 2), (4, 2)])
    assert "PushedFilters: [In(month_no" in physical_plan(log.in_months_of(2))
