"""Large joins stay balanced under data skew.

One player, game and achievement each account for a third of the rows, yet every task must get less than a quarter.
"""

from datetime import date, timedelta
from fractions import Fraction
from itertools import combinations

import pytest

from tests.support import create_df, largest_task_share, write_landing
from trophylake.entities.libraries import ownership
from trophylake.jobs import INCREMENTAL_TABLES
from trophylake.operators.baskets import find_similar_baskets
from trophylake.plans.gold import fact_loss_reconciliation, fact_optional_lookups
from trophylake.quality.timeliness import unlock_date_audit
from trophylake.sources.records import Records

N_ROWS = 30_000
DELIVERY_METADATA = ("xbox", date(2024, 6, 3))


@pytest.fixture(scope="module")
def skewed_landing(tmp_path_factory):
    def make_history_row(n):
        player = 7 if n % 3 == 0 else n
        game = 7 if n % 3 == 1 else n
        day = date(2023, 1, 1) + timedelta(n % 400)
        return str(player), f"{game}_1", str(day), *DELIVERY_METADATA

    return write_landing(
        tmp_path_factory.mktemp("skewed"),
        raw_history=map(make_history_row, range(N_ROWS)),
        raw_purchased_games=(
            (make_history_row(n)[0], f"[{n}]", *DELIVERY_METADATA)
            for n in range(N_ROWS)
        ),
        raw_players=[("7", None, "Avenia", *DELIVERY_METADATA)],
        raw_games=[("7", "Hot", *[None] * 6, *DELIVERY_METADATA)],
        raw_achievements=[("7_1", "7", None, None, None, *DELIVERY_METADATA)],
        raw_prices=[("7", "10", None, None, "2020-01-01", *DELIVERY_METADATA)],
    )


@pytest.fixture
def join_shares(spark, configure, monkeypatch):
    """Return a function that lists the largest task's share of rows for each large join recorded so far."""
    for setting in ("coalescePartitions", "skewJoin"):
        configure(f"spark.sql.adaptive.{setting}.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 16)
    joins, dataframe_class = [], type(spark.range(0))
    original_join = dataframe_class.join

    def join_and_record(*args, **kwargs):
        joins.append(joined := original_join(*args, **kwargs))
        return joined

    monkeypatch.setattr(dataframe_class, "join", join_and_record)
    return lambda: [
        largest_task_share(joined) for joined in joins if joined.count() > N_ROWS / 2
    ]


@pytest.mark.parametrize("name", ["keyed_reports", "ready_unlocks", "enriched_unlocks"])
def test_incremental_fact_joins_are_balanced(
    spark, warehouse, skewed_landing, join_shares, name
):
    feed = INCREMENTAL_TABLES[name]
    feed.open(warehouse, skewed_landing).apply(
        1, *map(Records(spark, skewed_landing).read, feed.exports)
    )
    assert max(join_shares()) < 0.25


@pytest.mark.parametrize(
    "job", [fact_optional_lookups, fact_loss_reconciliation, unlock_date_audit]
)
def test_fact_and_audit_joins_are_balanced(spark, skewed_landing, join_shares, job):
    job(spark, skewed_landing)
    assert max(join_shares()) < 0.25


def test_ownership_joins_are_balanced(spark, skewed_landing, join_shares):
    ownership(Records(spark, skewed_landing).libraries())
    assert max(join_shares()) < 0.25


def test_similarity_joins_are_balanced_for_small_baskets_of_popular_items(
    spark, join_shares
):
    rows = [
        ("a", basket, item)
        for basket, items in enumerate(combinations(range(11), 5))
        for item in items
    ]
    find_similar_baskets(
        create_df(spark, "scope string, basket long, item long", rows),
        Fraction(4, 5),
        tile_baskets=40,
    )
    assert max(join_shares()) < 0.25
