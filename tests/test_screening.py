"""Check that pre-join filtering skips non-matching rows without false negatives."""

from datetime import date

import pytest

from tests.support import assert_rows, create_df, physical_plan, rows_of
from trophylake.incremental.upserts import unlock_table
from trophylake.operators import screening
from trophylake.sources.erased_players import mark_players
from trophylake.sources.exports import HISTORY
from trophylake.sources.records import build_landing_schema


@pytest.mark.parametrize(("n_words", "most_passing"), [(1, 2_000), (1 << 18, 105)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, n_words, most_passing
):
    monkeypatch.setattr(screening, "_N_WORDS", n_words)
    probe_df = spark.range(2_000)
    build_df = spark.range(0, 2_000, 20)
    candidates, unmatched = map(
        rows_of, screening.split_by_bloom_filter(probe_df, build_df, ["id"])
    )
    assert set(rows_of(build_df)) <= set(candidates)
    assert len(candidates) <= most_passing
    assert_rows(probe_df, candidates + unmatched)


@pytest.mark.usefixtures("many_partitions")
def test_erasure_does_not_shuffle_unaffected_players(spark):
    expected = [
        ("a", "07", True),
        ("a", "07", True),
        ("b", "7", False),
        ("a", None, False),
        (None, "7", False),
    ]
    df = create_df(
        spark, "console string, playerid string", [row[:2] for row in expected]
    )
    marked_df = mark_players(
        df, create_df(spark, "console string, playerid long", [("a", 7)])
    )
    assert "LeftAnti, BuildRight" in physical_plan(marked_df)
    assert_rows(marked_df, expected)


@pytest.mark.usefixtures("many_partitions")
def test_retraction_reaggregates_only_candidate_events(spark, warehouse, written_plans):
    valid_delivery = date(2024, 6, 3)
    bad_delivery = date(2024, 7, 1)
    events = [
        ("1", "5_1", "2024-06-02", valid_delivery),
        ("1", "5_1", "2024-01-01", bad_delivery),
        ("2", "5_1", "2024-06-01", valid_delivery),
    ]
    history = create_df(
        spark,
        build_landing_schema(HISTORY),
        [(*row[:3], "xbox", row[3]) for row in events],
    )
    table = unlock_table(warehouse)
    table.apply(1, history)
    table.retract(bad_delivery, history)
    assert_rows(
        table.rows().select("playerid", "unlocked_on"),
        [(1, date(2024, 6, 2)), (2, date(2024, 6, 1))],
    )
    assert any("bit_get" in plan for plan in written_plans)
