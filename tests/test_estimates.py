"""Test that estimates stay within their stated error bounds."""

from itertools import combinations

import pytest

from tests.support import assert_rows, database, run_reference_sql, rows_of
from trophylake.analytics import estimates
from trophylake.incremental.batches import backfill, split_delivery_batches
from trophylake.sources.records import Records


def approx_estimate(exact, tolerance_base=None):
    return pytest.approx(exact, abs=max(2, 0.05 * (tolerance_base or exact)))


def test_active_players_per_period(spark, landing_dir):
    exact = run_reference_sql(landing_dir, "exact_active_players").itertuples(
        index=False
    )
    result = {
        row[:2]: row[2:]
        for row in rows_of(estimates.approx_active_players(spark, landing_dir))
    }
    assert result == {
        (console, period): (n_rows, approx_estimate(n))
        for console, period, n_rows, n in exact
    }


def test_daily_sketches_have_bounded_size_and_merge_without_double_counting(spark):
    history_df = spark.range(300_000).selectExpr(
        "string(id % 200000) AS playerid",
        "'2024-01-0' || (1 + id div 150000) AS date_acquired",
        "'xbox' AS source_folder",
    )
    sketches_df = estimates.daily_player_sketches(history_df)
    # Spark serializes a dense HLL sketch as a 40-byte header followed by one byte per register.
    assert [len(row.players) for row in sketches_df.collect()] == [2**14 + 40] * 2
    assert [
        row[2:] for row in rows_of(estimates.estimate_players_per_period(sketches_df))
    ] == [(300_000, approx_estimate(200_000))] * 3


def test_incremental_sketches_match_full_recompute(spark, warehouse, odd_landing):
    history_df = Records(spark, odd_landing).history()
    table = estimates.DailySketchTable(warehouse)
    backfill(table, history_df)
    table.apply(3, split_delivery_batches(history_df)[2])
    expected_df = estimates.estimate_players_per_period(
        estimates.daily_player_sketches(history_df)
    )
    assert_rows(
        estimates.estimate_players_per_period(table.rows()), rows_of(expected_df)
    )


def test_heavy_hitters_are_within_error_bounds(spark, landing_dir):
    ((n_rows,),) = (
        database(landing_dir).sql("SELECT count(*) FROM raw_history").fetchall()
    )
    exact = (
        run_reference_sql(landing_dir, "exact_id_counts")
        .set_index(["kind", "console", "id"])
        .n_rows.to_dict()
    )
    heavy_hitters = rows_of(estimates.approx_dominant_ids(spark, landing_dir))
    assert len({row[:3] for row in heavy_hitters}) == len(heavy_hitters)
    assert {key for key, n in exact.items() if n >= 0.002 * n_rows} <= {
        row[:3] for row in heavy_hitters
    }
    for *key, estimate in heavy_hitters:
        assert exact[tuple(key)] >= 0.001 * n_rows
        assert abs(estimate - exact[tuple(key)]) <= 0.001 * n_rows


def test_finds_heavy_hitter_at_threshold_when_cardinality_exceeds_counters(spark):
    player_id_expr = (
        "CASE WHEN id % 500 = 0 THEN -1 WHEN id % 1010 = 1 THEN -2 ELSE id END"
    )
    history_df = spark.range(400_000).selectExpr(
        f"string({player_id_expr}) AS playerid",
        "string(NULL) AS achievementid",
        "'xbox' AS source_folder",
    )
    assert rows_of(estimates.find_heavy_hitters(history_df)) == [
        ("player", "xbox", "-1", pytest.approx(800, abs=400))
    ]


def test_genre_audience_sizes_and_overlap(spark, landing_dir):
    owners_by_genre = run_reference_sql(landing_dir, "exact_genre_audiences").groupby(
        "genre"
    )
    audiences = {
        genre: set(zip(group.console, group.playerid, strict=True))
        for genre, group in owners_by_genre
    }
    expected = [
        (
            genre_a,
            genre_b,
            approx_estimate(len(a)),
            approx_estimate(len(b)),
            approx_estimate(len(a & b), len(a | b)),
        )
        for (genre_a, a), (genre_b, b) in combinations(sorted(audiences.items()), 2)
    ]
    assert (
        sorted(rows_of(estimates.approx_genre_audience_overlap(spark, landing_dir)))
        == expected
    )


def test_estimates_overlap_when_audiences_exceed_sketch_capacity(spark):
    ownership_df = spark.range(400_000).selectExpr(
        "'xbox' AS console", "id % 300000 AS playerid", "id div 200000 AS gameid"
    )
    games_df = spark.range(2).selectExpr(
        "'xbox' AS console", "id AS gameid", "array('genre ' || id) AS genres"
    )
    assert rows_of(estimates.estimate_audience_overlap(ownership_df, games_df)) == [
        (
            "genre 0",
            "genre 1",
            approx_estimate(200_000),
            approx_estimate(200_000),
            approx_estimate(100_000, 300_000),
        )
    ]


@pytest.mark.parametrize(
    "job",
    [
        estimates.approx_active_players,
        estimates.approx_dominant_ids,
        estimates.approx_genre_audience_overlap,
    ],
)
def test_empty_input_returns_no_estimates(spark, empty_landing, job):
    assert rows_of(job(spark, empty_landing)) == []
