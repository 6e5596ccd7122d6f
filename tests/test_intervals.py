"""Validate the interval operators against Python loops that process each key's rows in order."""

import random
from datetime import date, timedelta
from itertools import groupby

import pytest

from tests.support import assert_rows, create_df
from trophylake.operators.intervals import (
    build_daily_versions,
    merge_sessions,
    compute_rolling_counts,
    build_validity_intervals,
    with_previous,
)

pytestmark = pytest.mark.usefixtures("many_partitions")

NEW_YEAR = date(2024, 1, 1)


def group_by_key(rows):
    return [list(group) for _, group in groupby(sorted(rows), key=lambda row: row[0])]


def test_validity_intervals_are_merged_across_months(spark):
    rng = random.Random(5)
    snapshots = [
        (
            key,
            NEW_YEAR + timedelta(rng.randrange(-200, 200)),
            rng.randrange(2),
            rng.choice([1] * key + [2, 3]),
        )
        for key in range(30)
        for _ in range(rng.choice([1, 5, 40, 600]))
    ]
    expected = []
    for series in group_by_key(snapshots):
        starts = [next(run) for _, run in groupby(series, key=lambda row: row[3])]
        ends = [row[1] - timedelta(1) for row in starts[1:]] + [None]
        previous_values = [None] + [row[3] for row in starts[:-1]]
        for (key, day, tiebreaker, value), end, previous_value in zip(
            starts, ends, previous_values, strict=True
        ):
            expected.append((key, value, day, end, previous_value, tiebreaker))
    df = create_df(spark, "key int, day date, tie int, value int", snapshots)
    assert_rows(
        build_validity_intervals(df, ["key"], "day", "value", ["tie"]), expected
    )


def test_version_keeps_columns_from_its_first_snapshot(spark):
    next_day = NEW_YEAR + timedelta(1)
    snapshots = [
        (1, NEW_YEAR, 5, "c"),
        (1, NEW_YEAR, 5, "b"),
        (1, next_day, 5, "a"),
        (1, next_day, 6, "d"),
    ]
    df = create_df(spark, "key int, day date, value int, file string", snapshots)
    assert_rows(
        build_validity_intervals(df, ["key"], "day", "value"),
        [(1, 5, NEW_YEAR, NEW_YEAR, None, "b"), (1, 6, next_day, None, 5, "d")],
    )


def test_daily_versions_include_snapshot_counts(spark):
    days = [NEW_YEAR + timedelta(2 * step) for step in range(5)]
    df = create_df(
        spark,
        "key int, day date, value int",
        zip([1] * 5, days, [10, 10, 8, 8, 10], strict=True),
    )
    assert_rows(
        build_daily_versions(df, ["key"], "day", "value"),
        [
            (1, 1, 10, days[0], days[2] - timedelta(1), None, 2),
            (1, 2, 8, days[2], days[4] - timedelta(1), 10, 2),
            (1, 3, 10, days[4], None, 8, 1),
        ],
    )


def test_with_previous_lags_across_block_boundaries(spark):
    rng = random.Random(6)
    rows = [(rng.randrange(5), rng.randrange(12), value) for value in range(200)]
    expected = [
        (*row, series[i - 1][2] if i else None)
        for series in group_by_key(rows)
        for i, row in enumerate(series)
    ]
    df = create_df(spark, "key int, block int, value int", rows)
    assert_rows(with_previous(df, "previous", ["key"], "block", "value"), expected)


def test_rolling_counts_span_block_boundaries(spark):
    rng = random.Random(7)
    events = [(rng.randrange(2), rng.randrange(-400, 400)) for _ in range(1500)]
    expected = {
        (
            key,
            second,
            events.count((key, second)),
            sum(events.count((key, second - lag)) for lag in range(3)),
        )
        for key, second in events
    }
    assert_rows(
        compute_rolling_counts(
            create_df(spark, "key int, second long", events), ["key"], "second", 3
        ),
        expected,
    )


def test_full_and_incremental_session_merges_match(spark):
    rng, gap = random.Random(8), 10
    events = [(rng.randrange(3), rng.randrange(-500, 500)) for _ in range(400)]
    sessions = []
    for key, second in sorted(events):
        if sessions and sessions[-1][0] == key and second - sessions[-1][2] <= gap:
            sessions[-1] = (key, sessions[-1][1], second, sessions[-1][3] + 1)
        else:
            sessions.append((key, second, second, 1))

    def create_intervals_df(batch):
        schema = "key int, first_second long, last_second long, n_events long"
        return create_df(
            spark, schema, [(key, second, second, 1) for key, second in batch]
        )

    assert_rows(merge_sessions(create_intervals_df(events), ["key"], gap), sessions)
    stored = merge_sessions(create_intervals_df(events[:300]), ["key"], gap)
    assert_rows(
        merge_sessions(stored.union(create_intervals_df(events[300:])), ["key"], gap),
        sessions,
    )
