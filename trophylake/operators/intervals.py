"""Build validity intervals (SCD Type 2 versions) from snapshots, and sessions from events.

A window over a key's full history would put a hot key into a single task. These operators either
pre-aggregate to one row per time bucket, so the date range bounds the window size, or partition
by time block and compare only the boundary rows across blocks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    expr,
    lag,
    lead,
    row_number,
    trunc,
)


def build_validity_intervals(
    snapshots_df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Keep the snapshots where ``value_col`` changed, adding ``start_date``, ``end_date`` and the ``previous`` value.

    Each key's snapshots are ordered by ``date_col``, ``tie_breakers`` and ``value_col``; date and value must be
    non-null. A version ends the day before the next starts, and the latest is open-ended. A version superseded on
    its start date is kept and ends before it starts. Other columns come from the snapshot that started the version.

    Changes are detected within each month, which drops duplicates along with other unchanged snapshots.
    Only each month's first and last change are compared across months.
    """
    order_by = [date_col, *tie_breakers, value_col]
    passthrough_cols = [
        column for column in snapshots_df.columns if column not in (*keys, *order_by)
    ]
    order_by += passthrough_cols

    month_window = Window.partitionBy(*keys, "_month").orderBy(*order_by)
    monthly_changes_df = (
        snapshots_df.withColumn("_month", trunc(date_col, "month"))
        .withColumn("_before", lag(value_col).over(month_window))
        .where(f"_before IS DISTINCT FROM {value_col}")
        .withColumn("_next", lead(date_col).over(month_window))
    )

    # Changes whose previous and next rows are in the same month are final and stay in that month's partition.
    # A month's first row may repeat the previous month's last value, in which case the next row is its first change.
    boundary_window = Window.partitionBy(*keys, "_settled_in").orderBy(*order_by)
    changes_df = (
        monthly_changes_df.withColumn(
            "_settled_in", expr("if(_before IS NULL OR _next IS NULL, NULL, _month)")
        )
        .withColumn(
            "_before", coalesce("_before", lag(value_col).over(boundary_window))
        )
        .withColumn(
            "_first_change",
            expr(f"if(_before IS DISTINCT FROM {value_col}, {date_col}, _next)"),
        )
        .where("_first_change IS NOT NULL")
        .withColumn(
            "_next", coalesce("_next", lead("_first_change").over(boundary_window))
        )
        .where(f"_before IS DISTINCT FROM {value_col}")
    )
    return changes_df.selectExpr(
        *keys,
        value_col,
        f"{date_col} AS start_date",
        "date_sub(_next, 1) AS end_date",
        "_before AS previous",
        *tie_breakers,
        *passthrough_cols,
    )


def build_daily_versions(
    daily_df: DataFrame, keys: Sequence[str], date_col: str, value_col: str
) -> DataFrame:
    """Build versions from a series with at most one row per key and day, so no version ends before it starts.

    Each version has a ``start_date``, ``end_date``, ``version_no``, the ``previous`` value and
    ``n_snapshots``, the number of days on which it was observed.
    """
    key_window = Window.partitionBy(*keys).orderBy(date_col)
    unbounded_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    changes_df = daily_df.select(
        *keys,
        date_col,
        value_col,
        lag(value_col).over(key_window).alias("previous"),
        row_number().over(key_window).alias("_position"),
        count("*").over(unbounded_window).alias("_length"),
    ).where(f"previous IS DISTINCT FROM {value_col}")
    next_position = coalesce(lead("_position").over(key_window), expr("_length + 1"))
    return changes_df.select(
        *keys,
        row_number().over(key_window).alias("version_no"),
        value_col,
        col(date_col).alias("start_date"),
        date_sub(lead(date_col).over(key_window), 1).alias("end_date"),
        "previous",
        (next_position - col("_position")).alias("n_snapshots"),
    )


def with_previous(
    df: DataFrame, output_col: str, keys: Sequence[str], block_col: str, value_col: str
) -> DataFrame:
    """Add the lag of the non-null ``value_col`` per key, ordered by ``block_col`` and ``value_col``.

    Only the first and last row of each block enter the window that spans the whole key.
    """
    block_window = Window.partitionBy(*keys, block_col).orderBy(value_col)
    boundary_window = Window.partitionBy(*keys, "_settled_in").orderBy(
        block_col, value_col
    )
    return (
        df.withColumns(
            {
                output_col: lag(value_col).over(block_window),
                "_after": lead(value_col).over(block_window),
            }
        )
        .withColumn(
            "_settled_in",
            expr(f"if({output_col} IS NULL OR _after IS NULL, NULL, {block_col})"),
        )
        .withColumn(
            output_col, coalesce(output_col, lag(value_col).over(boundary_window))
        )
        .drop("_after", "_settled_in")
    )


def compute_rolling_counts(
    events_df: DataFrame, keys: Sequence[str], second_col: str, window_seconds: int
) -> DataFrame:
    """Count events per key and second as ``n_events``, and over the trailing ``window_seconds`` as ``load``.

    Only seconds with events are returned. Time is split into blocks, and the end of each block is
    replicated into the next so that a key's blocks can be counted independently.
    """
    block_seconds = 60 * window_seconds
    block_sql = f"floor({second_col} / {block_seconds})"
    target_blocks_sql = f"sequence({block_sql}, floor(({second_col} + {window_seconds - 1}) / {block_seconds}))"
    trailing_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(second_col)
        .rangeBetween(1 - window_seconds, 0)
    )
    return (
        events_df.groupBy(*keys, second_col)
        .agg(count("*").alias("n_events"))
        .selectExpr("*", f"explode({target_blocks_sql}) AS _block")
        .withColumn("load", F.sum("n_events").over(trailing_window))
        .where(f"_block = {block_sql}")
        .drop("_block")
    )


def merge_sessions(
    intervals_df: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Merge each key's intervals (``first_second``, ``last_second``, ``n_events``) at most ``gap_seconds`` apart.

    Single events and sessions are both intervals, so stored sessions can be merged with new events.
    Intervals that start in the same ``gap_seconds``-wide bucket always share a session and are pre-aggregated.
    """
    session_aggs = [
        F.min("first_second").alias("first_second"),
        F.max("last_second").alias("last_second"),
        F.sum("n_events").alias("n_events"),
    ]
    buckets_df = intervals_df.groupBy(
        *keys, expr(f"floor(first_second / {gap_seconds}) AS _slot")
    ).agg(*session_aggs)
    key_window = Window.partitionBy(*keys).orderBy("_slot")
    previous_end = F.max("last_second").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets_df.withColumn("_pause", col("first_second") - previous_end)
        .withColumn(
            "_session", expr(f"count_if(_pause > {gap_seconds})").over(key_window)
        )
        .groupBy(*keys, "_session")
        .agg(*session_aggs)
        .drop("_session")
    )
