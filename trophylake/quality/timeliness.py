"""Timeliness audits: snapshot gaps, late-arriving reports, invalid dates and delivery volume anomalies."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    date_sub,
    datediff,
    expr,
    flatten,
    get,
    greatest,
    lag,
    lead,
    lit,
    percentile,
    sequence,
    sort_array,
    transform,
    trunc,
    when,
)

from trophylake.entities import GAME_KEY_COLS
from trophylake.entities.prices import dollar_snapshots
from trophylake.entities.reader import Entities
from trophylake.functions.parsing import read_date, read_game_prefix
from trophylake.operators.joins import lookup
from trophylake.operators.numbering import compute_percentiles
from trophylake.operators.rows import select_once, select_parsed, union_by_name
from trophylake.runtime import checkpoint
from trophylake.sources.exports import EXPORTS
from trophylake.sources.records import Records

# Every game is priced at least every four weeks and reports arrive weekly; longer delays are flagged.
MAX_EXPECTED_GAP_DAYS = 35
MAX_EXPECTED_LAG_DAYS = 7

# The baseline is the median row count of this many preceding deliveries. An anomaly must differ from it
# by this factor and, because small counts are noisy, by this many Poisson standard deviations.
BASELINE_DELIVERIES = 8
ANOMALY_FACTOR = 1.5
ANOMALY_DEVIATIONS = 4
DAYS_BETWEEN_DELIVERIES = 7

# Conditions that make an unlock date invalid, in evaluation order.
_DATE_CHECKS = {
    "unreadable": "day IS NULL",
    "placeholder": "day = DATE '1970-01-01'",
    "after_delivery": "day > delivered_on",
    "before_release": "day < release_date",
}


def find_snapshot_gaps(
    prices: DataFrame, max_gap_days: int = MAX_EXPECTED_GAP_DAYS
) -> DataFrame:
    """Find snapshot dates followed by a gap longer than ``max_gap_days``.

    A game's final gap is measured up to the latest snapshot date across all games.
    """
    snapshots = dollar_snapshots(prices)
    latest_date = snapshots.agg(F.max("seen_on")).scalar()
    return (
        snapshots.selectExpr(*GAME_KEY_COLS, "seen_on AS last_seen")
        .distinct()
        .withColumn(
            "next_seen",
            lead("last_seen").over(
                Window.partitionBy(*GAME_KEY_COLS).orderBy("last_seen")
            ),
        )
        .withColumn(
            "gap_days", datediff(coalesce("next_seen", latest_date), "last_seen")
        )
        .where(f"gap_days > {max_gap_days}")
    )


def compute_delivery_lags(
    history: DataFrame, max_lag_days: int = MAX_EXPECTED_LAG_DAYS
) -> DataFrame:
    """Compute exact percentiles of the unlock-to-delivery lag in days, per console and delivery."""
    delivery_cols = ["console", "delivered_on"]
    unlocks = select_parsed(
        history,
        expr("source_folder AS console"),
        "delivered_on",
        day=read_date("date_acquired"),
    )
    histogram = (
        unlocks.groupBy(*delivery_cols, "day")
        .agg(count("*").alias("n"))
        .withColumn("lag_days", datediff("delivered_on", "day"))
    )
    report = compute_percentiles(
        histogram,
        delivery_cols,
        "lag_days",
        "n",
        {"median_lag": 50, "p99_lag": 99, "max_lag": 100},
        F.sum("n").alias("n_rows"),
        expr(f"sum(if(lag_days > {max_lag_days}, n, 0)) AS n_late"),
        count_distinct(trunc("day", "month")).alias("n_months_touched"),
    )
    return report.select(
        *delivery_cols,
        "n_rows",
        "n_late",
        "median_lag",
        "p99_lag",
        "max_lag",
        "n_months_touched",
    )


def find_invalid_dates(history: DataFrame, games: DataFrame) -> DataFrame:
    """Return games that have invalid unlock dates, with their total report count and a count per error type."""
    reports = select_once(
        history,
        expr("source_folder AS console"),
        "delivered_on",
        gameid=read_game_prefix("achievementid"),
        day=read_date("date_acquired"),
    )
    error_type = coalesce(
        *(when(expr(condition), name) for name, condition in _DATE_CHECKS.items())
    )
    count_exprs = [
        expr(f"sum(if(fault = '{name}', count, 0)) AS n_{name}")
        for name in _DATE_CHECKS
    ]
    # Pre-aggregate by unlock and delivery date so that popular games don't skew the join.
    daily_counts = reports.where("gameid IS NOT NULL").groupBy(*reports.columns).count()
    return (
        lookup(
            daily_counts,
            games.select(*GAME_KEY_COLS, "release_date"),
            GAME_KEY_COLS,
            "left",
        )
        .withColumn("fault", error_type)
        .groupBy(*GAME_KEY_COLS)
        .agg(F.sum("count").alias("n_reports"), *count_exprs)
        .where(greatest(*(f"n_{name}" for name in _DATE_CHECKS)) > 0)
    )


def _delivery_calendar(volumes: DataFrame, until: date | None) -> Column:
    """Return an array of expected delivery dates: those on which any feed delivered, with gaps filled weekly."""
    interval_days = DAYS_BETWEEN_DELIVERIES
    delivery_dates = sort_array(collect_set("delivered_on"))

    def generate_due_dates(start_date: Column, index: Column) -> Column:
        end_date = coalesce(
            date_sub(get("days", index + 1), interval_days // 2 + 1),
            lit(until).cast("date"),
        )
        return sequence(
            start_date,
            greatest(start_date, end_date),
            expr(f"INTERVAL {interval_days} DAYS"),
        )

    return (
        volumes.agg(delivery_dates.alias("days"))
        .select(flatten(transform("days", generate_due_dates)))
        .scalar()
    )


def check_delivery_volumes(reader: Records, until: date | None = None) -> DataFrame:
    """Classify row counts per export, console and delivery as 'first', 'usual', 'low', 'high' or 'missing'.

    After its first delivery, a feed is expected whenever any feed delivers, and at least weekly. The check ends
    at the latest delivery of any feed. Pass a later ``until`` to extend it and detect an outage of all feeds.
    """
    feed_cols = ["table_name", "console"]
    delivered_rows = union_by_name(
        reader.read(export)
        .selectExpr(f"'{export.landed_name}'", "source_folder", "delivered_on")
        .toDF(*feed_cols, "day")
        for export in EXPORTS
    )
    feed_window = Window.partitionBy(*feed_cols).orderBy("delivered_on")
    verdict = f"""CASE WHEN usual_rows IS NULL THEN 'first'
                       WHEN abs(n_rows - usual_rows) <= {ANOMALY_DEVIATIONS} * sqrt(usual_rows) THEN 'usual'
                       WHEN n_rows > usual_rows * {ANOMALY_FACTOR} THEN 'high'
                       WHEN n_rows * {ANOMALY_FACTOR} < usual_rows THEN 'low'
                       ELSE 'usual' END"""
    volumes = checkpoint(
        delivered_rows.groupBy(*feed_cols, col("day").alias("delivered_on")).agg(
            count("*").alias("n_rows")
        )
    )
    classified_deliveries = (
        volumes.withColumn(
            "days_since_previous",
            datediff("delivered_on", lag("delivered_on").over(feed_window)),
        )
        .withColumn(
            "usual_rows",
            percentile("n_rows", 0.5).over(
                feed_window.rowsBetween(-BASELINE_DELIVERIES, -1)
            ),
        )
        .withColumn("verdict", expr(verdict))
    )
    missing_deliveries = (
        volumes.groupBy(*feed_cols)
        .agg(collect_list("delivered_on").alias("days"))
        .withColumn("due", _delivery_calendar(volumes, until))
        .selectExpr(
            *feed_cols, "days", "explode(array_except(due, days)) AS delivered_on"
        )
        .where("delivered_on > array_min(days)")
        .selectExpr(*feed_cols, "delivered_on", "0L AS n_rows", "'missing' AS verdict")
    )
    return union_by_name([classified_deliveries, missing_deliveries])


def price_snapshot_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report long gaps between price snapshots, during which a price version is unverified."""
    return find_snapshot_gaps(Records(spark, source_dir).prices())


def late_delivery_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure how late unlock reports arrive, which determines the lookback window for incremental loads."""
    return compute_delivery_lags(Records(spark, source_dir).history())


def unlock_date_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report games with invalid unlock dates that would distort charts and cohorts."""
    entities = Entities(spark, source_dir)
    return find_invalid_dates(entities.records.history(), entities.games())


def delivery_volume_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag missing deliveries and volume anomalies that suggest truncated or duplicated data."""
    return check_delivery_volumes(Records(spark, source_dir))
