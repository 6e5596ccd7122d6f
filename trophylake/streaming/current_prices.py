"""Track each game's current USD price from snapshots that arrive out of order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, first, inline

from trophylake.entities import GAME_KEY_COLS
from trophylake.entities.prices import dollar_snapshots
from trophylake.incremental.upserts import UpsertTable
from trophylake.sources.merged_table import MergedTable
from trophylake.sources.warehouse import Warehouse


def _to_price_states(prices_df: DataFrame) -> DataFrame:
    """Convert each price snapshot to an initial state row for its game."""
    return dollar_snapshots(prices_df).selectExpr(
        *GAME_KEY_COLS,
        "price AS lowest_price",
        "price AS highest_price",
        "array(struct(seen_on, struct(delivered_on, price) AS closing, price AS low, price AS high)) AS open_days",
    )


def _merge_price_states(states_df: DataFrame) -> DataFrame:
    """Merge each game's states into one row with the current price and the date it took effect."""
    range_aggs = [
        F.min("lowest_price").alias("lowest_price"),
        F.max("highest_price").alias("highest_price"),
    ]
    daily_prices_df = (
        states_df.select(
            *GAME_KEY_COLS, "lowest_price", "highest_price", inline("open_days")
        )
        .groupBy(*GAME_KEY_COLS, "seen_on")
        .agg(
            F.max("closing").alias("closing"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
            *range_aggs,
        )
    )
    latest_first_window = Window.partitionBy(*GAME_KEY_COLS).orderBy(desc("seen_on"))
    later_days_window = latest_first_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        daily_prices_df.withColumn(
            "price", first("closing.price").over(latest_first_window)
        )
        .withColumn(
            "is_open",
            expr("count_if(low != price OR high != price)").over(later_days_window)
            == 0,
        )
        .groupBy(*GAME_KEY_COLS, "price")
        .agg(
            expr(
                "min(seen_on) FILTER (WHERE is_open AND closing.price = price) AS price_since"
            ),
            F.max("seen_on").alias("last_seen"),
            *range_aggs,
            expr(
                "sort_array(collect_list(struct(seen_on, closing, low, high)) FILTER (WHERE is_open)) AS open_days"
            ),
        )
    )


def current_price_table(warehouse: Warehouse) -> UpsertTable:
    """Define ``gold.current_prices``: each game's price, effective date and price range, built from price records.

    A late snapshot can move ``price_since`` in either direction, but never before the last day with a different
    price. Each game's ``open_days`` therefore retains only the daily closing, low and high prices from that day
    onward. This bounds state to one entry per calendar day, and earlier batches are never reread.
    """
    target_table = MergedTable(
        warehouse, "gold.current_prices", GAME_KEY_COLS, "last_seen"
    )
    return UpsertTable(
        target_table, _to_price_states, _merge_price_states, hidden=["open_days"]
    )
