"""Price index, discount lift and cross-console price comparison reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    datediff,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    size,
    try_divide,
    when,
)

from trophylake.entities import GAME_KEY_COLS
from trophylake.entities.prices import STAR_CURRENCY, build_currency_versions
from trophylake.entities.reader import Entities
from trophylake.functions.parsing import MONEY_TYPE
from trophylake.sources.exports import CONSOLES

# A price counts as a cut if it is at most this percentage of the previous price.
# Lift compares new player counts over this many days before and after the cut.
PRICE_CUT_PERCENT = 80
LIFT_WINDOW_DAYS = 7


def compute_price_index(price_versions: DataFrame) -> DataFrame:
    """Compute the game count, mean price and discounted game count per console and calendar day.

    To avoid exploding price versions into daily rows, each version contributes its delta from the
    previous version on its start date. Cumulative sums then give the daily totals.
    """
    game_window = Window.partitionBy(*GAME_KEY_COLS).orderBy("start_date")
    deltas = (
        price_versions.where("end_date IS NULL OR start_date <= end_date")
        .withColumn(
            "marked", (col("price") < F.max("price").over(game_window)).cast("int")
        )
        .withColumns(
            {
                "price_before": lag("price").over(game_window),
                "marked_before": lag("marked", 1, 0).over(game_window),
            }
        )
        .groupBy("console", "start_date")
        .agg(
            count("*").alias("n_started"),
            expr("count_if(price_before IS NULL) AS n_games"),
            expr("sum(price - coalesce(price_before, 0)) AS total"),
            expr("sum(marked - marked_before) AS n_marked_down"),
        )
    )
    console_window = Window.partitionBy("console").orderBy("start_date")
    running_totals = deltas.withColumns(
        {
            **{
                name: F.sum(name).over(console_window)
                for name in ("n_games", "total", "n_marked_down")
            },
            "n_days": coalesce(
                datediff(lead("start_date").over(console_window), "start_date"), lit(1)
            ),
        }
    )
    return running_totals.selectExpr(
        "*", "explode(sequence(0, n_days - 1)) AS age"
    ).selectExpr(
        "console",
        "date_add(start_date, age) AS price_date",
        "n_games",
        "double(total) / n_games AS avg_price",
        "if(age = 0, n_started, 0) AS n_started",
        "n_marked_down",
    )


def compute_discount_lift(
    price_versions: DataFrame, game_starts: DataFrame
) -> DataFrame:
    """Compare new player counts before and after each price cut. The day of the cut counts as after."""
    price_cut_cols = [*GAME_KEY_COLS, "start_date", "price", "prev_price"]
    window_dates = (
        price_versions.where(
            f"prev_price > 0 AND price >= 0 AND price * 100 <= prev_price * {PRICE_CUT_PERCENT}"
        )
        .selectExpr(
            *price_cut_cols,
            f"explode(sequence({-LIFT_WINDOW_DAYS}, {LIFT_WINDOW_DAYS - 1})) AS age",
        )
        .selectExpr("*", "date_add(start_date, age) AS started_on")
    )
    join_keys = [*GAME_KEY_COLS, "started_on"]
    return (
        window_dates.join(game_starts.groupBy(*join_keys).count(), join_keys, "left")
        .groupBy(*price_cut_cols)
        .agg(
            expr("coalesce(sum(count) FILTER (WHERE age < 0), 0) AS starters_before"),
            expr("coalesce(sum(count) FILTER (WHERE age >= 0), 0) AS starters_after"),
        )
        .withColumn("lift", try_divide("starters_after", "starters_before"))
    )


def compare_console_prices(titles: DataFrame, prices: DataFrame) -> DataFrame:
    """Compare each title's lowest current price per console, for titles sold on at least two consoles."""
    min_price_exprs = [
        expr(f"min(price) FILTER (WHERE console = '{console}') AS {console}_price")
        for console in CONSOLES
    ]
    pivoted_prices = (
        titles.join(prices.where("price > 0"), list(GAME_KEY_COLS))
        .groupBy("title_key")
        .agg(*min_price_exprs)
    )
    price_cols = [f"{console}_price" for console in CONSOLES]
    cheapest_exprs = [
        when(col(f"{console}_price") == least(*price_cols), console)
        for console in sorted(CONSOLES)
    ]
    return pivoted_prices.where(size(array_compact(array(*price_cols))) >= 2).select(
        "*",
        (greatest(*price_cols) - least(*price_cols))
        .cast(MONEY_TYPE)
        .alias("price_gap"),
        coalesce(*cheapest_exprs).alias("cheapest_console"),
    )


def daily_price_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the daily average price and number of discounted games per console."""
    return compute_price_index(Entities(spark, source_dir).price_versions())


def discount_player_lift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how many players start a game in the week before and after each price cut."""
    entities = Entities(spark, source_dir)
    return compute_discount_lift(
        build_currency_versions(entities.records.prices(), (STAR_CURRENCY,)),
        entities.game_starts(),
    )


def cross_console_price_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the current price of each title across consoles."""
    entities = Entities(spark, source_dir)
    return compare_console_prices(entities.titles(), entities.current_prices())
