"""Store price snapshots and the price versions (SCD Type 2) derived from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr, inline, lit, struct

from trophylake.entities import GAME_KEY_COLS
from trophylake.functions.parsing import read_date, read_integer, read_price
from trophylake.operators.intervals import (
    build_daily_versions,
    build_validity_intervals,
)
from trophylake.operators.rows import select_parsed
from trophylake.sources.records import Records

# The star schema's currency, and all currencies that have a column in the export.
STAR_CURRENCY = "USD"
CURRENCIES = ("USD", "EUR", "JPY")


def dollar_snapshots(prices: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the rows with a valid game id, date (``seen_on``) and USD ``price``, including duplicates."""
    return select_parsed(
        prices,
        expr("source_folder AS console"),
        "delivered_on",
        *extra_cols,
        gameid=read_integer("gameid"),
        seen_on=read_date("date_acquired"),
        price=read_price("usd"),
    )


def build_price_versions(snapshots: DataFrame) -> DataFrame:
    """Build one row per price change. Same-day snapshots are ordered by delivery date, then by price."""
    return build_validity_intervals(
        snapshots, GAME_KEY_COLS, "seen_on", "price", tie_breakers=["delivered_on"]
    )


def price_versions(prices: DataFrame) -> DataFrame:
    """Return each game's USD prices with their validity intervals."""
    return build_price_versions(dollar_snapshots(prices)).drop(
        "delivered_on", "previous"
    )


def current_prices(prices: DataFrame) -> DataFrame:
    """Return each game's current price directly from its latest snapshot, without building versions."""
    latest_price = expr("max(struct(seen_on, delivered_on, price)).price AS price")
    return dollar_snapshots(prices).groupBy(*GAME_KEY_COLS).agg(latest_price)


def build_currency_versions(
    prices: DataFrame, currencies: tuple[str, ...] = CURRENCIES
) -> DataFrame:
    """Build versions per game and currency from each day's last snapshot, with the relative price change."""
    price_structs = [
        struct(lit(code).alias("currency"), read_price(code.lower()).alias("price"))
        for code in currencies
    ]
    parsed_df = select_parsed(
        prices,
        expr("source_folder AS console"),
        "delivered_on",
        *(code.lower() for code in currencies),
        gameid=read_integer("gameid"),
        seen_on=read_date("date_acquired"),
    )
    daily_prices = (
        parsed_df.select(
            *GAME_KEY_COLS, "seen_on", "delivered_on", inline(array(*price_structs))
        )
        .where("price IS NOT NULL")
        .groupBy(*GAME_KEY_COLS, "currency", "seen_on")
        .agg(expr("max(struct(delivered_on, price)).price AS price"))
    )
    return build_daily_versions(
        daily_prices, [*GAME_KEY_COLS, "currency"], "seen_on", "price"
    ).selectExpr(
        *GAME_KEY_COLS,
        "currency",
        "start_date",
        "end_date",
        "price",
        "previous AS prev_price",
        "if(previous > 0, double(price - previous) / double(previous), NULL) AS change_ratio",
        "n_snapshots",
    )


def price_versions_all_currencies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return price versions in USD, EUR and JPY, each with the previous price and the relative change."""
    return build_currency_versions(Records(spark, source_dir).prices())
