"""Single entry point for reports and models to read entities, whether materialized or derived on the fly."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from trophylake.entities import (
    GAME_KEY_COLS,
    PLAYER_GAME_KEY_COLS,
    games,
    libraries,
    players,
    prices,
    unlocks,
)
from trophylake.sources.exports import (
    GAMES,
    HISTORY,
    LIBRARIES,
    PLAYERS,
    PRICES,
    Export,
)
from trophylake.sources.records import Records

# The incremental tables in which a warehouse may materialize these entities.
GAMES_TABLE = "silver.current_games"
PLAYERS_TABLE = "silver.current_players"
UNLOCKS_TABLE = "silver.first_unlocks"
OWNERSHIP_TABLE = "silver.ownership"
PRICE_VERSIONS_TABLE = "silver.price_versions"


class StaleTableError(RuntimeError):
    """Raised when bronze was loaded after an incremental table's last merge."""


class Entities:
    """Read entities from ``source_dir``, which is a landing zone or a warehouse.

    An entity materialized as an incremental table is read from that table, so reports share the cost
    of parsing and deduplication. If bronze was loaded after the table's last merge, the read fails
    rather than return incomplete data. All other entities are derived from the raw records.
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        self.records = Records(spark, source_dir)

    def games(self) -> DataFrame:
        """Return one typed row per game, from its latest delivery."""
        return self._stored_or(GAMES_TABLE, games.current_games, GAMES).drop("entry")

    def titles(self) -> DataFrame:
        """Return each game's ``title_key``."""
        return games.get_title_keys(self.games())

    def players(self) -> DataFrame:
        """Return one row per player, from their latest delivery."""
        return self._stored_or(PLAYERS_TABLE, players.current_players, PLAYERS)

    def countries(self) -> DataFrame:
        """Return each player's countries with their validity intervals."""
        return players.build_country_periods(self.records.players()).drop("version_no")

    def achievements(self) -> DataFrame:
        """Return one row per achievement defined for a game."""
        return unlocks.get_listed_achievements(self.records.achievements())

    def unlocks(self) -> DataFrame:
        """Return one row per player and achievement, with the earliest unlock date."""
        return self._stored_or(UNLOCKS_TABLE, unlocks.first_unlocks, HISTORY)

    def game_starts(self) -> DataFrame:
        """Return the date of each player's first unlock in each game."""
        return unlocks.game_starts(
            self._stored_or(UNLOCKS_TABLE, unlocks.unlock_reports, HISTORY)
        )

    def events(self) -> DataFrame:
        """Return the distinct timestamped unlock events."""
        return unlocks.get_unlock_events(self.records.history())

    def ownership(self) -> DataFrame:
        """Return one row per player and game in their latest library."""
        return self._stored_or(OWNERSHIP_TABLE, libraries.ownership, LIBRARIES).select(
            *PLAYER_GAME_KEY_COLS
        )

    def price_versions(self) -> DataFrame:
        """Return each game's USD prices with their validity intervals."""
        return self._stored_or(
            PRICE_VERSIONS_TABLE, prices.price_versions, PRICES
        ).drop("delivered_on")

    def current_prices(self) -> DataFrame:
        """Return each game's current USD price."""
        if self.records.warehouse.exists(PRICE_VERSIONS_TABLE):
            return (
                self.price_versions()
                .where("end_date IS NULL")
                .select(*GAME_KEY_COLS, "price")
            )
        return prices.current_prices(self.records.prices())

    def _stored_or(
        self, table: str, derive: Callable[[DataFrame], DataFrame], export: Export
    ) -> DataFrame:
        warehouse = self.records.warehouse
        table_entry = warehouse.entry(table)
        bronze_entry = warehouse.entry(export.bronze)
        if table_entry is None:
            return derive(self.records.read(export))
        if bronze_entry and bronze_entry.loaded_at > table_entry.loaded_at:
            raise StaleTableError(
                f"{export.bronze} was loaded after the last merge into {table}; merge it first"
            )
        return warehouse.rows(table)
