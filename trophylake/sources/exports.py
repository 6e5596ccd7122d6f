"""Definitions of the six exports that each game network (a "console") delivers."""

from dataclasses import dataclass

# Raw zone directory names, one per console.
CONSOLES = ("playstation", "steam", "xbox")

# Game catalog columns that contain lists serialized as strings.
GAME_LIST_COLUMNS = ("developers", "publishers", "genres", "supported_languages")


@dataclass(frozen=True)
class Export:
    """A CSV export type and its table name in the bronze and silver layers."""

    file_name: str
    table: str
    id_column: str
    columns: tuple[str, ...]

    @property
    def key_column(self) -> str:
        """The name of the console-qualified ID column."""
        return f"unique_{self.id_column}"

    @property
    def landed_name(self) -> str:
        """The name of this export's landing zone table."""
        return f"raw_{self.file_name.removesuffix('.csv')}"

    @property
    def bronze(self) -> str:
        return f"bronze.{self.table}"

    @property
    def silver(self) -> str:
        return f"silver.{self.table}"


# File name, table name, natural ID column and the columns provided by at least one console.
GAMES = Export(
    "games.csv",
    "games_titles",
    "gameid",
    ("gameid", "title", "platform", *GAME_LIST_COLUMNS, "release_date"),
)
ACHIEVEMENTS = Export(
    "achievements.csv",
    "achievements",
    "achievementid",
    ("achievementid", "gameid", "title", "description", "rarity"),
)
HISTORY = Export(
    "history.csv",
    "achievements_history",
    "achievementid",
    ("playerid", "achievementid", "date_acquired"),
)
PLAYERS = Export(
    "players.csv", "players", "playerid", ("playerid", "nickname", "country")
)
PRICES = Export(
    "prices.csv",
    "games_prices",
    "gameid",
    ("gameid", "usd", "eur", "jpy", "date_acquired"),
)
LIBRARIES = Export(
    "purchased_games.csv", "purchased_games", "playerid", ("playerid", "library")
)

EXPORTS = (GAMES, ACHIEVEMENTS, HISTORY, PLAYERS, PRICES, LIBRARIES)
