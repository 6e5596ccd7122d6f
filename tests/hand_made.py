"""Synthetic CSV exports, with one platform and several columns missing, and their expected fact rows."""

from datetime import date

CSV_FILES = {
    "steam/games.csv": [
        ("gameid", "title", "publishers", "genres", "release_date"),
        (
            "1",
            "Silent Harbor",
            "['Big Co', 'Ann']",
            "['Action', 'Puzzle']",
            "2020-01-31",
        ),
        ("2", "Never Priced", "['Big Co']", "[]", "soon"),
        ("3", None, "[]", "[]", None),
    ],
    "xbox/games.csv": [("title", "gameid"), ("Another Game 1", "1")],
    "steam/achievements.csv": [
        ("achievementid", "gameid", "title"),
        ("1_1", "1", '"Win"'),
        ("2_1", "2", None),
    ],
    "steam/players.csv": [("playerid", "country"), ("7", " Avenia "), ("8", None)],
    "steam/purchased_games.csv": [("playerid", "library"), ("7", "[1, 2]")],
    "steam/prices.csv": [
        ("gameid", "usd", "date_acquired"),
        *(
            ("1", usd, f"2024-3-{day}")
            for day, usd in enumerate(["10", "10.00", "8", "8", "10"], start=8)
        ),
    ],
    "steam/history.csv": [
        ("playerid", "achievementid", "date_acquired"),
        ("7", "1_1", "2024-03-07 23:59:59"),
        ("7", "1_1", "2024-03-09 12:00:00"),
        ("8", "1_1", "2024-03-10 00:00:00"),
        ("8", "1-1", "2024-03-11"),
        ("8", "2_1", "2024-03-12"),
    ],
}

EXPECTED_FACTS = [
    (2, date(2024, 3, 9), "steam", 1, 1, 1, 1),
    (3, date(2024, 3, 10), "steam", 1, 2, 2, 1),
]
