"""Typed players, games, prices, libraries and unlocks, derived from raw records.

These definitions are shared by the incremental tables, the streams and the reports. Ids are
unique only within a console, so every key starts with ``console``.
"""

PLAYER_KEY_COLS = ("console", "playerid")
GAME_KEY_COLS = ("console", "gameid")
ACHIEVEMENT_KEY_COLS = ("console", "achievementid")
PLAYER_GAME_KEY_COLS = ("console", "playerid", "gameid")
UNLOCK_KEY_COLS = ("console", "playerid", "achievementid")
