-- One row per history row, with the lowest key of each lookup.
SELECT fact_key, date_acquired, console, min(game_key) AS game_key, min(player_key) AS player_key,
       min(price_key) AS price_key, min(achievement_key) AS achievement_key
FROM history_matches
GROUP BY ALL
