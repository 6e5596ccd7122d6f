-- Every history row with every combination of its matches; a lookup without a match gives a null key.
WITH players AS (SELECT player_key, console, read_integer(playerid) AS playerid FROM gold_dim_players),
games AS (SELECT game_key, console, read_integer(gameid) AS gameid FROM gold_dim_games)
SELECT h.*, player_key, game_key, achievement_key, price_key
FROM numbered_history h
LEFT JOIN players USING (console, playerid)
LEFT JOIN games USING (console, gameid)
LEFT JOIN gold_dim_achievement USING (console, achievementid)
LEFT JOIN gold_dim_prices v
       ON v.console = h.console AND v.gameid = h.gameid
      AND date_acquired BETWEEN start_date AND coalesce(end_date, 'infinity')
