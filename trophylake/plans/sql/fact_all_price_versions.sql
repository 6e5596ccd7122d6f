-- Each unlock with every price version of its game.
SELECT fact_key, date_acquired, console, game_key, player_key, v.price_key, achievement_key,
       v.price_key IS NOT DISTINCT FROM m.price_key AS in_force
FROM history_matches m JOIN gold_dim_prices v USING (console, gameid)
WHERE game_key + player_key + achievement_key IS NOT NULL
