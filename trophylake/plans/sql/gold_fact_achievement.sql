-- The unlock fact.
SELECT fact_key, date_acquired, console, game_key, player_key, price_key, achievement_key
FROM history_matches
WHERE game_key + player_key + price_key + achievement_key IS NOT NULL
