-- Rows, distinct leading keys and the highest key of each gold view.
WITH views (view_name, keys) AS (
    SELECT 'dim_players', list(player_key) FROM gold_dim_players
    UNION ALL SELECT 'dim_prices', list(price_key) FROM gold_dim_prices
    UNION ALL SELECT 'dim_achievement', list(achievement_key) FROM gold_dim_achievement
    UNION ALL SELECT 'dim_games', list(game_key) FROM gold_dim_games
    UNION ALL SELECT 'dim_publishers', list(DISTINCT publishers_key) FROM gold_publishers_bridge
    UNION ALL SELECT 'dim_developers', list(DISTINCT developers_key) FROM gold_developers_bridge
    UNION ALL SELECT 'dim_genres', list(DISTINCT genres_key) FROM gold_genres_bridge
    UNION ALL SELECT 'dim_supported_languages', list(DISTINCT languages_key) FROM gold_languages_bridge
    UNION ALL SELECT 'bridge_game_publishers', list(game_key) FROM gold_publishers_bridge
    UNION ALL SELECT 'bridge_game_developers', list(game_key) FROM gold_developers_bridge
    UNION ALL SELECT 'bridge_game_genres', list(game_key) FROM gold_genres_bridge
    UNION ALL SELECT 'bridge_game_supported_languages', list(game_key) FROM gold_languages_bridge
    UNION ALL SELECT 'games_flat', list(game_key) FROM gold_games_flat
    UNION ALL SELECT 'fact_achievement', list(fact_key) FROM gold_fact_achievement
)
SELECT view_name, coalesce(len(keys), 0) AS n_rows, coalesce(len(list_distinct(keys)), 0) AS n_keys,
       list_max(keys) AS max_key
FROM views
