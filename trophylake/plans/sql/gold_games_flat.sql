-- Games joined through all four bridges.
SELECT gold_dim_games.*, publisher_name, developer_name, genre, language
FROM gold_dim_games
LEFT JOIN gold_publishers_bridge USING (game_key)
LEFT JOIN gold_developers_bridge USING (game_key)
LEFT JOIN gold_genres_bridge USING (game_key)
LEFT JOIN gold_languages_bridge USING (game_key)
