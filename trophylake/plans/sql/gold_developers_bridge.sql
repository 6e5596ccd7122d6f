-- Each link from a game to a developer.
SELECT game_key, dense_rank() OVER (ORDER BY developer_name) AS developers_key, developer_name
FROM (SELECT DISTINCT game_key, unnest(developers) AS developer_name FROM keyed_games)
