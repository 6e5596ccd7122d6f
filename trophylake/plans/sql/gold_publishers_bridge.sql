-- Each link from a game to a publisher.
SELECT game_key, dense_rank() OVER (ORDER BY publisher_name) AS publishers_key, publisher_name
FROM (SELECT DISTINCT game_key, unnest(publishers) AS publisher_name FROM keyed_games)
