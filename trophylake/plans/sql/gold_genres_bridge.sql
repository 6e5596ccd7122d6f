-- Each link from a game to a genre.
SELECT game_key, dense_rank() OVER (ORDER BY genre) AS genres_key, genre
FROM (SELECT DISTINCT game_key, unnest(genres) AS genre FROM keyed_games)
