-- Each link from a game to a language.
SELECT game_key, dense_rank() OVER (ORDER BY language) AS languages_key, language
FROM (SELECT DISTINCT game_key, unnest(supported_languages) AS language FROM keyed_games)
