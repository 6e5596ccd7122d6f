-- The share of each genre's games that supports each language.
WITH flat AS (SELECT * FROM gold_games_flat WHERE genre <> 'N/A' AND gameid <> 'N/A'),
genres AS (SELECT console, genre, count(DISTINCT gameid) AS n_genre_games FROM flat GROUP BY ALL)
SELECT console, genre, language, count(DISTINCT gameid) AS n_games, n_genre_games,
       n_games / n_genre_games AS coverage
FROM flat JOIN genres USING (console, genre)
WHERE language <> 'N/A'
GROUP BY console, genre, language, n_genre_games
