-- The games that have achievements, with the main genre that the catalogue gives them.
SELECT console, gameid, lower(nullif(genres[1], 'N/A')) AS known_genre, gameid % 5 = 0 AS is_test
FROM current_games SEMI JOIN listed_achievements USING (console, gameid)
