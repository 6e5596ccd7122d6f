-- The true audience of every genre.
SELECT * FROM (
    SELECT DISTINCT unnest(genres) AS genre, console, playerid
    FROM ownership JOIN current_games USING (console, gameid)
)
WHERE genre <> 'N/A'
