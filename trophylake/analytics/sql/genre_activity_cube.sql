-- Unlocks, players and games by console, genre and year, with all subtotals.
WITH by_genre AS (
    SELECT console, playerid, achievementid, gameid, year(unlocked_on)::INT AS unlock_year,
           unnest(CASE WHEN len(genres) > 0 THEN genres ELSE ['N/A'] END) AS genre
    FROM first_unlocks LEFT JOIN current_games USING (console, gameid)
)
SELECT console, genre, unlock_year, count(DISTINCT (console, playerid, achievementid)) AS n_unlocks,
       count(DISTINCT (console, playerid)) AS n_players, count(DISTINCT (console, gameid)) AS n_games
FROM by_genre
GROUP BY CUBE (console, genre, unlock_year)
HAVING count(*) > 0
