-- What segments are made from.
WITH libraries AS (SELECT console, playerid, count(*) AS n FROM ownership GROUP BY ALL)
SELECT console, playerid, count(*) AS n_unlocks, count(DISTINCT gameid) AS n_games,
       count(DISTINCT unlocked_on) AS n_days, coalesce(max(n), 0) AS n_owned
FROM first_unlocks LEFT JOIN libraries USING (console, playerid)
GROUP BY ALL
