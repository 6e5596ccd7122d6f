-- How far each player got in each game.
WITH lists AS (SELECT console, gameid, count(*) AS n_listed FROM listed_achievements GROUP BY ALL),
progress AS (
    SELECT console, playerid, gameid, count(*) AS n_unlocked, n_listed, count(*) / n_listed AS completion,
           min(unlocked_on) AS started_on, CASE WHEN count(*) = n_listed THEN max(unlocked_on) END AS completed_on
    FROM listed_unlocks JOIN lists USING (console, gameid)
    GROUP BY console, playerid, gameid, n_listed
)
SELECT *, CASE WHEN completed_on IS NOT NULL
               THEN rank() OVER (PARTITION BY console, gameid ORDER BY completed_on NULLS LAST) END AS finish_rank
FROM progress
