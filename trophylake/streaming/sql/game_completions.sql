-- The delivery by which a player had reported all of a game's achievements.
WITH lists AS (SELECT *, count(*) OVER (PARTITION BY console, gameid) AS n_listed FROM listed_achievements),
arrivals AS (
    SELECT console, playerid, achievementid, min(delivered_on) AS arrived_on
    FROM typed_history
    WHERE playerid IS NOT NULL
    GROUP BY ALL
)
SELECT console, playerid, gameid, n_listed, max(arrived_on) AS completed_in
FROM arrivals JOIN lists USING (console, achievementid)
GROUP BY console, playerid, gameid, n_listed
HAVING count(*) = n_listed
