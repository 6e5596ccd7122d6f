-- Every owned game, and whether it is the one of its library that is hidden from training.
WITH placed AS (
    SELECT *, count(*) OVER (PARTITION BY console, playerid) AS n,
           row_number() OVER (PARTITION BY console, playerid ORDER BY gameid) - 1 AS place
    FROM ownership
)
SELECT console, playerid, gameid, n >= 5 AND place = (playerid % n + n) % n AS is_hidden FROM placed
