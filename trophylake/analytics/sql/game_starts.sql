-- The day on which each player first unlocked something in each game.
SELECT console, playerid, gameid, min(unlocked_on) AS started_on FROM first_unlocks GROUP BY ALL
