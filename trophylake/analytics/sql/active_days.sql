-- Each player's unlocks per day.
SELECT console, playerid, unlocked_on, count(*) AS n_unlocks FROM first_unlocks GROUP BY ALL
