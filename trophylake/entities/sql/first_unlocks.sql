-- One row per player and achievement.
SELECT console, playerid, achievementid, gameid, min(acquired_on) AS unlocked_on, min(delivered_on) AS arrived_on
FROM unlock_reports
GROUP BY ALL
