-- Distinct reports and players per game and day.
SELECT console, gameid, acquired_on AS activity_date, count(DISTINCT (playerid, achievementid)) AS n_reports,
       count(DISTINCT playerid) AS n_players
FROM unlock_reports
GROUP BY ALL
