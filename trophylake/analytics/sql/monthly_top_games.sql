-- Each console's ten most played games per month.
WITH activity AS (
    SELECT console, date_trunc('month', unlocked_on)::DATE AS month, gameid,
           count(DISTINCT playerid) AS n_players, count(*) AS n_unlocks
    FROM first_unlocks
    GROUP BY ALL
), placed AS (
    SELECT *, row_number() OVER (
        PARTITION BY console, month ORDER BY n_players DESC, n_unlocks DESC, gameid) AS place
    FROM activity
)
SELECT chart.console, chart.month, chart.place, chart.gameid, title, chart.n_players, chart.n_unlocks,
       earlier.place AS previous_place
FROM placed chart
LEFT JOIN current_games USING (console, gameid)
LEFT JOIN placed earlier
       ON earlier.console = chart.console AND earlier.gameid = chart.gameid
      AND earlier.month = chart.month - INTERVAL 1 MONTH
WHERE chart.place <= 10
