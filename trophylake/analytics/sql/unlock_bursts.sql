-- Players with at least ten events in one minute.
WITH loads AS (
    SELECT *, count(*) OVER (
        PARTITION BY console, playerid ORDER BY acquired_at RANGE INTERVAL 59 SECOND PRECEDING) AS n_recent
    FROM unlock_events
)
SELECT console, playerid, max(n_recent) AS peak_load,
       first(acquired_at ORDER BY n_recent DESC, acquired_at) AS peak_at,
       count(*) FILTER (n_recent >= 10) AS n_burst_events, count(*) AS n_events
FROM loads
GROUP BY ALL
HAVING peak_load >= 10
