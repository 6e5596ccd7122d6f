-- A player's runs of events with no pause above half an hour.
WITH paused AS (
    SELECT *, acquired_at - lag(acquired_at) OVER (PARTITION BY console, playerid ORDER BY acquired_at) AS pause
    FROM unlock_events
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 1800 SECOND) OVER (
        PARTITION BY console, playerid ORDER BY acquired_at) AS session_no
    FROM paused
)
SELECT console, playerid, min(acquired_at) AS session_start, max(acquired_at) AS session_end, count(*) AS n_events
FROM numbered
GROUP BY console, playerid, session_no
