-- The true numbers that the daily sketches estimate.
WITH periods AS (
    SELECT console, playerid,
           unnest([left(acquired_on::VARCHAR, 7), left(acquired_on::VARCHAR, 4), 'all']) AS period
    FROM typed_history
    WHERE playerid IS NOT NULL AND acquired_on IS NOT NULL
)
SELECT console, period, count(*) AS n_rows, count(DISTINCT playerid) AS n_players FROM periods GROUP BY ALL
