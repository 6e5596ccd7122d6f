-- Percentiles of the days from a game's release to an unlock, per console and genre.
WITH ages AS (
    SELECT console, (unlocked_on - release_date)::INT AS days, unnest(genres) AS genre
    FROM first_unlocks JOIN current_games USING (console, gameid)
    WHERE unlocked_on >= release_date
)
SELECT console, genre, count(*) AS n_unlocks,
       list(days ORDER BY days)[(count(*) * 50 + 99) // 100] AS p50_days,
       list(days ORDER BY days)[(count(*) * 90 + 99) // 100] AS p90_days,
       list(days ORDER BY days)[(count(*) * 99 + 99) // 100] AS p99_days
FROM ages
GROUP BY ALL
