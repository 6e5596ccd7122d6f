-- Reports with keys in the order of first delivery, and the first batch that had the report and all three.
-- Outer joins and a last filter keep DuckDB from first joining the dimensions with each other, by console alone.
WITH games AS (
    SELECT *, row_number() OVER (ORDER BY game_on, gameid || '-' || console) AS game_key
    FROM (
        SELECT source_folder AS console, read_integer(gameid) AS gameid, min(delivered_on) AS game_on
        FROM raw_games WHERE title IS NOT NULL GROUP BY 1, 2
    )
    WHERE gameid IS NOT NULL
), achievements AS (
    SELECT source_folder AS console, achievementid, min(delivered_on) AS achievement_on,
           row_number() OVER (ORDER BY min(delivered_on), achievementid || '-' || source_folder) AS achievement_key
    FROM raw_achievements
    WHERE gameid IS NOT NULL AND game_prefix(achievementid) IS NOT NULL
    GROUP BY source_folder, achievementid
), keyed AS (
    SELECT *, greatest(delivered_on, first_delivered_on, game_on, achievement_on) AS ready_on
    FROM unlock_reports
    LEFT JOIN stable_player_keys USING (console, playerid)
    LEFT JOIN games USING (console, gameid)
    LEFT JOIN achievements USING (console, achievementid)
)
SELECT acquired_on AS date_acquired, console, player_key, game_key, achievement_key,
       1 + (ready_on >= '2024-01-01')::INT + (ready_on >= '2024-07-01')::INT AS batch_no
FROM keyed
WHERE coalesce(player_key + game_key + achievement_key, 0) > 0
