-- The day on which each unlock had its player, game and achievement, or what it still waits for.
WITH games AS (
    SELECT source_folder AS console, read_integer(gameid) AS gameid, min(delivered_on) AS game_on
    FROM raw_games WHERE title IS NOT NULL GROUP BY 1, 2
), achievements AS (
    SELECT source_folder AS console, achievementid, min(delivered_on) AS achievement_on
    FROM raw_achievements WHERE gameid IS NOT NULL GROUP BY ALL
), checked AS (
    SELECT *, CASE WHEN first_delivered_on IS NULL THEN 'player'
                   WHEN game_on IS NULL THEN 'game'
                   WHEN achievement_on IS NULL THEN 'achievement' END AS waiting_for
    FROM first_unlocks
    LEFT JOIN current_players USING (console, playerid)
    LEFT JOIN games USING (console, gameid)
    LEFT JOIN achievements USING (console, achievementid)
)
SELECT console, playerid, achievementid, arrived_on,
       CASE WHEN waiting_for IS NULL
            THEN greatest(arrived_on, first_delivered_on, game_on, achievement_on) END AS ready_on,
       waiting_for
FROM checked
