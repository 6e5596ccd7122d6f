-- The true number of history rows of every player, game and achievement.
WITH ids AS (
    SELECT console, unnest(['player', 'game', 'achievement']) AS kind,
           unnest([playerid::VARCHAR, gameid::VARCHAR,
                   CASE WHEN well_formed(achievementid) THEN achievementid END]) AS id
    FROM typed_history
)
SELECT kind, console, id, count(*) AS n_rows FROM ids WHERE id IS NOT NULL GROUP BY ALL
