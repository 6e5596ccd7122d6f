-- Each player's longest run of consecutive active days.
WITH marked AS (
    SELECT *, unlocked_on - lag(unlocked_on) OVER (PARTITION BY console, playerid ORDER BY unlocked_on) AS pause
    FROM active_days
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1) OVER (PARTITION BY console, playerid ORDER BY unlocked_on) AS streak
    FROM marked
)
SELECT console, playerid, (sum(count(*)) OVER player)::BIGINT AS n_active_days, count(*) OVER player AS n_streaks,
       count(*) AS longest_days, min(unlocked_on) AS longest_start, max(unlocked_on) AS longest_end,
       sum(n_unlocks)::BIGINT AS longest_unlocks
FROM numbered
GROUP BY console, playerid, streak
WINDOW player AS (PARTITION BY console, playerid)
QUALIFY 1 = row_number() OVER (PARTITION BY console, playerid ORDER BY count(*) DESC, streak)
