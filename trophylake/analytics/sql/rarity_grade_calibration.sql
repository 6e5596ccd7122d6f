-- The measured unlock rates of the achievements under each of a console's rarity grades.
WITH grades AS (
    SELECT source_folder AS console, achievementid, first(grade ORDER BY delivered_on DESC, grade DESC) AS grade
    FROM (SELECT *, trim(regexp_extract(rarity, '(?s)^"?(.*?)"?$', 1), ' ') AS grade FROM raw_achievements)
    WHERE grade <> ''
    GROUP BY 1, 2
)
SELECT console, grade, count(*) AS n_achievements, min(unlock_rate) AS lowest_rate,
       avg(unlock_rate) AS mean_rate, max(unlock_rate) AS highest_rate,
       sum(unlock_rate * n_game_players) / sum(n_game_players) AS pooled_rate
FROM achievement_unlock_rates JOIN grades USING (console, achievementid)
WHERE unlock_rate IS NOT NULL
GROUP BY console, grade
