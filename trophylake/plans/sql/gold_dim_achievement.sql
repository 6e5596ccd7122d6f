-- The achievement dimension.
SELECT row_number() OVER (ORDER BY unique_achievementid, title, description) AS achievement_key,
       achievementid, source_folder AS console, title, description
FROM silver_achievements
