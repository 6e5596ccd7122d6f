-- One row per achievement on a game's list.
SELECT DISTINCT source_folder AS console, achievementid, game_prefix(achievementid) AS gameid
FROM silver_achievements
WHERE game_prefix(achievementid) IS NOT NULL
