-- The distinct moments at which players earned achievements.
SELECT DISTINCT console, playerid, achievementid, acquired_at
FROM typed_history
WHERE playerid IS NOT NULL AND well_formed(achievementid) AND acquired_at IS NOT NULL
