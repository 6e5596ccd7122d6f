-- The typed unlock history.
SELECT concat(playerid || '_', achievementid || '-', source_folder) AS unique_achievementid,
       read_integer(playerid) AS playerid, achievementid, read_date(date_acquired) AS date_acquired, source_folder
FROM raw_history
