-- Every history row, with each field read in its form; unreadable fields are null.
SELECT source_folder AS console,
       read_integer(playerid) AS playerid,
       achievementid,
       game_prefix(achievementid) AS gameid,
       read_date(date_acquired) AS acquired_on,
       read_time(date_acquired) AS acquired_at,
       delivered_on
FROM raw_history
