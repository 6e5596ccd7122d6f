-- Each achievement id split in two and held against its game column.
SELECT source_folder AS console, achievementid, gameid,
       CASE WHEN contains(achievementid, '_') THEN split_part(achievementid, '_', 1) END AS game_prefix,
       CASE WHEN contains(achievementid, '_') THEN achievementid[instr(achievementid, '_') + 1:] END AS number_suffix,
       CASE WHEN NOT well_formed(achievementid) THEN 'malformed'
            WHEN read_integer(gameid) IS NULL THEN 'no_game'
            WHEN read_integer(gameid) = game_prefix(achievementid) THEN 'match'
            ELSE 'mismatch' END AS verdict,
       count(*) AS n_rows
FROM raw_achievements
GROUP BY source_folder, achievementid, gameid
