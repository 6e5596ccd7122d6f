-- The cleaned player records.
SELECT concat_ws('-', playerid, source_folder) AS unique_playerid, coalesce(playerid, 'N/A') AS playerid,
       trim(coalesce(nickname, 'N/A'), ' ') AS nickname, trim(coalesce(country, 'N/A'), ' ') AS country,
       source_folder
FROM raw_players
