-- Every delivered profile with a readable id, cleaned.
SELECT source_folder AS console, read_integer(playerid) AS playerid,
       trim(coalesce(nickname, 'N/A'), ' ') AS nickname, trim(coalesce(country, 'N/A'), ' ') AS country,
       delivered_on
FROM raw_players
WHERE read_integer(playerid) IS NOT NULL
