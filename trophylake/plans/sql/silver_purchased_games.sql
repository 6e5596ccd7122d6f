-- The libraries as arrays of game ids.
WITH parsed AS (
    SELECT *, [read_integer(piece)
               FOR piece IN string_split(regexp_replace(library, '[][ \t\r\n]', '', 'g'), ',')
               IF read_integer(piece) IS NOT NULL] AS games
    FROM raw_purchased_games
)
SELECT concat_ws('-', playerid, source_folder) AS unique_playerid, playerid, games AS library,
       coalesce(len(games), 0) AS no_purchased_games, source_folder
FROM parsed
