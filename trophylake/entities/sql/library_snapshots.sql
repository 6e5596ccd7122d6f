-- Each player's set of games per delivery.
WITH libraries AS (
    SELECT source_folder AS console, read_integer(playerid) AS playerid, delivered_on AS as_of,
           [read_integer(piece)
            FOR piece IN string_split(regexp_replace(library, '[][ \t\r\n]', '', 'g'), ',')] AS games
    FROM raw_purchased_games
    WHERE library IS NOT NULL
)
SELECT console, playerid, as_of, list_distinct(flatten(list(games))) AS games
FROM libraries
WHERE playerid IS NOT NULL
GROUP BY ALL
