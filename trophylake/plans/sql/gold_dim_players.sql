-- The player dimension.
SELECT row_number() OVER (
           ORDER BY p.unique_playerid, nickname, country, coalesce(no_purchased_games, 0)) AS player_key,
       p.playerid, nickname, country, p.source_folder AS console,
       coalesce(no_purchased_games, 0) AS total_owned_games
FROM silver_players p
LEFT JOIN silver_purchased_games l ON l.unique_playerid = p.unique_playerid AND l.playerid IS NOT NULL
