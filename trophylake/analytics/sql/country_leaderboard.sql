-- Each country's top players per console.
SELECT console, country, playerid, nickname, count(*) AS n_unlocks, count(DISTINCT gameid) AS n_games,
       rank() OVER (PARTITION BY console, country ORDER BY count(*) DESC) AS place
FROM current_players JOIN first_unlocks USING (console, playerid)
GROUP BY console, country, playerid, nickname
QUALIFY place <= 10
